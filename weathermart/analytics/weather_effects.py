"""Effects of rain and temperature on sales by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.dates import day_name, weekend_flag
from weathermart.functions.stats import pearson, sums_exceed_rounding_error
from weathermart.plans.sales import rollup_aggregates
from weathermart.plans.silver import CITY_DAY_KEY


def rain_effect(category_days: DataFrame) -> DataFrame:
    """Compute transactions per station-day with a sale, by category and rain category.

    A station maps to one city, so each input row is one station-day for its category.
    """
    return (
        category_days.groupBy("category_name", "rain_category")
        .agg(*rollup_aggregates(), F.count("*").alias("station_days"))
        .withColumn(
            "transactions_per_day", F.col("transactions") / F.col("station_days")
        )
    )


def temperature_correlation(category_days: DataFrame) -> DataFrame:
    """Correlate station-day revenue with mean temperature for each category."""
    correlation = F.when(
        sums_exceed_rounding_error("revenue", "transactions"),
        pearson("avg_temp", "revenue"),
    )
    return (
        category_days.filter(F.isnotnull("avg_temp"))
        .groupBy("category_name")
        .agg(F.count("*").alias("station_days"), correlation.alias("correlation"))
    )


def compute_lagged_correlation(
    daily_totals: DataFrame, city_weather: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Correlate each category's daily sales with the weather ``lag_days`` earlier.

    ``daily_totals`` holds totals by category before the weather join, because the sale date
    itself does not need a weather match.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    lagged_totals = daily_totals.select("*", lags).withColumn(
        "obs_day", F.date_sub("capture_date", "lag_days")
    )
    return (
        lagged_totals.join(
            city_weather.filter(F.isnotnull("avg_temp")), ["city_clean", "obs_day"]
        )
        .groupBy("category_name", "lag_days")
        .agg(
            F.count("*").alias("pair_count"),
            pearson("transactions", "avg_temp").alias("temp_correlation"),
            pearson("transactions", "precipitation").alias("rain_correlation"),
        )
    )


def temperature_band_demand(category_days: DataFrame, width: int = 2) -> DataFrame:
    """Aggregate sales by category and observed temperature band, zero-filling missing pairs."""
    band_start = (F.floor(F.col("avg_temp") / width) * width).cast("int")
    banded = category_days.filter(F.isnotnull("avg_temp")).withColumn(
        "band_start", band_start
    )
    category_sales = banded.groupBy("category_name", "band_start").agg(
        *rollup_aggregates()
    )
    band_totals = banded.groupBy("band_start").agg(
        F.count_distinct(*CITY_DAY_KEY).alias("city_days"),
        F.sum("transactions").alias("band_sales"),
    )

    # The temperature range is bounded, so the band array exploded per category stays small.
    all_bands = band_totals.agg(F.collect_list(F.struct(*band_totals.columns))).scalar()
    grid = (
        category_sales.select("category_name")
        .distinct()
        .withColumn("bands", all_bands)
        .select("category_name", F.inline("bands"))
    )
    return (
        grid.join(category_sales, ["category_name", "band_start"], "left")
        .withColumns({name: F.zeroifnull(name) for name in ("transactions", "revenue")})
        .withColumn("transactions_per_day", F.col("transactions") / F.col("city_days"))
        .withColumn("band_share", F.col("transactions") / F.col("band_sales"))
        .drop("band_sales")
    )


def weekday_profile(category_days: DataFrame) -> DataFrame:
    """Compute each category's revenue per city-day, by day of week and rain category.

    The denominator counts city-days with a sale in any category, so categories are comparable.
    """
    days = category_days.withColumns(
        {
            "day_name": day_name("capture_date"),
            "is_weekend": weekend_flag("capture_date"),
        }
    )
    group_cols = ["day_name", "rain_category", "is_weekend"]
    sales = days.groupBy("category_name", *group_cols).agg(*rollup_aggregates())
    day_counts = days.groupBy(group_cols).agg(
        F.count_distinct(*CITY_DAY_KEY).alias("city_days")
    )
    revenue_per_day = (F.col("revenue") / F.col("city_days")).alias("revenue_per_day")
    return sales.join(day_counts, group_cols).select(
        *sales.columns, "city_days", revenue_per_day
    )
