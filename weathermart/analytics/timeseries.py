"""Per-city sales and weather time series. Window partitions have at most one row per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.plans.silver import CITY_DAY_KEY
from weathermart.sources.scratch import materialize


def find_weather_spells(city_days: DataFrame, city_weather: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive rainy or dry days, with their sales totals.

    Uses gaps and islands: the date minus the row number within a city and rain category is
    constant across a run, so it serves as the group key. A day without weather data ends the run.
    """
    day = F.col("capture_date")
    row_num = F.row_number().over(
        Window.partitionBy("city_clean", "rain_category").orderBy(day)
    )
    spells = (
        city_weather.withColumnRenamed("obs_day", "capture_date")
        .join(city_days, CITY_DAY_KEY, "left")
        .withColumn("spell", F.unix_date(day) - row_num)
        .groupBy("city_clean", "rain_category", "spell")
        .agg(
            F.min(day).alias("start_day"),
            F.max(day).alias("end_day"),
            F.count("*").cast("int").alias("spell_days"),
            F.sum("precipitation").alias("total_precipitation"),
            F.sum(F.zeroifnull("transactions")).alias("transactions"),
            F.sum(F.zeroifnull("revenue")).alias("revenue"),
        )
    )
    period_cols = ["start_day", "end_day", "spell_days"]
    metric_cols = ["total_precipitation", "transactions", "revenue"]
    return spells.select("city_clean", *period_cols, "rain_category", *metric_cols)


def compute_rolling_weekly_revenue(
    city_days: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Compute daily revenue and rolling 7-day totals from each city's first sale to its last."""
    lookback_days = 6
    date_ranges = city_days.groupBy("city_clean").agg(
        F.min("capture_date").alias("first_sale"),
        F.max("capture_date").alias("last_sale"),
    )
    # Start the calendar early so the first windows include precipitation before the first sale.
    all_days = F.sequence(F.date_sub("first_sale", lookback_days), "last_sale")
    calendar = date_ranges.select(
        "city_clean", "first_sale", F.explode(all_days).alias("capture_date")
    )
    weather = city_weather.withColumn("capture_date", F.col("obs_day"))

    window_7d = (
        Window.partitionBy("city_clean")
        .orderBy("capture_date")
        .rowsBetween(-lookback_days, 0)
    )
    return (
        calendar.join(city_days, CITY_DAY_KEY, "left")
        .join(weather, CITY_DAY_KEY, "left")
        .select(
            "city_clean",
            F.col("capture_date").alias("sale_day"),
            F.zeroifnull("revenue").alias("revenue"),
            F.sum(F.zeroifnull("revenue")).over(window_7d).alias("revenue_7d"),
            F.count("obs_day").over(window_7d).cast("int").alias("weather_days_7d"),
            F.sum("precipitation").over(window_7d).alias("precipitation_7d"),
            "first_sale",
        )
        .filter("sale_day >= first_sale")
        .drop("first_sale")
    )


def detect_sales_anomalies(city_days: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Return city-days with sales more than ``min_score`` standard deviations from expected.

    Expected sales are the city's overall share of each date's total. ``city_days`` is scanned
    several times, so materialize it first.
    """
    total_sales = city_days.agg(F.sum("transactions")).first()[0] or 1
    sales_sum = F.sum("transactions").cast("double")
    city_totals = city_days.groupBy("city_clean").agg(sales_sum.alias("city_sales"))
    date_totals = city_days.groupBy("capture_date").agg(sales_sum.alias("date_sales"))

    # A zero-sales day scores -sqrt(expected), so only high-volume city-date pairs can qualify.
    candidates = _join_candidate_city_dates(
        city_totals, date_totals, min_score**2 * total_sales
    )
    zero_days = candidates.join(city_days, CITY_DAY_KEY, "left_anti").withColumn(
        "transactions", F.lit(0)
    )
    sales_days = city_days.join(city_totals, "city_clean").join(
        date_totals, "capture_date"
    )

    expected = F.col("city_sales") * F.col("date_sales") / total_sales
    return (
        sales_days.select(zero_days.columns)
        .union(zero_days)
        .select(*CITY_DAY_KEY, "transactions", expected.alias("expected"))
        .withColumn("score", F.expr("(transactions - expected) / sqrt(expected)"))
        .filter(F.abs("score") > min_score)
    )


def _join_candidate_city_dates(
    city_totals: DataFrame, date_totals: DataFrame, threshold: float
) -> DataFrame:
    """Join each city to the dates where ``city_sales * date_sales`` may reach ``threshold``.

    Dates are bucketed by log2 of their sales, and each city joins only the buckets that are high
    enough. The product of every returned pair is at least half of ``threshold``.
    """

    def log2_bucket(sales: Column) -> Column:
        return F.floor(F.log2(F.greatest(sales, F.lit(1.0))))

    min_bucket = log2_bucket(threshold / F.col("city_sales"))
    city_buckets = city_totals.withColumn(
        "size_class", F.explode(F.sequence(min_bucket, F.lit(64)))
    )
    date_buckets = date_totals.withColumn(
        "size_class", log2_bucket(F.col("date_sales"))
    )
    return join_lookup(
        city_buckets, materialize(date_buckets, "dates"), ["size_class"]
    ).drop("size_class")
