"""Dashboard aggregates that combine several grains in one table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.dates import month_start
from weathermart.plans.sales import sale_aggregates, rollup_aggregates


def weather_cube(silver: DataFrame) -> DataFrame:
    """Build a cube over supermarket, category and the two weather labels; null means all values.

    A plain cube with a distinct count would shuffle 16 copies of every city-day. Instead, each
    city's days are encoded as one bitmap per 64-day period and subtotalled with bitwise OR. Each
    city-day has exactly one pair of labels, so ``city_days`` is additive across labels.
    """
    retail_dims = ["supermarket_name", "category_name"]
    weather_dims = ["temp_category", "rain_category"]
    sums = [F.sum(name).alias(name) for name in ("transactions", "units", "revenue")]
    cube_dims = [*retail_dims, *weather_dims]
    bitmap_key = [*cube_dims, "city_clean", "period"]

    with_day_bits = silver.selectExpr(
        "*",
        "shiftright(unix_date(capture_date), 6) AS period",
        "shiftleft(1L, unix_date(capture_date) & 63) AS days",
    )
    day_bitmap = F.bit_or("days").alias("days")
    base_totals = with_day_bits.groupBy(bitmap_key).agg(
        *sale_aggregates(), F.sum(F.zeroifnull("quantity")).alias("units"), day_bitmap
    )
    retail_subtotals = (
        _expand_grouping_sets(base_totals, retail_dims)
        .groupBy(bitmap_key)
        .agg(*sums, day_bitmap)
        .groupBy(cube_dims)
        .agg(*sums, F.sum(F.bit_count("days")).alias("city_days"))
    )
    city_days = F.sum("city_days").alias("city_days")
    return (
        _expand_grouping_sets(retail_subtotals, weather_dims)
        .groupBy(cube_dims)
        .agg(*sums, city_days)
    )


def build_calendar_rollup(daily_supermarket_totals: DataFrame) -> DataFrame:
    """Roll up supermarket totals by day, month and year, with the previous period's revenue."""
    day = F.col("capture_date")
    month = month_start(day)
    year = F.trunc(day, "year")
    periods = F.stack(
        F.lit(3),
        *(F.lit("day"), day, F.date_sub(day, 1)),
        *(F.lit("month"), month, F.add_months(month, -1)),
        *(F.lit("year"), year, F.add_months(year, -12)),
    ).alias("grain", "period_start", "period_before")

    period_window = Window.partitionBy("supermarket_name", "grain").orderBy(
        "period_start"
    )
    is_consecutive = F.lag("period_start").over(period_window) == F.col("period_before")
    return (
        daily_supermarket_totals.groupBy("supermarket_name", day)
        .agg(*rollup_aggregates())
        .select("*", periods)
        .groupBy("supermarket_name", "grain", "period_start", "period_before")
        .agg(*rollup_aggregates())
        .withColumn(
            "previous_revenue",
            F.when(is_consecutive, F.lag("revenue").over(period_window)),
        )
        .withColumn("revenue_ratio", F.try_divide("revenue", "previous_revenue"))
        .drop("period_before")
    )


def compute_city_market_share(sales: DataFrame) -> DataFrame:
    """Compute each supermarket's revenue share and rank by transactions per city and month."""
    month = month_start("capture_date").alias("month_start")
    city_month_window = Window.partitionBy("city_clean", "month_start")
    totals = sales.groupBy("city_clean", month, "supermarket_name").agg(
        *sale_aggregates()
    )
    return totals.withColumns(
        {
            "revenue_share": F.try_divide(
                "revenue", F.sum("revenue").over(city_month_window)
            ),
            "footfall_rank": F.rank().over(
                city_month_window.orderBy(F.desc("transactions"))
            ),
        }
    )


def _expand_grouping_sets(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replicate each row for every subset of ``columns``, setting the excluded ones to null."""
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name, F.lit(None))))
    return df
