"""Unit price analytics over time and across supermarkets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.dates import month_start
from weathermart.functions.stats import geometric_mean_ratio, is_finite
from weathermart.plans.sales import LISTING_KEY


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's minimum daily unit price.

    Duplicates do not affect the minimum, so ``sales`` need not be deduplicated.
    """
    price = F.col("price_unit_gbp")
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("valid_from")
    daily_prices = (
        sales.filter(price > 0)
        .groupBy(*LISTING_KEY, F.col("capture_date").alias("valid_from"))
        .agg(F.min(price).alias("price_unit_gbp"))
    )
    changes = daily_prices.withColumn(
        "price_before", F.lag(price).over(listing_window)
    ).filter(~price.eqNullSafe(F.col("price_before")))
    versions = changes.select(
        *LISTING_KEY,
        F.row_number().over(listing_window).alias("version_no"),
        price,
        "valid_from",
        F.lead("valid_from").over(listing_window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))


def compare_supermarkets(sales: DataFrame) -> DataFrame:
    """Compare the prices of shared items for each month and pair of supermarkets.

    Sales, which may contain duplicates, are first aggregated to each supermarket's minimum price
    per item and month. The self-join therefore sees one row per supermarket for each join key,
    regardless of sales volume.
    """
    min_prices = (
        _filter_valid_prices(sales)
        .groupBy("month_start", *LISTING_KEY)
        .agg(F.min("price_unit_gbp").alias("price"))
    )
    prices_a, prices_b = (
        min_prices.withColumnsRenamed(
            {"supermarket_name": f"supermarket_{side}", "price": side}
        )
        for side in "ab"
    )
    return (
        prices_a.join(prices_b, ["month_start", "product_name", "unit"])
        .filter("supermarket_a < supermarket_b")
        .groupBy("month_start", "supermarket_a", "supermarket_b")
        .agg(
            F.count("*").alias("shared_items"),
            F.count_if(F.col("a") < F.col("b")).alias("a_cheaper"),
            F.count_if(F.col("b") < F.col("a")).alias("b_cheaper"),
            geometric_mean_ratio("a", "b").alias("price_ratio"),
        )
    )


def category_price_index(sales: DataFrame) -> DataFrame:
    """Compute a chained index (base 100) per category from listings priced in consecutive months."""
    cumulative_window = Window.partitionBy("category_name").orderBy("month_start")
    return (
        _aggregate_monthly_prices(sales)
        .groupBy("category_name", "month_start")
        .agg(
            F.count("price_before").alias("matched_listings"),
            geometric_mean_ratio("price", "price_before").alias("monthly_ratio"),
        )
        .withColumn(
            "price_index",
            100 * F.product(F.nvl("monthly_ratio", F.lit(1))).over(cumulative_window),
        )
    )


def _aggregate_monthly_prices(sales: DataFrame) -> DataFrame:
    """Return each listing's monthly mean ``price``, with the previous month's as ``price_before``.

    A year of prices is packed into one row, so the listing key is shuffled once instead of 12 times.
    """
    listing_cols = ["category_name", *LISTING_KEY]
    month = F.col("month")
    monthly_means = [
        F.avg(F.when(month == i, F.col("price_unit_gbp"))) for i in range(12)
    ]
    listing_window = Window.partitionBy(listing_cols).orderBy("year")
    is_consecutive = F.lag("year").over(listing_window) == F.add_months("year", -12)
    previous_price = F.when(month == 0, F.col("december")).otherwise(
        F.get("prices", month - 1)
    )
    return (
        _filter_valid_prices(sales)
        .withColumn("month", F.zeroifnull(F.month("month_start") - 1))
        .groupBy(*listing_cols, F.trunc("month_start", "year").alias("year"))
        .agg(F.array(*monthly_means).alias("prices"))
        .withColumn(
            "december",
            F.when(is_consecutive, F.lag(F.get("prices", 11)).over(listing_window)),
        )
        .select("*", F.posexplode("prices").alias("month", "price"))
        .filter(F.isnotnull("price"))
        .withColumns(
            {"month_start": F.add_months("year", month), "price_before": previous_price}
        )
        .select(*listing_cols, "month_start", "price", "price_before")
    )


def _filter_valid_prices(sales: DataFrame) -> DataFrame:
    is_valid = is_finite("price_unit_gbp") & (F.col("price_unit_gbp") > 0)
    return sales.filter(is_valid).withColumn("month_start", month_start("capture_date"))
