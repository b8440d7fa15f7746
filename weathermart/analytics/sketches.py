"""Approximate aggregates from fixed-size, mergeable sketches, for when exact ones cost too much."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.dates import month_start

PERCENTILES = (5, 25, 50, 75, 95, 99)

# 2^13 HyperLogLog registers give a standard error of 1.2% in 4 kB.
_SKETCH_LG_K = 13
# A percentile's relative rank error within its group is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def product_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of products per city and month. Duplicates have no effect."""
    # Hash the names first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("product_name"), _SKETCH_LG_K)
    month = month_start("capture_date").alias("month_start")
    return sales.groupBy("city_clean", month).agg(sketch.alias("sketch"))


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products over a cube of city and month; null means all values."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("city_clean", "month_start").agg(
        estimate.alias("approx_products")
    )


def estimate_spend_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate spend percentiles per category and rain label; each is an observed price."""
    group_cols = ["category_name", "rain_category"]
    quantiles = F.percentile_approx(
        "price_gbp", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "prices")
    ).alias("pct", "approx_price")
    return (
        silver.groupBy(group_cols)
        .agg(F.count("*").alias("transactions"), quantiles.alias("prices"))
        .select(*group_cols, "transactions", exploded_quantiles)
        .select(*group_cols, "pct", "transactions", "approx_price")
    )


def find_frequent_products(retail: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the products that account for at least ``min_share`` of each supermarket's rows.

    Products below half of ``min_share`` are never returned. A frequent-items sketch with m
    counters has an error below 3.5 / m of the row count, regardless of input order. The sketch is
    sized for an error below a quarter of ``min_share``, and results are filtered at three quarters.
    """
    max_items_tracked = int(16 / min_share)
    k = int(2 / min_share)
    top_k = F.expr(f"approx_top_k(product_name, {k}, {max_items_tracked})")
    return (
        retail.filter(F.isnotnull("supermarket_name") & F.isnotnull("product_name"))
        .groupBy("supermarket_name")
        .agg(F.count("*").alias("supermarket_rows"), top_k.alias("top"))
        .select("*", F.inline("top").alias("product_name", "approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("supermarket_rows"))
        .select("supermarket_name", "product_name", "supermarket_rows", "approx_rows")
    )
