"""Product rankings and sales lift by weather condition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.weather import COLD, DRY, HOT, MILD, RAINY
from weathermart.operators.ranking import top_k_per_group
from weathermart.plans.sales import sale_aggregates
from weathermart.sources.scratch import materialize

_LABEL_COLUMNS = {
    HOT: "temp_category",
    MILD: "temp_category",
    COLD: "temp_category",
    RAINY: "rain_category",
    DRY: "rain_category",
}


def top_products(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by transactions per city and weather, breaking ties by name."""
    group_cols = ["city_clean", "temp_category", "rain_category"]
    product_totals = silver.groupBy(*group_cols, "product_name").agg(*sale_aggregates())
    ranked = top_k_per_group(
        product_totals,
        group_cols,
        [F.desc("transactions"), "product_name"],
        k,
        "product_rank",
    )
    return ranked.select(
        *group_cols, "product_rank", "product_name", "transactions", "revenue"
    )


def weather_lift(silver: DataFrame, min_sales: int = 30) -> DataFrame:
    """Compute lift (actual / expected sales) per product and weather label.

    Expected sales assume that demand is independent of weather. Sales without a temperature are
    excluded. Products with fewer than ``min_sales`` sales are omitted from the output, but still
    count towards each label's share.
    """
    label_counts = [
        F.count_if(F.col(c) == label).alias(label)
        for label, c in _LABEL_COLUMNS.items()
    ]
    product_counts = materialize(
        silver.filter(F.isnotnull("avg_temp"))
        .groupBy("product_name")
        .agg(F.count("*").alias("sales"), *label_counts)
    )
    totals = product_counts.agg(
        *[F.sum(c).alias(c) for c in ("sales", *_LABEL_COLUMNS)]
    ).first()
    shares = [
        totals[label] / totals.sales if totals.sales else 0.0
        for label in _LABEL_COLUMNS
    ]
    share = F.map_from_arrays(F.lit(list(_LABEL_COLUMNS)), F.lit(shares))[
        F.col("weather_label")
    ]
    return (
        product_counts.filter(F.col("sales") >= min_sales)
        .unpivot(
            ["product_name", "sales"],
            list(_LABEL_COLUMNS),
            "weather_label",
            "transactions",
        )
        .filter(share > 0)
        .withColumn("expected", F.col("sales") * share)
        .withColumn("lift", F.col("transactions") / F.col("expected"))
        .drop("sales")
    )
