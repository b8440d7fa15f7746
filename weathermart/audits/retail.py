"""Retail data quality audits: rejected rows, quantity rounding, price outliers and deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.money import derive_quantity, round_money
from weathermart.incremental.sales import new_rows
from weathermart.operators.joins import join_lookup
from weathermart.operators.numbering import with_running_sum
from weathermart.operators.rows import OCCURRENCE_COUNT, count_occurrences, is_complete
from weathermart.plans.sales import delay_days
from weathermart.sources.schemas import RETAIL
from weathermart.sources.scratch import materialize

# Valid price range, in pounds, for the quantity rounding audit.
LOWEST_PRICE, HIGHEST_PRICE = 0.01, 1e9


def find_rejected_rows(retail: DataFrame) -> DataFrame:
    """Return each distinct duplicated or incomplete row with ``reason`` and ``removed_rows``."""
    complete = is_complete(retail)
    return (
        count_occurrences(retail)
        .select(
            *retail.columns,
            F.when(complete, "duplicate").otherwise("missing_value").alias("reason"),
            (F.col(OCCURRENCE_COUNT) - complete.cast("int")).alias("removed_rows"),
        )
        .filter(F.col("removed_rows") > 0)
    )


def audit_quantity_rounding(sales: DataFrame) -> DataFrame:
    """Count sales per category where floating-point and exact decimal quantities differ."""
    price = F.col("price_gbp")
    unit_price = F.col("price_unit_gbp")
    in_range = price.between(LOWEST_PRICE, HIGHEST_PRICE) & unit_price.between(
        LOWEST_PRICE, HIGHEST_PRICE
    )
    # Decimal arithmetic is slow, so evaluate it once per price pair rather than once per sale.
    price_pairs = (
        sales.filter(in_range).groupBy("category_name", price, unit_price).count()
    )
    quantities = price_pairs.withColumns(
        {
            "published": derive_quantity(price, unit_price),
            "exact": derive_quantity(round_money(price), round_money(unit_price)),
        }
    )
    return quantities.groupBy("category_name").agg(
        F.expr("sum(count) AS transactions"),
        F.expr("sum(if(published = exact, 0, count)) AS differing"),
        F.expr("sum(published * count) AS published_units"),
        F.expr("sum(exact * count) AS exact_units"),
    )


def unit_price_outliers(
    sales: DataFrame, factor: float = 5.0, min_sales: int = 5
) -> DataFrame:
    """Find unit prices more than ``factor`` times above or below their product's exact median.

    The median is computed from a price histogram, so no single task has to process all of a
    product's sales.
    """
    product_key = ["product_name", "unit"]
    price = F.col("price_unit_gbp")
    histogram = sales.groupBy(*product_key, price).agg(
        F.count("*").alias("transactions"), F.min("capture_date").alias("first_day")
    )
    prices = with_running_sum(
        histogram, product_key, ["price_unit_gbp"], "transactions"
    )
    prices = prices.filter(F.col("total") >= min_sales)

    median_low = F.min(F.when(F.expr("2 * running >= total"), price))
    median_high = F.min(F.when(F.expr("2 * running > total"), price))
    medians = prices.groupBy(product_key).agg(
        (median_low / 2 + median_high / 2).alias("median_price")
    )

    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        join_lookup(prices, materialize(medians, "medians"), product_key)
        .select(
            *product_key,
            price,
            median,
            direction.alias("direction"),
            "transactions",
            "first_day",
        )
        .filter(F.isnotnull("direction"))
    )


def audit_deliveries(
    deliveries: DataFrame, existing: DataFrame, grace_days: int = 1
) -> DataFrame:
    """Count incomplete, known, new and late rows per landed file, with the maximum delay.

    A row is known if it appears in ``existing`` or arrived earlier. A new row is late if its
    delay exceeds ``grace_days``.
    """
    file_stats = deliveries.groupBy("file_name").agg(
        F.count("*").alias("total_rows"),
        F.count_if(~is_complete(deliveries, RETAIL.names)).alias("incomplete_rows"),
    )
    new_row_stats = (
        new_rows(deliveries, existing)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("new_rows"),
            F.count_if(delay_days() > grace_days).alias("late_rows"),
            F.max(delay_days()).alias("max_delay_days"),
        )
    )
    return (
        file_stats.join(new_row_stats, "file_name", "left")
        .fillna(0, ["new_rows", "late_rows"])
        .withColumn("known_rows", F.expr("total_rows - incomplete_rows - new_rows"))
        .select(
            *file_stats.columns, "known_rows", "new_rows", "late_rows", "max_delay_days"
        )
    )
