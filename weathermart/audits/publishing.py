"""Data quality checks run on the star schema before it is published."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.operators.rows import union_all
from weathermart.plans.sales import SALE_ID, sale_aggregates, rollup_aggregates
from weathermart.plans.star import (
    DIMENSION_KEYS,
    NAME_AND_CATEGORY,
    PRODUCT_KEY,
    StarSchema,
)
from weathermart.sources.scratch import materialize

# Key integrity violations block publishing. The other checks only report suspect values.
BLOCKING_CHECKS = (
    "duplicate_transaction",
    "row_count_mismatch",
    "orphan_key",
    "duplicate_dimension_key",
)


def run_publish_checks(star: StarSchema, silver: DataFrame) -> DataFrame:
    """Return one row per ``check_name`` with ``blocking``, ``violations`` and ``passed``.

    Each table contributes a partial count to the checks that apply to it. The silver row count
    is negated for ``row_count_mismatch``, so every check is a plain sum of its partial counts.
    """
    fact = star.fact_sales
    used_stations = fact.select("station_id").distinct()
    unused_stations = star.dim_station.join(used_stations, "station_id", "left_anti")
    variant_counts = star.dim_product.groupBy(*NAME_AND_CATEGORY).count()
    partial_counts = [
        _run_fact_row_checks(star),
        _aggregate_checks(silver, row_count_mismatch=-F.count("*")),
        _aggregate_checks(fact, duplicate_transaction=_count_duplicates(SALE_ID)),
        _aggregate_checks(unused_stations, unused_station=F.count("*")),
        _aggregate_checks(
            variant_counts, ambiguous_product=F.count_if(F.col("count") > 1)
        ),
        *[
            _aggregate_checks(
                table, duplicate_dimension_key=_count_duplicates(DIMENSION_KEYS[name])
            )
            for name, table in star.dimensions.items()
        ],
    ]
    violations = F.abs(F.sum("part"))
    return (
        union_all(partial_counts)
        .groupBy("check_name")
        .agg(
            F.col("check_name").isin(*BLOCKING_CHECKS).alias("blocking"),
            violations.alias("violations"),
            (violations == 0).alias("passed"),
        )
    )


def measure_fact_overcount(silver: DataFrame) -> DataFrame:
    """Compare true category totals with those of a fact table keyed by ``NAME_AND_CATEGORY``.

    Joining on that key fans each sale out to every unit and price variant of its product.
    Multiplying product totals by the variant count gives the same result without the join.
    """
    variants = silver.groupBy(*PRODUCT_KEY).agg(*sale_aggregates())
    products = variants.groupBy(*NAME_AND_CATEGORY).agg(
        *rollup_aggregates(), F.count("*").alias("n")
    )
    return products.groupBy("category_name").agg(
        *rollup_aggregates(),
        F.expr("sum(n * transactions) AS repeated_transactions"),
        F.expr("sum(n * revenue) AS repeated_revenue"),
    )


def _run_fact_row_checks(star: StarSchema) -> DataFrame:
    """Run all row-level checks on the fact table in a single scan.

    The fact table is joined only to keys missing from each dimension (normally none), which
    avoids shuffling it.
    """
    fact = star.fact_sales
    for name, table in star.dimensions.items():
        key = DIMENSION_KEYS[name]
        # Materialize the keys, otherwise Spark would join first and deduplicate afterwards.
        fact_keys = materialize(
            star.fact_sales.select(key).distinct(), "keys", compact=True
        )
        orphan_keys = fact_keys.join(table, key, "left_anti")
        fact = join_lookup(
            fact, materialize(orphan_keys.withColumn(name, F.lit(True))), [key], "left"
        )
    orphan_conditions = [
        F.isnotnull(name) | F.isnull(key) for name, key in DIMENSION_KEYS.items()
    ]
    is_orphan = reduce(operator.or_, orphan_conditions)
    return _aggregate_checks(
        fact,
        row_count_mismatch=F.count("*"),
        orphan_key=F.count_if(is_orphan),
        null_quantity=F.count_if(F.isnull("quantity")),
        null_avg_temp=F.count_if(F.isnull("avg_temp")),
        nonpositive_price=F.count_if(F.least("price_gbp", "price_unit_gbp") <= 0),
        min_above_max=F.count_if(F.col("min_temp") > F.col("max_temp")),
    )


def _aggregate_checks(table: DataFrame, **checks: Column) -> DataFrame:
    aggregated = table.agg(*[expr.alias(name) for name, expr in checks.items()])
    return aggregated.unpivot([], list(checks), "check_name", "part")


def _count_duplicates(key: str) -> Column:
    return F.count("*") - F.count_distinct(key)
