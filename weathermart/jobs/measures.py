"""Output metrics computed by reading back published tables, with one row per ``dataset``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.jobs.marts import MARTS
from weathermart.jobs.silver import CITY_STATION, SALES_WEATHER, read_silver
from weathermart.operators.rows import union_all
from weathermart.plans.star import DIMENSION_KEYS, FACT_TABLE
from weathermart.sources.sinks import Warehouse


def measure_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Return row counts for both silver datasets and total revenue for the sales dataset."""
    names = (SALES_WEATHER, CITY_STATION)
    return union_all(
        [_measure_table(read_silver(spark, silver_dir, n), n, "silver") for n in names]
    )


def measure_gold(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return row counts for the five warehouse tables and total revenue for the fact table."""
    names = (*DIMENSION_KEYS, FACT_TABLE)
    return union_all(
        [_measure_table(warehouse.read(spark, n), n, "gold") for n in names]
    )


def measure_marts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return row counts for the data marts."""
    return union_all(
        [_measure_table(warehouse.read(spark, n), n, "mart") for n in MARTS]
    )


def _measure_table(table: DataFrame, name: str, layer: str) -> DataFrame:
    has_sales = name in (SALES_WEATHER, FACT_TABLE)
    revenue = F.coalesce(F.sum("price_gbp"), F.lit(0)) if has_sales else F.lit(None)
    return table.agg(
        F.lit(name).alias("dataset"),
        F.lit(layer).alias("layer"),
        F.count("*").alias("row_count"),
        revenue.cast("double").alias("revenue"),
    )
