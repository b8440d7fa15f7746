"""Build and publish the five gold warehouse tables from the silver datasets."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.audits.publishing import run_publish_checks
from weathermart.jobs.silver import CITY_STATION, read_silver
from weathermart.plans.star import FACT_TABLE, StarSchema, build_star_schema
from weathermart.session import run_concurrently
from weathermart.sources.files import scan_parquet, cast_to_schema
from weathermart.sources.scratch import materialize
from weathermart.sources.sinks import Warehouse, sink_parquet, sink_tables


class PublishBlockedError(RuntimeError):
    """The star schema failed a blocking check, so the warehouse tables were left unchanged."""


class PublishMismatchError(RuntimeError):
    """A table read back from the warehouse does not match what was published."""


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    warehouse: Warehouse,
    checks_path: str | None = None,
) -> StarSchema:
    """Build the star schema from the stored silver datasets and overwrite the warehouse tables.

    If ``checks_path`` is set, the tables are validated first; see ``validate_and_publish``.
    """
    silver_df = read_silver(spark, silver_dir)
    star = build_star_schema(silver_df, read_silver(spark, silver_dir, CITY_STATION))
    if checks_path is None:
        publish(star, warehouse)
    else:
        validate_and_publish(star, silver_df, warehouse, checks_path)
    return star


def publish(star: StarSchema, warehouse: Warehouse) -> None:
    """Overwrite the dimension tables, then the fact table.

    Keys are derived deterministically from the data, so rerunning after a partial publish leaves
    all five tables consistent.
    """
    sink_tables(star.fact_sales.sparkSession, star.dimensions, warehouse)
    warehouse.overwrite(FACT_TABLE, star.fact_sales)


def validate_and_publish(
    star: StarSchema, silver_df: DataFrame, warehouse: Warehouse, checks_path: str
) -> None:
    """Write check results, then publish or raise ``PublishBlockedError`` on a blocking failure."""
    # Materialize the fact table so that the same rows are validated and published.
    star = replace(
        star, fact_sales=materialize(star.fact_sales, FACT_TABLE, compact=True)
    )
    sink_parquet(run_publish_checks(star, silver_df), checks_path)
    failed_df = scan_parquet(silver_df.sparkSession, checks_path).filter(
        "blocking AND NOT passed"
    )
    if violations := dict(failed_df.select("check_name", "violations").collect()):
        raise PublishBlockedError(f"blocking checks failed: {violations}")
    publish(star, warehouse)


def read_and_verify_tables(star: StarSchema, warehouse: Warehouse) -> StarSchema:
    """Read back the five tables, raising ``PublishMismatchError`` if one differs from ``star``.

    Tables are compared by row count and an order-independent checksum. The warehouse may change
    the case of column names, and may widen types as long as the values are preserved.
    """
    spark = star.fact_sales.sparkSession

    def read_and_verify(name: str, published_df: DataFrame) -> DataFrame:
        warehouse_df = warehouse.read(spark, name)
        if sorted(map(str.lower, warehouse_df.columns)) != sorted(published_df.columns):
            raise PublishMismatchError(
                f"{name} came back with the columns {warehouse_df.columns}"
            )
        typed_df = cast_to_schema(warehouse_df, published_df.schema).select(
            published_df.columns
        )
        materialized_df = materialize(typed_df, name, compact=True)
        if _compute_checksum(materialized_df) != _compute_checksum(published_df):
            raise PublishMismatchError(
                f"{name} came back with other rows than were published"
            )
        return materialized_df

    return StarSchema(
        *run_concurrently(
            spark, [partial(read_and_verify, *item) for item in vars(star).items()]
        )
    )


def _compute_checksum(table: DataFrame) -> tuple:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns))
    return tuple(
        table.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first()
    )
