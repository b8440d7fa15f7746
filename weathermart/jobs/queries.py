"""Run the jobs end to end on the raw tables in scratch space and read back their output."""

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weathermart.audits.sources import measure_source_sizes
from weathermart.jobs.crosswalk import RefreshSnapshot, build_key_crosswalk
from weathermart.jobs.gold import (
    PublishBlockedError,
    build_gold,
    publish,
    validate_and_publish,
    read_and_verify_tables,
)
from weathermart.jobs.marts import build_marts
from weathermart.jobs.measures import measure_gold, measure_marts
from weathermart.jobs.refresh import DailyRefresh
from weathermart.jobs.staging import read_staged, stage_sources
from weathermart.plans.silver import WeatherMatch
from weathermart.plans.star import FACT_TABLE, build_star_schema, denormalise_sales
from weathermart.session import run_concurrently
from weathermart.sources.feeds import Sources
from weathermart.sources.files import scan_parquet
from weathermart.sources.schemas import RETAIL
from weathermart.sources.scratch import materialize, scratch_path
from weathermart.sources.sinks import ConnectorWarehouse, FolderWarehouse, compression
from weathermart.sources.tables import read_table


def stage_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and stage the four sources, and return row, column and null counts for each."""
    staging = scratch_path(spark, "staging")
    stage_sources(spark, _prepare_landing_dir(spark, data_dir), staging)
    return measure_source_sizes(read_staged(spark, staging))


def sink_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return metrics for its five tables."""
    match = _match_clean_sales(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    star = build_star_schema(
        match.sales_weather, match.lookup, city_weather=match.city_weather
    )
    publish(star, warehouse)
    return measure_gold(spark, warehouse)


def gold_publish_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the star schema, returning the check results even if it is blocked."""
    match = _match_clean_sales(spark, data_dir)
    checks_path = scratch_path(spark, "checks")
    star = build_star_schema(
        match.sales_weather, match.lookup, city_weather=match.city_weather
    )
    with suppress(PublishBlockedError):
        validate_and_publish(
            star, match.sales_weather, _create_scratch_warehouse(spark), checks_path
        )
    return scan_parquet(spark, checks_path)


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sources, run a full refresh and return metrics for each published dataset."""
    staging = scratch_path(spark, "staging")
    silver_dir = scratch_path(spark, "silver")
    landing = _prepare_landing_dir(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    return DailyRefresh(landing, staging, silver_dir, warehouse, retry_seconds=1).run(
        spark
    )


def _prepare_landing_dir(spark: SparkSession, data_dir: str) -> str:
    landing_dir = scratch_path(spark, "delivery")
    Sources.from_tables(spark, data_dir).to_files(landing_dir)
    return landing_dir


def _match_clean_sales(
    spark: SparkSession, data_dir: str, by_day: bool = False
) -> WeatherMatch:
    return WeatherMatch.of_clean_sales(
        Sources.from_tables(spark, data_dir), by_day=by_day
    )


def _create_scratch_warehouse(spark: SparkSession) -> FolderWarehouse:
    return FolderWarehouse(scratch_path(spark, "gold"))
