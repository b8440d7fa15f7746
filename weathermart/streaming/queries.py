"""Queries that replay stored deliveries through the streaming jobs and return the output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.functions.dates import parse_compact_date
from weathermart.plans.silver import WeatherMatch
from weathermart.plans.weather import STATION_DAY_KEY, WEATHER_COLUMNS
from weathermart.sources.feeds import Sources
from weathermart.sources.files import write_csv
from weathermart.sources.schemas import OBSERVATIONS, RETAIL_DELIVERIES
from weathermart.sources.scratch import scratch_path
from weathermart.sources.tables import read_observations, read_table
from weathermart.streaming import enrich, ingest, sales, weather
from weathermart.streaming.replay import ReplayFeed, replay
from weathermart.streaming.runtime import StreamRun, read_file_stream
from weathermart.streaming.tables import DatePartitionedLog


def ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather observations from CSV landing files and return the staging table."""
    landing_path = scratch_path(spark, "landing")
    staging_path = scratch_path(spark, "staging")
    write_csv(read_observations(spark, data_dir), landing_path)
    stream_df = read_file_stream(spark, landing_path, OBSERVATIONS, "csv")
    run = StreamRun(scratch_path(spark, "checkpoint"))
    ingest.ingest_landing(stream_df, staging_path, run).awaitTermination()
    return spark.read.schema(OBSERVATIONS).parquet(staging_path)


def stream_ingest_retail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every retail file exactly once and return the staging table."""
    staging_path = scratch_path(spark, "staging")
    replay(
        partial(ingest.ingest_landing, staging_path=staging_path),
        [_build_retail_feed(spark, data_dir)],
        3,
    )
    return spark.read.schema(RETAIL_DELIVERIES).parquet(staging_path)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, complete sales from the replayed retail deliveries."""
    table = DatePartitionedLog(spark, scratch_path(spark, "sales"))
    replay(
        partial(sales.append_clean_sales, table=table),
        [_build_retail_feed(spark, data_dir)],
    )
    return table.read()


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's current, lowest and highest unit price from the replayed deliveries."""
    table = sales.price_table(spark, scratch_path(spark, "prices"))
    replay(
        partial(sales.track_prices, table=table), [_build_retail_feed(spark, data_dir)]
    )
    return table.read().drop("arrival")


def _build_retail_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(read_table(spark, data_dir, "retail_deliveries"))
