"""Streaming ingestion from landing folders into staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weathermart.sources.filesystem import escape_glob_path
from weathermart.sources.landing import (
    assign_line_numbers,
    read_landed_retail,
    with_file_split,
)
from weathermart.sources.schemas import RETAIL_DELIVERIES, WEATHER_DELIVERIES
from weathermart.sources.scratch import scratch_scope
from weathermart.sources.stored import AppendTable
from weathermart.streaming.runtime import StreamRun


def ingest_landing(
    landed: DataFrame, staging_path: str, run: StreamRun
) -> StreamingQuery:
    """Append the rows of each new file from ``read_file_stream`` to a Parquet table, unchanged.

    Spark's file sink keeps a commit log and readers of ``staging_path`` see only committed files,
    so each file is ingested exactly once across restarts.
    """
    return run.start(landed.writeStream.format("parquet").option("path", staging_path))


def ingest_retail(
    listing_df: DataFrame, table: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Read each retail file ``path`` in the stream with ``read_landed_retail`` and append its rows.

    A file with a missing column fails the query. Its batch can be loaded once the file is replaced.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the file source has already listed this batch's paths on the driver.
        paths = [escape_glob_path(path) for (path,) in batch_df.collect()]
        table.write_load(read_landed_retail(table.spark, *paths), batch_id)

    table.declare(RETAIL_DELIVERIES)
    return run.for_each_batch(listing_df.select("path"), process_batch)


def ingest_lines(
    landed: DataFrame, table: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append the lines of each new text file with their file name, line number and landing time."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            table.write_load(assign_line_numbers(batch_df), batch_id)

    table.declare(WEATHER_DELIVERIES)
    return run.for_each_batch(with_file_split(landed), process_batch)
