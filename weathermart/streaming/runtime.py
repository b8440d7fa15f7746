"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from weathermart.sources.files import CSV_READ_OPTIONS


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes the available files and
    stops. A backlog is split into micro-batches of about ``max_batch_bytes`` of input.
    """

    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int = 64 << 30

    def watch(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Call ``read_file_stream`` with this run's micro-batch size limit."""
        rate_limit_options = {"maxBytesPerTrigger": self.max_batch_bytes}
        return read_file_stream(
            spark, folder, schema, file_format, **rate_limit_options
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``process_batch``. A restart may replay the last one."""
        return self.start(stream_df.writeStream.foreachBatch(process_batch))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a micro-batch. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options
) -> DataFrame:
    """Return a streaming DataFrame over the files that arrive under ``folder``.

    Files are tracked by path, so each delivery needs a unique name and must appear atomically.
    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    format_options = CSV_READ_OPTIONS if file_format == "csv" else {}
    reader = spark.readStream.options(
        recursiveFileLookup="true", **{**format_options, **options}
    )
    return reader.load(folder, file_format, schema)
