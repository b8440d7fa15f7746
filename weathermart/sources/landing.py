"""Read landed files with lineage columns: source file, line number and landing time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.sources.schemas import RETAIL, TEXT_LINES, WEATHER_DELIVERIES
from weathermart.sources.scratch import materialize
from weathermart.sources.sniffing import read_parquet_as_schema


def read_landed_retail(spark: SparkSession, *paths: str) -> DataFrame:
    """Read retail Parquet files or folders into the ``RETAIL_DELIVERIES`` schema.

    Each file is checked for the retail columns and cast from its own schema.
    """
    file_name, landed_at = _file_metadata_columns()
    line_no = (F.col("_metadata.row_index") + 1).alias("line_no")
    return read_parquet_as_schema(spark, paths, RETAIL, [file_name, line_no, landed_at])


def read_landed_weather(spark: SparkSession, *paths: str) -> DataFrame:
    """Read weather CSV files or folders as unparsed lines in the ``WEATHER_DELIVERIES`` schema."""
    return assign_line_numbers(
        with_file_split(spark.read.schema(TEXT_LINES).text(list(paths)))
    )


def with_file_split(lines: DataFrame) -> DataFrame:
    """Add file metadata and the split's start offset to a batch or streaming DataFrame of lines."""
    return lines.select(
        "*",
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("_start")
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert a table or micro-batch of ``with_file_split`` output to ``WEATHER_DELIVERIES``.

    A large file is read by many tasks, none of which knows its starting line number. Lines are
    therefore materialized with their position in the split, then offset by the line counts of
    the preceding splits.
    """
    split_key = ["file_name", "_start"]
    indexed_lines = materialize(
        lines.withColumn("_at", F.monotonically_increasing_id()), "lines"
    )
    split_stats = indexed_lines.groupBy(split_key).agg(
        F.count("*").alias("lines"), F.max("_at").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("_start")
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - F.col("last")).alias("_shift")
    )
    return (
        join_lookup(indexed_lines, materialize(offsets, "splits"), split_key)
        .withColumn("line_no", F.col("_at") + F.col("_shift"))
        .select(WEATHER_DELIVERIES.names)
    )


def _file_metadata_columns() -> tuple[Column, Column]:
    """Return columns for the source file's path and its modification time in UTC."""
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    landed_at = F.timestamp_add(
        "MICROSECOND", modified_micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.col("_metadata.file_path").alias("file_name"), landed_at.alias("landed_at")
