"""Queries that round-trip the raw tables through their source file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weathermart.operators.rows import drop_null_rows
from weathermart.session import run_concurrently
from weathermart.sources import files, schemas, sinks
from weathermart.sources.scratch import scratch_path
from weathermart.sources.sniffing import read_by_content
from weathermart.sources.tables import read_observations, read_retail, read_table


def read_gazetteer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read town names and coordinates from CSV with an explicit schema."""
    return _read_towns_csv(spark, data_dir, schemas.TOWNS)


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read town names and coordinates from CSV with schema inference."""
    # Cast explicitly because an all-null column is inferred as string.
    return files.cast_to_schema(_read_towns_csv(spark, data_dir, None), schemas.TOWNS)


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read weather observations from a headerless CSV."""
    path = scratch_path(spark, "weather")
    files.write_csv(read_observations(spark, data_dir), path)
    return files.scan_csv_headerless(
        spark, path, schemas.OBSERVATIONS.names, schemas.OBSERVATIONS
    )


def parse_station_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width station list into six typed columns."""
    path = scratch_path(spark, "stations")
    files.write_lines(read_table(spark, data_dir, "station_lines"), path)
    return files.scan_fixed_width(spark, path, schemas.STATION_FIELDS)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read retail rows with the file's own schema, validating that the retail columns exist."""
    path = f"{data_dir}/retail_transactions.parquet"
    return files.scan_parquet(spark, path, schemas.RETAIL.names)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retail rows that have no nulls to Parquet and read them back."""
    path = scratch_path(spark, "complete_rows")
    sinks.sink_parquet(drop_null_rows(read_retail(spark, data_dir)), path)
    return files.scan_parquet(spark, path)


def read_retail_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read retail rows from a Parquet and a CSV delivery that both have a ``.parquet`` extension."""
    retail_df = read_retail(spark, data_dir)
    folder = scratch_path(spark, "retail")
    write_tasks = [
        lambda: sinks.sink_parquet(retail_df, f"{folder}/first.parquet"),
        lambda: files.write_csv(retail_df, f"{folder}/second.parquet", header=True),
    ]
    run_concurrently(spark, write_tasks)
    return read_by_content(
        spark, folder, schemas.RETAIL, files.has_line_breaks(retail_df)
    )


def _read_towns_csv(
    spark: SparkSession, data_dir: str, schema: StructType | None
) -> DataFrame:
    gazetteer_df = read_table(spark, data_dir, "city_gazetteer")
    path = scratch_path(spark, "towns")
    files.write_csv(gazetteer_df, path, header=True)
    multiline = files.has_line_breaks(gazetteer_df)
    return files.scan_csv_header(spark, path, schemas.TOWNS.names, schema, multiline)
