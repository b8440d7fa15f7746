"""Detect each file's format and schema from its content instead of relying on its name."""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weathermart.operators.rows import union_all
from weathermart.sources.files import (
    SourceFormatError,
    require_columns,
    scan_csv_header,
    cast_to_schema,
)
from weathermart.sources.filesystem import escape_glob_path

FORMAT_COLUMN = "detected_format"

_PARQUET_MAGIC = b"PAR1"


def read_by_content(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read every file under ``path`` as ``schema``, with ``detected_format`` as the first column.

    Each file may be Parquet or UTF-8 CSV with a header, with columns in any order. An unsupported
    format or a missing column raises ``SourceFormatError`` before any rows are read.
    ``multiline`` is passed to ``scan_csv_header``.
    """
    dfs = []
    for file_format, file_paths in _group_files_by_layout(spark, [path], schema):
        if file_format == "parquet":
            df = _read_parquet_group(spark, file_paths, schema)
        else:
            df = scan_csv_header(spark, file_paths, schema.names, schema, multiline)
        dfs.append(df.select(F.lit(file_format).alias(FORMAT_COLUMN), "*"))
    if not dfs:
        raise SourceFormatError(f"{path} holds no file with any content")
    return union_all(dfs)


def read_parquet_as_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    leading_columns: Sequence[Column] = (),
) -> DataFrame:
    """Read Parquet files or directories, casting each file's columns to ``schema``.

    Columns are matched by name, ignoring order and case, and values that fail to cast become null.
    A missing column or a non-Parquet file raises ``SourceFormatError``. ``leading_columns`` are
    selected first and may reference ``_metadata``.
    """
    dfs = []
    for file_format, file_paths in _group_files_by_layout(spark, paths, schema):
        if file_format != "parquet":
            raise SourceFormatError(f"{file_paths[0]} is not Parquet")
        dfs.append(_read_parquet_group(spark, file_paths, schema, leading_columns))
    return union_all(
        dfs
        or [spark.read.schema(schema).parquet().select(*leading_columns, *schema.names)]
    )


def describe_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``detected_format``, ``columns`` and ``types`` of each file under ``paths``.

    Executors open the files with Arrow and read only the Parquet footer or CSV header.
    The format is null if it is not recognised.
    """
    metadata_schema = pa.schema(
        {FORMAT_COLUMN: "string", "columns": pa.list_(pa.string()), "types": "string"}
    )

    # Both helpers are nested so they are pickled by value and executors need not import this package.
    def inspect_file(file_uri: str) -> tuple:
        fs, file_path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", file_uri), safe="/:@")
        )
        with fs.open_input_file(file_path) as input_file:
            try:
                if input_file.read(len(_PARQUET_MAGIC)) == _PARQUET_MAGIC:
                    file_schema = read_schema(input_file)
                    return "parquet", file_schema.names, str(file_schema.types)
                input_file.seek(0)
                lines = io.TextIOWrapper(input_file, "utf-8-sig", newline="")
                return "csv", next(csv.reader(lines), []), None
            except (pa.ArrowInvalid, UnicodeDecodeError, csv.Error):
                return None, None, None

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = pa.array(
                map(inspect_file, batch["path"].to_pylist()), pa.struct(metadata_schema)
            )
            yield pa.record_batch(
                [batch["path"], *metadata.flatten()], ["path", *metadata_schema.names]
            )

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    output_schema = (
        f"path string, {FORMAT_COLUMN} string, columns array<string>, types string"
    )
    return (
        reader.load(list(paths))
        .select("path")
        .mapInArrow(inspect_batches, output_schema)
    )


def _group_files_by_layout(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list[tuple[str, list[str]]]:
    """Validate required columns and group files by format and schema into (format, paths) pairs."""
    paths_by_layout: dict[tuple, list[str]] = {}
    # Safe to collect: one small row per file, and Spark needs this listing to plan the scan anyway.
    for file_path, file_format, columns, types in describe_files(
        spark, paths
    ).collect():
        if file_format is None:
            raise SourceFormatError(
                f"{file_path} is neither Parquet nor UTF-8 CSV with a header"
            )
        require_columns(file_path, columns, schema.names)
        paths_by_layout.setdefault((file_format, types, *columns), []).append(
            escape_glob_path(file_path)
        )
    return [(layout[0], file_paths) for layout, file_paths in paths_by_layout.items()]


def _read_parquet_group(
    spark: SparkSession,
    file_paths: list[str],
    schema: StructType,
    leading_columns: Sequence[Column] = (),
) -> DataFrame:
    return cast_to_schema(
        spark.read.parquet(*file_paths).select(*leading_columns, *schema.names), schema
    )
