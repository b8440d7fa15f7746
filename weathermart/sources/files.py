"""Readers and writers for the source file formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from weathermart.functions.text import fixed_field
from weathermart.sources.schemas import TEXT_LINES, FixedField

# An empty field is null and "" is an empty string. Spark's reader only distinguishes them when
# nullValue is something else, so use two Unicode noncharacters as a sentinel.
CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\ufffe\uffff"}
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_GZIP_ROW_THRESHOLD = 500_000


class SourceFormatError(ValueError):
    """Raised when a source file does not have the expected format or columns."""


def require_columns(
    path: str | list[str], columns: Sequence[str], required: Sequence[str]
) -> None:
    """Raise ``SourceFormatError`` if any required column is missing (case-insensitive)."""
    present = {name.lower() for name in columns}
    if missing := [name for name in required if name.lower() not in present]:
        raise SourceFormatError(f"{path} lacks the column(s) {', '.join(missing)}")


def scan_parquet(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet dataset and validate that its schema includes the ``required`` columns."""
    table = spark.read.parquet(path)
    require_columns(path, table.columns, required)
    return table


def scan_csv_header(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] | None = None,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV with a header and select ``columns`` by name (all columns by default).

    Columns are cast to ``schema``: invalid values become null, and columns not in the schema
    remain strings. Without a schema, Spark infers the types at the cost of an extra pass.

    Large files are split across tasks at line breaks. A record with the wrong number of fields,
    such as one broken by an embedded newline, fails the read and is quoted in the error. Set
    ``multiline`` to allow embedded newlines; each file is then read by a single task.
    """
    # By default, Spark applies the first header to every part file without checking theirs, and
    # only validates a record's field count when all columns are selected.
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    reader = spark.read.options(**CSV_READ_OPTIONS, **strict_options)
    table = reader.csv(
        path, header=True, multiLine=multiline, inferSchema=schema is None
    )
    require_columns(path, table.columns, columns or [])
    typed = cast_to_schema(table, schema) if schema else table
    return typed.select(*columns) if columns else typed


def cast_to_schema(table: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns named in ``schema`` to its types. Invalid values become null."""

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name)
        if (source_types[field.name.lower()], field.dataType) == ("string", DateType()):
            # Require a full date: a plain cast would parse a year or year-month as its first day.
            value = F.when(value.rlike(r"\d-\d+-\d"), value)
        return value.try_cast(field.dataType)

    source_types = {name.lower(): dtype for name, dtype in table.dtypes}
    return table.withColumns(
        {f.name: cast_field(f) for f in schema if f.name.lower() in source_types}
    )


def scan_csv_headerless(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read a CSV without a header and name its columns by position.

    With a ``schema``, values that do not match their type become null. Without one, Spark infers
    the types in an extra pass.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    table = reader.csv(path, schema=schema, inferSchema=schema is None)
    if len(table.columns) != len(column_names):
        raise SourceFormatError(
            f"{path} has {len(table.columns)} columns, not {len(column_names)}"
        )
    return table.toDF(*column_names)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into a ``raw_line`` column, including empty lines."""
    return spark.read.schema(TEXT_LINES).text(path)


def scan_fixed_width(
    spark: SparkSession, path: str, fields: Sequence[FixedField]
) -> DataFrame:
    """Read a fixed-width text file, one row per line."""
    return parse_fixed_width(scan_lines(spark, path), fields)


def parse_fixed_width(lines: DataFrame, fields: Sequence[FixedField]) -> DataFrame:
    """Parse each ``raw_line`` into ``fields``. Short or malformed lines are not rejected."""
    return lines.select(
        [
            fixed_field("raw_line", f.start, f.length, f.data_type).alias(f.name)
            for f in fields
        ]
    )


def write_csv(
    df: DataFrame, path: str, header: bool = False, gzip: bool = False
) -> None:
    """Overwrite ``path`` with CSV that round-trips through this module's readers.

    Gzip files are not splittable, so ``gzip`` output is capped at a fixed number of rows per file.
    """
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": _GZIP_ROW_THRESHOLD}
        if gzip
        else {}
    )
    df.write.options(**CSV_WRITE_OPTIONS, **compression_options).csv(
        path, mode="overwrite", header=header
    )


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string column contains a line break, requiring a ``multiline`` CSV read."""
    text = F.concat_ws("", *[name for name, dtype in df.dtypes if dtype == "string"])
    return not df.filter(text.contains("\n") | text.contains("\r")).isEmpty()


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one line of text per row."""
    lines.write.mode("overwrite").text(path)
