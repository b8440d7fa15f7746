"""Test readers, writers and scratch storage against real files."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import configured, collect_row_counts
from weathermart.session import run_concurrently
from weathermart.sources import files, filesystem, schemas, scratch
from weathermart.sources.files import SourceFormatError
from weathermart.sources.landing import read_landed_retail, read_landed_weather
from weathermart.sources.sinks import sink_parquet
from weathermart.sources.sniffing import read_by_content

RETAIL_HEADER = ",".join(schemas.RETAIL.names)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "5k",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.mark.parametrize("schema", [schemas.TOWNS, None], ids=["declared", "inferred"])
def test_header_csv_resolves_columns_by_name(spark, tmp_path, schema):
    path = tmp_path / "towns.csv"
    text = 'lng,extra,city,lat\n1.5,x," Ély, ""Isle"" ",52.5\n,x,"",\n0.5,x,,1.0\n'
    path.write_text(text, "utf-8")
    towns = files.scan_csv_header(spark, str(path), schemas.TOWNS.names, schema)
    assert collect_row_counts(towns) == Counter(
        [(' Ély, "Isle" ', 52.5, 1.5), ("", None, None), (None, 1.0, 0.5)]
    )


def test_header_csv_reports_missing_column(spark, tmp_path):
    path = tmp_path / "towns.csv"
    path.write_text("city,lat\nEly,52.4\n")
    with pytest.raises(SourceFormatError, match="lng"):
        files.scan_csv_header(spark, str(path), schemas.TOWNS.names, schemas.TOWNS)


def test_header_csv_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("city,lat,lng\nEly,52.4,0.3\n")
    (tmp_path / "other.csv").write_text("city,lng,lat\nAyr,-4.6,55.5\n")
    towns = files.scan_csv_header(
        spark, str(tmp_path), schemas.TOWNS.names, schemas.TOWNS
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        towns.collect()


@pytest.mark.parametrize("record", ['"two\nlines",1.0,2.0', '1.0,2.0,"two\nlines"'])
def test_embedded_newline_fails_unless_multiline_is_enabled(spark, tmp_path, record):
    (tmp_path / "towns.csv").write_text(f"a,b,c\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        files.scan_csv_header(spark, str(tmp_path), ["b"], schemas.TOWNS).collect()
    (row,) = collect_row_counts(
        files.scan_csv_header(spark, str(tmp_path), multiline=True)
    )
    assert "two\nlines" in row


def test_long_header_is_not_truncated(spark, tmp_path):
    extra_columns = ",".join(f"{n}{'x' * 1000}" for n in range(100))
    row = "Zed,milk,dairy,l,1.0,1.0,2024-01-06,Ash"
    (tmp_path / "wide.csv").write_text(
        f"{extra_columns},{RETAIL_HEADER}\n{',' * 100}{row}\n"
    )
    assert read_by_content(spark, str(tmp_path), schemas.RETAIL).first().city == "Ash"


def test_parquet_files_with_mixed_schemas_are_cast_to_target_schema(spark, tmp_path):
    row = ("Zed", "milk", "dairy", "l", 2.1, 0.7, date(2024, 1, 6), "Ash")
    sale = dict(zip(schemas.RETAIL.names, row))
    uppercase_sale = {name.upper(): value for name, value in reversed(sale.items())}
    records_by_file = {
        "text": [
            uppercase_sale | {"CAPTURE_DATE": day}
            for day in ("2024-01-06", "2024-02-30", "2024")
        ],
        "evening": [
            sale | {"capture_date": datetime(2024, 1, 6, 23, 30), "line_no": "extra"}
        ],
        "decimal": [sale | {"price_gbp": Decimal("2.10")}],
    }
    for name, records in records_by_file.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / name)
    expected = Counter({row: 3, (*row[:6], None, "Ash"): 2})
    landed_df = read_landed_retail(spark, str(tmp_path))
    assert (
        landed_df.dtypes == spark.createDataFrame([], schemas.RETAIL_DELIVERIES).dtypes
    )
    for df in (landed_df, read_by_content(spark, str(tmp_path), schemas.RETAIL)):
        assert collect_row_counts(df.select(schemas.RETAIL.names)) == expected

    sale["town"] = sale.pop("city")
    pq.write_table(pa.Table.from_pylist([sale]), tmp_path / "renamed")
    with pytest.raises(SourceFormatError, match="renamed lacks the column.* city"):
        read_landed_retail(spark, str(tmp_path))


def test_headerless_csv_validates_inferred_column_count(spark, tmp_path):
    path = tmp_path / "readings.csv"
    path.write_text("UK1,20240106\n")
    assert (
        files.scan_csv_headerless(spark, str(path), ["id", "day"]).first().day
        == 20240106
    )
    with pytest.raises(SourceFormatError, match="2 columns"):
        files.scan_csv_headerless(spark, str(path), ["id", "day", "element"])


def test_file_format_is_detected_from_content(spark, tmp_path):
    row = ("Zed", "", None, " l", math.nan, 0.7, date(2024, 1, 6), "Ély")
    sink_parquet(
        spark.createDataFrame([row], schemas.RETAIL), str(tmp_path / "sales [1].csv")
    )
    reversed_header = ",".join(reversed(schemas.RETAIL.names))
    text = f'{reversed_header}\nÉly,2024-01-06,0.7,NaN, l,,"",Zed\n'
    (tmp_path / "more sales.parquet").write_text(text, "utf-8")

    values = (*row[:4], "NaN", *row[5:])
    actual = read_by_content(spark, str(tmp_path), schemas.RETAIL)
    assert collect_row_counts(actual) == Counter(
        [("parquet", *values), ("csv", *values)]
    )


# Synthetic files, deliberately corrupted for this test.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"\xff\xfe\x00\x01", "neither Parquet nor"),
        (b"PAR1 and then nothing", "neither Parquet nor"),
        (RETAIL_HEADER.removesuffix(",city").encode(), "lacks the column.* city"),
    ],
)
def test_invalid_files_are_rejected(spark, tmp_path, content, complaint):
    (tmp_path / "sales.parquet").write_bytes(content)
    with pytest.raises(SourceFormatError, match=complaint):
        read_by_content(spark, str(tmp_path), schemas.RETAIL)


def test_parquet_sink_supports_full_and_dynamic_partition_overwrite(spark, tmp_path):
    def write_and_read(rows: list[tuple], **options) -> Counter:
        df = spark.createDataFrame(rows, "value string, day int")
        sink_parquet(df, str(tmp_path), ["day"], **options)
        return collect_row_counts(spark.read.parquet(str(tmp_path)))

    write_and_read([("old", 1), ("old", 2)])
    assert write_and_read([("new", 2)], keep_other_partitions=True) == Counter(
        [("old", 1), ("new", 2)]
    )
    assert write_and_read([("last", 3)]) == Counter([("last", 3)])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    line_counts = {"long.csv": 3000, "short.csv": 3, "empty.csv": 0}
    for name, num_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {n + 1}\n" for n in range(num_lines))
        )
    with configured(spark, SMALL_SPLITS_CONF):
        lines = read_landed_weather(spark, str(tmp_path)).collect()
    assert len(lines) == sum(line_counts.values())
    assert all(
        f"{line.file_name} {line.line_no}".endswith(f"/{line.raw_line}")
        for line in lines
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file() -> str:
        return scratch.materialize(spark.range(3)).inputFiles()[0]

    unscoped_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        (scoped_file,) = run_concurrently(spark, [create_scratch_file])
        assert filesystem.exists(spark, scoped_file)
    assert not filesystem.exists(spark, scoped_file)
    assert filesystem.exists(spark, unscoped_file)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3))
    root = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root.removeprefix("file:") in df.inputFiles()[0]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.scratch_path(cluster_session, "table")
