"""Test exactly-once output when a stream stops after writing a batch but before committing it."""

import os
from collections import Counter
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_tables_equal, run_sql_definition, collect_row_counts
from weathermart import cli
from weathermart.jobs.streams import STREAM_JOBS
from weathermart.plans.silver import WeatherMatch
from weathermart.plans.weather import WEATHER_COLUMNS
from weathermart.sources.feeds import Sources
from weathermart.sources.schemas import OBSERVATIONS, RETAIL, RETAIL_DELIVERIES
from weathermart.sources.tables import read_table
from weathermart.streaming import sales, weather
from weathermart.streaming.replay import ReplayFeed, replay
from weathermart.streaming.runtime import StreamRun
from weathermart.streaming.tables import DatePartitionedLog

BASE_SALE = dict(
    zip(RETAIL.names, ("Zed", "milk", "dairy", "l", 1.0, 1.0, date(2024, 1, 6), "Ash"))
)


def stream(job: str, source: Path, output: Path, *options: str) -> None:
    """Run a streaming job through the CLI, checkpointing next to the output directory."""
    path_args = [
        f"--landing={source}",
        f"--output={output}",
        f"--checkpoint={output.parent / job}",
    ]
    cli.main(["stream", job, *path_args, *options])


@pytest.fixture
def run_with_a_stop(awkward_dir, tmp_path) -> Callable:
    """Return a runner that simulates out-of-order delivery and a crash before commit.

    It streams the second half of each table, then the first, deletes the last commit and restarts.
    """

    def run(start_query: Callable, *tables: str) -> None:
        checkpoint = tmp_path / "checkpoint"
        for half in (1, 0):
            for name in tables:
                rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
                size = len(rows) // 2 + 1
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    rows.slice(half * size, size), tmp_path / name / f"{half}.parquet"
                )
            start_query(StreamRun(str(checkpoint))).awaitTermination()
        for commit in (checkpoint / "commits").glob("*1*"):
            commit.unlink()
        start_query(StreamRun(str(checkpoint))).awaitTermination()
        assert (checkpoint / "commits" / "1").exists()

    return run


@pytest.fixture
def run_job(spark, run_with_a_stop, tmp_path) -> Callable:
    """Return a function that runs a CLI job via ``run_with_a_stop`` and returns its output path."""

    def run(job: str, table: str = "retail_deliveries") -> str:
        output = str(tmp_path / "output")
        run_with_a_stop(
            partial(STREAM_JOBS[job], spark, str(tmp_path / table), output), table
        )
        return output

    return run


@pytest.fixture(scope="module")
def match(spark, awkward_dir) -> WeatherMatch:
    return WeatherMatch.of_complete_rows(Sources.from_tables(spark, awkward_dir))


def test_clean_sales(spark, awkward_dir, run_job):
    sales_df = DatePartitionedLog(spark, run_job("clean-sales")).read()
    assert_tables_equal(
        sales_df.toArrow(), run_sql_definition(awkward_dir, "stream_clean_sales")
    )


def test_current_prices(spark, awkward_dir, run_job):
    prices = sales.price_table(spark, run_job("prices")).read().drop("arrival")
    assert_tables_equal(
        prices.toArrow(), run_sql_definition(awkward_dir, "stream_current_prices")
    )


def test_raw_files_are_ingested_once_and_feed_downstream_job(spark, tmp_path):
    landing, staged, clean = (
        tmp_path / name for name in ("landing", "staged", "clean")
    )
    landing.mkdir()
    landed_at = datetime(2024, 1, 7, 12)

    for name in ("first", "again"):
        pq.write_table(pa.Table.from_pylist([BASE_SALE, BASE_SALE]), landing / name)
        os.utime(landing / name, (landed_at.replace(tzinfo=UTC).timestamp(),) * 2)
        stream("ingest", landing, staged)
    stream("ingest", landing, staged)

    staged_rows = spark.read.parquet(str(staged)).collect()
    actual = sorted(
        (Path(row.file_name).name, row.line_no, row.landed_at) for row in staged_rows
    )
    assert actual == [
        (name, line, landed_at) for name in ("again", "first") for line in (1, 2)
    ]
    stream("clean-sales", staged, clean)
    assert DatePartitionedLog(spark, str(clean)).read().count() == 1


def write_sales_file(directory: Path, file_name: str, sales_rows: list[dict]) -> None:
    file_metadata = {"file_name": file_name, "landed_at": datetime(2024, 2, 1)}
    rows = [
        file_metadata | {"line_no": line} | sale for line, sale in enumerate(sales_rows)
    ]
    directory.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), directory / file_name)


def test_small_batch_writes_only_updated_prices(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    write_sales_file(
        landing, "all", [BASE_SALE | {"product_name": str(n)} for n in range(500)]
    )
    stream("prices", landing, output)
    files_before = set(output.rglob("*.parquet"))
    write_sales_file(
        landing, "one", [BASE_SALE | {"product_name": "7", "price_unit_gbp": 2.0}]
    )
    stream("prices", landing, output)

    files_after = set(output.rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 1
    )
    prices = (
        sales.price_table(spark, str(output))
        .read()
        .select("current_price", "rows_seen")
    )
    assert collect_row_counts(prices) == Counter({(1.0, 1): 499, (2.0, 2): 1})


def test_batch_prunes_unrelated_date_partitions(spark, tmp_path):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    next_day_sale = BASE_SALE | {"capture_date": date(2024, 1, 7)}
    write_sales_file(landing, "first", [BASE_SALE, next_day_sale])
    stream("clean-sales", landing, output)
    (unrelated_file,) = output.glob("capture_date=2024-01-06/*/*.parquet")
    original_bytes = unrelated_file.read_bytes()
    # Temporarily corrupt the file so that any attempt to read it fails.
    unrelated_file.write_bytes(b"not Parquet")

    write_sales_file(landing, "second", [next_day_sale])
    write_sales_file(landing, "third", [next_day_sale | {"city": "Birch"}])
    stream("clean-sales", landing, output, "--max-batch-bytes=1")
    unrelated_file.write_bytes(original_bytes)
    assert DatePartitionedLog(spark, str(output)).read().count() == 3
    assert (output / "capture_date=2024-01-07").exists() and (
        output / "_finished" / "2"
    ).exists()


def test_replay_writes_one_file_per_file_name(spark, awkward_dir):
    deliveries = read_table(spark, awkward_dir, "retail_deliveries")
    landed_files = set()

    def record_source_files(stream_df, config: StreamRun):
        source_files = stream_df.select("file_name", "_metadata.file_path")
        return config.for_each_batch(
            source_files, lambda batch, _: landed_files.update(batch.collect())
        )

    replay(record_source_files, [ReplayFeed(deliveries.repartition(8))])
    assert len(landed_files) == deliveries.select("file_name").distinct().count()
