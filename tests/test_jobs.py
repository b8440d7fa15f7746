"""Test the daily refresh on a synthetic batch small enough to verify by hand."""

import json
import pickle
import shutil
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import make_station_line
from tests.support import configured, collect_row_counts
from weathermart import cli
from weathermart.audits.sources import source_quality_report
from weathermart.jobs import refresh, staging
from weathermart.jobs.gold import (
    PublishBlockedError,
    build_gold,
)
from weathermart.jobs.refresh import DailyRefresh
from weathermart.jobs.staging import MissingSourceError, read_staged, stage_sources
from weathermart.plans.sales import clean_sales
from weathermart.plans.star import NAME_AND_CATEGORY, build_star_schema
from weathermart.sources import filesystem
from weathermart.sources.schemas import RETAIL
from weathermart.sources.sinks import FolderWarehouse

# All longitudes are 0. UK1 is the nearest station to both A and B but is assigned to B, so A gets
# UK2 and C is unmatched. UK3 falls outside the bounding box due to float rounding. D's only sale
# is missing its category.
STATIONS = {"UK1": "51.375", "UK2": "50.5", "UK3": "49.8", "UK4": "62.0", "EI1": "51.0"}
LANDING_FILES = {
    "city_gazetteer.csv": "city,lat,lng\nA,51.0,0.0\nB ,51.5,0.0\nC,58.0,0.0\nD,50.5,0.0\n",
    "station_lines.txt": "\n".join(
        make_station_line(*pair, "0.0")[0] for pair in STATIONS.items()
    ),
    "weather_observations.csv": """\
UK1,20240106,TMAX,250,,,S,
UK1,20240106,TMIN,150,,,S,
UK1,20240106,PRCP,12,,,S,
UK2,20240106,TMAX,66,,,S,
UK2,20240106,TMIN,63,,,S,
UK1,20240108,TAVG,100,,,S,
UK1,20240108,TMAX,120,,,S,
UK1,20240108,TMAX,125,,,S,
UK2,20240108,SNWD,5,,,S,
""",
    "retail_transactions.parquet": """\
supermarket_name,product_name,category_name,unit,price_gbp,price_unit_gbp,capture_date,city
Alpha,milk,dairy,l,2.10,0.70,2024-01-06," A "
Alpha,milk,dairy,l,2.10,0.70,2024-01-06," A "
Alpha,tea,drinks,kg,3.00,1.00,2024-01-06,C
Beta,milk,dairy,l,1.50,1.00,2024-01-06,b
Alpha,tea,drinks,kg,3.00,1.00,2024-01-07,A
Alpha,bread,bakery,kg,1.00,0.00,2024-01-08,A
Beta,bread,bakery,kg,1.50,6.00,2024-01-08,B
Alpha,tea,,kg,3.00,1.00,2024-01-08,D
""",
}
FACT_KEYS_AND_PRICES = [
    ("transc_101", 20240106, "prod_103", "market_101", "UK2", 4, 2.1, 0.7),
    ("transc_103", 20240106, "prod_104", "market_102", "UK1", 2, 1.5, 1.0),
    ("transc_105", 20240108, "prod_101", "market_101", "UK2", None, 1.0, 0.0),
    ("transc_106", 20240108, "prod_102", "market_102", "UK1", 1, 1.5, 6.0),
]
FACT_WEATHER = [
    (6.4, 6.6, 6.3, 0.0, "Cold", "Dry"),
    (20.0, 25.0, 15.0, 1.2, "Hot", "Rainy"),
    (None, None, None, 0.0, "Mild", "Dry"),
    (10.0, 12.25, None, 0.0, "Cold", "Dry"),
]
EXPECTED_FACT_ROWS = Counter(
    sale + weather for sale, weather in zip(FACT_KEYS_AND_PRICES, FACT_WEATHER)
)


@dataclass
class RecordingWarehouse:
    """Fake warehouse that records written table names and raises for the table named by ``broken``."""

    broken: str | None = None
    written: list[str] = field(default_factory=list)

    def overwrite(self, name, table):
        if name == self.broken:
            raise OSError(f"lost the connection while writing {name}")
        self.written.append(name)


def stop(*_):
    raise OSError("stopped")


def write_landing_files(landing_dir: Path) -> str:
    landing_dir.mkdir(exist_ok=True)
    for name, content in LANDING_FILES.items():
        (landing_dir / name).write_text(content)
    return str(landing_dir)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Path:
    """Run one refresh through the CLI and return the data lake's root directory."""
    root = tmp_path_factory.mktemp("lake")
    write_landing_files(root / "landing")
    path_args = [
        f"--{name}={root / name}" for name in ("landing", "staging", "silver", "gold")
    ]
    cli.main(["refresh", *path_args, "--retail-format=detect", "--retries=0"])
    return root


def test_refresh_publishes_expected_star_schema(spark, lake):
    warehouse = FolderWarehouse(str(lake / "gold"))
    assert collect_row_counts(warehouse.read(spark, "fact_sales")) == EXPECTED_FACT_ROWS
    assert collect_row_counts(warehouse.read(spark, "dim_station")) == Counter(
        [("UK1", 51.375, 0.0, "B ", "b"), ("UK2", 50.5, 0.0, "A", "a")]
    )


def test_staging_reports_all_missing_sources_and_writes_nothing(spark, tmp_path):
    (tmp_path / "station_lines.txt").write_text("")
    with pytest.raises(
        MissingSourceError, match="retail_transactions.*weather.*city_gazetteer"
    ):
        stage_sources(spark, str(tmp_path), str(tmp_path / "staging"))
    assert not (tmp_path / "staging").exists()


def count_staged_rows(spark, staging_dir: str) -> list[int]:
    return [df.count() for df in vars(read_staged(spark, staging_dir)).values()]


@pytest.mark.parametrize(
    "moves", [None, 0, 1, 3], ids="copying first second last".split()
)
def test_partially_staged_batch_is_rejected_until_restaged(
    spark, tmp_path, monkeypatch, moves
):
    landing_dir = write_landing_files(tmp_path / "landing")
    staging_dir = str(tmp_path / "staging")
    stage_sources(spark, landing_dir, staging_dir, retail_format="csv")
    write_landing_files(tmp_path / "landing")
    (tmp_path / "landing" / "station_lines.txt").write_text("only one\n")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        if moves is None:
            patch.setattr(staging, "sink_parquet", stop)
        else:
            successful_moves = iter([filesystem.move] * moves)
            patch.setattr(
                filesystem, "move", lambda *args: next(successful_moves, stop)(*args)
            )
        stage_sources(spark, landing_dir, staging_dir, retail_format="csv")
    with pytest.raises(MissingSourceError, match="not finished"):
        read_staged(spark, staging_dir)

    stage_sources(spark, landing_dir, staging_dir, retail_format="csv")
    assert count_staged_rows(spark, staging_dir) == [8, 9, 1, 4]


@pytest.mark.parametrize("one_system", [True, False])
def test_staging_consumes_landing_files(spark, tmp_path, monkeypatch, one_system):
    monkeypatch.setattr(filesystem, "same_system", lambda *_: one_system)
    landing_dir = Path(write_landing_files(tmp_path / "landing"))
    staging_dir = tmp_path / "staging"
    weather_inode = (landing_dir / "weather_observations.csv").stat().st_ino
    run_staging = partial(
        stage_sources, spark, str(landing_dir), str(staging_dir), retail_format="csv"
    )
    run_staging()
    staged_paths = set(staging_dir.rglob("*"))
    assert (
        weather_inode in {path.stat().st_ino for path in staged_paths}
    ) == one_system
    assert not any((landing_dir / name).exists() for name in LANDING_FILES)

    run_staging()
    for name in LANDING_FILES.keys() - {"weather_observations.csv"}:
        (landing_dir / name).write_text(LANDING_FILES[name])
    with pytest.raises(
        MissingSourceError, match=r"source\(s\): weather_observations [^,]*$"
    ):
        run_staging()
    assert set(staging_dir.rglob("*")) == staged_paths
    assert count_staged_rows(spark, str(staging_dir)) == [8, 9, 5, 4]


@pytest.mark.parametrize("retail_format", ["csv", "detect"])
def test_large_csv_is_staged_in_multiple_partitions(spark, tmp_path, retail_format):
    landing_dir = write_landing_files(tmp_path / "landing")
    staging_dir = str(tmp_path / "staging")
    with open(f"{landing_dir}/retail_transactions.parquet", "a") as retail_file:
        retail_file.write('Alpha,"milk, whole",dairy,l,2.10,0.70,2024-01-06,A\n' * 1000)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        stage_sources(spark, landing_dir, staging_dir, retail_format=retail_format)
    staged_df = read_staged(spark, staging_dir).retail_transactions
    assert staged_df.count() == 1008
    assert len(staged_df.inputFiles()) > 3


def test_transaction_ids_are_independent_of_column_order(spark, lake):
    retail_df = read_staged(spark, str(lake / "staging")).retail_transactions
    sales_df = clean_sales(retail_df)
    reordered_df = clean_sales(retail_df.select(retail_df.columns[::-1]))
    assert collect_row_counts(
        reordered_df.select(sales_df.columns)
    ) == collect_row_counts(sales_df)


def test_failed_publish_checks_are_not_retried(spark, monkeypatch):
    attempts = []

    def raise_publish_blocked(*_):
        attempts.append("gold")
        raise PublishBlockedError

    monkeypatch.setattr(refresh, "stage_sources", lambda *_: None)
    monkeypatch.setattr(refresh, "build_silver", lambda *_: None)
    monkeypatch.setattr(refresh, "build_gold", raise_publish_blocked)
    job = DailyRefresh(
        "landing", "staging", "silver", RecordingWarehouse(), retry_seconds=0
    )
    pytest.raises(PublishBlockedError, job.run, spark)
    assert attempts == ["gold"]


@pytest.mark.parametrize(
    ("failures", "expected"),
    [
        (2, ["stage", "silver", "silver", "silver", "gold"]),
        (3, ["stage", *["silver"] * 3]),
    ],
)
def test_failed_stage_is_retried_twice_and_blocks_downstream(
    spark, lake, monkeypatch, failures, expected
):
    calls = []

    def flaky_build_silver(*_):
        calls.append("silver")
        if calls.count("silver") <= failures:
            raise OSError("stopped")

    monkeypatch.setattr(refresh, "stage_sources", lambda *_: calls.append("stage"))
    monkeypatch.setattr(refresh, "build_silver", flaky_build_silver)
    monkeypatch.setattr(refresh, "build_gold", lambda *_: calls.append("gold"))
    warehouse = FolderWarehouse(str(lake / "gold"))
    job = DailyRefresh(
        "landing", "staging", str(lake / "silver"), warehouse, retry_seconds=0
    )
    if "gold" in expected:
        job.run(spark)
    else:
        pytest.raises(OSError, job.run, spark)
    assert calls == expected


def test_gold_rejects_silver_without_success_marker(spark, lake, tmp_path):
    ignore_success_marker = shutil.ignore_patterns("_SUCCESS")
    shutil.copytree(lake / "silver", tmp_path / "silver", ignore=ignore_success_marker)
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        build_gold(spark, str(tmp_path / "silver"), RecordingWarehouse())


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "daily_weather: Temperatures" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "preview_retail_rows",
            f"--data={awkward_dir}",
            f"--output={tmp_path}",
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 20
