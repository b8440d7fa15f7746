"""Shared test helpers."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from weathermart.catalog import discover_queries
from weathermart.definitions import build_sql_definition
from weathermart.operators.sizing import BROADCAST_SETTING

QUERIES = discover_queries()

# Simulate large-data query plans by disabling broadcasts and partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries(
    spark: SparkSession, cases: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], Future[pa.Table]]:
    """Run (query name, data directory) cases concurrently, as one query leaves most cores idle.

    Blocks until all queries finish. A failed query raises when its future's ``result()`` is called.
    """

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` and return the result as an Arrow table."""
    return run_sql(data_dir, build_sql_definition(name))


def run_sql_definition_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Run the SQL definition ``name`` and return the result as a pandas DataFrame."""
    return run_sql_definition(data_dir, name).to_pandas()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"{name} differs"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls in {name} differ"
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, treating NaN values as equal."""
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in df.collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written or converted to Arrow in this context."""
    plans: list[str] = []

    def with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            plans.append(get_physical_plan(get_df(target)))
            return action(target, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "toArrow", with_plan_capture(DataFrame.toArrow, lambda df: df)
        )
        for method in ("parquet", "save"):
            write = with_plan_capture(
                getattr(DataFrameWriter, method), lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, method, write)
        yield plans


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the great-circle distance in km from the chord between two points' unit vectors."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat_rad = math.radians(lat)
        lon_rad = math.radians(lon)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )
