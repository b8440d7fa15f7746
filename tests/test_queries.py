"""Test named queries against their SQL definitions and check their physical plans."""

from collections.abc import Callable

import pyarrow as pa
import pytest

from tests.support import (
    LARGE_DATA_CONF,
    QUERIES,
    assert_tables_equal,
    configured,
    run_sql_definition,
    get_physical_plan,
    recorded_plans,
    run_queries,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def run_selected(request, spark) -> Callable:
    """Batch-run the queries of the selected tests that use a fixture, defaulting to all queries."""

    def run_batch(fixture_name: str, data_dir: str) -> Callable[[str], pa.Table]:
        tests = [
            item for item in request.session.items if fixture_name in item.fixturenames
        ]
        names = [
            test.callspec.params["name"] for test in tests if hasattr(test, "callspec")
        ]
        futures = run_queries(spark, [(name, data_dir) for name in names or QUERIES])
        return lambda name: futures[name, data_dir].result()

    return run_batch


@pytest.fixture(scope="module")
def executed_plans() -> list[str]:
    return []


@pytest.fixture(scope="module")
def on_awkward(run_selected, awkward_dir, executed_plans):
    """Run queries on the edge-case dataset, recording the plan of each table written or returned."""
    with recorded_plans() as plans:
        results = run_selected("on_awkward", awkward_dir)
    executed_plans += plans
    return results


@pytest.fixture(scope="module")
def without_broadcasts(spark, run_selected, small_dir):
    with configured(spark, LARGE_DATA_CONF):
        return run_selected("without_broadcasts", small_dir)


@pytest.fixture(scope="module")
def on_empty(run_selected, empty_dir):
    return run_selected("on_empty", empty_dir)


def test_plans_avoid_cartesian_joins_and_row_wise_python_udfs(
    on_awkward, executed_plans
):
    assert executed_plans
    for plan in executed_plans:
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan


@pytest.mark.parametrize(
    "name",
    [
        "source_quality_report",
        "rain_effect_by_category",
        "city_nearest_stations",
        "unit_price_outliers",
        "unmatched_city_suggestions",
    ],
)
def test_query_matches_sql_definition_without_broadcasts(
    without_broadcasts, small_dir, name
):
    assert_tables_equal(without_broadcasts(name), run_sql_definition(small_dir, name))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(QUERIES["daily_wind_humidity_snow"](spark, small_dir))
    assert "In(element_code" in plan
    assert "q_flag" not in plan
    assert "IsNotNull(unit)" in get_physical_plan(
        QUERIES["drop_null_rows"](spark, small_dir)
    )


def test_country_filter_is_pushed_down_to_scan(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["city_daily_weather"](spark, awkward_dir))
    assert "StringStartsWith(station_id,UK)" in plan


def test_daily_weather_shuffles_once(spark, small_dir):
    assert (
        get_physical_plan(QUERIES["daily_weather"](spark, small_dir)).count(
            "hashpartitioning("
        )
        == 1
    )


def test_fact_sales_joins_weather_and_dimension_keys_without_shuffle(spark, medium_dir):
    plan = get_physical_plan(QUERIES["fact_sales"](spark, medium_dir))
    assert "partitioning(" not in plan
    assert "SinglePartition" not in plan
