"""Test generic operators against plain Python results on data with hot keys, ties and nulls."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import configured, get_physical_plan, collect_row_counts
from weathermart.operators import profiling
from weathermart.operators.components import find_component_roots
from weathermart.operators.joins import join_lookup, compute_hot_key_salts
from weathermart.operators.numbering import (
    assign_row_ids,
    get_next_id_number,
    with_running_sum,
)
from weathermart.operators.rows import deduplicate_and_drop, drop_null_rows
from weathermart.operators.sampling import stratified_sample
from weathermart.operators.similarity import find_closest_spelling
from weathermart.operators.sizing import BROADCAST_SETTING, can_broadcast
from weathermart.sources.scratch import materialize


@pytest.fixture(scope="module")
def hot_rows(spark):
    """24,000 rows in eight partitions, a third of which share one hot key."""
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 > 1 THEN int(id % 1000) END"
    )
    return spark.range(0, 24_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    """A lookup table with a wider key type (bigint), two rows for the hot key and a null key."""
    rows = [(key, f"value {key}") for key in range(500)] + [
        (7, "again"),
        (None, "nobody"),
    ]
    return materialize(spark.createDataFrame(rows, "key bigint, value string"))


def test_small_lookup_is_broadcast(hot_rows, lookup):
    plan = get_physical_plan(join_lookup(hot_rows, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_table_with_large_uncompressed_size_is_not_broadcast(spark):
    df = materialize(spark.range(10_000).selectExpr("id", "repeat('x', 2000) AS name"))
    with configured(spark, {BROADCAST_SETTING: str(1 << 20)}):
        assert can_broadcast(df.select("id"))
        assert not can_broadcast(df)


@pytest.mark.parametrize(
    "value", ["name", "array(named_struct('a', name))", "map(1, name)"]
)
def test_broadcast_check_measures_strings_compressed_over_100x(spark, value):
    names = spark.range(140_000).selectExpr(
        "int(id) AS id", "repeat('x', 2000) AS name"
    )
    assert not can_broadcast(materialize(names.selectExpr("id", f"{value} AS value")))


def test_only_hot_keys_are_salted_in_proportion_to_skew(spark, hot_rows):
    assert compute_hot_key_salts(spark.range(50_000), ["id"]) == {}
    assert (
        compute_hot_key_salts(spark.range(50_000).selectExpr("id % 100 AS id"), ["id"])
        == {}
    )
    assert list(compute_hot_key_salts(hot_rows, ["key"]).values()) == [11]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(hot_rows, lookup, as_if_large, how):
    salted = join_lookup(hot_rows, lookup, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted)
    assert collect_row_counts(salted) == collect_row_counts(
        hot_rows.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(hot_rows, lookup, as_if_large):
    joined = join_lookup(hot_rows, lookup, ["key"], "left_semi")
    key_partitions = joined.select("key", F.spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 7
    )
    assert max(partition_counts.values()) <= partition_counts.total() / 2


def test_row_ids_are_consecutive_and_ordered_under_skew(spark, as_if_large):
    rng = random.Random(1)
    rows = [(rng.choice([5, 5, 5, rng.randrange(9)]), f"{n:x}") for n in range(3000)]
    df = spark.createDataFrame(rows, "day int, name string").repartition(5)
    numbered = assign_row_ids(df, ["day", "name"], "id", "row_")

    expected = [(*row, f"row_{number}") for number, row in enumerate(sorted(rows), 101)]
    assert collect_row_counts(numbered) == Counter(expected)
    assert get_next_id_number(numbered, "id", "row_") == 3101
    rows_per_file = numbered.groupBy(F.input_file_name()).count().collect()
    assert max(size for _, size in rows_per_file) < len(rows) / 4


def test_explicit_range_partitions_are_not_coalesced(spark):
    numbered = assign_row_ids(
        spark.range(4000), ["id"], "key", "row_", start=0, ranges=4
    )
    assert numbered.filter("key != concat('row_', id)").isEmpty()
    assert len(numbered.inputFiles()) == 4


def test_running_sum_spans_range_partitions(spark, as_if_large):
    groups = {"hot": range(900), "one": [4], "few": [3, 9, 27]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, value bigint")
    expected = [
        (name, value, running_sum, sum(values))
        for name, values in groups.items()
        for value, running_sum in zip(values, accumulate(values))
    ]
    assert collect_row_counts(
        with_running_sum(df, ["name"], ["value"], "value")
    ) == Counter(expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    sizes = {"hot": 5001, "exact": 200, "single": 1}
    rows = [(name, f"{name} {n}") for name, size in sizes.items() for n in range(size)]
    first, second = (
        collect_row_counts(stratified_sample(df, ["stratum"], "key", one_in=100))
        for df in (
            spark.createDataFrame(r, ["stratum", "key"]) for r in (rows, rows[::-1])
        )
    )
    assert first == second
    assert set(first.values()) == {1}
    sample_sizes = Counter((stratum, weight) for stratum, _, weight in first)
    assert sample_sizes == {
        ("hot", 5001 / 51): 51,
        ("exact", 100.0): 2,
        ("single", 1.0): 1,
    }


def test_deduplication_key_includes_dropped_columns(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("c", "ab"),
        ("", "abc"),
        ("abc", ""),
        ("ab", "c"),
    ]
    df = spark.createDataFrame(
        [(1, *pair) for pair in pairs], ["price", "name", "unit"]
    )
    assert collect_row_counts(deduplicate_and_drop(df, ["name", "unit"])) == Counter(
        {(1,): 5}
    )
    assert collect_row_counts(deduplicate_and_drop(df, [])) == collect_row_counts(
        df.distinct()
    )


def test_nan_is_not_profiled_as_null_but_is_dropped_with_null_rows(spark):
    rows = [
        ("", 1.0),
        ("a", math.nan),
        ("a", math.nan),
        ("a", math.nan),
        (None, 1.0),
        (None, 1.0),
    ]
    df = spark.createDataFrame(rows, "name string, price double")
    assert collect_row_counts(profiling.build_quality_report(df, "t")) == Counter(
        [("t", "name", 6, 2, 33.33, 3), ("t", "price", 6, 0, 0.0, 3)]
    )
    assert collect_row_counts(drop_null_rows(df)) == Counter([("", 1.0)])


def test_drops_only_columns_above_null_threshold(spark):
    df = spark.range(100).selectExpr(
        "if(id < 9, 1, NULL) AS over", "id", "if(id < 10, 1, NULL) AS exactly"
    )
    assert profiling.drop_sparse_columns(df).columns == ["id", "exactly"]


def test_closest_spelling_matches_brute_force(spark):
    rng = random.Random(2)
    texts, candidates = (
        sorted(
            {"".join(rng.choices("abé🌧 ", k=rng.randrange(9))) for _ in range(count)}
        )
        for count in (300, 80)
    )
    best_matches = [
        (text, *min((_edit_distance(text, name), name) for name in candidates))
        for text in texts
    ]
    expected = [
        (text, name, distance) for text, distance, name in best_matches if distance <= 2
    ]
    assert 0 < len(expected) < len(texts)

    actual = find_closest_spelling(
        spark.createDataFrame(zip(texts), ["text"]),
        spark.createDataFrame(zip(candidates), ["name"]),
        2,
    )
    assert collect_row_counts(actual) == Counter(expected)


def test_connected_components_of_random_path_and_large_star_graph(spark):
    path_nodes = random.Random(3).sample(range(24), 24)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(900, leaf) for leaf in range(100, 600)],
        (50, 50),
    ]
    roots = find_component_roots(spark.createDataFrame(edges, "one int, other int"))
    expected = [(node, 0) for node in range(1, 24)] + [
        (n, 100) for n in (*range(101, 600), 900)
    ]
    assert collect_row_counts(roots) == Counter(expected)


def _edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
