"""Greedy one-to-one matching of two sets of points, closest pair first."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.components import find_component_roots, replace_with_roots
from weathermart.operators.ranking import top_k_per_group
from weathermart.operators.rows import union_all
from weathermart.operators.skew import with_group_min
from weathermart.operators.spatial import DISTANCE_COLUMN, Points, find_k_nearest
from weathermart.sources.scratch import materialize

_SHORTLIST_GROWTH_FACTOR = 4


def match_greedily(left: Points, right: Points, num_candidates: int = 16) -> DataFrame:
    """Match ids as if repeatedly taking the closest unmatched pair until one side is exhausted.

    Ties are broken by the smaller left id, then the smaller right id. The result contains both ids
    and ``distance_km``. Competing left ids are resolved in a single task, so the left side must be
    bounded in size (a gazetteer, for example); the right side need not be.

    Each left id is first matched among its ``num_candidates`` nearest neighbours, which limits the
    work without affecting the result. An id that exhausts its candidates might have won a later
    pair, so only matches ordered before its last candidate are final. The remaining ids are
    retried with more candidates.
    """
    sort_key = F.struct(DISTANCE_COLUMN, left.id, right.id)
    match_batches = []
    while True:
        candidates = materialize(
            find_k_nearest(left, right, num_candidates, "_rank"), "offers"
        )
        matches = _match_candidates(candidates.drop("_rank"), left.id, right.id)
        exhausted = candidates.filter(F.col("_rank") == num_candidates).join(
            matches, left.id, "left_anti"
        )
        if exhausted.isEmpty():
            return union_all([*match_batches, matches])
        confirmed = materialize(
            matches.filter(sort_key < exhausted.agg(F.min(sort_key)).scalar()),
            "settled",
        )
        match_batches.append(confirmed)
        left = _exclude_matched(left, confirmed)
        right = _exclude_matched(right, confirmed)
        num_candidates *= _SHORTLIST_GROWTH_FACTOR


def _match_candidates(
    candidates: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Compute the greedy matching within ``candidates``.

    Mutual nearest neighbours cannot be displaced by another pair, so they are matched immediately.
    The remaining candidates are split into connected components, each matched independently.
    """
    sort_cols = [DISTANCE_COLUMN, left_col, right_col]

    def match_component(component: pa.Table) -> pa.Table:
        sorted_pairs = component.drop_columns("_group").sort_by(
            [(name, "ascending") for name in sort_cols]
        )
        matched_left = set()
        matched_right = set()
        mask = []
        for left_id, right_id in zip(
            sorted_pairs[left_col].to_pylist(), sorted_pairs[right_col].to_pylist()
        ):
            mask.append(left_id not in matched_left and right_id not in matched_right)
            if mask[-1]:
                matched_left.add(left_id)
                matched_right.add(right_id)
        return sorted_pairs.filter(mask)

    best_per_left, best_per_right = (
        top_k_per_group(candidates, [id_col], sort_cols)
        for id_col in (left_col, right_col)
    )
    mutual_matches = materialize(
        best_per_left.join(best_per_right, [left_col, right_col], "left_semi"),
        "matched",
    )
    unresolved = candidates.join(mutual_matches, left_col, "left_anti").join(
        mutual_matches, right_col, "left_anti"
    )
    unresolved = materialize(unresolved.select(candidates.columns), "offers")
    conflict_edges = with_group_min(
        unresolved.select(left_col, right_col), right_col, left_col, "_rival"
    ).drop(right_col)
    roots = find_component_roots(conflict_edges)
    components = replace_with_roots(
        unresolved.withColumn("_group", F.col(left_col)), "_group", roots
    )
    component_matches = components.groupBy("_group").applyInArrow(
        match_component, unresolved.schema
    )
    return mutual_matches.unionByName(materialize(component_matches, "matched"))


def _exclude_matched(points: Points, matches: DataFrame) -> Points:
    return points.with_rows(
        materialize(points.rows.join(matches, points.id, "left_anti"), "free")
    )
