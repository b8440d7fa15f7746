"""Exact edit-distance join that compares only strings sharing a segment.

Based on Li et al., "Pass-Join" (2011): if a string is split into k + 1 segments, k edits must leave
at least one segment unchanged and close to its original position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.ranking import top_k_per_group

EDIT_DISTANCE = "edit_distance"


def find_closest_spelling(
    queries: DataFrame, vocabulary: DataFrame, max_edits: int
) -> DataFrame:
    """Match each query to the closest term by Levenshtein distance, if within ``max_edits``.

    Each input must have a single column, and the two column names must differ. Ties are broken by
    the lexicographically smallest ``vocabulary`` term.
    """
    (query_col,), (term_col,) = queries.columns, vocabulary.columns
    num_segments = max_edits + 1

    index = vocabulary.distinct().select(
        term_col,
        F.length(term_col).alias("_length"),
        F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("_piece"),
    )
    index = index.withColumn("_content", _piece(term_col, num_segments, F.lit(0)))

    probes = queries.select(query_col, F.inline(_segment_alignments(max_edits)))
    probes = probes.withColumn("_length", F.length(query_col) - F.col("_growth"))
    probes = probes.withColumn(
        "_content", _piece(query_col, num_segments, F.col("_shift"))
    )

    matches = (
        probes.join(index, ["_length", "_piece", "_content"])
        .select(
            query_col,
            term_col,
            F.levenshtein(query_col, term_col, max_edits).alias(EDIT_DISTANCE),
        )
        .filter(F.col(EDIT_DISTANCE) >= 0)
    )
    return top_k_per_group(matches, [query_col], [EDIT_DISTANCE, term_col])


def _segment_alignments(max_edits: int) -> Column:
    """Enumerate the possible alignments of an unchanged segment.

    Segment i has at most i edits before it and k - i after it.
    """
    alignments = [
        f"struct({length_diff} AS _growth, {segment} AS _piece, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return F.expr(f"array({', '.join(alignments)})")


def _piece(column: str, num_segments: int, shift: Column) -> Column:
    """Extract segment ``_piece`` from ``column``, offset by ``shift``.

    Segment boundaries are computed for a string of length ``_length``.
    """
    start = F.floor(F.col("_piece") * F.col("_length") / num_segments)
    end = F.floor((F.col("_piece") + 1) * F.col("_length") / num_segments)
    return F.substr(column, (start + shift + 1).cast("int"), (end - start).cast("int"))
