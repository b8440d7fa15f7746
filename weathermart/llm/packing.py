"""Pack document pieces into as few training sequences as possible, without splitting any piece.

A single packing plan is computed for the whole corpus from the histogram of piece lengths. Each
piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.llm.documents import nest_row
from weathermart.llm.packing_plan import PackingPattern, plan_patterns
from weathermart.operators.numbering import with_running_sum
from weathermart.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` within that sequence, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced
    by ``tokenize_pieces``. Other columns pass through, but the two output columns are overwritten.
    Every row gets its own slot, including duplicates and rows with a null id; pieces of the same
    length are assigned in id order. Empty input produces no rows.
    """
    sort_columns = {name: F.col(name) for name in ("length", "doc_id", "piece")}
    sort_columns["copy"] = F.monotonically_increasing_id()
    materialized = materialize(
        nest_row(pieces.drop("sequence_id", "offset"), **sort_columns), "pieces"
    )

    length_counts = dict(materialized.groupBy("length").count().take(capacity + 1))
    if any(length is None or not 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Each planning step exhausts a length or a group of sequences, so capacity bounds the plan size.
    rows = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _generate_slots(plan_patterns(length_counts, capacity))
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
    slots = F.broadcast(pieces.sparkSession.createDataFrame(table))

    return (
        with_running_sum(
            materialized, ["length"], ["doc_id", "piece", "copy"], F.lit(1)
        )
        .join(slots, "length")
        .filter("running > first_rank AND running <= end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (running - 1 - first_rank) div each AS sequence_id",
            "first_offset + (running - 1 - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` tuple per pattern run, mapping a range of piece ranks to positions."""
    next_rank, sequence_id = Counter(), 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
