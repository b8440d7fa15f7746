"""Deduplicate lines across documents, keeping each line in the first document that contains it.

Two Bloom filters record the line hashes that were seen once and seen twice. Only lines that match
the second are shuffled. Their text is then compared exactly, so false positives never affect results.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.llm.batches import (
    as_numpy,
    broadcast_with_code,
    map_text_batches,
    sizes_to_segment_ids,
    ranges,
)
from weathermart.llm.bloom import (
    BITS_PER_HASH,
    BloomFilter,
    get_bit_masks,
    required_block_count,
    get_block_indices,
)
from weathermart.llm.documents import document_key, nest_row, id_sort_key, text_or_empty
from weathermart.llm.words import hash_strings
from weathermart.operators.joins import join_lookup, join_salted
from weathermart.sources.scratch import materialize

MIN_KEY_LENGTH = 10
MAX_FILTER_BYTES = 128 << 20


def dedup_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped``.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. For keys of at
    least ``min_length`` code points, all occurrences are kept in the smallest ``doc_id`` containing
    the key and dropped elsewhere. Null or empty text counts as one empty line. Rows with the same
    id count as one document, as do all rows with a null id, which sort last. Every row is returned
    regardless of length, other columns are ignored, and empty input produces no rows.

    The seen-twice filter is broadcast and grows with the number of duplicate keys, up to
    ``max_filter_bytes``. Beyond about one key per byte, more and more unique lines are shuffled.
    """
    deduped = _remove_duplicate_lines(
        docs.select("doc_id", "text"), min_length, max_filter_bytes
    )
    return deduped.select("row.doc_id", "text", "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return all rows of ``docs`` with text deduplicated as in ``dedup_lines``. Null text stays null."""
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    deduped = _remove_duplicate_lines(docs, min_length, max_filter_bytes)
    return deduped.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_duplicate_line_filter(
    docs: DataFrame, min_length: int, max_bytes: int
) -> BloomFilter:
    """Build a Bloom filter that matches the hash of every key that occurs at least twice.

    Each task builds both filters for its own rows and emits only the blocks it touched. When
    merging, a bit is seen-twice if it is seen-twice in one partial filter or seen-once in two.
    """
    num_lines = docs.agg(F.sum(F.size(F.split(text_or_empty(), "\n")))).first()[0] or 0
    blocks = required_block_count(num_lines)
    build_filters = partial(_build_partial_filters, blocks, min_length)
    partial_filters = map_text_batches(
        docs.select("text"), build_filters, "block bigint, once bigint, twice bigint"
    )
    preceding_window = (
        Window.partitionBy("block")
        .orderBy("once")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlapping_bits = F.zeroifnull(F.bit_or("once").over(preceding_window)).bitwiseAND(
        F.col("once")
    )
    merged = (
        partial_filters.select(
            "block", overlapping_bits.bitwiseOR(F.col("twice")).alias("bits")
        )
        .groupBy("block")
        .agg(F.bit_or("bits").alias("bits"))
        .filter(F.bit_count("bits") >= BITS_PER_HASH)
    )
    return BloomFilter.gather(materialize(merged, "twice-seen"), blocks, max_bytes)


def suspected_lines(
    docs: DataFrame, duplicate_filter: BloomFilter, min_length: int
) -> DataFrame:
    """Return ``document``, its ``rank``, ``line`` and ``key`` for lines that match the filter."""
    broadcast_filter = broadcast_with_code(docs.sparkSession, duplicate_filter)

    def find_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, line_numbers, keys = _extract_line_keys(batch["text"], min_length)
        is_candidate = broadcast_filter.value.passes(hash_strings(keys))
        doc_columns = {
            name: batch[name].take(row_indices[is_candidate])
            for name in ("document", "rank")
        }
        line_columns = {
            "line": line_numbers[is_candidate].astype(np.int32),
            "key": keys.filter(is_candidate),
        }
        return pa.record_batch(doc_columns | line_columns)

    keyed_docs = docs.select(
        document_key().alias("document"), id_sort_key().alias("rank"), "text"
    )
    return map_text_batches(
        keyed_docs,
        find_candidates,
        "document binary, rank bigint, line int, key string",
    )


def _remove_duplicate_lines(
    docs: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    duplicate_filter = build_duplicate_line_filter(docs, min_length, max_filter_bytes)
    candidates = materialize(
        suspected_lines(docs, duplicate_filter, min_length), "suspected-lines"
    )
    rank_bounds = candidates.groupBy("key").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    lines_to_drop = (
        join_salted(candidates, rank_bounds.filter("first < last"), ["key"])
        .filter("rank > first")
        .groupBy("document")
        .agg(F.collect_set("line").alias("dropped"))
    )
    keyed_docs = nest_row(docs, document=document_key(), whole=text_or_empty())
    keyed_docs = join_lookup(
        keyed_docs, materialize(lines_to_drop, "dropped-lines"), ["document"], "left"
    )

    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return keyed_docs.withColumn("lines", F.split("whole", "\n")).select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("whole"))
        .otherwise(deduped_text)
        .alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("bigint").alias("n_dropped"),
    )


def _extract_line_keys(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, line number and key of each line whose key meets ``min_length``."""
    lines = pc.split_pattern(texts, "\n")
    line_counts = as_numpy(lines.value_lengths())
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    is_eligible = as_numpy(pc.utf8_length(keys)) >= min_length
    return (
        sizes_to_segment_ids(line_counts)[is_eligible],
        ranges(0, line_counts)[is_eligible],
        keys.filter(is_eligible),
    )


def _build_partial_filters(
    blocks: int, min_length: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build the seen-once and seen-twice filter blocks that the lines of one batch hash to."""
    hashes = hash_strings(_extract_line_keys(batch["text"], min_length)[2])
    block_ids, block_positions = np.unique(
        get_block_indices(hashes, blocks), return_inverse=True
    )
    masks = get_bit_masks(hashes)
    seen_once, seen_twice = np.zeros((2, len(block_ids)), np.int64)
    for bit in np.int64(1) << np.arange(64):
        counts = np.bincount(
            block_positions[masks & bit != 0], minlength=len(block_ids)
        )
        seen_once[counts > 0] |= bit
        seen_twice[counts > 1] |= bit
    return pa.record_batch({"block": block_ids, "once": seen_once, "twice": seen_twice})
