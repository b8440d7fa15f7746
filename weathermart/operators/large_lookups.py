"""Exact joins that minimize shuffling when the lookup table exceeds the broadcast limit.

Both joins broadcast a bounded summary of the table to resolve most rows, and shuffle only the rest.
If ``df`` is partitioned by some columns, pass them as ``partitioned_by`` to keep the result
partitioned by them.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import join_salted, hash_join_key
from weathermart.operators.ranges import sort_for_shuffle
from weathermart.operators.sizing import (
    broadcast_limit,
    can_broadcast,
    estimate_row_bytes,
    max_broadcast_rows,
)
from weathermart.sources.scratch import materialize

# Each key sets one bit per 64-bit word of its Bloom filter block, for about 0.1% false positives.
_WORDS, _KEYS_PER_BLOCK = 8, 32


def join_broadcast_hot_keys(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner ``join_lookup`` optimized for skewed keys, such as products.

    If ``table`` is too large to broadcast, as many of the most frequent keys in ``df`` as fit are
    broadcast. Keys are selected by hash only. Materialize ``table``, as it is read several times.
    """
    if can_broadcast(table):
        return df.join(F.broadcast(table), list(on))
    key_hash = hash_join_key(df, on)
    key_counts = df.groupBy(key_hash.alias("_key")).agg(F.count("*").alias("_uses"))
    row_sizes = table.select(
        key_hash.alias("_key"), estimate_row_bytes(table).alias("_bytes")
    )
    key_stats = materialize(row_sizes.join(key_counts, "_key"), "used", compact=True)
    if (min_frequency := _find_min_broadcast_frequency(key_stats)) is None:
        return _rebalance(join_salted(df, table, on), partitioned_by)
    hot_keys = F.broadcast(
        key_stats.filter(F.col("_uses") >= min_frequency).select("_key")
    )

    def filter_by_hot_keys(input_df: DataFrame, how: str) -> DataFrame:
        return (
            input_df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", how)
            .drop("_key")
        )

    hot_joined = df.join(F.broadcast(filter_by_hot_keys(table, "left_semi")), list(on))
    cold_df = filter_by_hot_keys(df, "left_anti")
    cold_table = filter_by_hot_keys(table, "left_anti")
    cold_joined = join_salted(sort_for_shuffle(cold_df, on), cold_table, on)
    return hot_joined.unionByName(_rebalance(cold_joined, partitioned_by))


def join_bloom_filtered(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Run a left_semi or left_anti ``join_lookup`` optimized for few matching rows in ``df``."""
    if can_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    candidate_df, unmatched_df = split_by_bloom_filter(df, table, on)
    joined = _rebalance(join_salted(candidate_df, table, on, how), partitioned_by)
    return joined.unionByName(unmatched_df) if how == "left_anti" else joined


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of a materialized ``table``.

    The Bloom filter is capped at the broadcast limit, so excess keys raise its false positive rate.
    """
    num_blocks = min(
        max_broadcast_rows(table, 1 + _WORDS), 1 + table.count() // _KEYS_PER_BLOCK
    )
    if not num_blocks:
        return df, df.limit(0)
    key_hash = hash_join_key(df, on).alias("_key")
    block_id = F.pmod(F.xxhash64("_key"), F.lit(num_blocks))
    masks = {f"_word{i}": _bloom_bit_mask(i) for i in range(_WORDS)}
    # Shuffle the raw hashes, which are smaller than each task's partially aggregated blocks.
    bloom_filter = (
        table.select(key_hash).repartition(block_id).groupBy(block_id.alias("_block"))
    )
    bloom_filter = materialize(
        bloom_filter.agg(*[F.bit_or(mask).alias(name) for name, mask in masks.items()]),
        "sieve",
    )

    probe_df = df.select("*", key_hash).withColumn("_block", block_id)
    probe_df = probe_df.join(F.broadcast(bloom_filter), "_block", "left")
    bit_checks = [
        mask.bitwiseAND(F.col(name)).eqNullSafe(mask) for name, mask in masks.items()
    ]
    might_match = reduce(operator.and_, bit_checks)
    return probe_df.filter(might_match).select(df.columns), probe_df.filter(
        ~might_match
    ).select(df.columns)


def _bloom_bit_mask(word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(_key, {6 * word_index}) & 63))")


def _find_min_broadcast_frequency(key_stats: DataFrame) -> int | None:
    """Return the lowest frequency such that all keys at or above it fit the broadcast limit.

    n rows yield at most sqrt(2n) distinct frequencies, so the collected histogram stays small.
    """
    histogram = key_stats.groupBy("_uses").agg(F.sum("_bytes"))
    remaining_bytes = broadcast_limit(key_stats)
    min_frequency = None
    for frequency, size_bytes in sorted(histogram.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - size_bytes) < 0:
            break
        min_frequency = frequency
    return min_frequency


def _rebalance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *columns) if columns else df
