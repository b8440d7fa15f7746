"""Skew-tolerant joins between a large table and a lookup table of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weathermart.functions import array_literal
from weathermart.operators.sizing import (
    can_broadcast,
    get_shuffle_partitions,
    get_stored_bytes,
)

# Target sample size and minimum sampling fraction for estimating key frequencies.
_SAMPLE_BYTES = 256 << 20
_LEAST_SAMPLE_SHARE = 0.01
# Below this sampled count, a key may look hot because of sampling noise.
_MIN_HOT_KEY_COUNT = 32
# Salts can hash to the same partition, so each gets only a fraction of an average partition's rows.
_SALTS_PER_FAIR_SHARE = 4


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``table``; ``how`` is inner, left, left_semi or left_anti.

    Broadcasts ``table`` if its measured size is within the broadcast limit, which avoids shuffling
    ``df``, and falls back to ``join_salted`` otherwise. Materialize or cache ``table``, and join
    streams per micro-batch, so that both sides can be measured.
    """
    if can_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    return join_salted(df, table, on, how)


def join_salted(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join that salts the hot keys of ``df`` and replicates the matching ``table`` rows.

    Key counts affect only partitioning, never the result. They require a scan of the key columns,
    so pass ``df`` as read from storage. The salt is derived from the input partition id, so it
    also splits identical rows and is stable across task retries.
    """
    hot_key_salts = compute_hot_key_salts(df, on)
    if not hot_key_salts:
        return df.join(table, list(on), how)
    key_hash = hash_join_key(df, on)
    salt_map = F.map_from_arrays(
        array_literal(hot_key_salts, "bigint"),
        array_literal(hot_key_salts.values(), "int"),
    )
    num_salts = F.when(
        key_hash.isin(list(hot_key_salts)), salt_map[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def compute_hot_key_salts(
    df: DataFrame, on: Sequence[str], sample_bytes: int = _SAMPLE_BYTES
) -> dict[int, int]:
    """Map the hash of each hot key to a salt count proportional to its frequency.

    A key is hot if it has more rows than the average partition. There are therefore fewer hot keys
    than partitions, and only a few salts per partition in total.
    """
    num_partitions = get_shuffle_partitions(df)
    fraction = max(
        _LEAST_SAMPLE_SHARE, sample_bytes / max(sample_bytes, get_stored_bytes(df))
    )
    key_counts = (
        df.select(hash_join_key(df, on).alias("key"))
        .sample(fraction, 0)
        .groupBy("key")
        .count()
    )
    observation = Observation()
    sorted_counts = key_counts.observe(
        observation, F.sum("count").alias("rows")
    ).orderBy(F.desc("count"))
    frequent_keys = {
        key: n
        for key, n in sorted_counts.take(num_partitions)
        if n >= _MIN_HOT_KEY_COUNT
    }
    if not frequent_keys:
        return {}
    rows_per_partition = observation.get["rows"] / num_partitions
    return {
        key: math.ceil(_SALTS_PER_FAIR_SHARE * n / rows_per_partition)
        for key, n in frequent_keys.items()
        if n > rows_per_partition
    }


def hash_join_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to the column types of ``df`` so both join sides hash equally."""
    return F.xxhash64(*[F.col(name).try_cast(df.schema[name].dataType) for name in on])
