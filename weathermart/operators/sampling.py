"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.operators.numbering import with_running_sum
from weathermart.sources.scratch import materialize

_BUCKET_BITS = 8


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / ``one_in``) rows from each stratum of n rows and add ``sample_weight``.

    Selects the rows with the smallest hashes of the unique ``key``. A histogram of the hashes gives
    a cutoff bucket for each stratum, so little more than the sample itself is shuffled.
    The strata columns must be non-null.
    """
    strata = list(strata)
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    bucket = F.shiftright("_draw", 64 - _BUCKET_BITS)

    stratum_window = Window.partitionBy(strata)
    histogram = hashed.groupBy(*strata, bucket.alias("_slot")).count()
    quotas = (
        histogram.withColumn("_rows", F.sum("count").over(stratum_window))
        .withColumn("_quota", F.expr(f"(_rows + {one_in - 1}) div {one_in}"))
        .withColumn("_reached", F.sum("count").over(stratum_window.orderBy("_slot")))
        .filter("_reached >= _quota")
        .groupBy(*strata, "_rows", "_quota")
        .agg(F.min("_slot").alias("_last_slot"))
    )
    with_quota = join_lookup(hashed, materialize(quotas, "quotas"), strata)
    candidates = materialize(
        with_quota.filter(bucket <= F.col("_last_slot")), "shortlist"
    )
    return (
        with_running_sum(candidates, strata, ["_draw", key], F.lit(1))
        .filter("running <= _quota")
        .select(*df.columns, (F.col("_rows") / F.col("_quota")).alias("sample_weight"))
    )
