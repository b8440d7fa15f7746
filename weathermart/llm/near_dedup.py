"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Two fingerprints that differ in at most r bits agree on all but r blocks of bits, so they share a
bucket (the ``cell`` column) for some choice of blocks. Each bucket is split into shards of bounded
size, and each shard is indexed as a BK-tree. A single-shard bucket searches its own tree. The trees
of a hot bucket are broadcast to all its shards if they pass the size check, and shuffled otherwise.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from weathermart.llm.batches import (
    as_list_array,
    as_numpy,
    concat_bytes,
    segment_histograms,
    apply_text_udf,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    slice_by_weight,
)
from weathermart.llm.bk_tree import FINGERPRINT_BITS, BKForest, build_bk_trees
from weathermart.llm.documents import MAX_DOC_ID, document_key, nest_row, id_sort_key
from weathermart.llm.words import TokenizedTexts
from weathermart.operators.components import find_component_roots, replace_with_roots
from weathermart.operators.joins import join_lookup
from weathermart.operators.sizing import get_shuffle_partitions
from weathermart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024
_SEED = 42
# Buckets are sized to hold about this many unrelated fingerprints.
_TARGET_BUCKET_SIZE = 128
# Number of fingerprints or edges that a task processes at a time.
_MAX_BATCH_NODES = 1 << 18


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle counts as
    one shingle, and text without words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's minimum id.

    Fingerprints within ``max_distance`` bits are connected, so all texts without words form one
    group. Rows with a null id are matched like any other; a group of only such rows has a null id.

    Long texts are hashed in full, duplicate rows are all returned, other columns are ignored, and
    empty input produces no rows.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    component_id = F.nullif("first.rank", F.lit(MAX_DOC_ID))
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on id are broken by content, so the result is deterministic. Identical rows collapse to
    one, as do all null and empty texts. All columns are returned unchanged.
    """
    duplicates = (
        _with_group_representative(docs, shingle_words, max_distance)
        .groupBy(
            "document", (F.col("document") == F.col("first.document")).alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    duplicates = materialize(duplicates.drop("count"), "duplicates")
    keyed_docs = nest_row(docs, document=document_key())
    deduped = join_lookup(keyed_docs, duplicates, ["document"], "left_anti").select(
        "row"
    )
    if not duplicates.filter("stays").isEmpty():
        tied_rows = join_lookup(
            keyed_docs, duplicates.filter("stays"), ["document"], "left_semi"
        )
        representatives = tied_rows.groupBy("document").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
        deduped = deduped.union(representatives.select("row"))
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Each task reduces the pairs
    it finds to a spanning forest, so dense groups do not produce a quadratic number of edges.
    """
    shards = _shard_buckets(fingerprints, max_distance, shard_size)
    indexed_shards = shards.mapInArrow(
        _build_trees, f"{shards.schema.toDDL()}, parents array<int>"
    )
    trees = materialize(indexed_shards, "trees")

    # Pair up all shards of a hot bucket, then repartition by shard pair to spread the work.
    hot_trees = trees.filter("shards > 1")
    probes = hot_trees.select(
        "cell",
        F.explode(F.sequence(F.lit(0), "shard")).alias("shard"),
        F.col("shard").alias("from"),
        F.col("nodes").alias("probes"),
    )
    shard_pairs = join_lookup(probes, hot_trees.drop("shards"), ["cell", "shard"])
    repartitioned = shard_pairs.repartition(
        get_shuffle_partitions(trees), "cell", "shard", "from"
    )
    multi_shard = repartitioned.select("nodes", "parents", "probes")
    single_shard = trees.filter("shards = 1").select(
        "nodes", "parents", F.col("nodes").alias("probes")
    )
    search = partial(_search_trees, max_distance)
    return single_shard.union(multi_shard).mapInArrow(
        search, "node bigint, root bigint"
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks, as long as that lowers the estimated cost.
    """
    if max_distance >= FINGERPRINT_BITS:
        return [0]

    def build_masks(num_blocks: int) -> list[int]:
        block_masks = [
            sum(1 << bit for bit in range(start, FINGERPRINT_BITS, num_blocks))
            for start in range(num_blocks)
        ]
        return [
            sum(subset)
            for subset in combinations(block_masks, num_blocks - max_distance)
        ]

    def estimate_cost(masks: list[int]) -> int:
        return sum(
            _TARGET_BUCKET_SIZE + (num_fingerprints >> mask.bit_count())
            for mask in masks
        )

    num_blocks = max_distance + 1
    while num_blocks < FINGERPRINT_BITS and estimate_cost(
        build_masks(num_blocks + 1)
    ) < estimate_cost(build_masks(num_blocks)):
        num_blocks += 1
    return build_masks(num_blocks)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and ``first``, its representative's ``rank`` and ``document``."""
    fingerprints = docs.select(
        "doc_id",
        document_key().alias("document"),
        simhash(shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = F.struct(id_sort_key().alias("rank"), "document")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key), F.count("*"))
    distinct = materialize(
        distinct.toDF("fingerprint", "first", "n"), "distinct-fingerprints"
    )
    roots = find_component_roots(link_fingerprints(distinct, max_distance))

    def with_group(df: DataFrame) -> DataFrame:
        return replace_with_roots(
            df.withColumn("group", F.col("fingerprint")), "group", roots
        )

    groups = with_group(distinct).groupBy("group").agg(F.min("first"), F.sum("n"))
    groups = materialize(
        groups.toDF("group", "first", "n").filter("n > 1").drop("n"), "groups"
    )
    joined = join_lookup(with_group(fingerprints), groups, ["group"], "left")
    return joined.withColumn("first", F.coalesce("first", sort_key))


def _shard_buckets(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split each bucket's fingerprints into ``shards`` lists of at most about ``shard_size``."""
    masks = np.array(
        build_bucket_masks(fingerprints.count(), max_distance), np.uint64
    ).view(np.int64)
    fingerprint = F.col("fingerprint")
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks.tolist()
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("cell")
    )
    num_shards = F.ceil(F.count("*") / shard_size).cast("int").alias("shards")
    hot_buckets = materialize(
        bucketed.groupBy("cell").agg(num_shards).filter("shards > 1"), "hot-cells"
    )
    return (
        join_lookup(bucketed, hot_buckets, ["cell"], "left")
        .fillna({"shards": 1})
        .groupBy(
            "cell",
            "shards",
            F.pmod(F.hash(fingerprint), F.col("shards")).alias("shard"),
        )
        .agg(F.sort_array(F.collect_list(fingerprint)).alias("nodes"))
        .filter("shards > 1 OR size(nodes) > 1")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    tokens = words.vocabulary.take(words.ids)
    joined = concat_bytes(tokens, b" ")
    byte_offsets = sizes_to_offsets(as_numpy(pc.binary_length(tokens)) + 1)

    widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    starts = ranges(words.offsets[:-1], shingle_counts)
    text_indices = sizes_to_segment_ids(shingle_counts)
    spans = zip(
        memoryview(byte_offsets[starts]),
        memoryview(byte_offsets[starts + widths[text_indices]] - 1),
    )
    digests = (xxh64_intdigest(joined[start:end], _SEED) for start, end in spans)
    hashes = np.fromiter(digests, "<u8", len(starts))

    # Counting byte values takes an eighth as many passes as counting individual bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    votes = np.hstack(
        [
            segment_histograms(text_indices, c, (len(texts), 256)) @ byte_to_bits
            for c in byte_columns
        ]
    )
    majority = np.packbits(
        2 * votes > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        nodes, sizes = _flatten_lists(batch["nodes"])
        yield batch.append_column(
            "parents",
            as_list_array(build_bk_trees(nodes, sizes).astype(np.int32), sizes),
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        (nodes, sizes), (probes, probe_counts) = _flatten_lists(
            batch["nodes"]
        ), _flatten_lists(batch["probes"])
        forest = BKForest(nodes, _flatten_lists(batch["parents"])[0], sizes)
        edges = [np.empty((2, 0), np.int64)]
        num_pending = 0
        for probe, candidate, distance in forest.visits(
            probes, sizes_to_segment_ids(probe_counts), radius
        ):
            is_match = (distance <= radius) & (distance > 0)
            edges.append(np.stack([probe[is_match], candidate[is_match]]))
            num_pending += is_match.sum()
            if num_pending > _MAX_BATCH_NODES:
                edges = [_reduce_to_spanning_edges(np.hstack(edges))]
                num_pending = 0
        yield pa.record_batch(
            list(_reduce_to_spanning_edges(np.hstack(edges))), ["node", "root"]
        )


def _reduce_to_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[root[is_non_root]]])


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = as_numpy(batch["nodes"].value_lengths())
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(sizes, _MAX_BATCH_NODES)
        )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return as_numpy(lists.flatten()), as_numpy(lists.value_lengths())
