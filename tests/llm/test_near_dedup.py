"""Tests for SimHash grouping and BK-tree search against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import collect_row_counts
from weathermart.llm.bk_tree import BKForest, build_bk_trees
from weathermart.llm.near_dedup import (
    build_bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)

UINT64_MASK = (1 << 64) - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def groups(values: set[int], edges) -> dict[int, frozenset]:
    components = {value: {value} for value in values}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {value: frozenset(members) for value, members in components.items()}


def find_near_pairs(values: set[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & UINT64_MASK).bit_count() <= radius
    ]


def make_clustered_fingerprints(seed: int) -> set[int]:
    """Generate random fingerprints, chains with Hamming steps of 1 to 6, and one dense cluster."""
    rng, values = random.Random(seed), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 20)):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
    values |= {value ^ rng.getrandbits(18) << 46 for _ in range(300)}
    return set(map(signed, values))


def test_bk_tree_finds_all_neighbours_and_prunes_most_nodes():
    values = np.array(sorted(make_clustered_fingerprints(1)))
    sizes = np.array([len(values)])
    forest = BKForest(values, build_bk_trees(values, sizes), sizes)
    visited = np.hstack(
        list(map(np.stack, forest.visits(values, np.zeros(len(values), int), 4)))
    )
    near_pairs = visited[:2, visited[2] <= 4].T.tolist()
    assert sorted(map(tuple, near_pairs)) == sorted(
        find_near_pairs(set(values.tolist()), 4)
    )
    assert visited.shape[1] < len(values) ** 2 / 2


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_near_fingerprints_share_a_bucket_at_every_corpus_size(fingerprints):
    masks = build_bucket_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flipped_bits & mask for mask in masks)
    assert max(fingerprints >> mask.bit_count() for mask in masks) < 1000


@pytest.mark.parametrize("radius, shard_size", [(4, 1024), (4, 8), (1, 8)])
def test_connected_components_match_all_pairs_comparison(spark, radius, shard_size):
    values = make_clustered_fingerprints(2)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, radius, shard_size).collect()
    assert groups(values, edges) == groups(values, find_near_pairs(values, radius))


@pytest.fixture(scope="module")
def rows():
    base_words = prose(1, 1500).split()
    edited = [
        " ".join(base_words[:i] + ["changed"] + base_words[i + 1 :])
        for i in range(0, 1500, 100)
    ]
    texts = [
        *edited,
        prose(2),
        prose(2).upper(),
        "a b",
        "A\tB",
        *map(prose, range(3, 20)),
    ]
    return [*enumerate(texts), (None, prose(3)), (0, edited[1]), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in doc_fingerprints}
    components = groups(values, find_near_pairs(values, 4))

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                i
                for i, v in doc_fingerprints
                if v in components[value] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, value, get_min_doc_id(value), components[value])
        for doc_id, value in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, rows, expected):
    assert max(len(row[3]) for row in expected) > 3
    actual = collect_row_counts(find_near_duplicate_groups(documents(spark, rows)))
    assert actual == Counter(row[:3] for row in expected)


def test_keeps_one_row_per_group(spark, as_if_large, rows, expected):
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    min_id_by_group = {group: min_id for _, _, min_id, group in expected}
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        min_id_by_group.values()
    )
