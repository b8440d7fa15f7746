"""Tests for tokenization against the reference tokenizer, and for sequence packing round trips."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import configured, collect_row_counts
from weathermart.llm import tokens
from weathermart.llm.packing import assemble_sequences, pack_pieces
from weathermart.llm.packing_plan import best_fit, plan_patterns
from weathermart.llm.tokens import tokenize_pieces

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequence_fills(patterns) -> Counter:
    fill_counts = Counter()
    for runs, num_sequences in patterns:
        fill_counts[
            sum(length * per_sequence for length, per_sequence in runs)
        ] += num_sequences
    return fill_counts


@settings(deadline=None, database=None, derandomize=True)
@given(HISTOGRAMS)
def test_plan_places_every_piece_within_capacity(counts):
    patterns = plan_patterns(counts, 40)
    placed_counts = Counter()
    for runs, num_sequences in patterns:
        for length, per_sequence in runs:
            placed_counts[length] += per_sequence * num_sequences
    assert placed_counts == counts
    assert max(count_sequence_fills(patterns), default=0) <= 40


@settings(deadline=None, database=None, derandomize=True)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    bin_fills = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fill = max((fill for fill in bin_fills if fill + length <= 40), default=0)
        if best_fill:
            bin_fills.remove(best_fill)
        bin_fills.append(best_fill + length)
    assert count_sequence_fills(best_fit(counts, 40)) == Counter(bin_fills)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert count_sequence_fills(plan_patterns(counts, 100)) == {100: 9}
    assert count_sequence_fills(best_fit(counts, 100)).total() == 11


def test_exact_complement_requires_enough_pieces():
    assert count_sequence_fills(plan_patterns({4: 1, 3: 1}, 10)) == {7: 1}
    assert count_sequence_fills(plan_patterns({4: 1, 3: 2}, 10)) == {10: 1}


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**9) // (length + 100) for length in range(1, 2049)
    }
    patterns = plan_patterns(counts, 2048)
    assert len(patterns) < 3 * 2048
    lower_bound = sum(length * n for length, n in counts.items()) / 2048
    assert count_sequence_fills(patterns).total() < 1.001 * lower_bound


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    tokenizer_path = get_tokenizer_path(f"{name}.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    rows = [
        (1, "a " * 63),
        (2, "a " * 64),
        (3, "It's<|endoftext|> 'S ́x ΟΔΟΣ"),
        *make_edge_case_rows(),
    ]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            piece = np.array(ids[start : start + 64], "<u4")
            expected[doc_id, start // 64, start, len(piece), piece.tobytes()] += 1
    assert (
        collect_row_counts(
            tokenize_pieces(documents(spark, rows), tokenizer_path, 64, by_word=by_word)
        )
        == expected
    )


def test_per_word_tokenization_handles_unusual_characters_and_full_cache(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 20_000)
    rng = random.Random(0)
    unicode_blocks = [
        (0, 0x500),
        (0x900, 0x980),
        (0x1100, 0x1200),
        (0x1E00, 0x2200),
        (0x1F600, 0x1F610),
    ]
    alphabet = [
        *"'st .\n" * 300,
        *(chr(code_point) for block in unicode_blocks for code_point in range(*block)),
    ]
    docs = documents(
        spark, [(n, "".join(rng.choices(alphabet, k=60))) for n in range(3000)]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        per_word_df, full_text_df = (
            tokenize_pieces(docs, get_tokenizer_path(), 64, 0, by_word)
            for by_word in (True, False)
        )
        assert collect_row_counts(per_word_df) == collect_row_counts(full_text_df)


def test_packed_sequences_round_trip_all_pieces(spark, as_if_large):
    rows = [(n, prose(n, n % 50)) for n in range(200)] + [(7, "one hot length")] * 100
    docs = documents(spark, rows + make_edge_case_rows()[:-1])
    pieces = tokenize_pieces(docs, get_tokenizer_path(), 64, by_word=True)
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS row", "2 AS each", "3 AS offset"), 64
    )
    assert collect_row_counts(packed.select(pieces.columns)) == collect_row_counts(
        pieces
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64 * 4
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / (64 * 4)
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_rejects_piece_longer_than_capacity(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 65)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(pieces, 64)
