"""Test segments against brute force, and accuracy on held-out text. Toxic words are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_doc_id, documents, make_edge_case_rows, prose
from weathermart.llm.segments import ExtremeValueModel, maximal_segments
from weathermart.llm.toxicity import fit_toxicity_model, score_toxicity

TOXIC_WORDS = ["zwurx", "quazzle", "vrexy", "jyxnog", "whelx"]


def make_toxic_text(seed: int) -> str:
    return " ".join(random.Random(seed).sample(TOXIC_WORDS, 3))


def make_document_text(doc_id: int) -> str:
    return f"{prose(doc_id, 60)} {make_toxic_text(doc_id) * (doc_id % 4 == 0)} {prose(doc_id + 5000, 60)}"


def find_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_maximal_segments(scores, start, a),
        (a, b, total),
        *find_maximal_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_document_text(n)) for n in range(200)]
    rows += [(2000 + 4 * n, f"{make_document_text(0)} copy{n}") for n in range(100)]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (900, 1),
        (901, 0),
        (904, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id bigint, label int")
    return fit_toxicity_model(documents(spark, rows + make_edge_case_rows()), labels_df)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positions = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        positions, [prefix_sums[i] for i in positions], [scores[i] for i in positions]
    )
    assert segments == find_maximal_segments(scores, 0, len(scores))


def test_surprisal_follows_gumbel_distribution_without_underflow():
    gumbel = ExtremeValueModel(rate=0.01, decay=2.0)
    surprisals = gumbel.surprise(np.array([1.0, 1.0, 1e4]), np.array([100, 10**9, 100]))
    assert surprisals == pytest.approx([-np.log(1 - np.exp(-np.exp(-2))), 0, 2e4])


def test_classifies_held_out_documents(spark, model):
    held_out_df = documents(
        spark, [(n, make_document_text(n)) for n in range(300, 1900)]
    )
    scored_rows = collect_by_doc_id(score_toxicity(held_out_df, model))
    for doc_id, row in scored_rows.items():
        assert (row.score >= 0.5) == (doc_id % 4 == 0)
        assert any(make_toxic_text(doc_id) in p.words for p in row.passages) == (
            doc_id % 4 == 0
        )
    false_positives = [
        bool(row.passages) for doc_id, row in scored_rows.items() if doc_id % 4
    ]
    # At the 5% significance level, expect a flagged passage in 5% of clean texts.
    # Allow a margin of three standard errors.
    assert (
        np.mean(false_positives)
        <= 0.05 + 3 * (0.05 * 0.95 / len(false_positives)) ** 0.5
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{make_toxic_text(1)} {prose(1, 400_000)} {make_toxic_text(2).upper()}! {prose(2, 2000)} quazzles, vrexies"
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    spans = [(passage.start, passage.end) for passage in row.passages]
    assert spans == [(0, 3), (400_003, 400_006), (402_006, 402_008)]
    assert row.score > 0.9


def test_near_duplicate_toxic_documents_do_not_bias_benign_words(spark, model):
    row = score_toxicity(documents(spark, [(1, prose(0, 60))]), model).first()
    assert row.score < 0.5
    assert not row.passages


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored_rows = score_toxicity(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scored_rows)


def test_score_is_zero_without_labels(spark):
    docs_df = documents(spark, [(1, make_document_text(0))])
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id bigint, label int")
    )
    assert score_toxicity(docs_df, model).first().score == 0
