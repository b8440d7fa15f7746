"""Test the attention model's gradients and its accuracy on held-out, deliberately corrupted text."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from weathermart.llm.attention import GatedAttention
from weathermart.llm.labelled import sample_labelled_documents
from weathermart.llm.quality_classifier import fit_quality_model, score_quality

NUM_PASSAGES = 6


def make_document_text(doc_id: int) -> str:
    """Generate text. Every third document has one corrupted passage, positioned by its ID."""
    passages = [prose(doc_id * NUM_PASSAGES + n, 64) for n in range(NUM_PASSAGES)]
    if doc_id % 3 == 0:
        corrupt_idx = doc_id // 3 % NUM_PASSAGES
        passages[corrupt_idx] = passages[corrupt_idx].upper().replace(" ", "$$ ")
    return " ".join(passages)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, make_document_text(n)) for n in range(150)] + make_edge_case_rows()
    )
    labels = [(n, int(n % 3 > 0)) for n in range(150)]
    labels += [(900, 0), (904, None), (908, 1), (None, 1)]
    return fit_quality_model(docs_df, make_labels_df(spark, labels), max_passages=1000)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    labels = np.array([1, 0, 1])
    model = GatedAttention.fit(instances[:0], bag_sizes[:0], labels[:0])
    model.weights["classify"] += rng.normal(size=model.weights["classify"].shape)

    def compute_loss(name: str, step: np.ndarray) -> float:
        perturbed = GatedAttention(
            model.centre, model.weights | {name: model.weights[name] + step}
        )
        return -np.log(
            abs(1 - labels - perturbed.run(instances, bag_sizes).score)
        ).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_single_corrupted_passage_lowers_held_out_score(spark, model):
    held_out_df = documents(
        spark, [(n, make_document_text(n)) for n in range(300, 360)]
    )
    for doc_id, row in collect_by_doc_id(score_quality(held_out_df, model)).items():
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        if doc_id % 3:
            assert row.score > 0.7
        else:
            assert row.score < 0.3
            assert np.argmax(row.attention) == doc_id // 3 % NUM_PASSAGES


def test_edge_case_rows_are_scored_on_all_passages(spark, model):
    rows = make_edge_case_rows()
    scored_rows = score_quality(documents(spark, rows), model).collect()
    passage_counts = Counter(
        (doc_id, -(-len(split_words(text)) // 64)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, len(row.attention)) for row in scored_rows)
        == passage_counts
    )
    assert all(0 <= row.score <= bool(row.attention) for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id == 904}) == 1


def test_score_is_neutral_without_labels(spark):
    docs_df = documents(spark, [(1, prose(1))])
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )


def test_sample_is_capped_and_deduplicated_by_doc_id(spark):
    docs_df = documents(spark, [(n // 2, prose(n, 5)) for n in range(40)])
    labels_df = make_labels_df(spark, [(n // 2, n % 2) for n in range(400)])
    sample = sample_labelled_documents(docs_df, labels_df, 15).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 15
    assert {row.label for row in sample} == {1}
