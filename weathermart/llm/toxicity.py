"""Detect toxic passages in documents, even when they are a small fraction of the text.

Each word is scored by its log-odds of appearing in a toxic document, under a Dirichlet prior. A
single scan finds every maximal-scoring segment. An extreme-value distribution fitted to clean
documents gives each segment a p-value for a text of that length, and the combined surprisal
(negative log p-value) of the segments determines the document's score.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.llm.attention import sigmoid
from weathermart.llm.batches import (
    as_list_array,
    as_numpy,
    as_struct_array,
    broadcast_with_code,
    apply_text_udf,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from weathermart.llm.labelled import sample_labelled_documents
from weathermart.llm.segments import ExtremeValueModel, maximal_segments
from weathermart.llm.words import TokenizedTexts, hash_strings, mix_bits, hash_ngrams
from weathermart.sources.scratch import materialize

# Dirichlet pseudocount per word, split between the classes in proportion to their word totals.
_PRIOR_PSEUDOCOUNT = 1.0
# Prior odds that a word is relevant to toxicity.
_RELEVANCE_PRIOR_ODDS = 1e-3
# Words are also counted by a prefix of this length, to cover rare and unseen inflections.
_STEM_LENGTH = 4
# Subtracted from every word's score, so that neutral text scores negative and segments terminate.
_WORD_PENALTY = 0.05
# Scores are summed as integer multiples of this, so other texts in the batch cannot affect them.
_SCORE_UNIT = 1 / 1024
_COPY_SHINGLE_WORDS, _COPY_SIGNATURES = 5, 3
_PASSAGE_SCHEMA = (
    "struct<start: bigint, end: bigint, score: double, p_value: double, words: string>"
)


@dataclass(frozen=True)
class Lexicon:
    """Word ``hashes`` and their ``log_odds``. Out-of-vocabulary words have a log-odds of 0."""

    hashes: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an extreme-value model of clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    extremes: ExtremeValueModel
    line: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_words: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most ``max_documents`` labelled documents.

    Near-duplicates are dropped and words count once per document, so repetition adds no weight.
    The lexicon holds the ``max_words`` most informative words. Calibration scores each document
    with leave-one-out counts. Without labels, every score is 0.
    """
    sample = _drop_near_duplicates(
        sample_labelled_documents(docs, labels, max_documents)
    )
    hashes, counts, totals = _select_informative_words(sample, max_words)

    def score_leave_one_out(label: int) -> pa.Table:
        loo_counts = np.maximum(counts - np.eye(2)[label], 0)
        score_fn = partial(
            _score_segments, Lexicon(hashes, _compute_log_odds(loo_counts, totals))
        )
        scores_col = apply_text_udf(
            score_fn, "words bigint, scores array<double>"
        ).alias("measured")
        scored_df = sample.filter(F.col("label") == label).select(
            "doc_id", "label", scores_col
        )
        return (
            scored_df.select("doc_id", "label", "measured.*")
            .toArrow()
            .sort_by("doc_id")
        )

    scored = pa.concat_tables([score_leave_one_out(0), score_leave_one_out(1)])
    is_toxic = scored["label"].to_numpy() == 1
    word_counts = scored["words"].to_numpy()
    text_indices = sizes_to_segment_ids(
        pc.list_value_length(scored["scores"]).to_numpy()
    )
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    clean_scores = scores[~is_toxic[text_indices]]
    null_model = ExtremeValueModel.fit(
        word_counts[~is_toxic].sum(), len(clean_scores), clean_scores.sum()
    )
    evidence = _compute_evidence(
        null_model.surprise(scores, word_counts[text_indices]),
        text_indices,
        len(word_counts),
    )
    coefficients = _fit_logistic_regression(evidence, is_toxic)
    return ToxicityModel(
        Lexicon(hashes, _compute_log_odds(counts, totals)), null_model, coefficients
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1 and its significant ``passages``.

    A passage has ``start`` and exclusive ``end`` word offsets, a ``score``, a ``p_value`` and its
    ``words`` stripped of punctuation. Scoring depends only on the text. A text with no segments,
    such as a null or empty one, scores 0.

    Long texts are not truncated. Every input row is returned, including rows with a null id, and
    identical texts get identical scores. An empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    scored = apply_text_udf(
        lambda texts: _score_batch(broadcast_model.value, significance, texts),
        f"score double, passages array<{_PASSAGE_SCHEMA}>",
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop documents that share a MinHash value and label with one that has a lower ``doc_id``."""
    signatures = sample.select(
        "doc_id",
        "label",
        apply_text_udf(_compute_minhash_signatures, "array<bigint>").alias("all"),
    )
    signatures = materialize(signatures, "signatures").withColumn(
        "signature", F.explode("all")
    )
    min_doc_ids = signatures.groupBy("label", "signature").agg(
        F.min("doc_id").alias("first")
    )
    # Both broadcasts are bounded by the sample size.
    duplicates = signatures.join(
        F.broadcast(min_doc_ids), ["label", "signature"]
    ).filter("doc_id > first")
    duplicates = materialize(duplicates.select("doc_id"), "sample-copies")
    return sample.join(F.broadcast(duplicates), "doc_id", "left_anti")


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.of(texts)
    starts = tokens.window_starts(_COPY_SHINGLE_WORDS)
    shingles = hash_ngrams(tokens.caseless_hashes(), _COPY_SHINGLE_WORDS)[starts]
    counts = np.maximum(tokens.sizes - _COPY_SHINGLE_WORDS + 1, 0)
    offsets = sizes_to_offsets(counts)[:-1][counts > 0]
    min_hashes = [
        np.minimum.reduceat(mix_bits(shingles + seed), offsets)
        for seed in range(_COPY_SIGNATURES)
    ]
    return as_list_array(
        np.column_stack(min_hashes).ravel().view(np.int64),
        (counts > 0) * _COPY_SIGNATURES,
    )


def _select_informative_words(
    sample: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top word hashes, their document counts per class, and totals over all words."""
    doc_words = sample.select(
        "label", apply_text_udf(_hash_distinct_words, "array<bigint>").alias("words")
    )
    counts = (
        doc_words.select("label", F.explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("label") == 0).alias("clean"),
            F.sum("label").alias("toxic"),
        )
    )
    counts = materialize(counts, "word-counts").dropna()
    totals = (
        np.array(
            [total or 0 for total in counts.groupBy().sum("clean", "toxic").first()]
        )
        + 1
    )

    doc_frequency = F.col("clean") + F.col("toxic")
    likelihood_ratio = sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / doc_frequency / float(prior)))
        for name, prior in zip(("clean", "toxic"), totals / totals.sum())
    )
    top_words = (
        counts.orderBy(likelihood_ratio.desc(), "word").limit(max_words).toArrow()
    )
    class_counts = np.column_stack(
        [top_words["clean"].to_numpy(), top_words["toxic"].to_numpy()]
    )
    return top_words["word"].to_numpy().view(np.uint64), class_counts, totals


def _hash_distinct_words(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.of(texts).stripped()
    hashes, ids = np.unique(_hash_words_and_stems(tokens), return_inverse=True)
    pair_keys = np.sort(
        tokens.owners * len(hashes) + ids.reshape(2, -1)[:, tokens.ids], axis=None
    )
    text_indices, hash_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(len(hashes), 1)
    )
    return as_list_array(
        hashes[hash_indices].view(np.int64),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _hash_words_and_stems(tokens: TokenizedTexts) -> np.ndarray:
    """Return the hashes of the lowercased vocabulary, followed by the hashes of its stems."""
    lowercased = pc.utf8_lower(tokens.vocabulary)
    stems = pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = mix_bits(hash_strings(stems.dictionary))[as_numpy(stems.indices)]
    return np.concatenate([hash_strings(lowercased), stem_hashes])


def _compute_log_odds(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each word's Dirichlet-smoothed log-odds, weighted by its probability of relevance."""
    class_priors = totals / totals.sum()
    smoothed = counts + _PRIOR_PSEUDOCOUNT * class_priors
    log_lift = np.log(smoothed / smoothed.sum(axis=1, keepdims=True) / class_priors)
    # Schwarz (BIC) approximation of the log Bayes factor for a word-specific rate.
    log_bayes_factor = (counts * log_lift).sum(axis=1) - np.log1p(
        counts.sum(axis=1)
    ) / 2
    return (log_lift[:, 1] - log_lift[:, 0]) * sigmoid(
        log_bayes_factor + np.log(_RELEVANCE_PRIOR_ODDS)
    )


class _Segments(NamedTuple):
    """Maximal-scoring segments of a batch of texts, with word offsets relative to the batch."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


def _find_segments(lexicon: Lexicon, tokens: TokenizedTexts) -> _Segments:
    lexicon_indices = pc.index_in(
        _hash_words_and_stems(tokens), pa.array(lexicon.hashes)
    ).fill_null(len(lexicon.hashes))
    word_log_odds, stem_log_odds = np.append(lexicon.log_odds, 0)[
        as_numpy(lexicon_indices)
    ].reshape(2, -1)
    log_odds = np.where(
        abs(word_log_odds) >= abs(stem_log_odds), word_log_odds, stem_log_odds
    )
    scores = np.rint((log_odds - _WORD_PENALTY) / _SCORE_UNIT).astype(np.int64)[
        tokens.ids
    ]
    positive_indices = np.flatnonzero(scores > 0)
    steps = np.stack(
        [
            positive_indices,
            sizes_to_offsets(scores)[positive_indices],
            scores[positive_indices],
        ]
    )
    bounds = np.searchsorted(positive_indices, tokens.offsets)
    segments = [
        (text_index, *segment)
        for text_index in np.flatnonzero(np.diff(bounds)).tolist()
        for segment in maximal_segments(
            *steps[:, bounds[text_index] : bounds[text_index + 1]].tolist()
        )
    ]
    text_indices, starts, ends, segment_scores = (
        np.array(segments, np.int64).reshape(-1, 4).T
    )
    return _Segments(text_indices, starts, ends, segment_scores * _SCORE_UNIT)


def _score_segments(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts.of(texts).stripped()
    segments = _find_segments(lexicon, tokens)
    scores = as_list_array(
        segments.scores, np.bincount(segments.owners, minlength=len(texts))
    )
    return as_struct_array(words=tokens.sizes, scores=scores)


def _compute_evidence(
    surprisals: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    """Sum the segment surprisals of each text and log-scale them for logistic regression."""
    return np.log1p(np.bincount(text_indices, surprisals, minlength=texts))


def _fit_logistic_regression(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope by Newton's method, with an L2 penalty to keep them finite."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coefficients = np.zeros(2)
    # Penalising the intercept as much as the slope would bias the boundary towards clean texts.
    l2_penalty = np.array([0.001, 0.1])
    for _ in range(30):
        probs = sigmoid(features @ coefficients)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(l2_penalty)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + l2_penalty * coefficients
        )
    return coefficients


def _score_batch(
    model: ToxicityModel, significance: float, texts: pa.Array
) -> pa.Array:
    tokens = TokenizedTexts.of(texts).stripped()
    segments = _find_segments(model.lexicon, tokens)
    surprisals = model.extremes.surprise(segments.scores, tokens.sizes[segments.owners])
    evidence = _compute_evidence(surprisals, segments.owners, len(texts))
    scores = np.where(
        evidence > 0, sigmoid(model.line[0] + model.line[1] * evidence), 0
    )

    is_significant = surprisals >= -np.log(significance)
    text_indices, starts, ends, passage_scores = (
        values[is_significant] for values in segments
    )
    passage_words = tokens.vocabulary.take(tokens.ids[ranges(starts, ends - starts)])
    passages = as_struct_array(
        start=starts - tokens.offsets[text_indices],
        end=ends - tokens.offsets[text_indices],
        score=passage_scores,
        p_value=np.exp(-surprisals[is_significant]),
        words=pc.binary_join(as_list_array(passage_words, ends - starts), " "),
    )
    passage_counts = np.bincount(text_indices, minlength=len(texts))
    return as_struct_array(
        score=scores, passages=as_list_array(passages, passage_counts)
    )
