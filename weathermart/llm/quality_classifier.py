"""Score document quality with multiple-instance learning from document-level labels.

Each document is a bag of passages. Passage features cover character classes, word lengths,
repetition and hashed words, and a gated attention model learns which passages determine the label.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.llm.attention import GatedAttention
from weathermart.llm.batches import (
    as_list_array,
    as_numpy,
    as_struct_array,
    segment_histograms,
    apply_text_udf,
    sizes_to_segment_ids,
    ranges,
    segment_sums,
)
from weathermart.llm.labelled import sample_labelled_documents
from weathermart.llm.words import CHARACTER_CLASSES, TokenizedTexts
from weathermart.sources.scratch import materialize

PASSAGE_WORDS = 64
_LENGTH_BOUNDS = (2, 3, 4, 6, 8, 11, 16, 25)
_WORD_BUCKETS = 64
_NUM_FEATURES = len(CHARACTER_CLASSES) + len(_LENGTH_BOUNDS) + 1 + _WORD_BUCKETS + 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 150_000,
) -> GatedAttention:
    """Train on at most ``max_documents`` documents selected by ``sample_labelled_documents``.

    Only passage features are collected to the driver, for at most ``max_passages`` passages; the
    longest documents are dropped first. Documents without words are ignored. With no labels, the
    model scores 0.5 for every text that contains words.
    """
    sample = sample_labelled_documents(docs, labels, max_documents)
    bags = sample.select(
        "doc_id",
        "label",
        apply_text_udf(_extract_flat_features, "array<float>").alias("bag"),
    )
    bags = materialize(bags.withColumn("size", F.size("bag") / _NUM_FEATURES), "bags")
    sorted_sizes = np.sort(bags.select("size").toArrow()["size"].to_numpy())
    size_cutoff = sorted_sizes[sorted_sizes.cumsum() > max_passages].min(initial=np.inf)
    train_table = (
        bags.filter(F.col("size").between(1, float(size_cutoff) - 1))
        .toArrow()
        .sort_by("doc_id")
    )
    instances = (
        pc.list_flatten(train_table["bag"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    bag_sizes = pc.list_value_length(train_table["bag"]).to_numpy() // _NUM_FEATURES
    return GatedAttention.fit(instances, bag_sizes, train_table["label"].to_numpy())


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``attention`` weight of each passage.

    Text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. The score
    depends only on the text. Null text and text without words have no passages and score 0.

    Every row is returned, including those with a null id, and identical texts get identical scores.
    Empty input produces no rows.
    """
    scored = apply_text_udf(
        partial(_score_batch, model), "score double, attention array<float>"
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _score_batch(model: GatedAttention, texts: pa.Array) -> pa.Array:
    instances, bag_sizes = _encode(texts)
    result = model.run(instances, bag_sizes[bag_sizes > 0])
    scores = np.zeros(len(texts))
    scores[bag_sizes > 0] = result.score.round(9)
    return as_struct_array(
        score=scores,
        attention=as_list_array(result.attention.astype(np.float32), bag_sizes),
    )


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    instances, bag_sizes = _encode(texts)
    return as_list_array(instances.ravel(), bag_sizes * _NUM_FEATURES)


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text."""
    words = TokenizedTexts.of(texts)
    bag_sizes = -(-words.sizes // PASSAGE_WORDS)
    text_indices = sizes_to_segment_ids(bag_sizes)
    starts = (
        words.offsets[text_indices]
        + ranges(0, bag_sizes) * words.sizes[text_indices] // bag_sizes[text_indices]
    )
    passages = TokenizedTexts(
        words.vocabulary, words.ids, np.append(starts, len(words.ids))
    )
    passage_indices = passages.owners
    word_counts = passages.sizes

    length_bins = np.digitize(
        as_numpy(pc.utf8_length(words.vocabulary)), _LENGTH_BOUNDS
    )[words.ids]
    hash_buckets = (words.caseless_hashes() % np.uint64(_WORD_BUCKETS)).view(np.int64)
    histograms = [
        passages.character_counts(),
        segment_histograms(
            passage_indices, length_bins, (len(word_counts), len(_LENGTH_BOUNDS) + 1)
        ),
        segment_histograms(
            passage_indices, hash_buckets, (len(word_counts), _WORD_BUCKETS)
        ),
    ]
    frequencies = [
        histogram / histogram.sum(axis=1, keepdims=True) for histogram in histograms
    ]

    passage_word_keys = passage_indices * len(words.vocabulary) + words.ids
    adjacent_repeats = segment_sums(
        np.diff(passage_word_keys, prepend=-1) == 0, passages.offsets
    )
    total_repeats = segment_sums(
        np.diff(np.sort(passage_word_keys), prepend=-1) == 0, passages.offsets
    )
    features = np.column_stack(
        [
            *frequencies,
            adjacent_repeats / word_counts,
            total_repeats / word_counts,
            word_counts / PASSAGE_WORDS,
        ]
    )
    # The square root stabilises variance, so rare and frequent features have similar sampling noise.
    return np.sqrt(features).astype(np.float32), bag_sizes
