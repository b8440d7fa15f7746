"""Filter out documents whose character or common-word distribution matches no known language.

A profile is fitted for each language in the corpus. Each document is then compared with the
closest profile using the Jensen-Shannon distance of two histograms: character classes, and the
language's most common short words versus all other words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from weathermart.llm.batches import (
    as_numpy,
    as_struct_array,
    segment_histograms,
    map_text_batches,
    apply_text_udf,
)
from weathermart.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from weathermart.llm.words import CHARACTER_CLASSES, TokenizedTexts
from weathermart.sources.scratch import materialize

_CLASSES = (*CHARACTER_CLASSES, "space")
# Shares are binned to the nearest thousandth, so their median is a simple aggregation.
_SHARE_BINS = 1000
# Value of the "step" (bin) column that marks a histogram row as a word count.
_WORD_BIN_SENTINEL = -1
# The words that identify a language are short. Longer words are all counted under the term "",
# which keeps nearly all of the corpus vocabulary out of the shuffle.
_COMMON_WORD_LETTERS = 5
_HISTOGRAM_COLUMNS = ["language", "term", "step", "n"]
_QUALITY_RESULT_FIELDS = (
    *(f"{name} bigint" for name in COUNT_COLUMNS),
    "base_failed boolean, kept boolean, language string",
    "character_distance double, word_distance double",
)


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language. The last of ``word_shares`` is all other words."""

    language: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 to 1."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_character_distance: float = 0.15
    max_word_distance: float = 0.28
    # Histograms with fewer characters or words are unreliable, so their check is skipped.
    min_histogram_characters: int = 120
    min_histogram_words: int = 30
    # Short texts deviate from their language by chance. The thresholds are relaxed by this
    # multiple of the expected sampling noise.
    noise_allowance: float = 1.5


def fit_language_profiles(
    docs: DataFrame,
    num_common_words: int = 20,
    min_documents: int = 10,
    max_languages: int = 512,
) -> list[LanguageProfile]:
    """Fit a profile for each value of ``lang``, using all of its documents that contain words.

    Each character class's share is the median across documents, which is robust to junk in fewer
    than half of them. A null or missing ``lang`` column is treated as the language ``""``.
    Languages with fewer than ``min_documents`` documents are skipped, since a few junk texts could
    dominate the profile. Raises ``ValueError`` for more than ``max_languages`` languages, because
    the profiles are shipped to every task.
    """
    lang_col = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts_df = docs.select(F.coalesce(lang_col, F.lit("")).alias("language"), "text")
    partial_histograms = map_text_batches(
        texts_df,
        _build_batch_histograms,
        "language string, term string, step bigint, n bigint",
    )
    histograms = partial_histograms.groupBy("language", "term", "step").agg(
        F.sum("n").alias("n")
    )
    histograms = materialize(histograms, "language-tallies")

    def select_for_class(class_name: str, column: str) -> Column:
        return F.when(
            (F.col("term") == class_name) & (F.col("step") != _WORD_BIN_SENTINEL),
            F.col(column),
        )

    medians = [
        F.percentile(select_for_class(name, "step"), 0.5, F.col("n"))
        for name in _CLASSES
    ]
    language_stats = (
        histograms.groupBy("language")
        .agg(
            F.array(*medians).alias("medians"),
            F.sum(select_for_class("space", "n")).alias("documents"),
            F.sum(F.when(F.col("step") == _WORD_BIN_SENTINEL, F.col("n"))).alias(
                "words"
            ),
        )
        .where((F.col("documents") >= min_documents) & (F.col("words") > 0))
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"the column lang holds more than {max_languages} languages")

    top_words: dict[str, dict[str, int]] = {row.language: {} for row in language_stats}
    word_counts = histograms.where(
        (F.col("step") == _WORD_BIN_SENTINEL) & (F.col("term") != "")
    )
    word_counts = word_counts.where(F.col("language").isin(list(top_words)))
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("n"), "term")
    )
    for row in (
        word_counts.withColumn("rank", rank)
        .where(F.col("rank") <= num_common_words)
        .collect()
    ):
        top_words[row.language][row.term] = row.n
    return [
        _build_language_profile(row, top_words[row.language]) for row in language_stats
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and diagnostic columns.

    ``base_failed`` flags texts with too few words or too many repeated words, which includes all
    null or empty texts. These rows are never kept. The diagnostics are the closest ``language``
    (ties are broken by name), ``character_distance`` and ``word_distance``. A distance is null, and
    its check passes, when the text is too short or there are no reference profiles. The row's own
    ``lang`` is not used.

    Long texts are evaluated in full. Every input row is returned, including duplicates and rows
    with a null id. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _build_quality_column(references, rules).alias("v")
    ).select("doc_id", "v.*")


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return docs.where(_build_quality_column(references, rules)["kept"])


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of ``counts`` to the distribution ``shares``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + shares) / 2) - (entropy(observed) + entropy(shares)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _build_language_profile(stats: Row, word_counts: dict[str, int]) -> LanguageProfile:
    class_medians = np.array(stats.medians)
    words = sorted(word_counts)
    counts = np.array(
        [
            *(word_counts[word] for word in words),
            stats.words - sum(word_counts.values()),
        ]
    )
    class_shares = class_medians / max(class_medians.sum(), 1)
    return LanguageProfile(stats.language, class_shares, words, counts / stats.words)


def _build_quality_column(
    references: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    return apply_text_udf(
        partial(_evaluate_batch, references, rules), ", ".join(_QUALITY_RESULT_FIELDS)
    )


def _evaluate_batch(
    references: Sequence[LanguageProfile], rules: QualityRules, texts: pa.Array
) -> pa.Array:
    tokenized = TokenizedTexts.of(texts)
    counts = compute_text_counts(texts, tokenized)
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeated_percent * counts["n_words"]
    )
    base_failed = is_repetitive | (counts["n_words"] < rules.min_words)

    best_language = np.full(len(texts), None)
    best_ratio = np.full(len(texts), np.inf if references else 0.0)
    best_distances = np.full((2, len(texts)), np.nan)
    for language, distances, ratio in _iter_profile_distances(
        texts, tokenized, references, rules
    ):
        is_closer = ratio < best_ratio
        best_language[is_closer], best_ratio[is_closer] = language, ratio[is_closer]
        best_distances[:, is_closer] = distances[:, is_closer]
    return as_struct_array(
        **counts,
        base_failed=base_failed,
        kept=~base_failed & (best_ratio <= 1),
        language=pa.array(
            best_language, pa.string(), mask=np.isnan(best_distances).all(axis=0)
        ),
        character_distance=pa.array(best_distances[0], from_pandas=True),
        word_distance=pa.array(best_distances[1], from_pandas=True),
    )


def _iter_profile_distances(
    texts: pa.Array,
    tokenized: TokenizedTexts,
    references: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each language with both distances per text and the larger distance/threshold ratio."""

    def compare_histograms(
        counts: np.ndarray, shares: np.ndarray, min_count: int, threshold: float
    ) -> np.ndarray:
        has_min_count = counts.sum(axis=1) >= max(min_count, 1)
        distance = np.where(
            has_min_count, jensen_shannon_distance(counts, shares), np.nan
        )
        # Expected divergence of a sample of this many words drawn from the language itself.
        noise = (len(shares) - 1) / (8 * np.log(2) * np.maximum(tokenized.sizes, 1))
        return np.stack(
            [distance, distance / np.sqrt(threshold**2 + rules.noise_allowance * noise)]
        )

    class_counts = _count_character_classes(texts, tokenized)
    stripped = tokenized.stripped()
    lower_vocab = pc.utf8_lower(stripped.vocabulary)
    text_indices = stripped.owners
    for profile in references:
        other_bin = len(profile.common_words)
        bins = pc.index_in(
            lower_vocab, pa.array(profile.common_words, lower_vocab.type)
        ).fill_null(other_bin)
        word_counts = segment_histograms(
            text_indices, as_numpy(bins)[stripped.ids], (len(texts), other_bin + 1)
        )
        class_result = compare_histograms(
            class_counts,
            profile.class_shares,
            rules.min_histogram_characters,
            rules.max_character_distance,
        )
        word_result = compare_histograms(
            word_counts,
            profile.word_shares,
            rules.min_histogram_words,
            rules.max_word_distance,
        )
        distances, ratios = np.stack([class_result, word_result], axis=1)
        yield profile.language, distances, np.nan_to_num(ratios).max(axis=0)


def _count_character_classes(texts: pa.Array, tokenized: TokenizedTexts) -> np.ndarray:
    non_space_counts = tokenized.character_counts()
    return np.column_stack(
        [
            non_space_counts,
            as_numpy(pc.utf8_length(texts)) - non_space_counts.sum(axis=1),
        ]
    )


def _build_batch_histograms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count, per language, the documents in each class's share bins and each word's occurrences."""
    histograms = [
        pa.record_batch(
            [pa.repeat(language, len(counts)), terms, bins, counts], _HISTOGRAM_COLUMNS
        )
        for language in batch["language"].unique()
        for terms, bins, counts in _iter_term_counts(
            batch["text"].filter(pc.equal(batch["language"], language))
        )
    ]
    return pa.concat_batches(histograms)


def _iter_term_counts(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    tokenized = TokenizedTexts.of(texts)
    class_counts = _count_character_classes(texts, tokenized)[tokenized.sizes > 0]
    for class_name, shares in zip(_CLASSES, class_counts.T / class_counts.sum(axis=1)):
        bins, counts = np.unique(
            np.rint(_SHARE_BINS * shares).astype(np.int64), return_counts=True
        )
        yield pa.repeat(class_name, len(counts)), bins, counts
    stripped = tokenized.stripped()
    is_short = pc.less_equal(pc.utf8_length(stripped.vocabulary), _COMMON_WORD_LETTERS)
    terms = pc.utf8_lower(
        pc.if_else(is_short, stripped.vocabulary, "")
    ).dictionary_encode()
    term_counts = np.bincount(as_numpy(terms.indices)[stripped.ids])
    used_ids = np.flatnonzero(term_counts)
    yield terms.dictionary.take(used_ids), np.full(
        len(used_ids), _WORD_BIN_SENTINEL
    ), term_counts[used_ids]
