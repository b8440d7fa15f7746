"""Test quality metrics against brute force, and filtering on synthetic and corrupted text."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    COMMON_WORDS,
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import collect_row_counts
from weathermart.llm.quality_rules import (
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)

GERMAN_WORDS = "der die und den von zu das mit sich des".split()
LOW_QUALITY_TEXTS = {
    100: prose(100).upper(),
    101: prose(101).replace(" ", "### "),
    102: " ".join(
        word for word in prose(102, 400).split() if word.lower() not in COMMON_WORDS
    ),
    103: " ".join(str(n * 7919) for n in range(100)),
}
ROWS = [
    *((n, prose(n, 10 + 15 * n)) for n in range(20)),
    *((n, prose(n, 150, GERMAN_WORDS)) for n in range(20, 40)),
    *LOW_QUALITY_TEXTS.items(),
]


def counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    lang = F.when(F.col("doc_id").between(20, 39), "de").when(
        F.col("doc_id") == 100, "rare"
    )
    return fit_language_profiles(
        documents(spark, ROWS + make_edge_case_rows()[:-1]).withColumn("lang", lang), 10
    )


def test_jensen_shannon_distance_matches_known_values():
    histograms = np.array([[5, 5, 0], [0, 0, 3], [4, 0, 0]])
    distances = jensen_shannon_distance(histograms, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_profiles_contain_common_words_of_each_frequent_language(references):
    words_by_language = {
        profile.language: profile.common_words for profile in references
    }
    assert words_by_language == {"": sorted(COMMON_WORDS), "de": sorted(GERMAN_WORDS)}


def test_counts_match_brute_force(spark, references):
    phrase = "a b c d e "
    rows = [
        (1, phrase * 2 + prose(1, 40)),
        (2, phrase * 2 + prose(1, 39)),
        (3, "x x x x x x"),
        (4, "<b>\n \n \n<b>\n<b> \n#1 & 5%|$*\n<b>"),
        (5, phrase),
        *make_edge_case_rows(),
    ]
    report = evaluate_quality(documents(spark, rows), references).collect()
    assert Counter(row[:7] for row in report) == Counter(
        (i, *counts(text)) for i, text in rows
    )
    assert not any(row.kept for row in report if row.base_failed)


def test_keeps_prose_and_rejects_low_quality_text(spark, references):
    report = collect_by_doc_id(evaluate_quality(documents(spark, ROWS), references))
    assert {doc_id for doc_id, row in report.items() if not row.kept} == set(
        LOW_QUALITY_TEXTS
    )
    assert not any(row.base_failed for row in report.values())
    assert {report[n].language for n in range(20, 40)} == {"de"}
    assert report[102].character_distance < 0.1 < 0.3 < report[102].word_distance


def test_short_texts_skip_histogram_checks(spark, references):
    row = evaluate_quality(
        documents(spark, [(1, "1 2 3 4 5 6 7 8 9 10")]), references
    ).first()
    assert row.kept
    assert (row.language, row.character_distance, row.word_distance) == (
        None,
        None,
        None,
    )


def test_drop_low_quality_returns_passing_rows_unchanged(spark, references):
    filtered_df = drop_low_quality(
        documents(spark, [*ROWS, ROWS[0], (None, None)]), references
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        documents(spark, [*ROWS[:40], ROWS[0]])
    )


def test_only_count_rules_apply_without_language_profiles(spark):
    report = collect_by_doc_id(
        evaluate_quality(
            documents(spark, [(1, LOW_QUALITY_TEXTS[100]), (2, "short")]), []
        )
    )
    assert (report[1].kept, report[2].kept) == (True, False)


def test_raises_when_max_languages_is_exceeded(spark):
    docs_df = documents(spark, ROWS).withColumn("lang", F.col("doc_id"))
    with pytest.raises(ValueError, match="more than 5 languages"):
        fit_language_profiles(docs_df, min_documents=1, max_languages=5)
