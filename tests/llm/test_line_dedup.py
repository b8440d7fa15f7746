"""Tests for line deduplication against brute force, with both a large and a saturated filter."""

from collections import Counter

import pytest

from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, prose
from tests.support import collect_row_counts
from weathermart.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    suspected_lines,
    build_duplicate_line_filter,
)

ROWS = [
    (5, "Shared footer line\nown words of five\nshared footer line"),
    (7, " \tSHARED footer line\r\nnine char\nÉlan of a line\n\nshared footer line"),
    (8, "nine char\nélan of a line\n😀😀😀😀😀😀😀😀😀\n0123456789"),
    (9, "😀😀😀😀😀😀😀😀😀\n0123456789\n"),
    (10, "shared footer line"),
    (10, "shared footer line"),
    (11, "only here, but twice\nonly here, but twice\n shared footer line"),
    (None, "shared footer line\nwithout any id"),
    (None, "without any id"),
    (999, prose(1100, 2000)),
    *make_edge_case_rows(),
]


def dedup_lines_brute_force(rows):
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def nulls_last_key(doc_id: int | None) -> float:
        return float("inf") if doc_id is None else doc_id

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 8])
def test_report_matches_brute_force(spark, max_filter_bytes):
    report = dedup_lines(documents(spark, ROWS), max_filter_bytes=max_filter_bytes)
    assert collect_row_counts(report) == Counter(dedup_lines_brute_force(ROWS))


def test_preserves_other_columns_and_null_texts(spark, as_if_large):
    docs = documents(spark, ROWS)
    pairs = zip(ROWS, dedup_lines_brute_force(ROWS))
    expected = [(doc_id, text and result[1]) for (doc_id, text), result in pairs]
    assert collect_row_counts(drop_repeated_lines(docs)) == collect_row_counts(
        documents(spark, expected)
    )


def test_filter_has_low_false_positive_rate(spark):
    rows = [
        (n, f"a line of its own {n}\na line of a pair {n // 2}") for n in range(4000)
    ]
    docs = documents(spark, rows)
    candidates = suspected_lines(
        docs, build_duplicate_line_filter(docs, 10, 1 << 20), 10
    )
    counts_by_line = Counter(row.line for row in candidates.collect())
    assert counts_by_line[1] == 4000
    assert counts_by_line[0] < 40


def test_line_shared_by_all_documents_is_kept_once(spark, as_if_large):
    rows = [(n, f"the same long footer\nline number {n}") for n in range(3000)]
    report = dedup_lines(documents(spark, rows))
    assert collect_row_counts(report) == Counter(dedup_lines_brute_force(rows))
