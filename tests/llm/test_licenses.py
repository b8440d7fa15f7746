"""Tests for exact phrase matching against brute force, and fuzzy matching of edited notices."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    collect_by_doc_id,
    documents,
    make_edge_case_rows,
    prose,
)
from weathermart.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from weathermart.llm.licenses import scan_licenses

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_phrase_spans(text: str | None) -> tuple:
    words = tokenize_license_text(text)
    phrases = [
        (i, tokenize_license_text(template.text))
        for i, template in enumerate(TEMPLATES)
        if template.exact
    ]
    first_words = {phrase[0] for _, phrase in phrases}
    return tuple(
        (start, start + len(phrase), template_id)
        for start, word in enumerate(words)
        if word in first_words
        for template_id, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    )


def test_finds_all_phrase_occurrences(spark, as_if_large):
    rows = [
        (1, "CC BY-NC cc_by_nc\ncc by cc by nc"),
        (1, "CC BY-NC cc_by_nc\ncc by cc by nc"),
        (
            2,
            "Released UNDER the\tMIT License. Apache License, Version 2.0; all rights reserved",
        ),
        (
            3,
            "under the mit the mit license, apache license version 20, écc by nc, cc by nc",
        ),
        (4, "under the MİT license or the GNU General Public License, version 3."),
        (None, "cc by nc"),
        (5, f"{prose(5, 100_000)} under the MIT license"),
        *make_edge_case_rows(),
    ]
    actual = Counter(
        (row.doc_id, row.n_words, tuple(span[:3] for span in row.spans), row.score)
        for row in scan_licenses(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, len(tokenize_license_text(text)), spans, float(bool(spans)))
        for doc_id, text in rows
        for spans in [find_phrase_spans(text)]
    )


def test_edited_notices_are_merged_and_verified(spark):
    words = NOTICE_TEXT_BY_LABEL["mit"].split()
    edited = [
        *words[:10],
        "really",
        "truly",
        *words[10:25],
        *words[26:38],
        "also",
        *words[38:],
    ]
    rows = [
        (1, f"{prose(1, 24)} {' '.join(edited)} {prose(2)}"),
        (2, " ".join(words[:20])),
        (3, " ".join(words[25:] + words[:25])),
        (4, NOTICE_TEXT_BY_LABEL["gpl-2"]),
        (5, NOTICE_TEXT_BY_LABEL["gpl-3"].replace("program", "library")),
        (
            6,
            f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['isc']}",
        ),
    ]
    report = collect_by_doc_id(scan_licenses(documents(spark, rows)))
    (span,) = report[1].spans
    assert (span.start, span.end) == (
        24,
        24 + len(tokenize_license_text(" ".join(edited))),
    )
    assert span.label == "mit" and 0.85 < span.score < 1
    assert [report[n].labels for n in (2, 3, 4, 5)] == [[], [], ["gpl-2"], ["gpl-3"]]
    assert [(s.label, s.score) for s in report[6].spans] == [
        ("bsd", 1),
        ("bsd", 1),
        ("isc", 1),
    ]


def test_rejects_template_with_too_few_words(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])
