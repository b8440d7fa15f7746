"""Tests for detecting verbatim and re-parameterised benchmark items. All items are synthetic."""

from collections import Counter

import pytest

from tests.llm.corpus import collect_by_doc_id, documents, make_edge_case_rows, prose
from tests.support import collect_row_counts
from weathermart.llm.decontamination import drop_contaminated, find_contamination

QUESTION_TEMPLATE = (
    "{0} walks {2} {5} to the market and then {1} walks {3} {5} to the harbour. How much farther"
    " than {4} does {1} have to walk on that afternoon?"
)
QUESTION_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", 12, 30, "Alice", "miles")
PROSE_ITEM = prose(50, 48)
BENCHMARK = [
    (1, QUESTION_ITEM),
    (2, PROSE_ITEM),
    (3, PROSE_ITEM),
    (4, "why is seawater salty"),
    (5, "3 1 4 1 5 9 2 6 5 3 5 8 9 7"),
    (6, "the"),
    (7, None),
    (8, "If Zoe buys 3 meters of rope for 12 dollars, what does each meter cost?"),
    (None, prose(51, 20)),
]
CASES = {
    "verbatim": QUESTION_ITEM,
    "shouted": QUESTION_ITEM.upper().replace(" ", "!! "),
    "lower case": QUESTION_ITEM.lower().replace(" ", "\n"),
    "new values": QUESTION_TEMPLATE.format(
        "Priya", "Tom", "seven", "1,250.5", "Priya", "km"
    ),
    "one name split": QUESTION_TEMPLATE.format("Priya", "Tom", 7, 9, "Zoe", "km"),
    "two names merged": QUESTION_TEMPLATE.format("Tom", "Tom", 7, 9, "Tom", "km"),
    "wrong types": "If 4 buys Tom 9 of rope for Paris 2, what does each 5 cost?",
    "right types": "If Tom buys 4 feet of rope for nine euros, what does each foot cost?",
    "passage": " ".join(PROSE_ITEM.split()[10:25]),
    "fragment": " ".join(PROSE_ITEM.split()[10:18]),
    "interrupted": " aside ".join(
        " ".join(PROSE_ITEM.split()[start : start + 8]) for start in range(0, 48, 8)
    ),
    "short item": "Why is seawater salty?",
    "same figures": "3 1 4 1 5 9 2 6 5 3 5 8 9 7",
    "other figures": "2 7 1 7 8 0 4 6 8 2 8 9 0 3",
    "item without id": prose(51, 20),
    "clean": "",
}
CASE_IDS = {name: doc_id for doc_id, name in enumerate(CASES)}
ROWS = [
    (CASE_IDS[name], f"{prose(CASE_IDS[name])} {text} {prose(99)}")
    for name, text in CASES.items()
]
ROWS += [
    *make_edge_case_rows(),
    (None, QUESTION_ITEM),
    (800, f"{prose(800, 400_000)} {QUESTION_ITEM}"),
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(BENCHMARK, "item_id bigint, text string")


@pytest.fixture(scope="module")
def report(spark, items):
    return find_contamination(documents(spark, ROWS), items).collect()


@pytest.fixture(scope="module")
def verdict(report):
    return lambda case: next(row for row in report if row.doc_id == CASE_IDS[case])


@pytest.mark.parametrize("case", ["verbatim", "shouted", "lower case"])
def test_detects_copies_regardless_of_case_and_punctuation(verdict, case):
    assert verdict(case)[1:] == (True, 1, 1, 1.0, False)


def test_detects_consistently_reparameterised_items(verdict):
    assert verdict("new values")[1:] == (True, 1, 1, 1.0, True)
    assert verdict("right types")[1:] == (True, 1, 8, 1.0, True)


@pytest.mark.parametrize(
    "case",
    [
        "one name split",
        "two names merged",
        "wrong types",
        "fragment",
        "other figures",
        "clean",
    ],
)
def test_non_matching_texts_are_not_flagged(verdict, case):
    assert verdict(case)[1:] == (False, 0, None, 0.0, False)


def test_detects_partial_matches_and_short_or_duplicate_items(verdict):
    assert verdict("passage")[1:5] == (True, 1, 2, 15 / 48)
    assert verdict("interrupted")[1:5] == (True, 1, 2, 1.0)
    assert verdict("short item").item_id == 4
    assert verdict("same figures").item_id == 5
    assert verdict("item without id")[1:4] == (True, 1, None)


def test_every_row_is_reported_and_scanned_without_truncation(report):
    assert Counter(row.doc_id for row in report) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    flagged_edge_case_ids = [
        row.doc_id
        for row in report
        if row.contaminated and row.doc_id not in CASE_IDS.values()
    ]
    assert Counter(flagged_edge_case_ids) == Counter([None, 800])


def test_drop_contaminated_removes_flagged_rows(spark, as_if_large, items, report):
    flagged_ids = {row.doc_id for row in report if row.contaminated} - {None}
    clean_rows = [
        row for row in ROWS if row[0] not in flagged_ids and row[1] != QUESTION_ITEM
    ]
    filtered_df = drop_contaminated(documents(spark, ROWS), items)
    assert collect_row_counts(filtered_df) == collect_row_counts(
        documents(spark, clean_rows)
    )


def test_empty_benchmark_flags_nothing(spark, items):
    report = collect_by_doc_id(
        find_contamination(documents(spark, ROWS[:2]), items.limit(0))
    )
    assert [row.contaminated for row in report.values()] == [False, False]
