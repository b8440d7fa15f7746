"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import (
    assert_tables_equal,
    configured,
    run_sql_definition,
    recorded_plans,
)
from weathermart.llm import queries
from weathermart.llm.__main__ import main

PER_DOCUMENT_QUERIES = [
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.pseudonymised_documents,
    queries.repeated_lines,
    queries.license_labels,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *PER_DOCUMENT_QUERIES,
    queries.formatted_chats,
    queries.packed_sequences,
]
EDGE_CASE_ROWS = make_edge_case_rows()[:-1]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, medium_dir) -> dict[str, str]:
    empty_path = tmp_path_factory.mktemp("no-corpus")
    edge_case_path = tmp_path_factory.mktemp("odd-corpus")
    for name in ("documents", "labels", "benchmark", "conversations"):
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        pq.write_table(table.slice(0, 0), empty_path / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "documents":
            rows = [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS]
        table = pa.Table.from_pylist([*rows, {}], table.schema)
        for extra_column in [*CONFLICTING_COLUMN_NAMES, "label", "held_out"]:
            table = table.append_column(
                extra_column, pa.repeat(extra_column, len(table))
            )
        pq.write_table(table, edge_case_path / f"{name}.parquet")
    return {
        "delivered": medium_dir,
        "odd": str(edge_case_path),
        "empty": str(empty_path),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    def run_query(query, tables: str) -> pa.Table:
        return query(spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            case: pool.submit(run_query, *case)
            for case in product(ALL_QUERIES, folders)
        }
    return lambda query, tables="delivered": futures[query, tables].result()


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_schema_is_stable_for_empty_and_edge_case_tables(result, query):
    assert result(query, "empty").num_rows == 0
    assert result(query, "odd").num_rows > 0
    assert (
        result(query, "empty").schema
        == result(query, "odd").schema
        == result(query).schema
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
@pytest.mark.parametrize("tables", ["delivered", "odd"])
def test_returns_one_row_per_document(result, folders, query, tables):
    ids = pq.read_table(f"{folders[tables]}/documents.parquet")["doc_id"]
    assert result(query, tables)["doc_id"].sort().equals(ids.sort())


@pytest.mark.parametrize("tables", ["delivered", "odd"])
def test_repeated_lines_matches_sql_definition(result, folders, tables):
    expected = run_sql_definition(folders[tables], "repeated_lines")
    assert_tables_equal(result(queries.repeated_lines, tables), expected)


@pytest.mark.parametrize(
    "query, label, fold, folds, threshold",
    [
        (queries.quality_scores, "quality", 2, 4, 0.7),
        (queries.toxicity_scores, "toxic", 0, 5, 0.5),
    ],
)
def test_held_out_accuracy(result, medium_dir, query, label, fold, folds, threshold):
    rows = (
        result(query).to_pandas().merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    )
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % n) % folds == fold for n in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= threshold)).all()
    assert (rows.predicted == rows[label])[rows.held_out].mean() > 0.95


@pytest.mark.parametrize(
    "query",
    [queries.formatted_chats, queries.pseudonymised_documents, queries.license_labels],
)
def test_plans_have_no_python_udfs_or_cartesian_joins(spark, folders, query):
    with recorded_plans() as plans:
        query(spark, folders["odd"]).toArrow()
    assert len(plans) > 1
    for plan, node in product(
        plans, ["Python", "Pandas", "InArrow", "Cartesian", "NestedLoop"]
    ):
        assert node not in plan


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, result, medium_dir, tmp_path, query, label, fold, folds
):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    labels[label] ^= pd.Series(
        [zlib.crc32(b"%d" % n) % folds == fold for n in labels.doc_id]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    texts = pd.read_parquet(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    texts[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    scores = query(spark, str(tmp_path)).select("doc_id", "score").toArrow()
    assert_tables_equal(scores, result(query).select(["doc_id", "score"]))


def test_cli_writes_base_phrase_matches_and_all_license_labels(spark, tmp_path):
    texts = ["CC BY-NC. All rights reserved, or under the MIT license; cc by nc", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    main(["license_labels", f"--data={tmp_path}", f"--output={tmp_path / 'found'}"])
    rows = pq.read_table(tmp_path / "found").sort_by("doc_id").to_pylist()
    assert [tuple(row.values()) for row in rows] == [
        (1, 14, 3, 0, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_cli_requires_configured_secret_to_write_pseudonymised_documents(
    spark, tmp_path
):
    # The email address and secret key are dummy values.
    table = pa.table({"doc_id": [1], "text": ["write to jo@example.com"]})
    pq.write_table(table, tmp_path / "documents.parquet")
    argv = [
        "pseudonymised_documents",
        f"--data={tmp_path}",
        f"--output={tmp_path / 'safe'}",
    ]
    with pytest.raises(SystemExit):
        main(argv)
    assert not (tmp_path / "safe").exists()
    with configured(spark, {queries.SECRET_SETTING: "made up"}):
        main(argv)
    assert pq.read_table(tmp_path / "safe")["kinds"].to_pylist() == [["email"]]


def test_fingerprints_have_sixteen_hexadecimal_digits(result):
    hex_fingerprints = result(queries.near_duplicates, "odd").to_pandas().fingerprint
    assert hex_fingerprints.str.fullmatch("[0-9a-f]{16}").all()
    assert "0" * 16 in set(hex_fingerprints)


def test_each_stage_removes_expected_documents_and_lines(spark, medium_dir):
    benchmark_text = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][2].as_py()
    footer = "A footer that many pages share"
    rows = [
        *((n, f"{prose(n, 400)}\n{footer}") for n in range(20)),
        (20, prose(20).upper().replace(" ", "$$ ")),
        (21, None),
        (22, prose(5, 400).replace(" ", "  ", 1)),
        (23, f"{prose(23, 400)} {benchmark_text}"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    expected_dtypes = docs.dtypes
    remaining_ids = set(range(24))
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, docs, medium_dir).toArrow()
        docs = spark.createDataFrame(table)
        assert docs.dtypes == expected_dtypes
        removed_ids.append(remaining_ids - set(table["doc_id"].to_pylist()))
        remaining_ids -= removed_ids[-1]
    assert removed_ids == [{20, 21}, set(), {22}, {23}]
    assert [row.doc_id for row in docs.collect() if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir)
    assert {row.doc_id for row in packed.collect()} == remaining_ids
