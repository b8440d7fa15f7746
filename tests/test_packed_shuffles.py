"""Test that bit-packing large tables cuts shuffle bytes and preserves rows. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import QUERIES, configured, collect_row_counts
from tests.test_data_movement import count_shuffled_rows
from weathermart.analytics.prices import category_price_index
from weathermart.operators.codebook import Codebook
from weathermart.operators.sizing import BROADCAST_SETTING
from weathermart.plans import sales
from weathermart.sources.scratch import materialize

ENCODED_SHUFFLE_QUERIES = [
    "sink_tables",
    "fact_sales",
    "fact_sales_by_name_and_category",
    "join_product_key",
    "category_price_index",
    "unit_price_outliers",
    "sales_weather",
]


def measure_shuffle_bytes(df: DataFrame) -> list[int]:
    """Execute ``df`` with AQE disabled and return the bytes written by each shuffle."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return [node.metrics().apply("shuffleBytesWritten").value() for node in shuffles]


def force_dictionary_encoding(monkeypatch) -> None:
    monkeypatch.setattr("weathermart.operators.codebook._LEAST_BYTES", 1)


@pytest.fixture(scope="module")
def retail(spark):
    """20,000 sales. A fifth duplicate one row, and some have a null city or a -0.0 unit price."""
    keys = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "if(id % 5 = 0, 1, id) AS id"
    )
    df = keys.selectExpr(
        "array('b', 'Å', '')[int(id % 3)] AS supermarket_name",
        "concat('item ', id % 47) AS product_name",
        "'food' AS category_name",
        "if(id % 2 = 0, 'kg', 'l') AS unit",
        "pmod(hash(id), 900) / 100 - 1 AS price_gbp",
        "array(-0D, 0D, 2.1D, double('inf'))[int(id % 4)] AS price_unit_gbp",
        "DATE '2024-01-01' + pmod(hash(id, 1), 60) AS capture_date",
        "concat('Town ', nullif(pmod(hash(id, 2), 300), 0)) AS City",
    )
    return materialize(df)


@pytest.fixture(scope="module")
def wide(spark):
    """Seven columns that need 10-bit codes, plus a low-cardinality column with nulls and NaN."""
    columns = [
        f"string((id * {step}) % 1000) AS c{step}" for step in (1, 3, 7, 9, 11, 13, 17)
    ]
    edge_case_expr = "array(NULL, double('nan'), -1D, 0D)[int(id % 4)] AS odd"
    return materialize(
        spark.range(0, 2000, numPartitions=2).selectExpr(edge_case_expr, *columns)
    )


def test_codes_span_multiple_packed_columns_and_preserve_sort_order(wide, monkeypatch):
    force_dictionary_encoding(monkeypatch)
    codebook = Codebook.of(wide, wide.columns)
    packed = codebook.pack(wide.withColumn("row", F.to_json(F.struct("*"))))
    assert packed.columns == ["row", "_packed0", "_packed1"]
    assert collect_row_counts(
        codebook.decode(codebook.unpack(packed, wide.columns))
    ) == collect_row_counts(wide)
    sorted_by_code = packed.orderBy(*map(codebook.code, wide.columns)).select("row")
    sorted_by_value = wide.orderBy(wide.columns).select(F.to_json(F.struct("*")))
    assert sorted_by_code.collect() == sorted_by_value.collect()


@pytest.mark.parametrize(("most_values", "limit"), [(999, "1000000"), (1000, "1000")])
def test_high_cardinality_columns_are_not_encoded(
    spark, wide, monkeypatch, most_values, limit
):
    force_dictionary_encoding(monkeypatch)
    monkeypatch.setattr("weathermart.operators.codebook._MOST_VALUES", most_values)
    with configured(spark, {BROADCAST_SETTING: limit}):
        codebook = Codebook.of(wide, ["c1", "odd"])
    assert list(codebook.fields) == ["odd"]
    unpacked = codebook.unpack(codebook.pack(wide), wide.columns)
    assert collect_row_counts(codebook.decode(unpacked)) == collect_row_counts(wide)


@pytest.mark.parametrize("ranges", [4, 16])
def test_packing_preserves_sale_ids_and_reduces_shuffle_bytes(
    retail, monkeypatch, ranges
):
    shuffle_bytes = []

    def materialize_spy(df, label, **options):
        if label == "numbered":
            shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df, label, **options)

    monkeypatch.setattr("weathermart.operators.numbering.materialize", materialize_spy)
    monkeypatch.setattr("weathermart.plans.sales.range_count", lambda _: ranges)
    baseline = sales.deduplicate_with_sale_ids(retail)
    force_dictionary_encoding(monkeypatch)
    packed = sales.deduplicate_with_sale_ids(retail)
    assert (packed.dtypes, collect_row_counts(packed)) == (
        baseline.dtypes,
        collect_row_counts(baseline),
    )
    baseline_bytes, packed_bytes = shuffle_bytes
    assert len(packed_bytes) == len(baseline_bytes)
    assert sum(packed_bytes) < 0.6 * sum(baseline_bytes)


@pytest.fixture(scope="module")
def packed_runs(spark, awkward_dir):
    """Run queries concurrently, mapping each name to a future of (result, max columns packed)."""
    column_counts = ContextVar("widths")
    original_pack = Codebook.pack

    def pack_spy(codebook, df):
        column_counts.get().append(len(codebook.fields))
        return original_pack(codebook, df)

    def run_query(name):
        column_counts.set([0])
        return QUERIES[name](spark, awkward_dir).toArrow(), max(column_counts.get())

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        force_dictionary_encoding(patch)
        patch.setattr(Codebook, "pack", pack_spy)
        return {name: pool.submit(run_query, name) for name in ENCODED_SHUFFLE_QUERIES}


def test_price_index_shuffles_one_row_per_listing_year_and_chains_years(spark):
    # 500 listings that double in price each month of 2023 and 2024, then reappear in January 2026.
    months = spark.range(25).selectExpr("int(if(id = 24, 36, id)) AS n")
    df = (
        spark.range(500)
        .crossJoin(months)
        .selectExpr(
            "'chain' AS supermarket_name",
            "concat('item ', id) AS product_name",
            "'food' AS category_name",
            "'kg' AS unit",
            "pow(2, n) AS price_unit_gbp",
            "add_months(DATE '2023-01-15', n) AS capture_date",
        )
    )
    index_df = category_price_index(materialize(df.coalesce(1)))
    actual = index_df.orderBy("month_start").collect()
    assert [row.matched_listings for row in actual] == [0, *[500] * 23, 0]
    expected = [100 * 2 ** min(n, 23) for n in range(25)]
    assert [row.price_index for row in actual] == pytest.approx(expected)
    assert str(actual[-1].month_start) == "2026-01-01"
    assert count_shuffled_rows(index_df) < 4000
