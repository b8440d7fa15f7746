"""Test that shuffle volume per sale stays low as product count grows. All data is synthetic."""

import re

import pytest

from tests.support import configured, recorded_plans, collect_row_counts
from tests.test_data_movement import count_shuffled_rows
from tests.test_packed_shuffles import force_dictionary_encoding, measure_shuffle_bytes
from weathermart.operators.codebook import Codebook
from weathermart.operators.large_lookups import join_broadcast_hot_keys
from weathermart.operators.ranges import count_occurrences_in_ranges
from weathermart.operators.rows import count_occurrences
from weathermart.operators.sizing import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from weathermart.plans import star
from weathermart.sources.scratch import materialize

FACT_QUERIES = ["sink_tables", "fact_sales", "fact_sales_by_name_and_category"]


def get_shuffled_columns(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in ``plans``."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def few_products_fit(spark, monkeypatch):
    """Limit product broadcasts to a few rows while still broadcasting other lookups in full."""

    def get_broadcast_limit(df):
        return 500 if "product_name" in df.columns else DEFAULT_BROADCAST_BYTES

    monkeypatch.setattr(
        "weathermart.operators.sizing.broadcast_limit", get_broadcast_limit
    )
    monkeypatch.setattr(
        "weathermart.operators.large_lookups.broadcast_limit", lambda _: 500
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def products(spark):
    """One product with 1,500 variants and 100 with 15 each, about 400 kB when broadcast."""
    df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "concat(repeat('long ', 9), if(id < 1500, 0, id DIV 15)) AS product_name",
        "'food' AS category_name",
        "concat('prod_', id + 101) AS product_id",
    )
    return materialize(df)


@pytest.fixture(scope="module")
def sold(spark):
    """Sales with matching, unmatched and null product names."""
    name_expr = (
        "concat(repeat('long ', 9), nullif(int(sqrt(id * 80)), 150)) AS product_name"
    )
    df = spark.range(0, 500, numPartitions=2).selectExpr(
        name_expr, "'food' AS category_name", "id"
    )
    return materialize(df)


@pytest.mark.parametrize(("limit", "stay"), [("100000", True), ("10000", False)])
def test_join_avoids_shuffle_when_grouped_variants_fit(
    spark, products, sold, limit, stay
):
    join_keys = list(star.NAME_AND_CATEGORY)
    expected = sold.join(products, join_keys)
    conf = {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, conf):
        joined = star.join_product_key(sold, products, join_keys)
        assert (joined.dtypes, collect_row_counts(joined)) == (
            expected.dtypes,
            collect_row_counts(expected),
        )
        assert (count_shuffled_rows(joined) == 0) == stay


def test_hot_key_selection_does_not_shuffle_product_names(spark, products, sold):
    conf = {BROADCAST_SETTING: "200000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, conf):
        with recorded_plans() as plans:
            joined = join_broadcast_hot_keys(
                sold, products, ["product_name", "category_name"]
            )
        assert collect_row_counts(joined) == collect_row_counts(
            sold.join(products, ["product_name", "category_name"])
        )
        assert 0 < count_shuffled_rows(joined) < products.count()
    shuffled_columns = get_shuffled_columns(plans)
    assert shuffled_columns
    assert not any("product_name" in columns for columns in shuffled_columns)


def test_small_files_are_coalesced_within_sort_memory_limit(spark, monkeypatch):
    force_dictionary_encoding(monkeypatch)
    cores = spark.sparkContext.defaultParallelism
    columns = ["sha1(string(id % 500)) AS product_name", "id % 7 AS day"]

    def measure_total_bytes(num_files: int) -> int:
        df = materialize(
            spark.range(0, 3000 * cores, numPartitions=num_files).selectExpr(*columns)
        )
        counts_df = count_occurrences_in_ranges(
            df, df.columns, 4, Codebook.of(df, ["day"])
        )
        assert collect_row_counts(counts_df) == collect_row_counts(
            count_occurrences(df)
        )
        return sum(measure_shuffle_bytes(counts_df))

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        baseline_bytes = measure_total_bytes(cores)
        assert measure_total_bytes(6 * cores) < 1.2 * baseline_bytes
        monkeypatch.setattr("weathermart.operators.sizing._SORT_BYTES", 10_000)
        assert measure_total_bytes(6 * cores) > 2 * baseline_bytes
