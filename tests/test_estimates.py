"""Test that sketches and samples stay within their stated error bounds of the exact results."""

import math

import numpy as np
import pytest

from tests.support import run_sql_definition_as_pandas, run_queries, run_sql
from weathermart.definitions import build_sql_definition

APPROXIMATE_QUERIES = [
    "stratified_sales_sample",
    "approx_spend_quantiles",
    "approx_source_cardinality",
    "approx_products_per_city",
    "approx_frequent_products",
]


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, medium_dir):
    cases = [
        (name, directory)
        for name in APPROXIMATE_QUERIES
        for directory in (awkward_dir, medium_dir)
    ]
    return run_queries(spark, cases)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(runs, data_dir):
    return lambda name: runs[name, data_dir].result().to_pandas()


def test_source_cardinality(result, data_dir):
    profile_df = result("approx_source_cardinality")
    assert len(profile_df) == 16
    for source, column, non_null_count, estimate in profile_df.values:
        select_clause = (
            f"SELECT count({column}) AS filled, count(DISTINCT {column}) AS exact"
        )
        (expected,) = run_sql(data_dir, f"{select_clause} FROM {source}").to_pylist()
        assert non_null_count == expected["filled"]
        assert estimate == pytest.approx(
            expected["exact"], rel=0.05, abs=2 if non_null_count else 0
        )


def test_products_per_city(result, data_dir):
    exact_df = run_sql(
        data_dir,
        f"""SELECT city_clean, date_trunc('month', capture_date)::DATE AS month_start,
                   count(DISTINCT product_name) AS products
            FROM ({build_sql_definition("distinct_sales")}) GROUP BY CUBE (city_clean, month_start)""",
    ).to_pandas()
    merged_df = result("approx_products_per_city").merge(
        exact_df, how="outer", validate="1:1"
    )
    abs_error = (merged_df.approx_products - merged_df.products).abs()
    assert (abs_error <= np.maximum(2, 0.05 * merged_df.products)).all()


def test_spend_quantiles(result, data_dir):
    group_cols = ["category_name", "rain_category"]
    prices = (
        run_sql_definition_as_pandas(data_dir, "join_sales_weather")
        .groupby(group_cols)
        .price_gbp
    )
    quantiles_df = result("approx_spend_quantiles").sort_values("pct")
    assert len(quantiles_df) == 6 * prices.ngroups
    assert quantiles_df.groupby(group_cols).approx_price.is_monotonic_increasing.all()
    for category, rain, pct, transactions, price in quantiles_df.values:
        group_prices = prices.get_group((category, rain))
        assert transactions == len(group_prices)
        assert price in group_prices.values
        assert 100 * (group_prices < price).mean() <= pct + 0.5
        assert 100 * (group_prices <= price).mean() >= pct - 0.5


def test_frequent_products(result, data_dir):
    exact_df = run_sql(
        data_dir,
        """SELECT supermarket_name, product_name, count(*) AS sold,
                  sum(sold) OVER (PARTITION BY supermarket_name)::BIGINT AS total
           FROM retail_transactions WHERE supermarket_name IS NOT NULL AND product_name IS NOT NULL
           GROUP BY supermarket_name, product_name""",
    ).to_pandas()
    merged_df = exact_df.merge(
        result("approx_frequent_products"), how="outer", validate="1:1"
    )
    is_reported = merged_df.approx_rows.notna()
    assert is_reported[merged_df.sold >= 0.01 * merged_df.total].all()
    reported_df = merged_df[is_reported]
    assert (reported_df.sold >= 0.005 * reported_df.total).all()
    assert (reported_df.supermarket_rows == reported_df.total).all()
    assert (
        (reported_df.approx_rows - reported_df.sold).abs() <= 0.005 * reported_df.total
    ).all()


def test_stratified_sample_is_representative_of_silver(result, data_dir):
    silver_df = run_sql_definition_as_pandas(data_dir, "sales_weather")
    sample_df = result("stratified_sales_sample")
    assert (
        len(sample_df.merge(silver_df))
        == len(sample_df)
        == sample_df.transc_id.nunique()
    )

    strata = ["category_name", "temp_category", "rain_category"]
    stratum_sizes = silver_df.groupby(strata).size()
    stratum_weights = sample_df.groupby(strata).sample_weight
    assert stratum_weights.size().to_dict() == (-(-stratum_sizes // 100)).to_dict()
    assert stratum_weights.sum().to_dict() == pytest.approx(stratum_sizes.to_dict())

    def compute_share_error(column: str):
        weights = sample_df.groupby(column).sample_weight.sum()
        return weights.sub(
            silver_df.groupby(column).size(), fill_value=0
        ).sort_index() / len(silver_df)

    assert compute_share_error("city_clean").abs().max() <= 3 / math.sqrt(
        len(sample_df)
    )
    assert compute_share_error("capture_date").cumsum().abs().max() <= 3 / math.sqrt(
        len(sample_df)
    )
