"""Test that shuffle and I/O optimisations move less data with identical results. Data is synthetic."""

import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import configured, get_physical_plan, collect_row_counts
from weathermart.audits.publishing import run_publish_checks
from weathermart.audits.sources import build_climate_report
from weathermart.jobs.crosswalk import RefreshSnapshot, build_key_crosswalk
from weathermart.models.product_links import with_matched_names
from weathermart.operators.large_lookups import (
    join_broadcast_hot_keys,
    join_bloom_filtered,
)
from weathermart.operators.ranges import count_occurrences_in_ranges
from weathermart.operators.rows import count_occurrences
from weathermart.operators.sizing import BROADCAST_SETTING
from weathermart.plans import star
from weathermart.plans.sales import clean_sales
from weathermart.sources.feeds import Sources
from weathermart.sources.scratch import materialize
from weathermart.sources.sinks import sink_parquet


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` with AQE disabled and return the total number of shuffle records written."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.fixture
def small_broadcasts(spark):
    thresholds = {
        BROADCAST_SETTING: "30000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, thresholds):
        yield


@pytest.fixture(scope="module")
def retail(spark):
    """Build 20,000 distinct sales over 60 days, skewed so 20 of 2,000 products make up 90%."""
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "concat('chain ', id % 3) AS supermarket_name",
        "concat('item ', if(id % 10 = 0, id DIV 10, id DIV 10 % 20)) AS product_name",
        "'food' AS category_name",
        "'kg' AS unit",
        "id / 100 AS price_gbp",
        "2D AS price_unit_gbp",
        "DATE '2024-01-01' + int(id DIV 7 % 60) AS capture_date",
        "concat('Town ', id % 11) AS city",
    )
    return materialize(df)


def test_duplicate_count_uses_one_range_shuffle_that_skips_hot_rows(spark):
    exprs = ["if(id % 2 = 0, 7, id % 1000) AS key", "if(id % 3 = 0, -0D, 0D) AS price"]
    df = materialize(spark.range(0, 20_000, numPartitions=4).selectExpr(*exprs))
    counts_df = count_occurrences_in_ranges(df, df.columns, 4).orderBy(df.columns)
    assert collect_row_counts(counts_df) == collect_row_counts(count_occurrences(df))
    assert count_shuffled_rows(counts_df) < 10_100
    assert len(re.findall(r"\) Sort\b", get_physical_plan(counts_df.select("*")))) == 2


def test_hot_key_join_shuffles_only_rows_with_rare_keys(retail, small_broadcasts):
    names_df = (
        retail.select("product_name").distinct().filter("product_name != 'item 3'")
    )
    lookup_df = materialize(names_df.withColumn("variant", F.explode(F.lit([1, 2]))))
    sales_df = retail.withColumn(
        "product_name", F.nullif("product_name", F.lit("item 4"))
    )
    joined_df = join_broadcast_hot_keys(sales_df, lookup_df, ["product_name"])
    assert collect_row_counts(joined_df) == collect_row_counts(
        sales_df.join(lookup_df, "product_name")
    )
    assert 0 < count_shuffled_rows(joined_df) < 9000


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_bloom_filter_join_shuffles_only_candidate_matches(
    spark, small_broadcasts, how
):
    df = spark.range(20_000).selectExpr("if(id % 50 = 1, NULL, int(id)) AS key", "id")
    lookup_df = materialize(
        spark.range(2000).selectExpr("nullif(id % 1000 * 20, 40) AS key")
    )
    joined_df = join_bloom_filtered(df, lookup_df, ["key"], how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        df.join(lookup_df, "key", how)
    )
    # The shuffle includes the lookup table, the 1,000 matches and the 400 null keys, which hash
    # to the same value as the lookup table's null key.
    assert 0 < count_shuffled_rows(joined_df) < 3500


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_parquet_compression_defaults_to_zstd_unless_configured(
    spark, retail, tmp_path, chosen
):
    with configured(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        sink_parquet(clean_sales(retail), str(tmp_path))
    column_chunk = (
        pq.read_metadata(max(tmp_path.glob("*.parquet"))).row_group(0).column(0)
    )
    assert column_chunk.compression.lower() == (chosen or "zstd")


@pytest.mark.parametrize("range_days", [50_000, 160])
def test_clustering_sales_by_product_preserves_ids(retail, monkeypatch, range_days):
    expected = collect_row_counts(clean_sales(retail))
    monkeypatch.setattr("weathermart.plans.sales.range_count", lambda _: 16)
    monkeypatch.setattr("weathermart.plans.sales._RANGE_DAYS", range_days)
    sales_df = clean_sales(retail.union(retail.filter("price_gbp < 9")))
    assert collect_row_counts(sales_df) == expected
    assert count_shuffled_rows(sales_df) == 0
    files = [
        pq.read_table(path) for path in sales_df.inputFiles() if "numbered" in path
    ]
    hot_keys_per_file = [
        {f"item {n}" for n in range(20)} & set(f["product_name"].to_pylist())
        for f in files
    ]
    assert sum(map(len, hot_keys_per_file)) < 12 * len(files)


@pytest.fixture(scope="module")
def silver(retail):
    weather_cols = {name: F.lit(1.0) for name in star.WEATHER_COLUMNS}
    return materialize(
        clean_sales(retail).withColumns({"station_id": F.lit("UK1"), **weather_cols})
    )


@pytest.fixture(scope="module")
def stored_star(spark, silver):
    lookup_df = spark.range(1).select(
        [F.lit("UK1").alias(name) for name in star.LOOKUP_COLUMNS]
    )
    return star.StarSchema(
        *map(materialize, vars(star.build_star_schema(silver, lookup_df)).values())
    )


def test_denormalise_sales_avoids_shuffling_hot_products(stored_star, request):
    expected = collect_row_counts(star.denormalise_sales(stored_star))
    request.getfixturevalue("small_broadcasts")
    denormalised_df = star.denormalise_sales(stored_star)
    assert collect_row_counts(denormalised_df) == expected
    assert 0 < count_shuffled_rows(denormalised_df) < 5000


def test_with_matched_names_avoids_shuffling_hot_listings(retail, small_broadcasts):
    listings_df = retail.select("supermarket_name", "product_name").distinct()
    matched_name = F.upper("product_name")
    renamed_df = with_matched_names(
        retail, listings_df.withColumn("matched_name", matched_name)
    )
    assert collect_row_counts(renamed_df) == collect_row_counts(
        retail.withColumn("product_name", matched_name)
    )
    assert 0 < count_shuffled_rows(renamed_df) < 5000


def test_crosswalk_shuffles_only_sales_near_changed_rows(silver, stored_star):
    updated_df = silver.filter("transc_id != 'transc_500'").replace(
        "transc_9000", "transc_1"
    )
    before, after = (
        RefreshSnapshot(df, stored_star.dimensions) for df in (silver, updated_df)
    )
    crosswalk_df = build_key_crosswalk(before, after)
    assert collect_row_counts(crosswalk_df.drop("table_name")) == Counter(
        [("transc_500", None, "removed"), ("transc_9000", "transc_1", "rekeyed")]
    )
    assert count_shuffled_rows(crosswalk_df) < 6000


@pytest.fixture(scope="module")
def readings(spark):
    """Build 20,000 readings: 200 stations on 25 days in each of four months."""
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "concat('UK', id % 200) AS station_id",
        "int(20240101 + id DIV 5000 * 100 + id DIV 200 % 25) AS obs_date",
        "'TMAX' AS element_code",
        "int(id) AS obs_value",
        "if(id % 9 = 0, 'T', NULL) AS m_flag",
        "string(NULL) AS q_flag",
        "'S' AS s_flag",
        "int(NULL) AS obs_time",
    )
    return materialize(df)


def test_climate_report_range_partitions_large_inputs(
    spark, readings, awkward_dir, monkeypatch
):
    duplicates_df = readings.filter("obs_value < 500").withColumn("m_flag", F.lit("T"))
    sources = replace(
        Sources.from_tables(spark, awkward_dir),
        weather_observations=readings.union(duplicates_df),
    )
    expected = collect_row_counts(build_climate_report(sources))
    monkeypatch.setattr("weathermart.audits.sources.range_count", lambda _: 16)
    report_df = build_climate_report(sources)
    assert "rangepartitioning(station_id" in get_physical_plan(report_df)
    assert collect_row_counts(report_df) == expected
    assert {(row[0], row[-1]) for row in expected} > {
        ("weather_raw", 56),
        ("weather_clean", 500),
    }


def test_orphan_key_check_avoids_shuffling_fact_table(
    silver, stored_star, small_broadcasts
):
    key_expr = "CASE WHEN price_gbp < 0.03 THEN 'none' WHEN price_gbp >= 0.05 THEN product_id END"
    fact_df = stored_star.fact_sales.withColumn("product_id", F.expr(key_expr))
    checks_df = run_publish_checks(replace(stored_star, fact_sales=fact_df), silver)
    assert (
        dict(checks_df.select("check_name", "violations").collect())["orphan_key"] == 5
    )
    # Transaction IDs are still shuffled once to check for duplicates.
    assert count_shuffled_rows(checks_df) < 30_000


@pytest.mark.parametrize("keys", [star.PRODUCT_KEY, star.NAME_AND_CATEGORY])
def test_fact_key_lookup_shuffles_few_rows(silver, stored_star, small_broadcasts, keys):
    fact_df = star.fact_sales(silver, stored_star.dimensions, keys)
    assert collect_row_counts(fact_df) == collect_row_counts(stored_star.fact_sales)
    assert 0 < count_shuffled_rows(fact_df) < 5000


def test_exported_readings_are_compressed_and_round_trip(
    spark, readings, awkward_dir, tmp_path
):
    sources = replace(
        Sources.from_tables(spark, awkward_dir), weather_observations=readings
    )
    sources.to_files(str(tmp_path))
    part_files = tmp_path.glob("weather_observations.csv/part-*")
    assert 0 < sum(path.stat().st_size for path in part_files) < 10 * readings.count()
    reloaded = Sources.from_files(spark, str(tmp_path))
    assert collect_row_counts(reloaded.weather_observations) == collect_row_counts(
        readings
    )
