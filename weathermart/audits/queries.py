"""Named audit queries over the raw tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from weathermart.audits import cities, publishing, retail, sources, weather
from weathermart.config import UK_RULES
from weathermart.plans.sales import complete_rows, distinct_sales
from weathermart.plans.silver import WeatherMatch, build_silver_without_ids
from weathermart.sources.feeds import Sources
from weathermart.sources.files import scan_parquet
from weathermart.sources.scratch import scratch_path
from weathermart.sources.sinks import sink_parquet
from weathermart.sources.tables import (
    read_observations,
    read_retail,
    read_stations,
    read_table,
)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in weather, station and retail data, before and after cleaning."""
    return sources.source_quality_report(Sources.from_tables(spark, data_dir))


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw retail and weather column."""
    table_names = ("retail_transactions", "weather_observations")
    return sources.estimate_source_cardinality(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def station_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations removed by the UK bounding box filter and by the UK prefix filter."""
    return weather.station_filter_audit(read_stations(spark, data_dir))


def weather_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with inconsistent or quality-flagged readings."""
    return weather.find_consistency_violations(read_observations(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature spikes relative to both adjacent days, whether quality-flagged or not."""
    return weather.detect_temperature_spikes(read_observations(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting coverage per station, including those missing from the station list."""
    observations = read_observations(spark, data_dir)
    return weather.station_coverage(observations, read_stations(spark, data_dir))


def retail_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retail rows rejected by cleaning to a quarantine table and read them back."""
    quarantine_path = scratch_path(spark, "quarantine")
    sink_parquet(
        retail.find_rejected_rows(read_retail(spark, data_dir)), quarantine_path
    )
    return scan_parquet(spark, quarantine_path)


def quantity_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quantities derived by floating-point division with exact decimal results."""
    sales = distinct_sales(read_retail(spark, data_dir), ["category_name"])
    return retail.audit_quantity_rounding(sales)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices far from their product's median, such as pence entered as pounds."""
    return retail.unit_price_outliers(distinct_sales(read_retail(spark, data_dir)))


def retail_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, incomplete, previously seen and late rows in each landed retail file."""
    deliveries = read_table(spark, data_dir, "retail_deliveries")
    return retail.audit_deliveries(deliveries, read_retail(spark, data_dir))


def sales_loss_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all cleaned sales by city and weather match outcome."""
    match = WeatherMatch.of_daily_totals(Sources.from_tables(spark, data_dir))
    gazetteer = match.sources.city_gazetteer
    return cities.sales_loss_by_city(
        match.sales, gazetteer, match.lookup, match.city_weather
    )


def assumed_weather_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's silver sales that default to dry or mild because a reading is missing."""
    no_fill_rules = replace(UK_RULES, missing_precipitation=None)
    match = WeatherMatch.of_daily_totals(
        Sources.from_tables(spark, data_dir), rules=no_fill_rules
    )
    return cities.count_imputed_weather_sales(match.sales_weather)


def fact_overcount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales and revenue overcount of a fact keyed only by product name and category."""
    return publishing.measure_fact_overcount(
        build_silver_without_ids(Sources.from_tables(spark, data_dir))
    )


def unmatched_city_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest gazetteer name for each unmatched retail city spelling."""
    gazetteer = read_table(spark, data_dir, "city_gazetteer")
    return cities.suggest_cities(complete_rows(read_retail(spark, data_dir)), gazetteer)
