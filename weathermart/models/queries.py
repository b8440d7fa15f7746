"""Query entry points that fit each model on the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathermart.analytics.prices import compare_supermarkets
from weathermart.analytics.products import weather_lift
from weathermart.models import (
    bootstrap,
    categories,
    climate,
    fixed_effects,
    forecast,
    mean_temperature,
    product_links,
    regression,
)
from weathermart.plans.sales import complete_rows
from weathermart.plans.silver import WeatherMatch, build_silver_without_ids
from weathermart.plans.weather import compute_daily_temperature
from weathermart.sources.feeds import Sources
from weathermart.sources.scratch import materialize
from weathermart.sources.tables import read_observations, read_retail, read_table

# Days of the month whose reported mean temperature is held out of training for evaluation.
HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)


def rain_effect_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's rainy-minus-dry footfall, with a 95% bootstrap interval."""
    return bootstrap.rain_effect_interval(
        _load_category_match(spark, data_dir).sales_weather
    )


def rain_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain on each category, controlling for city and date fixed effects."""
    return fixed_effects.estimate_adjusted_rain_effect(
        _load_category_match(spark, data_dir).sales_weather
    )


def category_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each category's demand on temperature, rainfall and a weekend indicator."""
    return regression.fit_weather_regression(
        _load_category_match(spark, data_dir).sales_weather
    )


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted daily sales per city and category for the last four weeks."""
    weather_match = _load_category_match(spark, data_dir)
    return forecast.forecast_demand(
        weather_match.sales_weather, weather_match.city_weather
    )


def learn_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean temperature for station-days where it is missing or held out."""
    is_held_out = F.dayofmonth("obs_day").isin(*HELD_OUT_DAYS)
    return mean_temperature.predict_mean_temperature(
        read_observations(spark, data_dir), is_held_out
    )


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate zones by their seasonal temperatures."""
    temperatures = compute_daily_temperature(read_observations(spark, data_dir))
    return climate.assign_climate_zones(climate.compute_seasonal_profiles(temperatures))


def categorize_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each delivered product that is missing from the snapshot."""
    deliveries = read_table(spark, data_dir, "retail_deliveries")
    return categories.categorize_new_products(read_retail(spark, data_dir), deliveries)


def match_products_across_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supermarket's product names to a canonical name shared across chains."""
    return product_links.link_products(read_retail(spark, data_dir))


def linked_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supermarket prices by month, including products whose names differ across chains."""
    retail = read_retail(spark, data_dir)
    links = product_links.link_products(retail)
    return compare_supermarkets(
        product_links.with_matched_names(complete_rows(retail), links)
    )


def linked_product_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's lift per weather condition, pooling sales across name variants."""
    sources = Sources.from_tables(spark, data_dir)
    links = product_links.link_products(sources.retail_transactions)
    required_cols = [
        "supermarket_name",
        "product_name",
        "avg_temp",
        "temp_category",
        "rain_category",
    ]
    sales = materialize(
        build_silver_without_ids(sources).select(required_cols), "sales", compact=True
    )
    return weather_lift(product_links.with_matched_names(sales, links))


def _load_category_match(spark: SparkSession, data_dir: str) -> WeatherMatch:
    return WeatherMatch.of_daily_totals(
        Sources.from_tables(spark, data_dir), "category_name"
    )
