"""Analytics queries computed from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from weathermart.analytics import (
    climate,
    prices,
    products,
    rollups,
    sketches,
    timeseries,
    weather_effects,
)
from weathermart.operators.sampling import stratified_sample
from weathermart.plans.sales import SALE_ID, complete_rows, distinct_sales
from weathermart.plans.silver import (
    CITY_DAY_KEY,
    WeatherMatch,
    daily_totals,
    build_silver_without_ids,
)
from weathermart.plans.weather import daily_weather
from weathermart.sources.feeds import Sources
from weathermart.sources.scratch import materialize
from weathermart.sources.tables import read_observations, read_retail


def rain_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's transactions per station-day on rainy and dry days."""
    return weather_effects.rain_effect(_load_category_daily_totals(spark, data_dir))


def temperature_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's daily revenue with the mean temperature."""
    return weather_effects.temperature_correlation(
        _load_category_daily_totals(spark, data_dir)
    )


def temperature_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's demand by two-degree temperature band."""
    return weather_effects.temperature_band_demand(
        _load_category_daily_totals(spark, data_dir)
    )


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's demand by day of the week, split into rainy and dry days."""
    return weather_effects.weekday_profile(_load_category_daily_totals(spark, data_dir))


def lagged_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's sales with weather lagged by up to seven days."""
    match = _match_daily_totals(spark, data_dir, "category_name")
    return weather_effects.compute_lagged_correlation(match.sales, match.city_weather)


def top_products_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by transactions per city and weather condition."""
    return products.top_products(_load_silver(spark, data_dir, "product_name"))


def product_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of actual to expected sales per product and weather label."""
    return products.weather_lift(_load_silver(spark, data_dir, "product_name"))


def weather_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over supermarket, category and the two weather labels."""
    return rollups.weather_cube(
        _load_silver(spark, data_dir, "supermarket_name", "category_name")
    )


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up supermarket revenue by day, month and year, with period-over-period change."""
    return rollups.build_calendar_rollup(
        _match_daily_totals(spark, data_dir, "supermarket_name").sales_weather
    )


def supermarket_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supermarket's revenue share and footfall rank per city and month."""
    return rollups.compute_city_market_share(
        distinct_sales(read_retail(spark, data_dir), ["supermarket_name"])
    )


def weather_spell_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive rainy or dry days, with their sales totals."""
    match = _match_daily_totals(spark, data_dir)
    return timeseries.find_weather_spells(match.sales, match.city_weather)


def city_rolling_sales_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per city, with rolling seven-day revenue and rainfall."""
    match = _match_daily_totals(spark, data_dir)
    return timeseries.compute_rolling_weekly_revenue(match.sales, match.city_weather)


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect city-days with anomalously high or low sales counts, such as feed outages."""
    return timeseries.detect_sales_anomalies(daily_totals(read_retail(spark, data_dir)))


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's weather by month."""
    return climate.aggregate_monthly_climate(
        daily_weather(read_observations(spark, data_dir))
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each supermarket's unit prices."""
    return prices.build_price_history(complete_rows(read_retail(spark, data_dir)))


def supermarket_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly prices of shared products for each pair of supermarkets."""
    return prices.compare_supermarkets(complete_rows(read_retail(spark, data_dir)))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like monthly price index for each category."""
    return prices.category_price_index(distinct_sales(read_retail(spark, data_dir)))


def approx_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products by city and month, merging the stored sketches for totals."""
    hll_sketches = sketches.product_sketches(
        complete_rows(read_retail(spark, data_dir))
    )
    return sketches.estimate_distinct_products(
        materialize(hll_sketches, "product_sketches")
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amount paid per sale, by category and rain label."""
    return sketches.estimate_spend_quantiles(
        _load_silver(spark, data_dir, "category_name")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 1% of a supermarket's raw rows."""
    return sketches.find_frequent_products(read_retail(spark, data_dir))


def stratified_sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of silver sales covering every category and weather stratum."""
    strata = ["category_name", "temp_category", "rain_category"]
    silver = WeatherMatch.of_clean_sales(
        Sources.from_tables(spark, data_dir)
    ).sales_weather
    population = silver.select(SALE_ID, *strata, *CITY_DAY_KEY, "price_gbp")
    return stratified_sample(population, strata, SALE_ID, one_in=100)


def _match_daily_totals(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> WeatherMatch:
    return WeatherMatch.of_daily_totals(
        Sources.from_tables(spark, data_dir), *group_cols
    )


def _load_category_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_daily_totals(spark, data_dir, "category_name").sales_weather


def _load_silver(spark: SparkSession, data_dir: str, *keep_cols: str) -> DataFrame:
    return build_silver_without_ids(Sources.from_tables(spark, data_dir), keep_cols)
