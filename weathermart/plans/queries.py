"""Queries that compute the warehouse tables and intermediate results from the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weathermart.plans import gaps, neighbours, recovery, sales, star, stations, weather
from weathermart.plans.sales import SALE_ID
from weathermart.plans.silver import (
    CITY_DAY_KEY,
    WeatherMatch,
    build_silver_without_ids,
)
from weathermart.sources.feeds import Sources
from weathermart.sources.tables import (
    read_observations,
    read_retail,
    read_stations,
    read_table,
)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, complete retail rows with quantity, calendar fields and a gapless id."""
    return sales.clean_sales(read_retail(spark, data_dir))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures, precipitation and their categories per station and day."""
    return weather.daily_weather(read_observations(spark, data_dir))


def daily_wind_humidity_snow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind, humidity and snow per station and day."""
    return weather.daily_wind_humidity_snow(read_observations(spark, data_dir))


def interpolate_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate mean temperatures for gaps of up to a week in each station's time series."""
    daily_temps = weather.compute_daily_temperature(read_observations(spark, data_dir))
    return gaps.interpolate_temperature(daily_temps)


def join_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gazetteer rows for cities with sales."""
    gazetteer = read_table(spark, data_dir, "city_gazetteer")
    return stations.join_active_cities(
        gazetteer, sales.complete_rows(read_retail(spark, data_dir))
    )


def join_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each station location with its nearest cities, including ties.

    Only one city name is kept per city location.
    """
    return stations.keep_closest_pairs(_load_candidate_pairs(spark, data_dir))


def station_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest city with sales for each UK station."""
    return stations.nearest_city_per_station(_load_candidate_pairs(spark, data_dir))


def city_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station assigned to each city with sales."""
    return stations.best_station_per_city(station_nearest_city(spark, data_dir))


def join_weather_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw observations of each assigned station to its city."""
    match = _load_city_match(spark, data_dir)
    return weather.join_weather_city(match.readings, match.lookup)


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather per city, including days without sales."""
    match = _load_city_match(spark, data_dir)
    return weather.city_daily_weather(match.readings, match.lookup)


def join_sales_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join sales to their weather without assigning sale ids."""
    return build_silver_without_ids(Sources.from_tables(spark, data_dir))


def sales_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver sales table: assign sale ids, then join weather by city and day."""
    return _load_clean_sales_match(spark, data_dir).sales_weather


def sales_with_last_known_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean sale with its station's latest weather, at most three days old."""
    match = _load_clean_sales_match(spark, data_dir)
    sale_keys = match.sales.select(SALE_ID, *CITY_DAY_KEY)
    return gaps.with_last_known_weather(sale_keys, match.lookup, match.city_weather)


def recover_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather for sales missing from silver, using fuzzy city matching or nearby stations."""
    return recovery.recover_lost_sales(_load_clean_sales_match(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    match = WeatherMatch.of_sale_days(Sources.from_tables(spark, data_dir))
    return star.dim_date(match.sales_weather)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return star.dim_product(_load_city_match(spark, data_dir).sales_weather)


def dim_supermarket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supermarket dimension."""
    match = WeatherMatch.of_sale_days(
        Sources.from_tables(spark, data_dir), "supermarket_name"
    )
    return star.dim_supermarket(match.sales_weather)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension."""
    return star.dim_station(city_station_lookup(spark, data_dir))


def join_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver sale's foreign key to the product dimension."""
    silver = sales_weather(spark, data_dir)
    return star.join_product_key(silver, star.dim_product(silver)).select(
        SALE_ID, "product_id"
    )


def join_supermarket_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver sale's foreign key to the supermarket dimension."""
    silver = sales_weather(spark, data_dir)
    joined = star.join_supermarket_key(silver, star.dim_supermarket(silver))
    return joined.select(SALE_ID, "supermarket_id")


def join_station_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver sale's foreign key to the station dimension."""
    match = _load_clean_sales_match(spark, data_dir)
    joined = star.join_station_key(match.sales_weather, star.dim_station(match.lookup))
    return joined.select(SALE_ID, "station_id")


def join_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver sale's foreign key to the date dimension."""
    silver = sales_weather(spark, data_dir)
    return star.join_date_key(silver, star.dim_date(silver)).select(SALE_ID, "date_id")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with one row per silver sale."""
    return _build_fact_sales(_load_clean_sales_match(spark, data_dir), star.PRODUCT_KEY)


def fact_sales_by_name_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with a row per unit and price variant of each sale's product."""
    return _build_fact_sales(
        _load_clean_sales_match(spark, data_dir), star.NAME_AND_CATEGORY
    )


def city_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five nearest reporting stations, flagging its assigned station."""
    match = _load_city_match(spark, data_dir)
    nearest = neighbours.find_nearest_stations(
        match.towns, _get_reporting_stations(match)
    )
    return neighbours.flag_chosen_stations(nearest, match.lookup)


def city_temperature_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily temperature, weighted over its five nearest reporting stations."""
    match = _load_city_match(spark, data_dir)
    nearest = neighbours.find_nearest_stations(
        match.towns, _get_reporting_stations(match)
    )
    return neighbours.estimate_temperature_from_neighbours(nearest, match.readings)


def assign_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a distinct reporting station to as many cities as possible."""
    match = _load_city_match(spark, data_dir)
    return neighbours.match_distinct_stations(
        match.towns, _get_reporting_stations(match)
    )


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station ids into sites by single-linkage clustering with a 0.5 km threshold."""
    return neighbours.group_stations_by_site(read_stations(spark, data_dir))


def _load_city_match(spark: SparkSession, data_dir: str) -> WeatherMatch:
    return WeatherMatch.of_complete_rows(Sources.from_tables(spark, data_dir))


def _load_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    match = _load_city_match(spark, data_dir)
    return stations.join_candidate_pairs(match.stations, match.towns)


def _load_clean_sales_match(spark: SparkSession, data_dir: str) -> WeatherMatch:
    return WeatherMatch.of_clean_sales(Sources.from_tables(spark, data_dir))


def _build_fact_sales(match: WeatherMatch, product_keys: Sequence[str]) -> DataFrame:
    return star.build_star_schema(
        match.sales_weather, match.lookup, product_keys, city_weather=match.city_weather
    ).fact_sales


def _get_reporting_stations(match: WeatherMatch) -> DataFrame:
    return neighbours.filter_reporting_stations(match.stations, match.readings)
