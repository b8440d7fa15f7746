"""Fallback weather for sales dropped by the daily weather join."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.operators.ranking import top_k_per_group
from weathermart.operators.rows import union_all
from weathermart.operators.similarity import EDIT_DISTANCE, find_closest_spelling
from weathermart.plans.neighbours import (
    find_nearest_stations,
    filter_reporting_stations,
)
from weathermart.plans.sales import SALE_ID
from weathermart.plans.silver import CITY_DAY_KEY, WeatherMatch
from weathermart.plans.weather import daily_weather
from weathermart.sources.scratch import materialize

# Each measure's columns come from one station. The first is non-null if the station reported it.
_MEASURE_COLUMNS = {
    "temp": ["avg_temp", "max_temp", "min_temp", "temp_category"],
    "rain": ["precipitation", "rain_category"],
}
_REQUEST_KEY = ["town", "capture_date", "measure"]
# The number of neighbours searched grows by this factor on each iteration.
_SEARCH_GROWTH_FACTOR = 8


def recover_lost_sales(match: WeatherMatch, max_edits: int = 2) -> DataFrame:
    """Return one row per sale id missing from silver, with the best available weather.

    City names are fuzzy-matched to the closest ``town`` with sales, within ``max_edits``.
    Temperature and rain each come from the town's assigned station (rank 0) if it reported them
    that day, otherwise from the nearest station that did, at any distance. The source station and
    its rank are included for both. If no eligible station reported a measure, its values and
    category are null.
    """
    weather_keys = match.city_weather.select(
        "city_clean", F.col("obs_day").alias("capture_date")
    )
    unmatched_sales = join_lookup(
        match.sales.select(SALE_ID, *CITY_DAY_KEY),
        weather_keys,
        CITY_DAY_KEY,
        "left_anti",
    )

    unmatched_keys = materialize(
        unmatched_sales.select(CITY_DAY_KEY).distinct(), "lost_days"
    )
    town_names = match.active_towns.select(F.col("city_clean").alias("town"))
    name_matches = find_closest_spelling(
        unmatched_keys.select("city_clean").distinct(), town_names, max_edits
    )
    fallbacks = materialize(
        unmatched_keys.join(name_matches, "city_clean"), "town_days"
    )

    measurements = _find_nearest_measurements(
        match, fallbacks.select("town", "capture_date").distinct()
    )
    output_cols = ["town", EDIT_DISTANCE]
    for measure, value_cols in _MEASURE_COLUMNS.items():
        renames = {name: f"{measure}_{name}" for name in ("station_rank", "station_id")}
        weather = measurements.filter(F.col("measure") == measure).withColumnsRenamed(
            renames
        )
        weather = weather.select("town", "capture_date", *renames.values(), *value_cols)
        fallbacks = fallbacks.join(weather, ["town", "capture_date"], "left")
        output_cols += [*renames.values(), *value_cols]
    recovered = join_lookup(
        unmatched_sales, materialize(fallbacks, "remedies"), CITY_DAY_KEY, "left"
    )
    return recovered.select(SALE_ID, *CITY_DAY_KEY, *output_cols)


def _find_nearest_measurements(match: WeatherMatch, town_days: DataFrame) -> DataFrame:
    """Return the weather from the best-ranked station with data for each town, day and measure.

    Pending requests are retried with more neighbours. Only measures that some station reported
    that day are requested, so the loop terminates at the latest when every station is included.
    """
    stations = filter_reporting_stations(match.stations, match.readings)
    measurements = _unpivot_measurements(match, stations)
    town_locations = match.towns.withColumn("town", F.col("city_clean"))
    available = measurements.select("capture_date", "measure").distinct()
    pending = town_days.join(town_locations, "town", "left_semi").join(
        available, "capture_date"
    )
    assigned = match.lookup.select(
        "city_clean", F.lit(0).alias("station_rank"), "station_id"
    )

    results, k = [], _SEARCH_GROWTH_FACTOR
    while not results or not pending.isEmpty():
        neighbours = find_nearest_stations(
            town_locations.join(pending, "town", "left_semi"), stations, k
        )
        ranked = assigned.union(neighbours.select(assigned.columns))
        candidates = pending.join(
            ranked.withColumnRenamed("city_clean", "town"), "town"
        )
        candidates = candidates.join(
            measurements, ["station_id", "capture_date", "measure"]
        )
        results.append(
            materialize(
                top_k_per_group(candidates, _REQUEST_KEY, ["station_rank"]), "found"
            )
        )
        pending = materialize(
            pending.join(results[-1], _REQUEST_KEY, "left_anti"), "still_open"
        )
        k *= _SEARCH_GROWTH_FACTOR
    return union_all(results)


def _unpivot_measurements(match: WeatherMatch, stations: DataFrame) -> DataFrame:
    """Return the daily weather of ``stations``, with one row per reported ``measure``."""

    def name_if_reported(measure: str) -> Column:
        return F.when(F.isnotnull(_MEASURE_COLUMNS[measure][0]), measure)

    station_ids = stations.select("station_id")
    readings = join_lookup(match.readings, station_ids, ["station_id"], "left_semi")
    weather = daily_weather(readings, replace(match.rules, missing_precipitation=None))
    reported_measure = F.explode(
        F.array_compact(F.array(*map(name_if_reported, _MEASURE_COLUMNS)))
    )
    renamed = weather.withColumnRenamed("obs_day", "capture_date")
    return materialize(renamed.withColumn("measure", reported_measure), "measurements")
