"""Pivot long-format weather observations to one labelled row per station (or city) and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.config import UK_RULES, Rules
from weathermart.functions.dates import parse_compact_date
from weathermart.functions.weather import (
    backfill_mean_temp,
    fill_missing,
    rain_category,
    scale_tenths,
    temp_category,
)
from weathermart.operators.joins import join_lookup
from weathermart.operators.pivot import pivot_elements
from weathermart.operators.rows import drop_null_rows

# Map element codes in the daily climate feed to output column names.
CORE_ELEMENTS = {
    "TAVG": "avg_temp",
    "TMAX": "max_temp",
    "TMIN": "min_temp",
    "PRCP": "precipitation",
}
EXTRA_ELEMENTS = {
    "AWND": "wind_speed",
    "RHAV": "humidity",
    "SNOW": "snowfall",
    "SNWD": "snow_depth",
}
TEMPERATURE_ELEMENTS = ("TAVG", "TMAX", "TMIN")

STATION_DAY_KEY = ["station_id", "obs_day"]
WEATHER_COLUMNS = [*CORE_ELEMENTS.values(), "temp_category", "rain_category"]


def with_obs_day(observations: DataFrame) -> DataFrame:
    """Add ``obs_day`` by parsing ``obs_date``. Invalid dates become null."""
    return observations.withColumn("obs_day", parse_compact_date("obs_date"))


def pivot_raw_readings(
    observations: DataFrame, group_cols: Sequence[str] = tuple(STATION_DAY_KEY)
) -> DataFrame:
    """Pivot the core elements to their mean per station and day, still in tenths of a unit.

    Quality flags are ignored, and a station's invalid dates are grouped under a null ``obs_day``.
    """
    dated = with_obs_day(observations)
    return pivot_elements(dated, group_cols, "element_code", "obs_value", CORE_ELEMENTS)


def convert_units(pivoted: DataFrame) -> DataFrame:
    """Convert the core measures to degrees Celsius and millimetres."""
    return pivoted.withColumns(
        {name: scale_tenths(name) for name in CORE_ELEMENTS.values()}
    )


def impute_and_label(measures: DataFrame, rules: Rules = UK_RULES) -> DataFrame:
    """Impute missing mean temperature and precipitation, then add their category columns."""
    imputed = measures.withColumns(
        {
            "avg_temp": backfill_mean_temp("avg_temp", "max_temp", "min_temp"),
            "precipitation": fill_missing("precipitation", rules.missing_precipitation),
        }
    )
    return imputed.withColumns(
        {
            "temp_category": temp_category("avg_temp", rules),
            "rain_category": rain_category("precipitation"),
        }
    )


def daily_weather(observations: DataFrame, rules: Rules = UK_RULES) -> DataFrame:
    """Return one labelled row per station and day with an observation of any element."""
    return impute_and_label(convert_units(pivot_raw_readings(observations)), rules)


def compute_daily_temperature(observations: DataFrame) -> DataFrame:
    """Return the non-null ``avg_temp`` values from ``daily_weather``, excluding invalid dates.

    Many stations measure only rain, so their observations are filtered out at the scan.
    """
    daily = daily_weather(
        observations.filter(F.col("element_code").isin(*TEMPERATURE_ELEMENTS))
    )
    return drop_null_rows(daily.select(*STATION_DAY_KEY, "avg_temp"))


def join_weather_city(weather: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep the rows for stations in ``lookup`` and add each station's ``city_clean``."""
    return join_lookup(
        weather, lookup.select("station_id", "city_clean"), ["station_id"]
    )


def city_daily_weather(
    observations: DataFrame, lookup: DataFrame, rules: Rules = UK_RULES
) -> DataFrame:
    """Return the weather for each city in ``lookup`` on every valid date its station reports.

    The join runs before the pivot, so other stations' observations are dropped during the scan.
    """
    city_observations = join_weather_city(observations, lookup)
    pivoted = pivot_raw_readings(
        city_observations, ["city_clean", "obs_day", "station_id"]
    )
    return impute_and_label(convert_units(pivoted), rules).filter(
        F.col("obs_day").isNotNull()
    )


def daily_wind_humidity_snow(observations: DataFrame) -> DataFrame:
    """Return wind (m/s), humidity (%), snowfall and snow depth (mm) per station and day.

    Days with none of these measures are omitted.
    """
    readings = with_obs_day(observations).filter(
        F.col("element_code").isin(*EXTRA_ELEMENTS)
        & F.col("obs_value").isNotNull()
        & F.col("obs_day").isNotNull()
    )
    pivoted = pivot_elements(
        readings, STATION_DAY_KEY, "element_code", "obs_value", EXTRA_ELEMENTS
    )
    return pivoted.withColumn("wind_speed", scale_tenths("wind_speed"))
