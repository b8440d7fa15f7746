"""Data quality audits for weather stations and their readings."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.config import UK_RULES, Rules
from weathermart.functions.dates import parse_compact_date
from weathermart.functions.geo import in_bounding_box
from weathermart.functions.stats import varies
from weathermart.functions.weather import scale_tenths
from weathermart.plans.weather import (
    CORE_ELEMENTS,
    STATION_DAY_KEY,
    TEMPERATURE_ELEMENTS,
    with_obs_day,
)


def station_filter_audit(stations: DataFrame, rules: Rules = UK_RULES) -> DataFrame:
    """Count station rows and distinct ids by country prefix and filter outcome."""
    prefix = F.substring("station_id", 1, len(rules.station_prefix))
    filter_outcome = (
        F.when(F.isnull("latitude") | F.isnull("longitude"), "no_coordinates")
        .when(
            ~in_bounding_box("latitude", "longitude", rules.station_box), "outside_box"
        )
        .when(prefix != rules.station_prefix, "foreign_in_box")
        .otherwise("kept")
    )
    return stations.groupBy(
        prefix.alias("id_prefix"), filter_outcome.alias("verdict")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("station_id").alias("station_count"),
    )


def find_consistency_violations(observations: DataFrame) -> DataFrame:
    """Return one row per station, date and ``rule_name`` violated by the day's core readings."""
    element = F.col("element_code")
    values = {
        code: F.when(element == code, F.col("obs_value")) for code in CORE_ELEMENTS
    }
    avg_temp, max_temp, min_temp = (
        F.avg(values[code]) for code in TEMPERATURE_ELEMENTS
    )
    rules = {
        "min_above_max": min_temp > max_temp,
        "mean_outside_range": (avg_temp > max_temp) | (avg_temp < min_temp),
        "negative_precipitation": F.min(values["PRCP"]) < 0,
        "conflicting_values": reduce(operator.or_, map(varies, values.values())),
        "quality_flagged": F.count("q_flag") > 0,
        "invalid_date": parse_compact_date("obs_date").isNull(),
    }
    violations = F.array([F.when(condition, name) for name, condition in rules.items()])
    return (
        observations.filter(element.isin(*CORE_ELEMENTS) & F.isnotnull("obs_value"))
        .groupBy("station_id", "obs_date")
        .agg(violations.alias("broken"), F.count("*").alias("readings"))
        .select(
            "station_id", "obs_date", F.explode("broken").alias("rule_name"), "readings"
        )
        .filter(F.isnotnull("rule_name"))
    )


def detect_temperature_spikes(
    observations: DataFrame, min_degrees: float = 12.0
) -> DataFrame:
    """Find temperatures at least ``min_degrees`` above, or below, both adjacent days.

    Real one-day swings this large are rare, so most are measurement errors that can mislabel a
    day. ``flagged`` indicates whether the feed's own quality check caught the reading.
    """
    readings = with_obs_day(observations).filter(
        F.col("element_code").isin(*TEMPERATURE_ELEMENTS)
        & F.isnotnull("obs_value")
        & F.isnotnull("obs_day")
    )
    daily_temps = readings.groupBy(*STATION_DAY_KEY, "element_code").agg(
        F.avg("obs_value").alias("temperature"),
        (F.count("q_flag") > 0).alias("flagged"),
    )
    window = Window.partitionBy("station_id", "element_code").orderBy("obs_day")
    temp, prev_temp, next_temp = map(F.col, ("temperature", "day_before", "day_after"))
    spike_size = F.greatest(
        temp - F.greatest(prev_temp, next_temp), F.least(prev_temp, next_temp) - temp
    )
    celsius_cols = {
        name: scale_tenths(name) for name in ("temperature", "day_before", "day_after")
    }
    return (
        daily_temps.withColumns(
            {
                "day_before": F.lag(temp).over(window),
                "day_after": F.lead(temp).over(window),
                "span": F.datediff(
                    F.lead("obs_day").over(window), F.lag("obs_day").over(window)
                ),
            }
        )
        .filter((F.col("span") == 2) & (scale_tenths(spike_size) >= min_degrees))
        .withColumns(celsius_cols)
        .select(*STATION_DAY_KEY, "element_code", *celsius_cols, "flagged")
    )


def station_coverage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each listed or reporting station's coverage between its first and last reading.

    Readings are deduplicated by station and day first, so each window partition has at most one
    row per day. Listed stations are unioned in with a null day to share the same shuffle.
    """
    reported_day = F.when(F.isnotnull("obs_value"), parse_compact_date("obs_date"))
    combined = observations.select("station_id", reported_day, F.lit(False)).union(
        stations.filter("station_id != ''").select(
            "station_id", F.lit(None), F.lit(True)
        )
    )
    station_days = combined.toDF("station_id", "day", "listed").distinct()

    previous_day = F.lag("day").over(Window.partitionBy("station_id").orderBy("day"))
    gap_days = F.datediff("day", F.coalesce(F.date_add(previous_day, 1), "day"))
    span_days = F.datediff(F.max("day"), F.min("day")) + 1
    return (
        station_days.withColumn("gap", gap_days)
        .groupBy("station_id")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count("day").alias("days_reported"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("gap").alias("longest_gap"),
            (F.count("day") / span_days).alias("coverage"),
        )
    )
