"""Forward-fill and interpolation for days with missing station observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.plans.silver import CITY_DAY_KEY, with_station_id
from weathermart.plans.weather import WEATHER_COLUMNS
from weathermart.sources.scratch import materialize


def with_last_known_weather(
    sales: DataFrame, lookup: DataFrame, city_weather: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """Left-join each sale to its station and that station's latest weather, dated ``weather_day``.

    Each day's weather is forward-filled until the next observation, for at most ``max_age_days``.
    This turns an as-of join into an equi-join in which each sale matches at most one row.
    """
    next_obs_day = F.lead("obs_day").over(
        Window.partitionBy("city_clean").orderBy("obs_day")
    )
    valid_until = F.least(
        F.date_add("obs_day", max_age_days), F.date_sub(next_obs_day, 1)
    )
    forward_filled = city_weather.withColumn("valid_until", valid_until).select(
        "city_clean",
        F.explode(F.sequence("obs_day", "valid_until")).alias("capture_date"),
        F.col("obs_day").alias("weather_day"),
        *WEATHER_COLUMNS,
    )
    joined = join_lookup(
        sales, materialize(forward_filled, "carried_weather"), CITY_DAY_KEY, "left"
    )
    return with_station_id(joined, lookup).select(
        *sales.columns, "station_id", "weather_day", *WEATHER_COLUMNS
    )


def interpolate_temperature(daily_temps: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_days`` in ``compute_daily_temperature`` output.

    Only the interpolated station-days are returned.
    """
    station_window = Window.partitionBy("station_id").orderBy("obs_day")
    gaps = daily_temps.withColumns(
        {
            "gap_days": F.datediff(F.lead("obs_day").over(station_window), "obs_day")
            - 1,
            "rise": F.lead("avg_temp").over(station_window) - F.col("avg_temp"),
        }
    )
    return (
        gaps.filter(F.col("gap_days").between(1, max_gap_days))
        .withColumn("step", F.explode(F.sequence(F.lit(1), "gap_days")))
        .select(
            "station_id",
            F.date_add("obs_day", "step").alias("obs_day"),
            "gap_days",
            F.expr("avg_temp + rise * step / (gap_days + 1)").alias("avg_temp"),
        )
    )
