"""Impute missing daily mean temperatures.

The mean is not the midpoint of the daily minimum and maximum: on clear, dry days a short afternoon
peak raises only the maximum. The model learns the mean's relative position between the two, by
rain category and daily temperature range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.weather import rain_category
from weathermart.plans.weather import STATION_DAY_KEY, convert_units, pivot_raw_readings
from weathermart.sources.scratch import materialize

MIDPOINT = 0.5

_BAND_DEGREES = 2
_MAX_BAND = 10
# Weight of the prior, in days, when shrinking a group's estimate towards it.
_PRIOR_DAYS = 10


def predict_mean_temperature(observations: DataFrame, held_out: Column) -> DataFrame:
    """Predict the mean temperature of non-training station-days that have a minimum and maximum.

    These are the days without a reported mean and the days matching ``held_out``, a predicate on
    ``station_id`` and ``obs_day``. Held-out days keep their ``reported_temp`` so that
    ``predicted_temp`` can be evaluated against it.
    """
    readings = convert_units(pivot_raw_readings(observations))
    temp_range = F.col("max_temp") - F.col("min_temp")
    band = F.greatest(
        F.lit(-1), F.least(F.floor(temp_range / _BAND_DEGREES), F.lit(_MAX_BAND))
    )
    rain = F.when(F.isnull("precipitation"), "unknown").otherwise(
        rain_category("precipitation")
    )
    station_days = materialize(
        readings.filter(F.isnotnull("obs_day") & temp_range.isNotNull()).select(
            *STATION_DAY_KEY,
            F.col("avg_temp").alias("reported_temp"),
            "min_temp",
            temp_range.alias("spread"),
            band.alias("band"),
            rain.alias("rain"),
            (F.isnotnull("avg_temp") & ~held_out).alias("training"),
        )
    )
    predicted = F.expr("min_temp + position * spread").alias("predicted_temp")
    # Safe to broadcast: 3 rain categories x 12 bands gives at most 36 rows.
    model = F.broadcast(_fit_relative_positions(station_days))
    return (
        station_days.filter(~F.col("training"))
        .join(model, ["rain", "band"])
        .select(*STATION_DAY_KEY, "reported_temp", predicted)
    )


def _fit_relative_positions(station_days: DataFrame) -> DataFrame:
    """Fit the mean's ``position`` between minimum (0) and maximum (1) per rain category and band.

    Medians are robust to faulty readings. Sparse groups are shrunk towards the estimate for their
    rain category, which is in turn shrunk towards the midpoint.
    """
    position = F.expr(
        "if(training AND spread > 0, (reported_temp - min_temp) / spread, NULL)"
    )
    group_stats = station_days.groupBy("rain", "band").agg(
        F.count(position).alias("weight"),
        F.zeroifnull(
            F.count(position) * F.percentile_approx(position, 0.5, 1000)
        ).alias("mass"),
    )

    def shrink_towards(
        prior: Column | float, weighted_sum: Column, weight: Column
    ) -> Column:
        return (weighted_sum + _PRIOR_DAYS * prior) / (weight + _PRIOR_DAYS)

    rain_window = Window.partitionBy("rain")
    rain_estimate = shrink_towards(
        MIDPOINT, F.sum("mass").over(rain_window), F.sum("weight").over(rain_window)
    )
    group_estimate = shrink_towards(rain_estimate, F.col("mass"), F.col("weight"))
    return group_stats.select("rain", "band", group_estimate.alias("position"))
