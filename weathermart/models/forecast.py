"""Forecast daily sales per city and category with a multiplicative model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.plans.silver import CITY_DAY_KEY
from weathermart.sources.scratch import materialize

# Each category gets one factor per distinct value of each column, fitted in this order.
CONDITION_COLUMNS = ("weekday", "rain_category", "temp_band", "recent")

_SERIES_KEY = ["city_clean", "category_name"]
_BAND_DEGREES = 3
# Pseudocount added to observed and expected sales, which shrinks sparse groups' factors towards 1.
_PRIOR_SALES = 100.0


def forecast_demand(
    category_days: DataFrame, city_weather: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Predict sales for the last ``horizon_days`` from earlier sales and each day's weather.

    A prediction is the series' training mean multiplied by its category's factors for weekday,
    rain, temperature and recent demand. The result has one row per series and held-out day with
    weather data, with ``actual`` and ``predicted`` columns.
    """
    series_days = materialize(
        _build_series_days(category_days, city_weather, horizon_days), "points"
    )
    return (
        series_days.filter(~F.col("training"))
        .join(_fit_factors(series_days), ["category_name", *CONDITION_COLUMNS])
        .select(
            *_SERIES_KEY,
            F.col("capture_date").alias("sale_day"),
            "actual",
            (F.col("level") * F.col("factor")).alias("predicted"),
        )
    )


def _build_series_days(
    category_days: DataFrame, city_weather: DataFrame, horizon_days: int
) -> DataFrame:
    """Build one row per series and day with weather, with features and training mean ``level``."""
    day = F.col("capture_date")
    date_range = category_days.agg(
        F.min(day).cast("string"), F.max(day).cast("string")
    ).first()
    first_day, last_day = (F.lit(bound).cast("date") for bound in date_range)
    age_days = F.datediff(last_day, day)

    temp_band = F.floor(F.col("avg_temp") / _BAND_DEGREES).cast("string")
    daily_features = (
        city_weather.withColumnRenamed("obs_day", "capture_date")
        .filter(day.between(first_day, last_day))
        .select(
            *CITY_DAY_KEY,
            (age_days >= horizon_days).alias("training"),
            F.weekday(day).alias("weekday"),
            "rain_category",
            F.coalesce(temp_band, F.lit("unknown")).alias("temp_band"),
            (age_days < 2 * horizon_days).alias("recent"),
        )
    )
    series_keys = (
        category_days.filter(age_days >= horizon_days).select(_SERIES_KEY).distinct()
    )
    sales = category_days.select(*_SERIES_KEY, day, "transactions")
    training_mean = F.avg(F.when(F.col("training"), F.col("actual"))).over(
        Window.partitionBy(_SERIES_KEY)
    )
    return (
        series_keys.join(daily_features, "city_clean")
        .join(sales, [*_SERIES_KEY, "capture_date"], "left")
        .withColumn("actual", F.zeroifnull("transactions"))
        .withColumn("level", training_mean)
        .drop("transactions")
    )


def _fit_factors(series_days: DataFrame) -> DataFrame:
    """Fit one ``factor`` per category and combination of conditions by proportional fitting.

    Each condition in turn rescales the expected training sales to match the observed sales.
    Held-out days add their combinations to the output but do not contribute to the sums.
    """
    factors = series_days.groupBy("category_name", *CONDITION_COLUMNS).agg(
        F.expr("sum(if(training, actual, 0)) AS observed"),
        F.expr("sum(if(training, level, 0)) AS baseline"),
        F.lit(1.0).alias("factor"),
    )
    factors = factors.repartition("category_name")
    for condition in CONDITION_COLUMNS:
        window = Window.partitionBy("category_name", condition)
        observed = F.sum("observed").over(window) + _PRIOR_SALES
        expected = (
            F.sum(F.col("baseline") * F.col("factor")).over(window) + _PRIOR_SALES
        )
        factors = factors.withColumn("factor", F.col("factor") * observed / expected)
    return factors
