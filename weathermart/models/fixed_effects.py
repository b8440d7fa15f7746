"""Estimate the effect of rain on footfall with city and date fixed effects.

By the Frisch-Waugh-Lovell theorem the coefficient is sum(r * y) / sum(r * r), where r is the rain
indicator with the fixed effects partialled out. r is shared by all categories and computed once.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions import array_literal
from weathermart.functions.weather import RAINY
from weathermart.plans.silver import CITY_DAY_KEY
from weathermart.sources.scratch import materialize

# Below this, rain is collinear with the fixed effects and its coefficient is not identifiable.
MIN_RESIDUAL_SUM_SQUARES = 1e-6

_TOLERANCE = 1e-11


def estimate_adjusted_rain_effect(category_days: DataFrame) -> DataFrame:
    """Estimate the OLS effect of rain on ln(1 + sales) per category, over all city-days."""
    is_rainy = (F.col("rain_category") == RAINY).cast("double")
    residuals = compute_two_way_residuals(
        category_days.select(*CITY_DAY_KEY, is_rainy.alias("x")).distinct()
    )
    num_city_days, sum_squares = residuals.agg(
        F.count("*"), F.sum(F.pow("residual", 2))
    ).first()
    denominator = (
        sum_squares
        if num_city_days and sum_squares >= MIN_RESIDUAL_SUM_SQUARES
        else None
    )

    # A city-day without sales in the category has y = 0, so it adds nothing to this sum.
    numerator = F.sum(F.col("residual") * F.log1p("transactions"))
    return (
        category_days.join(residuals, CITY_DAY_KEY)
        .groupBy("category_name")
        .agg(
            F.lit(num_city_days).cast("bigint").alias("city_days"),
            (numerator / F.lit(denominator)).alias("rain_effect"),
        )
    )


def compute_two_way_residuals(panel: DataFrame) -> DataFrame:
    """Return the ``residual`` of ``x`` per city-day after removing city and date fixed effects.

    City effects are removed exactly by demeaning within each city. The date effects, one per
    calendar day, are then solved by conjugate gradients, with one Spark aggregation per
    iteration. A nearly balanced panel converges in a few iterations.
    """
    day = F.unix_date("capture_date")
    city_counts = dict(sorted(panel.groupBy(day).count().collect()))
    date_index = (F.array_position(array_literal(city_counts, "int"), day) - 1).cast(
        "int"
    )
    indexed_panel = materialize(panel.withColumn("slot", date_index), "panel")

    date_effects = _solve_date_effects(
        indexed_panel, np.array(list(city_counts.values()), dtype=float)
    )
    residual = _demean_by_city(F.col("x") - _lookup_by_date(date_effects))
    return materialize(
        indexed_panel.select(*CITY_DAY_KEY, residual.alias("residual")), "residuals"
    )


def _solve_date_effects(panel: DataFrame, city_counts: np.ndarray) -> np.ndarray:
    """Solve the normal equations, preconditioned by the number of cities on each date."""
    date_effects = np.zeros(len(city_counts))
    residual = _sum_demeaned_by_date(panel, F.col("x"))
    direction = residual / city_counts
    error = residual @ direction
    for _ in range(10 * len(city_counts) + 10):
        if error <= _TOLERANCE**2 * city_counts.sum():
            return date_effects
        matvec = _sum_demeaned_by_date(panel, _lookup_by_date(direction))
        step_size = error / (direction @ matvec)
        date_effects += step_size * direction
        residual -= step_size * matvec
        previous_error = error
        error = residual @ (residual / city_counts)
        direction = residual / city_counts + error / previous_error * direction
    raise ArithmeticError("the date constants did not converge")


def _sum_demeaned_by_date(panel: DataFrame, value: Column) -> np.ndarray:
    sums = (
        panel.select("slot", _demean_by_city(value).alias("value"))
        .groupBy("slot")
        .sum("value")
    )
    return np.array([total for _, total in sorted(sums.collect())], dtype=float)


def _demean_by_city(value: Column) -> Column:
    return value - F.avg(value).over(Window.partitionBy("city_clean"))


def _lookup_by_date(values: np.ndarray) -> Column:
    return array_literal(values.tolist(), "double")[F.col("slot")]
