"""Ordinary least squares regression of category demand on temperature, rainfall and weekends.

The normal equations need only aggregated sums, and the three coefficients have a closed-form
solution, so all categories are fitted in a single query.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.dates import weekend_flag
from weathermart.plans.silver import CITY_DAY_KEY

FEATURES = ("temp", "rain", "weekend")

_FEATURE_PAIRS = list(combinations_with_replacement(FEATURES, 2))
# Relative tolerance below which a variance or determinant is treated as floating-point zero.
_SINGULARITY_TOLERANCE = 1e-11


def fit_weather_regression(category_days: DataFrame) -> DataFrame:
    """Fit each category and return its intercept, feature coefficients and ``r_squared``.

    Demand is a city-day's sales (possibly zero) divided by that city's daily mean. The estimates
    are null when the features are constant or collinear.
    """
    training_df = category_days.filter(F.isnotnull("avg_temp")).select(
        *CITY_DAY_KEY,
        "category_name",
        F.col("transactions").cast("double").alias("sales"),
        F.col("avg_temp").alias("temp"),
        F.col("precipitation").alias("rain"),
        weekend_flag("capture_date").cast("double").alias("weekend"),
    )
    return _solve_normal_equations(_compute_moments(training_df))


def _compute_moments(df: DataFrame) -> DataFrame:
    """Compute ``city_days``, feature means and centred cross-product sums per category.

    Zero-sales days need no rows. Their features are summed once per city, and because mean demand
    is exactly 1 in every city, the demand sums can be derived from the days with sales alone.
    """
    city_stats = (
        df.select(*CITY_DAY_KEY, *FEATURES)
        .distinct()
        .groupBy("city_clean")
        .agg(
            F.count("*").alias("days"),
            *[F.expr(f"sum({a}) AS {a}") for a in FEATURES],
            *[F.expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in _FEATURE_PAIRS],
        )
    )
    category_city_stats = df.groupBy("category_name", "city_clean").agg(
        F.expr("if(min(sales) = max(sales), count(*), 0) AS equal_days"),
        F.expr("sum(sales * sales) / pow(sum(sales), 2) AS squared_shares"),
        *[F.expr(f"sum(sales * {a}) / sum(sales) AS {a}_per_sale") for a in FEATURES],
    )
    return (
        category_city_stats.join(city_stats, "city_clean")
        .groupBy("category_name")
        .agg(
            F.expr("sum(days) AS city_days"),
            F.expr("bool_or(equal_days < days) AS demand_varies"),
            F.expr("sum(days * (days * squared_shares - 1)) AS demand_demand"),
            *[F.expr(f"sum({a}) / sum(days) AS mean_{a}") for a in FEATURES],
            *[
                F.expr(f"sum(days * {a}_per_sale - {a}) AS {a}_demand")
                for a in FEATURES
            ],
            *[
                F.expr(f"sum({a}_{b}) - sum({a}) * sum({b}) / sum(days) AS {a}_{b}")
                for a, b in _FEATURE_PAIRS
            ],
        )
    )


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Apply Cramer's rule to each category's normal equations."""
    xtx = [[_cross_product_name(a, b) for b in FEATURES] for a in FEATURES]
    xty = [f"{a}_demand" for a in FEATURES]
    determinant = _determinant_sql(xtx)

    diagonal_product = " * ".join(f"{a}_{a}" for a in FEATURES)
    variance_checks = [
        f"{a}_{a} > {_SINGULARITY_TOLERANCE} * city_days * mean_{a} * mean_{a}"
        for a in FEATURES
    ]
    is_full_rank = " AND ".join(
        [
            *variance_checks,
            f"{determinant} > {_SINGULARITY_TOLERANCE} * {diagonal_product}",
        ]
    )

    coefficients = {}
    for index, feature in enumerate(FEATURES):
        numerator = _determinant_sql([*xtx[:index], xty, *xtx[index + 1 :]])
        coefficients[f"{feature}_coef"] = F.expr(
            f"{numerator} / if({is_full_rank}, {determinant}, NULL)"
        )

    mean_contribution = " + ".join(f"{a}_coef * mean_{a}" for a in FEATURES)
    explained_ss = " + ".join(f"{a}_coef * {a}_demand" for a in FEATURES)
    return moments.withColumns(coefficients).selectExpr(
        "category_name",
        "city_days",
        f"1 - ({mean_contribution}) AS intercept",
        *coefficients,
        f"if(demand_varies, try_divide({explained_ss}, demand_demand), NULL) AS r_squared",
    )


def _cross_product_name(a: str, b: str) -> str:
    return "_".join(sorted((a, b), key=FEATURES.index))


def _determinant_sql(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    positive_terms = f"{a} * {e} * {i} + {b} * {f} * {g} + {c} * {d} * {h}"
    negative_terms = f"{c} * {e} * {g} + {a} * {f} * {h} + {b} * {d} * {i}"
    return f"({positive_terms} - ({negative_terms}))"
