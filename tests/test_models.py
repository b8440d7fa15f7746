"""Test model fits against dense NumPy solutions and predictions against held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql_definition_as_pandas, collect_row_counts, run_queries
from weathermart.models.bootstrap import rain_effect_interval
from weathermart.models.categories import categorize_new_products, predict_categories
from weathermart.models.climate import QUARTER_COLUMNS, assign_climate_zones
from weathermart.models.fixed_effects import estimate_adjusted_rain_effect
from weathermart.models.forecast import forecast_demand
from weathermart.models.mean_temperature import predict_mean_temperature
from weathermart.models.regression import fit_weather_regression
from weathermart.sources.tables import read_observations

CITY_DAY_KEY = ["city_clean", "capture_date"]
FITTED_MODEL_QUERIES = [
    "category_weather_regression",
    "rain_effect_adjusted",
    "rain_effect_interval",
]
SCORED_MODEL_QUERIES = [
    "forecast_category_demand",
    "learn_mean_temperature",
    "categorize_new_products",
    "cluster_station_climates",
]


@pytest.fixture(scope="module")
def result(spark, awkward_dir, medium_dir, large_dir):
    cases = [
        (name, path)
        for name in SCORED_MODEL_QUERIES
        for path in (large_dir, medium_dir)
    ]
    cases += [
        (name, path)
        for name in FITTED_MODEL_QUERIES
        for path in (medium_dir, awkward_dir)
    ]
    futures = run_queries(spark, cases)
    return lambda name, data_dir: futures[name, data_dir].result().to_pandas()


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def fitted_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "large_dir"])
def scored_dir(request) -> str:
    return request.getfixturevalue(request.param)


def city_days(silver: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return row-aligned frames of weather and zero-filled category sales counts per city-day."""
    days = silver.groupby(CITY_DAY_KEY)[
        ["avg_temp", "precipitation", "is_weekend"]
    ].first()
    sales = (
        silver.groupby([*CITY_DAY_KEY, "category_name"]).size().unstack(fill_value=0)
    )
    return days.reset_index(), sales.reset_index(drop=True)


def test_regression_matches_least_squares(result, fitted_dir):
    days, sales = city_days(
        run_sql_definition_as_pandas(fitted_dir, "sales_weather").dropna(
            subset="avg_temp"
        )
    )
    fits = result("category_weather_regression", fitted_dir).set_index("category_name")
    assert sorted(fits.index) == sorted(sales.columns)
    for category in sales:
        demand = sales[category] / sales[category].groupby(days.city_clean).transform(
            "mean"
        )
        demand = demand.dropna()
        design = days.loc[
            demand.index, ["avg_temp", "precipitation", "is_weekend"]
        ].astype(float)
        design.insert(0, "intercept", 1.0)
        coefficients, (residual_ss,), _, _ = np.linalg.lstsq(design, demand)
        r_squared = 1 - residual_ss / (demand.var(ddof=0) * len(demand))
        expected = [len(demand), *coefficients, r_squared]
        assert list(fits.loc[category]) == pytest.approx(expected, abs=1e-8)


def test_adjusted_effect_matches_least_squares_with_dummies(result, fitted_dir):
    days, sales = city_days(run_sql_definition_as_pandas(fitted_dir, "sales_weather"))
    design = np.column_stack(
        [days.precipitation > 0, pd.get_dummies(days[CITY_DAY_KEY])]
    ).astype(float)
    effects = np.linalg.lstsq(
        design.T @ design, design.T @ np.log1p(sales), rcond=1e-10
    )[0][0]
    fits = result("rain_effect_adjusted", fitted_dir).set_index("category_name")
    assert set(fits.city_days) == {len(days)}
    assert fits.rain_effect.to_dict() == pytest.approx(
        dict(zip(sales.columns, effects)), abs=1e-8
    )


def test_bootstrap_interval_matches_normal_approximation(result, fitted_dir):
    days, sales = city_days(run_sql_definition_as_pandas(fitted_dir, "sales_weather"))
    rainy = sales[days.precipitation > 0]
    dry = sales[days.precipitation <= 0]
    difference = rainy.mean() - dry.mean()
    std_error = np.sqrt(rainy.var() / len(rainy) + dry.var() / len(dry))

    actual = (
        result("rain_effect_interval", fitted_dir)
        .set_index("category_name")
        .loc[sales.columns]
    )
    assert set(zip(actual.rainy_days, actual.dry_days)) == {(len(rainy), len(dry))}
    assert actual.difference.to_dict() == pytest.approx(difference.to_dict())
    has_enough_samples = ((rainy > 0).sum() >= 30) & ((dry > 0).sum() >= 30)
    for bound, sign in ((actual.lower_bound, -1), (actual.upper_bound, 1)):
        deviation = (bound - (difference + sign * 1.96 * std_error)).abs()
        assert (deviation <= 0.5 * std_error)[has_enough_samples].all()


@pytest.fixture(scope="module")
def one_rainy_day(spark):
    """Two cities with identical weather, so rain is collinear with date. No weekend days."""
    rows = [
        (city, date(2024, 1, day), "tea", day + len(city), 1.0 * day, float(day == 1))
        for city in ("ash", "birch")
        for day in range(1, 6)
    ]
    columns = [
        *CITY_DAY_KEY,
        "category_name",
        "transactions",
        "avg_temp",
        "precipitation",
    ]
    rain_category = F.expr("if(precipitation > 0, 'Rainy', 'Dry')")
    return spark.createDataFrame(rows, columns).withColumn(
        "rain_category", rain_category
    )


def test_rank_deficient_fits_return_null(one_rainy_day):
    assert tuple(fit_weather_regression(one_rainy_day).first()) == (
        "tea",
        10,
        *[None] * 5,
    )
    assert tuple(estimate_adjusted_rain_effect(one_rainy_day).first()) == (
        "tea",
        10,
        None,
    )


def test_bootstrap_is_deterministic_and_requires_two_days_per_group(one_rainy_day):
    first, second = (
        rain_effect_interval(one_rainy_day.repartition(n)).first() for n in (1, 5)
    )
    assert first == second
    assert first.lower_bound < first.difference < first.upper_bound
    one_city = rain_effect_interval(one_rainy_day.where("city_clean = 'ash'")).first()
    assert tuple(one_city) == ("tea", 1, 4, -2.5, None, None)


def test_forecast_outperforms_series_mean_baseline(result, scored_dir):
    silver = run_sql_definition_as_pandas(scored_dir, "join_sales_weather")
    series_keys = ["city_clean", "category_name"]
    first_day = silver.capture_date.min()
    last_day = silver.capture_date.max()
    cutoff = last_day - timedelta(28)
    training = silver[silver.capture_date <= cutoff]

    days = run_sql_definition_as_pandas(scored_dir, "city_daily_weather")[
        ["city_clean", "obs_day"]
    ]
    days = days[days.obs_day.between(first_day, last_day)].rename(
        columns={"obs_day": "sale_day"}
    )
    actual = silver.rename(columns={"capture_date": "sale_day"}).value_counts(
        [*series_keys, "sale_day"]
    )
    points = (
        training[series_keys]
        .drop_duplicates()
        .merge(days)
        .merge(actual.reset_index(), "left")
    )
    points["actual"] = points.pop("count").fillna(0).astype(int)
    means = (
        points[points.sale_day <= cutoff]
        .groupby(series_keys)
        .actual.mean()
        .rename("baseline")
    )
    held_out = points[points.sale_day > cutoff].merge(means.reset_index())

    forecast = result("forecast_category_demand", scored_dir)
    scored = held_out.merge(forecast, validate="1:1")
    assert len(scored) == len(held_out) == len(forecast)
    assert (np.isfinite(scored.predicted) & (scored.predicted >= 0)).all()
    error, baseline_error = (
        np.linalg.norm(scored[c] - scored.actual) for c in ("predicted", "baseline")
    )
    assert error < (0.95 if len(training) >= 500_000 else 1.0) * baseline_error


def test_forecast_has_no_target_leakage(one_rainy_day):
    weather = one_rainy_day.select(
        "city_clean",
        F.col("capture_date").alias("obs_day"),
        "avg_temp",
        "rain_category",
    )
    inflated_transactions = F.expr(
        "transactions * if(capture_date >= '2024-01-04', 50, 1)"
    )
    original, perturbed = (
        forecast_demand(df, weather, horizon_days=2).drop("actual")
        for df in (
            one_rainy_day,
            one_rainy_day.withColumn("transactions", inflated_transactions),
        )
    )
    assert collect_row_counts(original) == collect_row_counts(perturbed)


def test_mean_temperature_model_outperforms_midpoint_baseline(result, scored_dir):
    days = run_sql_definition_as_pandas(scored_dir, "scale_tenths")
    days = days.dropna(subset=["obs_day", "max_temp", "min_temp"])
    target_days = days[
        days.avg_temp.isna() | (pd.to_datetime(days.obs_day).dt.day % 5 == 0)
    ]
    predictions = result("learn_mean_temperature", scored_dir)
    scored = target_days.merge(predictions, validate="1:1")
    assert len(scored) == len(target_days) == len(predictions)
    assert np.isfinite(scored.predicted_temp).all()
    np.testing.assert_allclose(scored.reported_temp, scored.avg_temp)

    midpoint = (scored.max_temp + scored.min_temp) / 2
    mae = (scored.predicted_temp - scored.avg_temp).abs().mean()
    baseline_mae = (midpoint - scored.avg_temp).abs().mean()
    assert mae <= 0.8 * baseline_mae


def test_mean_temperature_model_has_no_target_leakage(spark, awkward_dir):
    observations = read_observations(spark, awkward_dir)
    perturbed_value = F.expr(
        "obs_value + if(element_code = 'TAVG' AND obs_date % 2 = 0, 500, 0)"
    )
    original, perturbed = (
        predict_mean_temperature(df, F.dayofmonth("obs_day") % 2 == 0).drop(
            "reported_temp"
        )
        for df in (observations, observations.withColumn("obs_value", perturbed_value))
    )
    assert collect_row_counts(original) == collect_row_counts(perturbed)


@pytest.mark.parametrize(
    ("folder", "accuracy"), [("medium_dir", 0.65), ("large_dir", 0.8)]
)
def test_product_categorization_meets_accuracy_threshold(
    request, result, folder, accuracy
):
    predictions = result("categorize_new_products", request.getfixturevalue(folder))
    assert predictions.product_name.is_unique
    assert predictions.predicted_category.notna().all()
    labeled = predictions.dropna(subset="delivered_category")
    assert (labeled.predicted_category == labeled.delivered_category).mean() >= accuracy


def test_categorization_ignores_case_and_defaults_to_majority_class(spark):
    training_rows = [
        ("Acme Milk", "dairy"),
        ("Best Milk", "dairy"),
        ("Acme Weißbrot", "bakery"),
    ]
    labeled = spark.createDataFrame(training_rows, ["product_name", "category_name"])
    expected = {"ACME WEISSBROT": "bakery", "acme weißbrot 2": "bakery", "???": "dairy"}
    names = spark.createDataFrame(zip(expected), ["product_name"])
    assert dict(predict_categories(names, labeled).collect()) == expected


def test_categorizes_only_new_products_without_label_leakage(spark):
    columns = ["product_name", "category_name"]
    retail = [
        ("milk", "dairy"),
        ("milk", "dairy"),
        ("milk", "meat"),
        ("unlabelled", None),
    ]
    delivered = [("oat milk", label) for label in ("toys", "Toys", None, None)]
    delivered += [
        ("milk", "toys"),
        ("unlabelled", "toys"),
        ("", "toys"),
        (None, "toys"),
    ]
    dfs = [
        spark.createDataFrame(r, columns)
        for r in (retail, [*delivered, ("Milk", None)])
    ]
    assert collect_row_counts(categorize_new_products(*dfs)) == Counter(
        [("oat milk", "Toys", "dairy"), ("Milk", None, "dairy")]
    )


def test_climate_clusters_converge_and_outperform_quartile_split(result, scored_dir):
    days = run_sql_definition_as_pandas(scored_dir, "daily_weather").dropna(
        subset="obs_day"
    )
    quarter = pd.to_datetime(days.obs_day).dt.quarter
    profiles = days.groupby(["station_id", quarter]).avg_temp.mean().unstack().dropna()
    zones = (
        result("cluster_station_climates", scored_dir)
        .set_index("station_id")
        .sort_index()
    )
    assert list(zones.index) == list(profiles.index)
    np.testing.assert_allclose(zones[QUARTER_COLUMNS], profiles, atol=1e-9)

    centroids = profiles.groupby(zones.climate_zone).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.sum(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[np.arange(len(zones)), zones.climate_zone - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.1).all()

    quartiles = np.array_split(
        profiles.values[profiles.values.sum(axis=1).argsort()], 4
    )
    assert (assigned_distances**2).sum() <= sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in quartiles
    )


def test_four_distinct_profiles_yield_four_zones_despite_duplicates(spark):
    temperatures = [5.0] * 40 + [-3.0, 5.5, 25.0]
    rows = [(f"s{n}", *[value] * 4) for n, value in enumerate(temperatures)]
    zones = assign_climate_zones(
        spark.createDataFrame(rows, ["station_id", *QUARTER_COLUMNS])
    )
    assert collect_row_counts(zones.select("q1_temp", "climate_zone")) == Counter(
        {(-3.0, 1): 1, (5.0, 2): 40, (5.5, 3): 1, (25.0, 4): 1}
    )
