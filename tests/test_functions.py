"""Test column expressions on edge cases and boundary values."""

import math
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from weathermart.config import UK_RULES
from weathermart.functions import dates, geo, money, stats, text, weather


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def assert_expression(expression, schema: str, cases: list[tuple]) -> None:
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        assert [value for (value,) in df.select(expression).collect()] == [
            c[-1] for c in cases
        ]

    return assert_expression


def test_parse_compact_date_accepts_only_valid_yyyymmdd(check):
    invalid = [
        20230229,
        20240230,
        20240100,
        20240199,
        20241301,
        2024011,
        202401011,
        -1,
        None,
    ]
    cases = [(20240229, date(2024, 2, 29)), (99991231, date(9999, 12, 31))]
    check(dates.parse_compact_date("n"), "n int", cases + [(n, None) for n in invalid])


def test_weekend_flag_and_day_name(check):
    friday, saturday, sunday = (date(2024, 1, day) for day in (5, 6, 7))
    check(
        dates.weekend_flag("d"),
        "d date",
        [(friday, 0), (saturday, 1), (sunday, 1), (None, 0)],
    )
    check(
        dates.day_name("d"), "d date", [(friday, "Fri"), (sunday, "Sun"), (None, None)]
    )


def test_derive_quantity_uses_precision_of_price_type(check):
    quantity = money.derive_quantity("paid", "unit")
    doubles = [
        (2.1, 0.7, 4),
        (1.5, 6.0, 1),
        (1.0, 0.0, None),
        (1.0, 1e-30, None),
        (-1.5, 1.0, -1),
    ]
    check(quantity, "paid double, unit double", [*doubles, (math.inf, math.inf, None)])
    decimals = [(Decimal("2.10"), Decimal("0.70"), 3)]
    check(quantity, "paid decimal(9, 2), unit decimal(9, 2)", decimals)


def test_haversine_distance(check):
    cases = [
        (51.0, 0.0, 51.0, 0.0, 0.0),
        (51.0, 0.0, 52.0, 0.0, pytest.approx(111.195, abs=1e-3)),
        (0.0, 179.5, 0.0, -179.5, pytest.approx(111.195, abs=1e-3)),
        (12.0, 30.0, -12.0, -150.0, pytest.approx(20015.087, abs=1e-3)),
        (None, 0.0, 51.0, 0.0, None),
    ]
    check(geo.haversine_km(*"abcd"), "a double, b double, c double, d double", cases)


def test_bounding_box_edges_compare_floats_as_doubles(check):
    cases = [
        (49.8, 0.0, False),
        (61.1, 0.0, True),
        (55.0, -8.7, True),
        (55.0, 2.0, True),
    ]
    check(
        geo.in_bounding_box("lat", "lon", UK_RULES.station_box),
        "lat float, lon float",
        cases,
    )


def test_fixed_field_uses_character_offsets_and_tolerates_malformed_input(check):
    numeric_cases = [("é🌧 1.5", 1.5), ("..-999", -999.0)]
    numeric_cases += [(".. NaN", None), (".. 1f", None), ("", None)]
    check(text.fixed_field("line", 3, 4, "float"), "line string", numeric_cases)
    check(
        text.fixed_field("line", 3, 4), "line string", [(".. Ab xyz", "Ab"), (".", "")]
    )


def test_normalize_key_only_lowercases_and_trims_spaces(check):
    cases = [(" ÉLY  ", "ély"), ("St Ives\t", "st ives\t"), (" Ely", " ely")]
    check(text.normalize_key("name"), "name string", cases)


def test_mean_temperature_is_backfilled_from_min_and_max(check):
    cases = [(3.0, 9.0, 1.0, 3.0), (None, 6.6, 6.3, 6.4), (None, -0.1, -0.4, -0.3)]
    mean_temp = weather.backfill_mean_temp("mean", "high", "low")
    check(
        mean_temp,
        "mean double, high double, low double",
        [*cases, (None, 1.0, None, None)],
    )


def test_weather_categories_follow_configured_rules(check):
    default_cases = [(20.0, "Hot"), (19.9, "Mild"), (10.0, "Cold"), (None, "Mild")]
    check(weather.temp_category("t"), "t double", default_cases)
    custom_rules = replace(UK_RULES, hot_from=30.0, unknown_temp_label=None)
    check(
        weather.temp_category("t", custom_rules),
        "t double",
        [(20.0, "Mild"), (None, None)],
    )
    check(
        weather.rain_category("p"),
        "p double",
        [(0.1, "Rainy"), (0.0, "Dry"), (None, "Dry")],
    )


def test_missing_values_are_filled_only_when_default_is_given(check):
    check(
        weather.fill_missing("p", 0.0),
        "p double",
        [(None, 0.0), (math.nan, 0.0), (2.0, 2.0)],
    )
    check(weather.fill_missing("p", None), "p double", [(None, None), (math.nan, None)])


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame(
        [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "x double, y double"
    )
    constant_corr, self_corr = df.agg(
        stats.pearson("x", "y"), stats.pearson("y", "y")
    ).first()
    assert (constant_corr, self_corr) == (None, pytest.approx(1.0))
