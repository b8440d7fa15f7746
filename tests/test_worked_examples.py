"""Test analytics and audit queries against hand-computed results on synthetic data."""

import statistics
from datetime import date, datetime

import pytest

from tests.awkward import make_station_line, write_raw_tables
from tests.support import run_queries

JAN1, JAN29, JAN30, JAN31 = (date(2024, 1, day) for day in (1, 29, 30, 31))
FEB1, FEB2, FEB3, FEB6 = (date(2024, 2, day) for day in (1, 2, 3, 6))
MAR1, APR1 = date(2024, 3, 1), date(2024, 4, 1)
MILK = ("milk", "dairy", "l")
TEA = ("tea", "drinks", "kg")
GAZETTEER_ROWS = [
    (*city, 0.0, "GB", None, 1)
    for city in [("Ash", 51.0), ("Birch", 52.0), ("Cedar", None)]
]


def readings(station: str, day: date, **values: int | None) -> list[tuple]:
    return [
        (station, int(f"{day:%Y%m%d}"), code, value) for code, value in values.items()
    ]


def sales(product: str, day: date, city: str, unit_prices: list[float]) -> list[tuple]:
    """Build one sale per unit price, with amounts paid of 1, 2, 3 and so on."""
    price_pairs = enumerate(unit_prices, 1)
    return [
        ("A", product, "dairy", "l", float(amount), price, day, city)
        for amount, price in price_pairs
    ]


FIRST_SALE = ("A", *MILK, 2.0, 1.0, JAN30, "Ash")
INCOMPLETE_SALE = ("A", "tea", None, "kg", 1.0, 1.0, FEB3, "Ash")
PUNCTUAL = ("C", *MILK, 1.0, 1.0, FEB2, "Ash")
LATE = ("C", *MILK, 1.0, 1.0, JAN30, "Ash")
FIRST_FILE_ROWS = [FIRST_SALE, PUNCTUAL, PUNCTUAL, INCOMPLETE_SALE, LATE]

# Ash has no weather on 2 February, Cedar has no station, and Asch is not in the gazetteer.
BASE_TABLES = {
    "city_gazetteer": GAZETTEER_ROWS,
    "station_lines": [
        *[make_station_line("UK1", "51.0", "0.0")] * 2,
        make_station_line("UK2", "52.0", "0.0"),
        make_station_line("UK3", "49.8", "0.0"),
        make_station_line("EI1", "51.0", "0.0"),
        ("",),
    ],
    "weather_observations": [
        *readings("UK1", JAN29, TAVG=50, PRCP=10),
        *readings("UK1", JAN30, TAVG=-1, PRCP=20),
        *readings("UK1", JAN31, TAVG=200),
        *readings("UK1", FEB1, PRCP=0),
        *readings("UK1", FEB3, TMAX=150, TMIN=130, PRCP=0),
        *readings("UK1", APR1, TAVG=100, PRCP=5),
        *readings("UK2", JAN30, TAVG=205, PRCP=30),
    ],
    "retail_transactions": [
        *[FIRST_SALE, INCOMPLETE_SALE] * 2,
        ("B", *MILK, 4.0, 2.0, JAN30, " ASH "),
        ("A", *MILK, 3.0, 1.5, JAN30, "Birch"),
        ("A", *MILK, 8.0, 2.0, JAN31, "Ash"),
        ("A", *TEA, 5.0, 0.0, FEB1, "Ash"),
        ("A", *MILK, 6.0, 2.0, FEB2, "Ash"),
        ("B", *TEA, 7.0, 4.0, FEB3, "Ash"),
        ("A", *TEA, 2.1, 0.7, FEB3, "Cedar"),
        ("B", *TEA, 2.1, 0.7, FEB3, "Cedar"),
        ("A", *TEA, 9.0, 0.7, FEB3, "Asch"),
        ("A", *MILK, 1.0, 1.0, APR1, "Ash"),
    ],
    "retail_deliveries": [
        *[
            ("z", line, datetime(2024, 2, 3, 23), *row)
            for line, row in enumerate(FIRST_FILE_ROWS)
        ],
        ("a", 0, datetime(2024, 2, 4), *PUNCTUAL),
    ],
}
BUSY_TABLES = BASE_TABLES | {
    "weather_observations": [
        *BASE_TABLES["weather_observations"],
        *readings("XX1", JAN29, TMIN=20, TMAX=10, PRCP=-1),
        *readings("XX1", JAN30, TMIN=10, TMAX=10, TAVG=10, AWND=10, RHAV=None),
        *readings("XX1", JAN30, AWND=25, SNWD=0),
        *readings("XX1", JAN31, TMAX=10, TAVG=12),
        *readings("XX1", JAN31, TMAX=13, TMIN=None),
        ("XX1", 20240230, "PRCP", 1, None, "X"),
    ],
    "retail_transactions": [
        *sales("popular", JAN30, "Ash", [1.0] * 30),
        *[sales(name, JAN30, "Ash", [1.0])[0] for name in "abcdeZ"],
        *sales("rare", JAN31, "Ash", [1.0, 1.0, 1.0, 99.0]),
        *sales(
            "varied",
            JAN31,
            "Cedar",
            [0.25, 0.3, *[1.0] * 48, *[2.0] * 47, 7.5, 8.0, 8.0],
        ),
    ],
}
# The city's nearest station reports on one day. The next day, only the farthest has temperatures.
SPARSE_TABLES = {
    "city_gazetteer": GAZETTEER_ROWS,
    "station_lines": [
        make_station_line(f"UK{n}", f"{51 + n / 8}", "0.0") for n in range(12)
    ],
    "weather_observations": [
        *[readings(f"UK{n}", JAN29, TAVG=n)[0] for n in range(12)],
        *readings("UK1", JAN30, SNWD=3),
        *readings("UK2", JAN30, PRCP=7),
        *readings("UK11", JAN30, TMAX=250, TMIN=190, PRCP=0),
    ],
    "retail_transactions": [
        *[sales("milk", day, "Ash", [1.0])[0] for day in (JAN29, JAN30, JAN31)],
        *sales("tea", JAN29, "Asch", [1.0]),
    ],
}

# Full expected output for each query.
EXPECTED_BASE = {
    "rain_effect_by_category": [
        ("dairy", "Rainy", 4, 10, 3, 4 / 3),
        ("dairy", "Dry", 1, 8, 1, 1),
        ("drinks", "Dry", 2, 12, 2, 1),
    ],
    "temperature_sales_correlation": [
        ("dairy", 4, statistics.correlation([-0.1, 20.5, 20, 10], [6, 3, 8, 1])),
        ("drinks", 1, None),
    ],
    "temperature_band_demand": [
        ("dairy", -2, 1, 2, 6, 2, 1),
        ("dairy", 10, 1, 1, 1, 1, 1),
        ("dairy", 14, 1, 0, 0, 0, 0),
        ("dairy", 20, 2, 2, 11, 1, 1),
        ("drinks", -2, 1, 0, 0, 0, 0),
        ("drinks", 10, 1, 0, 0, 0, 0),
        ("drinks", 14, 1, 1, 7, 1, 1),
        ("drinks", 20, 2, 0, 0, 0, 0),
    ],
    "weekday_sales_profile": [
        ("dairy", "Mon", "Rainy", 0, 1, 1, 1, 1),
        ("dairy", "Tue", "Rainy", 0, 3, 9, 2, 4.5),
        ("dairy", "Wed", "Dry", 0, 1, 8, 1, 8),
        ("drinks", "Thu", "Dry", 0, 1, 5, 1, 5),
        ("drinks", "Sat", "Dry", 1, 1, 7, 1, 7),
    ],
    "revenue_calendar_rollup": [
        ("A", "day", JAN30, 2, 5, None, None),
        ("A", "day", JAN31, 1, 8, 5, 1.6),
        ("A", "day", FEB1, 1, 5, 8, 0.625),
        ("A", "day", APR1, 1, 1, None, None),
        ("A", "month", JAN1, 3, 13, None, None),
        ("A", "month", FEB1, 1, 5, 13, 5 / 13),
        ("A", "month", APR1, 1, 1, None, None),
        ("A", "year", JAN1, 5, 19, None, None),
        ("B", "day", JAN30, 1, 4, None, None),
        ("B", "day", FEB3, 1, 7, None, None),
        ("B", "month", JAN1, 1, 4, None, None),
        ("B", "month", FEB1, 1, 7, 4, 1.75),
        ("B", "year", JAN1, 2, 11, None, None),
    ],
    "supermarket_city_share": [
        ("ash", JAN1, "A", 2, 10, 10 / 14, 1),
        ("ash", JAN1, "B", 1, 4, 4 / 14, 2),
        ("ash", FEB1, "A", 2, 11, 11 / 18, 1),
        ("ash", FEB1, "B", 1, 7, 7 / 18, 2),
        ("ash", APR1, "A", 1, 1, 1, 1),
        ("asch", FEB1, "A", 1, 9, 1, 1),
        ("birch", JAN1, "A", 1, 3, 1, 1),
        ("cedar", FEB1, "A", 1, 2.1, 0.5, 1),
        ("cedar", FEB1, "B", 1, 2.1, 0.5, 1),
    ],
    "weather_spell_sales": [
        ("ash", JAN29, JAN30, 2, "Rainy", 3, 2, 6),
        ("ash", JAN31, FEB1, 2, "Dry", 0, 2, 13),
        ("ash", FEB3, FEB3, 1, "Dry", 0, 1, 7),
        ("ash", APR1, APR1, 1, "Rainy", 0.5, 1, 1),
        ("birch", JAN30, JAN30, 1, "Rainy", 3, 1, 3),
    ],
    "product_price_history": [
        ("A", "milk", "l", 1, 1, JAN30, JAN31, False),
        ("A", "milk", "l", 2, 2, JAN31, APR1, False),
        ("A", "milk", "l", 3, 1, APR1, None, True),
        ("A", "tea", "kg", 1, 0.7, FEB3, None, True),
        ("B", "milk", "l", 1, 2, JAN30, None, True),
        ("B", "tea", "kg", 1, 0.7, FEB3, None, True),
    ],
    "category_price_index": [
        ("dairy", JAN1, 0, None, 100),
        ("dairy", FEB1, 1, 4 / 3, 400 / 3),
        ("dairy", APR1, 0, None, 400 / 3),
        ("drinks", FEB1, 0, None, 100),
    ],
    "supermarket_price_comparison": [
        (JAN1, "A", "B", 1, 1, 0, 0.5),
        (FEB1, "A", "B", 1, 0, 0, 1),
    ],
    "station_monthly_climate": [
        ("UK1", JAN1, 3, 3, 8.3, None, None, 3, 2, 1, 2),
        ("UK1", FEB1, 2, 1, 14, 15, 13, 0, 0, 0, 0),
        ("UK1", APR1, 1, 1, 10, None, None, 0.5, 1, 0, 1),
        ("UK2", JAN1, 1, 1, 20.5, None, None, 3, 1, 1, 0),
    ],
    "interpolate_temperature_gaps": [("UK1", FEB1, 2, 18), ("UK1", FEB2, 2, 16)],
    "retail_reject_report": [
        (*FIRST_SALE, "duplicate", 1),
        (*INCOMPLETE_SALE, "missing_value", 2),
    ],
    "sales_loss_by_city": [
        ("asch", "unknown_city", 1, 9, 1),
        ("ash", "matched", 6, 27, 5),
        ("ash", "no_weather", 1, 6, 1),
        ("birch", "matched", 1, 3, 1),
        ("cedar", "no_station", 2, 4.2, 1),
    ],
    "quantity_rounding_audit": [("dairy", 6, 0, 14, 14), ("drinks", 4, 2, 23, 21)],
    "unmatched_city_suggestions": [("asch", 1, "ash", 1)],
    "retail_delivery_audit": [("z", 5, 1, 2, 2, 1, 4), ("a", 1, 0, 1, 0, 0, None)],
    "station_coverage": [
        ("EI1", True, 0, None, None, None, None),
        ("UK1", True, 6, JAN29, APR1, 57, 6 / 64),
        ("UK2", True, 1, JAN30, JAN30, 0, 1),
        ("UK3", True, 0, None, None, None, None),
    ],
    "station_filter_audit": [
        ("", "no_coordinates", 1, 1),
        ("EI", "foreign_in_box", 1, 1),
        ("UK", "kept", 3, 2),
        ("UK", "outside_box", 1, 1),
    ],
}
EXPECTED_BUSY = {
    "top_products_by_weather": [
        ("ash", "Cold", "Rainy", 1, "popular", 30, 465),
        *[
            ("ash", "Cold", "Rainy", rank, name, 1, 1)
            for rank, name in enumerate("Zabc", 2)
        ],
        ("ash", "Hot", "Dry", 1, "rare", 4, 10),
    ],
    "product_weather_lift": [
        *[("popular", label, 30, 27, 10 / 9) for label in ("Cold", "Rainy")],
        *[("popular", label, 0, 3, 0) for label in ("Hot", "Dry")],
    ],
    "unusual_sales_days": [
        ("ash", JAN30, 36, 72 / 7, (180 / 7) / (72 / 7) ** 0.5),
        ("ash", JAN31, 4, 208 / 7, (-180 / 7) / (208 / 7) ** 0.5),
        ("cedar", JAN30, 0, 180 / 7, -((180 / 7) ** 0.5)),
    ],
    "unit_price_outliers": [
        ("varied", "l", 0.25, 1.5, "low", 1, JAN31),
        ("varied", "l", 8, 1.5, "high", 2, JAN31),
    ],
    "weather_consistency_checks": [
        ("XX1", 20240129, "min_above_max", 3),
        ("XX1", 20240129, "negative_precipitation", 3),
        ("XX1", 20240131, "conflicting_values", 3),
        ("XX1", 20240131, "mean_outside_range", 3),
        ("XX1", 20240230, "invalid_date", 1),
        ("XX1", 20240230, "quality_flagged", 1),
    ],
    "daily_wind_humidity_snow": [("XX1", JAN30, 1.75, None, None, 0)],
}
NO_TEMPERATURE, NO_RAIN = [None] * 6, [None] * 4
FARTHEST = (12, "UK11", 22, 25, 19, "Hot")
RAIN_GAUGE = (3, "UK2", 0.7, "Rainy")
EXPECTED_SPARSE = {
    "recover_lost_sales": [
        (
            "transc_102",
            "asch",
            JAN29,
            "ash",
            1,
            0,
            "UK0",
            0,
            None,
            None,
            "Cold",
            *NO_RAIN,
        ),
        ("transc_103", "ash", JAN30, "ash", 0, *FARTHEST, *RAIN_GAUGE),
        ("transc_104", "ash", JAN31, "ash", 0, *NO_TEMPERATURE, *NO_RAIN),
    ],
}
# For larger results on BASE_TABLES: the expected row count, followed by sample rows.
EXPECTED_EXCERPTS = {
    "weather_sales_cube": (
        59,
        (None, None, None, None, 7, 13, 30, 6),
        ("B", None, None, None, 2, 4, 11, 2),
        (None, "dairy", "Cold", None, 3, 5, 7, 2),
        ("A", "drinks", "Mild", "Dry", 1, 0, 5, 1),
    ),
    "city_rolling_sales_weather": (
        66,
        ("ash", JAN30, 6, 6, 2, 3),
        ("ash", FEB3, 7, 32, 5, 3),
        ("ash", FEB6, 0, 26, 3, 0),
        ("ash", MAR1, 0, 0, 0, None),
        ("cedar", FEB3, 4.2, 4.2, 0, None),
    ),
    "lagged_weather_correlation": (
        11,
        ("dairy", 1, 2, 1, -1),
        ("dairy", 2, 2, None, None),
        ("drinks", 5, 1, None, None),
    ),
    "sales_with_last_known_weather": (
        11,
        ("transc_106", "ash", FEB2, "UK1", FEB1, None, None, None, 0, "Mild", "Dry"),
        ("transc_107", "cedar", FEB3, *[None] * 8),
    ),
}


def normalize_rows(rows) -> list[tuple]:
    def normalize_value(value):
        return round(float(value), 9) + 0.0 if isinstance(value, int | float) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dirs = {}
    for tables, query_names in [
        (BASE_TABLES, EXPECTED_BASE | EXPECTED_EXCERPTS),
        (BUSY_TABLES, EXPECTED_BUSY),
        (SPARSE_TABLES, EXPECTED_SPARSE),
    ]:
        data_dirs |= dict.fromkeys(
            query_names, write_raw_tables(tmp_path_factory.mktemp("example"), **tables)
        )
    futures = run_queries(spark, data_dirs.items())
    return lambda name: normalize_rows(
        map(dict.values, futures[name, data_dirs[name]].result().to_pylist())
    )


@pytest.mark.parametrize("name", EXPECTED_BASE | EXPECTED_BUSY | EXPECTED_SPARSE)
def test_query_matches_expected_rows(result, name):
    assert result(name) == normalize_rows(
        (EXPECTED_BASE | EXPECTED_BUSY | EXPECTED_SPARSE)[name]
    )


@pytest.mark.parametrize("name", EXPECTED_EXCERPTS)
def test_query_matches_sample_rows_and_row_count(result, name):
    expected_count, *sample_rows = EXPECTED_EXCERPTS[name]
    assert set(normalize_rows(sample_rows)) <= set(result(name))
    assert len(result(name)) == expected_count
