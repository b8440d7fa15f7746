"""Small raw tables with ties, skewed keys and malformed records. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from weathermart.sources.tables import TABLE_SCHEMAS

# Covers a year boundary, a leap day and all four quarters, with gaps of whole months.
DATES = [
    date(2023, 12, 27) + timedelta(n)
    for n in (*range(12), *range(60, 68), *range(128, 133), *range(190, 193))
]
SUPERMARKETS = ["Zed", "alpha", "Ångla", ""]
PRODUCTS = [
    "milk",
    "Milk",
    "milk ",
    "",
    'say "cheese", sir',
    "back\\slash\\",
    "two\nlines",
    "🥛",
]
CITIES = ["Ash", "Ash", "Ash", " ASH ", "Birch", "ÉLM", "Twin", "Tie", "Far", "Lost"]
UNMATCHED_CITIES = ["Ash\t", "Brich", "Bírch", "", "x", "Nowhere at all"]
STATIONS = {
    "UK000000001": ("51.0100", "0.0000"),
    "UK000000002": ("51.0100", "0.0000"),
    "UK000000003": ("52.0000", "-1.0040"),
    "UK000000004": ("53.0000", "-2.1000"),
    "UK000000005": ("55.0000", "0.0000"),
    "UK000000006": ("61.1000", "-8.7000"),
    "UK000000007": ("49.8000", "0.0000"),
    "UK000000008": ("52.0000", "-1.0100"),
    "uk000000009": ("51.0000", "0.0000"),
    "XX000000010": ("10.0000", "179.9990"),
    "XX000000011": ("10.0000", "-179.9990"),
    "XX000000012": ("95.0000", "0.0000"),
    "UK000000013": ("n/a", "0.0000"),
    "UK000000014": ("NaN", ""),
}


def write_raw_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all six raw tables to ``folder``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_station_line(
    station_id: str, lat: str, lon: str, name: str = "SOMEWHERE"
) -> tuple[str]:
    return (f"{station_id:<11} {lat:>8} {lon:>9} {'12.5':>6}    {name:<30}",)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    retail_rows = _make_retail_rows(rng, 1500)
    new_product_rows = [
        ("Zed", name, None, "l", 1.0, 1.0, DATES[0], "Ash")
        for name in ("oat MILK", "?")
    ]
    min_date_rows = [("Zed", "milk", "dairy", "l", 1.0, 1.0, date.min, "Nowhen")]
    delivery_rows = (
        rng.sample(retail_rows, 60)
        + _make_retail_rows(rng, 200)
        + new_product_rows
        + min_date_rows
    )
    return write_raw_tables(
        folder,
        retail_transactions=retail_rows,
        weather_observations=_make_observation_rows(rng),
        station_lines=_make_station_lines(),
        city_gazetteer=_make_gazetteer_rows(),
        retail_deliveries=_assign_to_files(rng, delivery_rows + delivery_rows[-150:]),
        weather_delivery_lines=_assign_to_files(rng, _make_weather_lines(rng)),
    )


def _make_retail_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        row = [
            rng.choice(SUPERMARKETS),
            rng.choice(PRODUCTS),
            rng.choice(["dairy", "dairy", "meat, fish", "#1"]),
            rng.choice(["kg", "l"]),
            rng.choice([2.1, 0.0, -1.5, 1.005, round(rng.uniform(0.1, 30), 2)]),
            rng.choice([0.7, 0.7, 0.7, 0.9, 1.25, 1.25, 0.0, 70.0, -0.7, math.inf]),
            rng.choice(DATES),
            rng.choice(UNMATCHED_CITIES if rng.random() < 0.05 else CITIES),
        ]
        if rng.random() < 0.05:
            row[rng.randrange(len(row))] = None
        if rng.random() < 0.02:
            row[rng.choice([4, 5])] = math.nan
        # Leave a one-day gap in the data for the highest-volume city.
        if (row[6], (row[7] or "").strip().lower()) != (DATES[3], "ash"):
            rows.append(tuple(row))
    spike_rows = [
        ("Zed", "rare", "dairy", "l", n / 4, 1.0, DATES[3], "Birch")
        for n in range(count // 25)
    ]
    return [
        *rows,
        *spike_rows,
        *[rows[0]] * (count // 2),
        ("Zed", "dust", "solo", "kg", 1.0, 1e-30, DATES[0], "Ash"),
        ("Zed", None, "dairy", "l", 1.0, 1.0, DATES[0], "Ghost"),
    ]


def _make_gazetteer_rows() -> list[tuple]:
    cities = [
        *[("Ash", 51.0, 0.0)] * 6,
        ("ASH", 51.0, 0.0),
        ("Birch ", 52.0, -1.0),
        ("Élm", 53.0, -2.0),
        ("Twin", 55.0, 0.5),
        ("Twin", 60.0, -8.0),
        ("Tie", 55.0, -0.5),
        ("Far", -40.0, 170.0),
        ("Lost", None, 0.0),
        ("Lost", math.nan, math.inf),
        ("Ghost", 52.0, -1.004),
        ('Quote "Q", Comma', 54.0, 0.0),
        ("y", 54.0, 1.0),
        (None, 51.0, 0.0),
    ]
    return [(*city, "GB", "" if n % 2 else None, n) for n, city in enumerate(cities)]


def _make_station_lines() -> list[tuple]:
    lines = [
        make_station_line(station_id, lat, lon, "CAFÉ 🌧 HILL")
        for station_id, (lat, lon) in STATIONS.items()
    ]
    conflicting_line = make_station_line("UK000000004", "51.0130", "0.0000")
    return [
        *lines,
        *[lines[0]] * 8,
        conflicting_line,
        ("",),
        ("U",),
        ("UK000000015  54.0000   -2.0",),
    ]


def _make_observation_rows(rng: random.Random) -> list[tuple]:
    rows = []
    dates = [int(f"{day:%Y%m%d}") for day in DATES] + [
        0,
        -20240101,
        2024011,
        20230229,
        20241301,
    ]
    for station in [*list(STATIONS)[:8], "ZZ_UNLISTED"]:
        for obs_date in dates:
            base_temp = rng.choice([-1, 100, 200, rng.randint(-80, 260)])
            values = {
                "TMAX": base_temp + rng.randint(-5, 60),
                "TMIN": base_temp - rng.randint(0, 60),
                "TAVG": base_temp,
                "PRCP": rng.choice([0, 0, 0, -3, 4, 57]),
                **{
                    code: rng.randint(0, 90)
                    for code in ("AWND", "SNWD", "RHAV", "tmax")
                },
            }
            for code in rng.sample(sorted(values), rng.choice([0, 1, 5, 7, 8, 8])):
                for delta in rng.choice([[0], [0], [0], [0], [0, 0], [0, 5], [None]]):
                    obs_value = None if delta is None else values[code] + delta
                    q_flag = rng.choice([None] * 30 + ["X", ""])
                    rows.append(
                        (station, obs_date, code, obs_value, None, q_flag, "S", None)
                    )
    return rows + [("UK000000001", 20240101, "PRCP", 7, " ", None, "", 700)] * 20


def _make_weather_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"{rng.choice(list(STATIONS)[:5])},{rng.choice(DATES):%Y%m%d},"
        f"{rng.choice(['TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW'])},"
        f"{rng.choice(['', '0', '-007', str(rng.randint(0, 250))])},,,S,0700"
        for _ in range(300)
    ]
    # Deliberately malformed synthetic lines that cover every parse status.
    lines += [
        "",
        ",,,,,,,",
        "station_id,obs_date,element_code,obs_value,m_flag,q_flag,s_flag,obs_time",
        "UK000000001,20240101,TMAX,1,,,S",
        "UK000000001,,TMAX,1,,,S,",
        "UK000000001,09990101,TMAX,1,,,S,",
        "UK000000001,20240230,TMAX,1,,,S,",
        "UK000000001,20240101,TMAX,+1,,,S,",
        "UK000000001,20240101,TMAX,1234567890,,,S,",
        "UK000000001,20240101,TMAX,1,,,S,07:00",
    ]
    return [(line,) for line in lines]


def _assign_to_files(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Assign rows to files whose name order differs from arrival order. Two arrival times tie."""
    arrival_times = {
        "b file": datetime(2024, 1, 5, 23, 59),
        "a=file": datetime(2024, 3, 2, 0, 1),
        "Z file": datetime(2024, 3, 2, 0, 1),
        "_c/🌧%" + "long" * 80: datetime(2024, 5, 6, 12, 0),
    }
    file_names = [rng.choice(sorted(arrival_times)) for _ in rows]
    return [
        (name, n, arrival_times[name], *row)
        for n, (name, row) in enumerate(zip(file_names, rows), 1)
    ]
