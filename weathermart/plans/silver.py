"""Silver layer: sales enriched with weather by city and date."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.config import UK_RULES, Rules
from weathermart.operators.joins import join_lookup
from weathermart.operators.rows import filter_prefix
from weathermart.plans.sales import (
    DESCRIPTION_COLUMNS,
    clean_sales,
    complete_rows,
    distinct_sales,
    sale_aggregates,
)
from weathermart.plans.stations import (
    build_city_station_lookup,
    filter_eligible_stations,
    join_active_cities,
    filter_geocoded_towns,
)
from weathermart.plans.weather import WEATHER_COLUMNS, city_daily_weather
from weathermart.sources.feeds import Sources
from weathermart.sources.scratch import materialize

CITY_DAY_KEY = ["city_clean", "capture_date"]
MATCHED = "matched"


def join_sales_weather(
    sales: DataFrame, city_weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the station ID and weather columns to sales on city and date."""
    weather = city_weather.withColumnRenamed("obs_day", "capture_date")
    joined = join_lookup(sales, weather, CITY_DAY_KEY, how)
    return joined.select(*sales.columns, "station_id", *WEATHER_COLUMNS)


def with_station_id(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``station_id`` for each row's city, or null if the city has no station."""
    return join_lookup(
        df, lookup.select("city_clean", "station_id"), ["city_clean"], "left"
    )


def with_match_outcome(
    sales: DataFrame, lookup: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Left join the station and weather to sales, and add an ``outcome`` column.

    The outcome is ``no_station``, ``no_weather`` or ``matched``. Unmatched columns are null.
    """
    outcome = (
        F.when(F.isnull("station_id"), "no_station")
        .when(F.isnull("rain_category"), "no_weather")
        .otherwise(MATCHED)
    )
    with_weather = join_sales_weather(sales, city_weather, "left").drop("station_id")
    return with_station_id(with_weather, lookup).select(
        *sales.columns, outcome.alias("outcome"), "station_id", *WEATHER_COLUMNS
    )


def daily_totals(retail: DataFrame, *group_cols: str) -> DataFrame:
    """Materialize deduplicated ``transactions`` and ``revenue`` by city, date and ``group_cols``.

    Most analyses start from this table. Its size scales with cities and dates rather than sales
    volume, and partial aggregation removes city or date skew before the shuffle.
    """
    totals = (
        distinct_sales(retail, group_cols)
        .groupBy(*CITY_DAY_KEY, *group_cols)
        .agg(*sale_aggregates())
    )
    return materialize(totals, "daily_totals")


@dataclass(frozen=True)
class WeatherMatch:
    """Station and weather lookups for the cities in ``sales``.

    ``lookup`` and ``city_weather`` are materialized on first access. They scale only with the
    gazetteer and the date range, so ``join_lookup`` can normally broadcast them and avoid
    shuffling the observations or the sales.
    """

    sources: Sources
    sales: DataFrame
    rules: Rules = UK_RULES

    @classmethod
    def of_clean_sales(
        cls, sources: Sources, rules: Rules = UK_RULES, by_day: bool = False
    ) -> Self:
        """Build from clean sales with IDs, so that ``sales_weather`` is the silver sales table.

        See ``deduplicate_with_sale_ids`` for ``by_day``.
        """
        return cls(sources, clean_sales(sources.retail_transactions, by_day), rules)

    @classmethod
    def of_daily_totals(
        cls, sources: Sources, *group_cols: str, rules: Rules = UK_RULES
    ) -> Self:
        """Build from sales aggregated by city, date and ``group_cols``, in one retail scan."""
        return cls(
            sources, daily_totals(sources.retail_transactions, *group_cols), rules
        )

    @classmethod
    def of_sale_days(
        cls, sources: Sources, *group_cols: str, rules: Rules = UK_RULES
    ) -> Self:
        """Build from distinct combinations of city, date and ``group_cols``, in one retail scan."""
        sale_days = (
            complete_rows(sources.retail_transactions)
            .select(*CITY_DAY_KEY, *group_cols)
            .distinct()
        )
        return cls(sources, materialize(sale_days, "sale_days"), rules)

    @classmethod
    def of_complete_rows(cls, sources: Sources, rules: Rules = UK_RULES) -> Self:
        """Build from retail rows without deduplicating, which is cheaper if counts are not needed."""
        return cls(sources, complete_rows(sources.retail_transactions), rules)

    @cached_property
    def stations(self) -> DataFrame:
        """The stations eligible for matching."""
        return filter_eligible_stations(self.sources.stations, self.rules)

    @property
    def readings(self) -> DataFrame:
        """The observations with the market's country code. The filter is pushed down to the scan."""
        observations = self.sources.weather_observations
        return filter_prefix(observations, "station_id", self.rules.station_prefix)

    @cached_property
    def active_towns(self) -> DataFrame:
        """The gazetteer rows whose city name appears in the sales."""
        return materialize(
            join_active_cities(self.sources.city_gazetteer, self.sales), "towns"
        )

    @property
    def towns(self) -> DataFrame:
        """The active towns that have the coordinates needed for station matching."""
        return filter_geocoded_towns(self.active_towns)

    @cached_property
    def lookup(self) -> DataFrame:
        """The city-to-station lookup table."""
        return materialize(
            build_city_station_lookup(self.stations, self.towns), "lookup"
        )

    @cached_property
    def city_weather(self) -> DataFrame:
        """The daily weather for each city."""
        weather = city_daily_weather(self.readings, self.lookup, self.rules)
        return materialize(weather, "city_weather")

    @property
    def sales_weather(self) -> DataFrame:
        """The inner join of ``sales`` and ``city_weather`` on city and date."""
        return join_sales_weather(self.sales, self.city_weather)


def build_silver_without_ids(
    sources: Sources,
    keep_cols: Sequence[str] = DESCRIPTION_COLUMNS,
    rules: Rules = UK_RULES,
) -> DataFrame:
    """Join ``distinct_sales`` to weather, giving an unsorted silver table without ``transc_id``."""
    city_weather = WeatherMatch.of_complete_rows(sources, rules).city_weather
    return join_sales_weather(
        distinct_sales(sources.retail_transactions, keep_cols), city_weather
    )
