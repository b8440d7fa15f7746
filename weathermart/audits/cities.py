"""Audits of sales with unmatched or imputed weather, and spelling suggestions for cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.functions.text import normalize_key
from weathermart.operators.joins import join_lookup
from weathermart.operators.similarity import find_closest_spelling
from weathermart.plans.sales import rollup_aggregates
from weathermart.plans.silver import with_match_outcome
from weathermart.sources.scratch import materialize


def sales_loss_by_city(
    city_days: DataFrame,
    gazetteer: DataFrame,
    lookup: DataFrame,
    city_weather: DataFrame,
) -> DataFrame:
    """Aggregate daily sales totals by city and weather match ``outcome``.

    The outcome is ``unknown_city``, ``no_station``, ``no_weather`` or ``matched``.
    """
    by_outcome = (
        with_match_outcome(city_days, lookup, city_weather)
        .groupBy("city_clean", "outcome")
        .agg(*rollup_aggregates(), F.count("*").alias("sale_days"))
    )
    known_cities = _get_distinct_city_names(gazetteer).withColumn("listed", F.lit(True))
    outcome = F.when(F.col("listed"), F.col("outcome")).otherwise("unknown_city")
    joined = by_outcome.join(known_cities, "city_clean", "left")
    return joined.withColumn("outcome", outcome).drop("listed")


def count_imputed_weather_sales(city_days: DataFrame) -> DataFrame:
    """Count each city's sales that default to ``Dry`` or ``Mild`` because a reading is missing.

    ``city_days`` must be daily totals joined to weather, with missing precipitation left null.
    """

    def count_sales_where_null(col_name: str) -> Column:
        return F.sum(F.when(F.isnull(col_name), F.col("transactions")).otherwise(0))

    return city_days.groupBy("city_clean", "station_id").agg(
        F.sum("transactions").alias("transactions"),
        count_sales_where_null("precipitation").alias("assumed_dry"),
        count_sales_where_null("avg_temp").alias("assumed_mild"),
    )


def suggest_cities(
    retail: DataFrame, gazetteer: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmatched city spelling with its sales count and closest gazetteer name, if any.

    ``retail`` must contain only complete rows. Only the few unmatched rows are deduplicated.
    """
    known_cities = _get_distinct_city_names(gazetteer)
    unmatched = join_lookup(
        retail, known_cities, ["city_clean"], "left_anti"
    ).distinct()
    spellings = materialize(
        unmatched.groupBy("city_clean").agg(F.count("*").alias("transactions"))
    )
    suggestions = find_closest_spelling(
        spellings.select("city_clean"), known_cities.toDF("suggestion"), max_edits
    )
    return spellings.join(suggestions, "city_clean", "left")


def _get_distinct_city_names(gazetteer: DataFrame) -> DataFrame:
    return (
        gazetteer.select(normalize_key("city").alias("city_clean")).dropna().distinct()
    )
