"""Build the dashboard data marts from stored silver sales."""

from pyspark.sql import DataFrame, SparkSession

from weathermart.analytics import products, rollups, weather_effects
from weathermart.jobs.silver import read_silver
from weathermart.models.regression import fit_weather_regression
from weathermart.plans.sales import sale_aggregates
from weathermart.plans.silver import CITY_DAY_KEY
from weathermart.plans.weather import WEATHER_COLUMNS
from weathermart.sources.scratch import materialize
from weathermart.sources.sinks import Warehouse, sink_tables

# These marts share one aggregate by city, day and category, so they need only one sales scan.
CATEGORY_DAY_MARTS = {
    "rain_effect_by_category": weather_effects.rain_effect,
    "temperature_sales_correlation": weather_effects.temperature_correlation,
    "temperature_band_demand": weather_effects.temperature_band_demand,
    "weekday_sales_profile": weather_effects.weekday_profile,
    "category_weather_regression": fit_weather_regression,
}
# These marts each scan the sales separately, reading only the columns they need.
SALES_MARTS = {
    "weather_sales_cube": rollups.weather_cube,
    "top_products_by_weather": products.top_products,
    "product_weather_lift": products.weather_lift,
}
MARTS = (*CATEGORY_DAY_MARTS, *SALES_MARTS)


def build_marts(spark: SparkSession, silver_dir: str, warehouse: Warehouse) -> None:
    """Overwrite each table in ``MARTS``. Results match the queries of the same name.

    Silver is already cleaned and joined, so unlike those queries this shuffles only partial sums.
    """
    silver_df = read_silver(spark, silver_dir)
    category_days_df = _aggregate_category_days(silver_df)
    marts = {
        name: build(category_days_df) for name, build in CATEGORY_DAY_MARTS.items()
    }
    marts |= {name: build(silver_df) for name, build in SALES_MARTS.items()}
    sink_tables(spark, marts, warehouse)


def _aggregate_category_days(silver_df: DataFrame) -> DataFrame:
    totals_df = silver_df.groupBy(*CITY_DAY_KEY, "category_name", *WEATHER_COLUMNS).agg(
        *sale_aggregates()
    )
    return materialize(totals_df, "category_days")
