"""Gold layer: a star schema with four dimensions and a sales fact table.

Each dimension is materialized as it is built, so its size is known when planning the fact joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.dates import date_key, date_parts, day_name, weekend_flag
from weathermart.operators.joins import join_lookup
from weathermart.operators.large_lookups import join_broadcast_hot_keys
from weathermart.operators.numbering import assign_surrogate_keys
from weathermart.operators.sizing import can_broadcast
from weathermart.plans.sales import SALE_ID
from weathermart.plans.silver import join_sales_weather
from weathermart.plans.stations import LOOKUP_COLUMNS
from weathermart.plans.weather import WEATHER_COLUMNS
from weathermart.session import run_concurrently
from weathermart.sources.scratch import materialize

PRODUCT_ID_PREFIX = "prod_"
SUPERMARKET_ID_PREFIX = "market_"

PRODUCT_KEY = ("product_name", "category_name", "unit", "price_unit_gbp")
# Joining on this partial key fans out each sale to one row per unit and price of its product.
NAME_AND_CATEGORY = PRODUCT_KEY[:2]

DIMENSION_KEYS = {
    "dim_date": "date_id",
    "dim_product": "product_id",
    "dim_supermarket": "supermarket_id",
    "dim_station": "station_id",
}
FACT_TABLE = "fact_sales"
FACT_MEASURES = ["quantity", "price_gbp", "price_unit_gbp", *WEATHER_COLUMNS]
FACT_COLUMNS = [SALE_ID, *DIMENSION_KEYS.values(), *FACT_MEASURES]

Dimensions = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StarSchema:
    """The five warehouse tables.

    Surrogate keys change with the input, so tables from different builds must not be mixed.
    """

    dim_date: DataFrame
    dim_product: DataFrame
    dim_supermarket: DataFrame
    dim_station: DataFrame
    fact_sales: DataFrame

    @property
    def dimensions(self) -> Dimensions:
        """The four dimensions, keyed by table name."""
        return {name: getattr(self, name) for name in DIMENSION_KEYS}


def dim_date(silver: DataFrame) -> DataFrame:
    """Build the date dimension: one row per sale date, with its calendar attributes."""
    sale_date = F.col("capture_date")
    dates = materialize(silver.select(sale_date).distinct(), "days")
    return dates.select(
        sale_date.alias("full_date"),
        date_key(sale_date).alias("date_id"),
        *date_parts(sale_date),
        day_name(sale_date).alias("day_name"),
        weekend_flag(sale_date).alias("is_weekend"),
    )


def dim_product(silver: DataFrame) -> DataFrame:
    """Build the product dimension: one surrogate key per name, category, unit and unit price."""
    return assign_surrogate_keys(silver, PRODUCT_KEY, "product_id", PRODUCT_ID_PREFIX)


def dim_supermarket(silver: DataFrame) -> DataFrame:
    """Build the supermarket dimension: one surrogate key per chain."""
    natural_key = ["supermarket_name"]
    return assign_surrogate_keys(
        silver, natural_key, "supermarket_id", SUPERMARKET_ID_PREFIX
    )


def dim_station(lookup: DataFrame) -> DataFrame:
    """Build the station dimension: one row per city with a station, even if no sale references it."""
    return lookup.select(LOOKUP_COLUMNS)


def join_product_key(
    sales: DataFrame,
    products: DataFrame,
    join_keys: Sequence[str] = PRODUCT_KEY,
    by_day: bool = False,
) -> DataFrame:
    """Add ``product_id``. This dimension grows with the data and may be too large to broadcast.

    With ``by_day``, sales clustered by date stay clustered even if the join needs a shuffle.
    """
    cluster_cols = ["capture_date"] if by_day else []
    product_ids = products.select(*join_keys, "product_id")
    if set(join_keys) >= set(PRODUCT_KEY) or can_broadcast(product_ids):
        return join_broadcast_hot_keys(sales, product_ids, join_keys, cluster_cols)
    joined = join_broadcast_hot_keys(
        sales, _group_variant_ids(product_ids, join_keys), join_keys, cluster_cols
    )
    return joined.select("*", F.explode_outer("_ids").alias("product_id")).drop("_ids")


def join_supermarket_key(sales: DataFrame, supermarkets: DataFrame) -> DataFrame:
    """Add ``supermarket_id``."""
    return _join_dimension_key(
        sales, supermarkets, ["supermarket_name"], "supermarket_id"
    )


def join_date_key(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``date_id``."""
    date_lookup = dates.withColumnRenamed("full_date", "capture_date")
    return _join_dimension_key(sales, date_lookup, ["capture_date"], "date_id")


def join_station_key(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep the sales whose existing ``station_id`` is in the station dimension."""
    return join_lookup(
        sales, stations.select("station_id"), ["station_id"], "left_semi"
    )


def fact_sales(
    silver: DataFrame,
    dimensions: Dimensions,
    product_keys: Sequence[str] = PRODUCT_KEY,
    by_day: bool = False,
    city_weather: DataFrame | None = None,
) -> DataFrame:
    """Build the fact table: one row per silver sale, with foreign keys replacing text columns.

    Pass ``NAME_AND_CATEGORY`` as ``product_keys`` to reconcile with a fact table loaded on that
    key. See ``join_product_key`` for ``by_day``. Passing the materialized ``city_weather`` used to
    build silver lets the weather columns be dropped before a product shuffle and rejoined after it.
    """
    products = dimensions["dim_product"]
    # Join products first: only this join may need key counts, which then scan silver alone.
    if (
        city_weather is None
        or can_broadcast(products)
        or not can_broadcast(city_weather)
    ):
        fact = join_product_key(silver, products, product_keys, by_day)
    else:
        sales = silver.drop("station_id", *WEATHER_COLUMNS)
        fact = join_product_key(sales, products, product_keys, by_day)
        fact = join_sales_weather(fact, city_weather)
    fact = join_station_key(fact, dimensions["dim_station"])
    fact = join_date_key(fact, dimensions["dim_date"])
    return join_supermarket_key(fact, dimensions["dim_supermarket"]).select(
        FACT_COLUMNS
    )


def build_star_schema(
    silver: DataFrame,
    lookup: DataFrame,
    product_keys: Sequence[str] = PRODUCT_KEY,
    by_day: bool = False,
    city_weather: DataFrame | None = None,
) -> StarSchema:
    """Build the four dimensions and ``fact_sales`` from the two silver tables."""

    def build_date_and_supermarket_dims() -> tuple[DataFrame, DataFrame]:
        trading_days = silver.select("capture_date", "supermarket_name").distinct()
        trading_days = materialize(trading_days, "trading_days")
        return dim_date(trading_days), dim_supermarket(trading_days)

    builders = [partial(dim_product, silver), build_date_and_supermarket_dims]
    products, (dates, supermarkets) = run_concurrently(silver.sparkSession, builders)
    dimensions = dict(
        zip(DIMENSION_KEYS, (dates, products, supermarkets, dim_station(lookup)))
    )
    fact = fact_sales(silver, dimensions, product_keys, by_day, city_weather)
    return StarSchema(**dimensions, fact_sales=fact)


def denormalise_sales(star: StarSchema) -> DataFrame:
    """Join the fact table to its four dimensions, replacing surrogate keys with attributes."""
    dimension_attributes = {
        "dim_product": ["product_name", "category_name", "unit"],
        "dim_date": ["full_date", "day_name", "is_weekend"],
        "dim_supermarket": ["supermarket_name"],
        "dim_station": ["city_clean", "latitude", "longitude"],
    }
    sales = star.fact_sales
    for name, columns in dimension_attributes.items():
        key = DIMENSION_KEYS[name]
        sales = join_broadcast_hot_keys(
            sales, star.dimensions[name].select(key, *columns), [key]
        )
    product_cols, date_cols, supermarket_cols, station_cols = (
        dimension_attributes.values()
    )
    return sales.select(
        SALE_ID,
        *date_cols,
        *product_cols,
        *supermarket_cols,
        "station_id",
        *station_cols,
        *FACT_MEASURES,
    )


def _group_variant_ids(products: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Materialize product IDs as ``_ids`` arrays per join key, to avoid broadcasting repeated names.

    The IDs in an array differ only in their last three digits, which bounds the array size.
    """
    id_bucket = F.expr("left(product_id, length(product_id) - 3)")
    grouped_ids = products.groupBy(*join_keys, id_bucket).agg(
        F.collect_list("product_id").alias("_ids")
    )
    return materialize(grouped_ids.select(*join_keys, "_ids"), "variants", compact=True)


def _join_dimension_key(
    sales: DataFrame, dimension: DataFrame, join_keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    return join_lookup(sales, dimension.select(*join_keys, surrogate_key), join_keys)
