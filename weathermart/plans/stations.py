"""Build the lookup that maps cities to weather stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.config import UK_RULES, Rules
from weathermart.functions.stats import is_finite
from weathermart.functions.text import normalize_key
from weathermart.operators.ranking import top_k_per_group
from weathermart.operators.rows import filter_bbox, filter_prefix
from weathermart.operators.spatial import DISTANCE_COLUMN, Points, find_candidate_pairs

LOOKUP_COLUMNS = ["station_id", "latitude", "longitude", "nearest_city", "city_clean"]


def station_points(stations: DataFrame) -> Points:
    """Wrap station rows as ``Points`` for the spatial operators."""
    columns = ("station_id", "latitude", "longitude")
    return Points(stations.select(*columns), *columns)


def filter_eligible_stations(stations: DataFrame, rules: Rules = UK_RULES) -> DataFrame:
    """Keep the stations that are inside the market's bounding box and have its country code."""
    stations_in_bbox = filter_bbox(stations, "latitude", "longitude", rules.station_box)
    return filter_prefix(stations_in_bbox, "station_id", rules.station_prefix)


def join_active_cities(gazetteer: DataFrame, sales: DataFrame) -> DataFrame:
    """Keep the gazetteer rows whose normalised name matches a ``city_clean`` in ``sales``."""
    towns = gazetteer.select(
        normalize_key("city").alias("city_clean"), "city", "lat", "lng"
    )
    return towns.join(sales.select("city_clean").distinct(), "city_clean", "left_semi")


def filter_geocoded_towns(towns: DataFrame) -> DataFrame:
    """Keep the towns with finite coordinates.

    Towns that share a name are all kept, because the sales data cannot distinguish them.
    """
    return towns.filter(is_finite("lat") & is_finite("lng"))


def join_candidate_pairs(stations: DataFrame, towns: DataFrame) -> DataFrame:
    """Pair each station with its nearest-town candidates and compute the distances."""
    return find_candidate_pairs(
        station_points(stations), Points(towns, "city", "lat", "lng")
    )


def keep_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the minimum-distance pairs for each station and location, including ties."""
    window = Window.partitionBy("station_id", "latitude", "longitude").orderBy(
        DISTANCE_COLUMN
    )
    return (
        pairs.withColumn("_rank", F.rank().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def nearest_city_per_station(pairs: DataFrame) -> DataFrame:
    """Keep each station's closest pair, breaking ties by town name and then coordinates."""
    sort_cols = [DISTANCE_COLUMN, "city", "lat", "lng", "latitude", "longitude"]
    closest = top_k_per_group(pairs, ["station_id"], sort_cols)
    return closest.withColumnRenamed("city", "nearest_city").select(
        *LOOKUP_COLUMNS, DISTANCE_COLUMN
    )


def best_station_per_city(assignments: DataFrame) -> DataFrame:
    """Keep the closest station assigned to each city, breaking ties by lowest station ID."""
    return top_k_per_group(
        assignments, ["city_clean"], [DISTANCE_COLUMN, "station_id"]
    ).select(LOOKUP_COLUMNS)


def build_city_station_lookup(stations: DataFrame, towns: DataFrame) -> DataFrame:
    """Assign each station to its nearest city, then keep the closest station per city.

    The mapping is one-to-one, so a city may get a station that is not its nearest, or no
    station at all.
    """
    return best_station_per_city(
        nearest_city_per_station(join_candidate_pairs(stations, towns))
    )
