"""Fallback stations for cities whose assigned station is distant, closed or missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.config import UK_RULES, BoundingBox, Rules
from weathermart.operators.joins import join_lookup
from weathermart.operators.matching import match_greedily
from weathermart.operators.rows import filter_bbox
from weathermart.operators.sites import cluster_into_sites
from weathermart.operators.spatial import DISTANCE_COLUMN, Points, find_k_nearest
from weathermart.plans.stations import station_points
from weathermart.plans.weather import daily_weather
from weathermart.sources.scratch import materialize

WORLD_BBOX = BoundingBox(south=-90.0, north=90.0, west=-180.0, east=180.0)


def filter_reporting_stations(
    stations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Keep the stations that have at least one observation. The result is materialized."""
    reporting_ids = observations.select("station_id").distinct()
    return materialize(
        stations.join(reporting_ids, "station_id", "left_semi"), "reporting"
    )


def find_nearest_stations(
    cities: DataFrame, stations: DataFrame, k: int = 5
) -> DataFrame:
    """Return each city's ``k`` nearest stations, ranked by ``station_rank``.

    A station may be matched to several cities.
    """
    ranked = find_k_nearest(
        _city_points(cities), station_points(stations), k, "station_rank"
    )
    return ranked.select("city_clean", "station_rank", "station_id", DISTANCE_COLUMN)


def flag_chosen_stations(neighbours: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``is_chosen``, which is true if ``lookup`` assigns the row's station to its city."""
    chosen = lookup.select("city_clean", F.col("station_id").alias("chosen"))
    is_chosen = F.col("station_id").eqNullSafe(F.col("chosen")).alias("is_chosen")
    return neighbours.join(chosen, "city_clean", "left").select(
        *neighbours.columns, is_chosen
    )


def join_neighbour_weather(
    neighbours: DataFrame, observations: DataFrame, rules: Rules = UK_RULES
) -> DataFrame:
    """Join each row from ``find_nearest_stations`` to its station's daily weather.

    Observations are filtered to the neighbouring stations before aggregation.
    """
    neighbours = materialize(neighbours, "neighbours")
    neighbour_obs = join_lookup(
        observations, neighbours.select("station_id"), ["station_id"], "left_semi"
    )
    weather = daily_weather(neighbour_obs, rules).filter(F.isnotnull("obs_day"))
    return join_lookup(weather, neighbours, ["station_id"])


def estimate_temperature_from_neighbours(
    neighbours: DataFrame, observations: DataFrame
) -> DataFrame:
    """Estimate each city's daily temperature from those of its nearest stations that report one.

    ``neighbours`` is the output of ``find_nearest_stations``. ``weighted_temp`` uses inverse
    squared distance weighting, with distances clamped to a minimum of one kilometre.
    """
    weight = F.pow(F.greatest(DISTANCE_COLUMN, F.lit(1.0)), -2)
    weighted_mean = F.sum(weight * F.col("avg_temp")) / F.sum(weight)
    # Clamp the mean so that floating-point error cannot push it outside the range of its inputs.
    clamped_mean = F.least(
        F.greatest(weighted_mean, F.min("avg_temp")), F.max("avg_temp")
    )
    return (
        join_neighbour_weather(neighbours, observations)
        .filter(F.isnotnull("avg_temp"))
        .groupBy("city_clean", "obs_day")
        .agg(
            F.count("*").cast("int").alias("station_count"),
            F.min_by("station_id", "station_rank").alias("nearest_station_id"),
            F.min_by("avg_temp", "station_rank").alias("nearest_temp"),
            clamped_mean.alias("weighted_temp"),
        )
    )


def match_distinct_stations(cities: DataFrame, stations: DataFrame) -> DataFrame:
    """Greedily match as many cities as possible to distinct stations, closest pairs first."""
    return match_greedily(_city_points(cities), station_points(stations))


def group_stations_by_site(stations: DataFrame, max_move_km: float = 0.5) -> DataFrame:
    """Cluster stations worldwide into sites and return ``site_id`` and ``site_size`` per station.

    A site is a connected component of station ids linked by distances of at most ``max_move_km``.
    Its ``site_id`` is the smallest station id in the component.
    """
    valid_stations = filter_bbox(
        stations.filter("station_id != ''"), "latitude", "longitude", WORLD_BBOX
    )
    sites = materialize(
        cluster_into_sites(station_points(valid_stations), max_move_km, "site_id"),
        "sites",
    )
    site_sizes = materialize(
        sites.groupBy("site_id").agg(F.count("*").alias("site_size")), "sizes"
    )
    return join_lookup(sites, site_sizes, ["site_id"]).select(
        "station_id", "site_id", "site_size"
    )


def _city_points(cities: DataFrame) -> Points:
    columns = ("city_clean", "lat", "lng")
    return Points(cities.select(*columns), *columns)
