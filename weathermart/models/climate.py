"""Cluster stations into climate zones by their seasonal temperatures."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathermart.operators.numbering import assign_row_numbers

QUARTER_COLUMNS = ["q1_temp", "q2_temp", "q3_temp", "q4_temp"]

SeasonalProfile = tuple[float, ...]

# Once no centroid moves more than this, reassignment cuts a station's distance by at most 2x this.
_CONVERGENCE_TOLERANCE_DEGREES = 0.04
# Profiles closer than this differ only by floating-point error.
_EPSILON_DEGREES = 1e-10


def compute_seasonal_profiles(daily_temperature: DataFrame) -> DataFrame:
    """Return the mean temperature per calendar quarter for stations with data in all four."""
    means = [
        F.avg(F.when(F.quarter("obs_day") == quarter, F.col("avg_temp"))).alias(name)
        for quarter, name in enumerate(QUARTER_COLUMNS, start=1)
    ]
    return daily_temperature.groupBy("station_id").agg(*means).dropna()


def assign_climate_zones(profiles: DataFrame, num_zones: int = 4) -> DataFrame:
    """Add ``climate_zone`` using k-means (Lloyd's algorithm), with zone 1 the coldest.

    Clusters are initialised as equal-sized groups ordered by temperature, so the result is
    deterministic and never worse than that baseline. Each iteration is one aggregation that
    returns a centroid per zone.
    """
    temp_sum = sum(F.col(name) for name in QUARTER_COLUMNS)
    ranked = assign_row_numbers(
        profiles.withColumn("warmth", temp_sum), ["warmth", "station_id"], "rank", 0
    )
    num_stations = ranked.count()
    if not num_stations:
        return profiles.withColumn("climate_zone", F.lit(1))

    centroids = _compute_centroids(
        ranked, _assign_initial_clusters(num_stations, num_zones)
    )
    while True:
        centroids = _reseed_empty_clusters(ranked, centroids, num_zones)
        new_centroids = _compute_centroids(ranked, _nearest_centroid_index(centroids))
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids))
            <= _CONVERGENCE_TOLERANCE_DEGREES
        ):
            break
        centroids = new_centroids

    coldest_first = sorted(
        range(len(new_centroids)), key=lambda index: sum(new_centroids[index])
    )
    zone = F.array_position(
        F.lit(coldest_first), _nearest_centroid_index(centroids)
    ).cast("int")
    return ranked.select(*profiles.columns, zone.alias("climate_zone"))


def _assign_initial_clusters(num_stations: int, num_zones: int) -> Column:
    """Bucket stations by rank into near-equal clusters, with the larger clusters first."""
    size, remainder = divmod(num_stations, num_zones)
    starts = [zone * size + min(zone, remainder) for zone in range(num_zones)]
    return sum((F.col("rank") >= start).cast("int") for start in starts)


def _compute_centroids(
    profiles: DataFrame, cluster_id: Column
) -> list[SeasonalProfile]:
    means = profiles.groupBy(cluster_id).avg(*QUARTER_COLUMNS).collect()
    return [tuple(row[1:]) for row in sorted(means)]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[SeasonalProfile], num_zones: int
) -> list[SeasonalProfile]:
    """Reseed each empty cluster with the station farthest from its nearest centroid."""
    while len(centroids) < num_zones:
        nearest_sq_distance = F.array_min(_squared_distances(centroids))
        max_sq_distance, *profile = profiles.agg(
            F.max(F.struct(nearest_sq_distance, *QUARTER_COLUMNS))
        ).first()[0]
        if max_sq_distance <= _EPSILON_DEGREES**2:
            break
        centroids = [*centroids, tuple(profile)]
    return centroids


def _nearest_centroid_index(centroids: list[SeasonalProfile]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: list[SeasonalProfile]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(QUARTER_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")
