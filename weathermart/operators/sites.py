"""Single-linkage clustering of points that avoids all-pairs comparisons in dense areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.geo import haversine_km
from weathermart.operators.components import find_component_roots, replace_with_roots
from weathermart.operators.rows import union_all
from weathermart.operators.skew import with_group_min
from weathermart.operators.spatial import (
    DISTANCE_COLUMN,
    Points,
    find_pairs_within,
    with_grid_cell,
)
from weathermart.sources.scratch import materialize

_REFINEMENT_FACTOR = 4


def cluster_into_sites(points: Points, max_km: float, output_col: str) -> DataFrame:
    """Return one row per id, with the smallest id in its cluster as ``output_col``.

    A cluster is a connected component of points linked by edges of at most ``max_km``. Points are
    bucketed into grid cells (``patch``) narrower than half that distance, and each cell's first
    point is its representative (``hub``). Points link to their representative, and representatives
    link to each other within ``max_km``; the grid bounds the number of such neighbours regardless
    of point density. Only nearby cells that remain disconnected are refined further.
    """
    width_km = 0.49 * max_km
    df = (
        points.rows.select(points.id, points.lat, points.lon)
        .toDF("id", "lat", "lon")
        .distinct()
    )
    gridded = with_grid_cell(Points(df, "id", "lat", "lon"), "patch", width_km)
    members = materialize(
        with_group_min(gridded, "patch", F.struct(*df.columns), "hub")
    )

    representatives = Points(
        members.select("patch", "hub.*").distinct(), "id", "lat", "lon"
    )
    nearby = find_pairs_within(
        representatives, representatives.renamed("_b"), max_km + 2 * width_km
    ).filter("patch < patch_b")
    nearby = materialize(nearby, "nearby_patches")

    cell_edges = nearby.filter(F.col(DISTANCE_COLUMN) <= max_km).select("id", "id_b")
    roots = find_component_roots(cell_edges.union(members.select("id", "hub.id")))
    sites = replace_with_roots(
        members.select("id", F.col("id").alias(output_col)).distinct(),
        output_col,
        roots,
    )

    disconnected = replace_with_roots(
        replace_with_roots(nearby, "id", roots), "id_b", roots
    ).filter("id != id_b")
    extra_edges = _find_connected_cell_pairs(
        disconnected, members.select("patch", "lat", "lon").distinct(), max_km, width_km
    )
    return replace_with_roots(
        sites, output_col, find_component_roots(extra_edges)
    ).withColumnRenamed("id", points.id)


def _find_connected_cell_pairs(
    cell_pairs: DataFrame, locations: DataFrame, max_km: float, width_km: float
) -> DataFrame:
    """Return the id pairs of the cell pairs that have two locations within ``max_km``.

    Both cells are subdivided iteratively, and distances are computed for only one representative
    per subcell. A pair is subdivided again only if its other locations could still be in range.
    """
    cell_keys = [
        F.xxhash64(f"patch{suffix}").alias(f"cell{suffix}") for suffix in ("", "_b")
    ]
    pairs = materialize(cell_pairs.select("id", "id_b", *cell_keys), "cell_pairs")
    locations = locations.select(cell_keys[0], "lat", "lon")
    distance = haversine_km("lat", "lon", "lat_b", "lon_b")
    edges = [pairs.select("id", "id_b").limit(0)]
    while not pairs.isEmpty():
        width_km /= _REFINEMENT_FACTOR
        active_cells = pairs.select(
            F.explode(F.array("cell", "cell_b")).alias("cell")
        ).distinct()
        locations = locations.join(active_cells, "cell")
        locations = with_grid_cell(
            Points(locations, "cell", "lat", "lon"), "inner", width_km
        )
        locations = materialize(
            locations.withColumn("inner", F.xxhash64("cell", "inner")), "spots"
        )
        slack = F.when(F.count("*") > 1, width_km).otherwise(0.0).alias("slack")
        representatives = locations.groupBy("cell", "inner").agg(
            F.min(F.struct("lat", "lon")).alias("hub"), slack
        )
        representatives = Points(
            representatives.select("cell", "inner", "slack", "hub.*"),
            "inner",
            "lat",
            "lon",
        )
        subcell_pairs = pairs.join(representatives.rows, "cell").join(
            representatives.renamed("_b").rows, "cell_b"
        )
        subcell_pairs = materialize(
            subcell_pairs.filter(distance <= max_km + F.expr("slack + slack_b")),
            "cell_pairs",
        )

        edges.append(
            subcell_pairs.filter(distance <= max_km).select("id", "id_b").distinct()
        )
        unresolved = subcell_pairs.join(edges[-1], ["id", "id_b"], "left_anti")
        pairs = unresolved.selectExpr(
            "id", "id_b", "inner AS cell", "inner_b AS cell_b"
        )
        locations = locations.selectExpr("inner AS cell", "lat", "lon")
    return union_all(edges)
