"""Exact nearest-neighbour and distance joins on the sphere, as equi-joins on grid cells.

Points are converted to 3D unit vectors. The chord distance between two vectors orders pairs the
same way as the great-circle distance. Space is indexed by a hierarchical grid of cubic cells:
level 0 is a single root cell, and each subsequent level halves the cell size.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weathermart.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from weathermart.operators.joins import join_lookup
from weathermart.operators.ranking import top_k_per_group
from weathermart.operators.rows import union_all
from weathermart.sources.scratch import materialize

DISTANCE_COLUMN = "distance_km"

_ROOT_CELL_SIZE = 2.5
_MAX_LEVEL = 14  # cell size of about one kilometre
# Up to this many targets are broadcast, and computing distances is cheaper than refining cells.
_SMALL_TARGET_COUNT = 256
# Cells with more than k + _CROWD targets are subdivided, _STRIDE levels per iteration.
_CROWD, _STRIDE = 4, 2
_AXES = ("_x", "_y", "_z")
_CELL_SIZE_SQL = f"({_ROOT_CELL_SIZE}D / shiftleft(1, _level))"
# Squared distance from a probe to the bounding box of a cell's targets.
_SQUARED_BBOX_DISTANCE_SQL = "({})".format(
    " + ".join(f"pow(greatest({a}_min - {a}, {a} - {a}_max, 0), 2)" for a in _AXES)
)


@dataclass(frozen=True)
class Points:
    """Rows with an id and finite coordinates in degrees. An id may have several locations."""

    rows: DataFrame
    id: str
    lat: str
    lon: str

    def with_rows(self, df: DataFrame) -> "Points":
        """Return a copy backed by ``df``, with the same id and coordinate column names."""
        return replace(self, rows=df)

    def renamed(self, suffix: str) -> "Points":
        """Return a copy with ``suffix`` appended to every column name, for use in a self-join."""
        df = self.rows.toDF(*[name + suffix for name in self.rows.columns])
        return Points(df, self.id + suffix, self.lat + suffix, self.lon + suffix)


def find_candidate_pairs(probes: Points, targets: Points, k: int = 1) -> DataFrame:
    """Pair each distinct probe row with candidate target rows that include its ``k`` nearest ids.

    There is no distance limit. Each probe has its own search radius, guaranteed to contain ``k``
    targets. With more than a few hundred targets, dense cells are subdivided only while they could
    contain a nearest neighbour, so few distances are computed even if the two sets are far apart.
    Only the ``k`` smallest target ids at each location are considered, as ties are broken by id.

    The result has the columns of both sides, whose names must differ, and ``distance_km``.
    """
    is_small = (
        len(targets.rows.select().take(_SMALL_TARGET_COUNT + 1)) <= _SMALL_TARGET_COUNT
    )
    target_df = targets.rows.coalesce(1) if is_small else targets.rows
    target_df = target_df if k == 1 else target_df.distinct()
    pruned_targets = top_k_per_group(
        target_df, [targets.lat, targets.lon], [targets.id], k
    )
    target_vectors = _with_unit_vector(targets.with_rows(pruned_targets))
    if is_small:
        cell_stats = F.broadcast(_summarise_cells(target_vectors, targets.id, k))
        enclosing_cells = _explode_levels(_with_unit_vector(probes)).join(
            cell_stats, "_cell"
        )
        searches = _explode_covering_cells(
            _with_search_radius(enclosing_cells, probes, k)
        )
        pairs = searches.join(F.broadcast(_explode_levels(target_vectors)), "_cell")
    else:
        target_vectors = materialize(target_vectors, "sites")
        cell_stats = materialize(
            _summarise_cells(target_vectors, targets.id, k), "cells"
        )
        enclosing_cells = join_lookup(
            _explode_levels(_with_unit_vector(probes)), cell_stats, ["_cell"]
        )
        searches = _refine_searches(
            _explode_covering_cells(_with_search_radius(enclosing_cells, probes, k)),
            cell_stats,
            probes,
            k,
        )
        pairs = join_lookup(searches, _explode_levels(target_vectors), ["_cell"])
    distance = haversine_km(probes.lat, probes.lon, targets.lat, targets.lon)
    return (
        pairs.withColumn(DISTANCE_COLUMN, distance)
        .filter(f"2 * sin({DISTANCE_COLUMN} / {2 * EARTH_RADIUS_KM}D) <= _reach")
        .selectExpr(*probes.rows.columns, *targets.rows.columns, DISTANCE_COLUMN)
    )


def find_k_nearest(
    probes: Points, targets: Points, k: int = 1, rank_col: str | None = None
) -> DataFrame:
    """Return the ``k`` nearest target ids for each probe id, with ``distance_km``.

    The distance between two ids is the minimum over their rows. Ties are broken by the smallest
    target id.
    """
    pairs = find_candidate_pairs(probes, targets, k).select(
        probes.id, targets.id, DISTANCE_COLUMN
    )
    if k > 1:
        pairs = pairs.groupBy(probes.id, targets.id).agg(
            F.min(DISTANCE_COLUMN).alias(DISTANCE_COLUMN)
        )
    return top_k_per_group(
        pairs, [probes.id], [DISTANCE_COLUMN, targets.id], k, rank_col
    )


def find_pairs_within(left: Points, right: Points, max_km: float) -> DataFrame:
    """Return all pairs of rows at most ``max_km`` apart.

    Downsample dense areas with ``with_grid_cell`` first.
    """
    radius_sql = f"{_km_to_chord(max_km) * (1 + 1e-6)}D"
    searches = _explode_covering_cells(
        _with_unit_vector(left).selectExpr("*", f"{radius_sql} AS _reach")
    )
    right_cells = _with_cell_at_level(
        _with_unit_vector(right), _level_for_radius_sql(radius_sql)
    )
    distance = haversine_km(left.lat, left.lon, right.lat, right.lon)
    return (
        searches.join(right_cells, "_cell")
        .select(
            *left.rows.columns, *right.rows.columns, distance.alias(DISTANCE_COLUMN)
        )
        .filter(F.col(DISTANCE_COLUMN) <= max_km)
    )


def with_grid_cell(points: Points, output_col: str, width_km: float) -> DataFrame:
    """Add a grid cell key as ``output_col``. Points in one cell are at most ``width_km`` apart."""
    cell_size = f"{_km_to_chord(width_km) / math.sqrt(3)}D"
    indices = ", ".join(_step(axis, cell_size) for axis in _AXES)
    return _with_unit_vector(points).selectExpr(
        *points.rows.columns, f"struct({indices}) AS {output_col}"
    )


def _with_unit_vector(points: Points) -> DataFrame:
    return points.rows.withColumns(
        dict(zip(_AXES, unit_vector(points.lat, points.lon)))
    )


def _summarise_cells(target_vectors: DataFrame, id_col: str, k: int) -> DataFrame:
    """Compute each non-empty cell's row count (``_rows``), bounding box and ancestor (``_outer``).

    The count ``_n`` and the per-axis vector sums include only one row per distinct id when k > 1.
    """
    row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(*_AXES))
    flagged = target_vectors.withColumn(
        "_counts", F.lit(True) if k == 1 else row_number == 1
    )
    agg_exprs = ["count(*) AS _rows", "count_if(_counts) AS _n"]
    for axis in _AXES:
        agg_exprs += [f"sum(if(_counts, {axis}, 0)) AS {axis}_sum"]
        agg_exprs += [f"{func}({axis}) AS {axis}_{func}" for func in ("min", "max")]
    ancestor_indices = (
        f"shiftright(shiftright(_cell, {bits}) & 65535, {_STRIDE})"
        for bits in (32, 16, 0)
    )
    ancestor_key = _cell(
        ancestor_indices, f"shiftright(_cell, 48) - {_STRIDE}", "_outer"
    )
    cell_stats = _explode_levels(flagged).groupBy("_cell").agg(*map(F.expr, agg_exprs))
    return cell_stats.selectExpr("*", ancestor_key)


def _radius_bound_sql(k: int) -> str:
    """Return SQL for an upper bound on the chord distance to a cell's ``k``-th nearest target.

    The squared chord distances from a probe p to a cell's n targets sum to 2n - 2 p.s, where s is
    the sum of their vectors. Each of the first k - 1 is at least the squared distance to the
    targets' bounding box, so the k-th is at most the remainder divided by n - k + 1.
    """
    dot_product = " + ".join(f"{axis} * {axis}_sum" for axis in _AXES)
    float_margin = "1e-14 * _n * _n"
    remainder = f"2 * (_n - ({dot_product})) - {k - 1} * {_SQUARED_BBOX_DISTANCE_SQL}"
    bound = f"sqrt(({remainder} + {float_margin}) / (_n - {k} + 1))"
    return f"if(_n >= {k}, {bound}, {_ROOT_CELL_SIZE}D)"


def _with_search_radius(
    enclosing_cells: DataFrame, probes: Points, k: int
) -> DataFrame:
    """Return each distinct probe with ``_reach``, the tightest bound from its enclosing cells."""
    radius = F.expr(f"min({_radius_bound_sql(k)}) AS _reach")
    return enclosing_cells.groupBy(*probes.rows.columns, *_AXES).agg(radius)


def _refine_searches(
    searches: DataFrame, cell_stats: DataFrame, probes: Points, k: int
) -> DataFrame:
    """Replace the dense cells in each search with those of their subcells that are within range.

    Each iteration tightens the search radius using the smaller cells and prunes cells outside it.
    """
    probe_cols = [*probes.rows.columns, *_AXES]
    is_dense = F.expr(
        f"_rows > {_CROWD + k} AND shiftright(_cell, 48) <= {_MAX_LEVEL - _STRIDE}"
    )
    nearest_bound, kth_bound = (
        F.expr(f"least(_reach, {_radius_bound_sql(n)})") for n in (1, k)
    )
    probe_window = Window.partitionBy(*probe_cols).orderBy(nearest_bound)
    full_window = probe_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Take the tighter of two bounds: k targets in one cell, or one target in each of k cells.
    min_radius = F.least(
        F.min(kth_bound).over(full_window),
        F.nth_value(nearest_bound, k).over(full_window),
    )

    resolved = []
    frontier = join_lookup(
        searches.select(*probe_cols, "_reach", "_cell"), cell_stats, ["_cell"]
    )
    while True:
        in_range = frontier.withColumn("_reach", min_radius).filter(
            f"sqrt({_SQUARED_BBOX_DISTANCE_SQL}) <= _reach"
        )
        in_range = in_range.select(
            *probe_cols, "_reach", "_cell", is_dense.alias("_crowded")
        )
        in_range = materialize(in_range, "searches")
        resolved.append(in_range.filter("NOT _crowded"))
        unresolved = in_range.filter("_crowded").select(
            *probe_cols, "_reach", F.col("_cell").alias("_outer")
        )
        if unresolved.isEmpty():
            return union_all(resolved)
        frontier = join_lookup(unresolved, cell_stats, ["_outer"])


def _explode_covering_cells(probes: DataFrame) -> DataFrame:
    """Explode each probe into the cells (at most eight) that cover its search radius ``_reach``."""
    cells = probes.selectExpr("*", f"{_level_for_radius_sql('_reach')} AS _level")
    for axis in _AXES:
        first = _step(f"greatest({axis} - _reach, -1)")
        last = _step(f"least({axis} + _reach, 1)")
        cells = cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {axis}_step"
        )
    return cells.selectExpr("*", _cell(f"{axis}_step" for axis in _AXES))


def _explode_levels(points: DataFrame) -> DataFrame:
    return _with_cell_at_level(points, f"explode(sequence(0, {_MAX_LEVEL}))")


def _with_cell_at_level(points: DataFrame, level_sql: str) -> DataFrame:
    with_level = points.selectExpr("*", f"{level_sql} AS _level")
    return with_level.selectExpr(*points.columns, _cell(_step(axis) for axis in _AXES))


def _level_for_radius_sql(radius_sql: str) -> str:
    """Return SQL for the finest level whose cell size is at least twice the radius."""
    return f"int(greatest(0, least({_MAX_LEVEL}, log2({_ROOT_CELL_SIZE}D / (2 * {radius_sql})))))"


def _step(coordinate: str, cell_size: str = _CELL_SIZE_SQL) -> str:
    return f"floor(({coordinate} + {_ROOT_CELL_SIZE / 2}D) / {cell_size})"


def _cell(
    indices: Iterable[str], level_sql: str = "_level", output_col: str = "_cell"
) -> str:
    """Return SQL that packs the level and three 16-bit grid indices into one join key."""
    key = f"bigint({level_sql})"
    for index in indices:
        key = f"shiftleft({key}, 16) + {index}"
    return f"{key} AS {output_col}"


def _km_to_chord(km: float) -> float:
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
