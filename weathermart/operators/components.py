"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.operators.joins import join_lookup
from weathermart.operators.skew import with_group_min
from weathermart.sources.scratch import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edge_list`` must have two columns of the same type. Root nodes get no row in the result.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from ``find_component_roots``."""
    joined = join_lookup(df, roots.withColumnRenamed("node", column), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_min(
        _symmetrize_edges(edges), "centre", F.least("centre", "neighbour"), "root"
    )
    new_edges = edges_with_min.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "root"
    )
    return materialize(new_edges.distinct(), "edges")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_min(edges, "node", "root", "least")
    new_edges = edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return materialize(new_edges.distinct(), "edges")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("least < centre AND degree > 1").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")
