"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
is logarithmic in the longest path length, and the edge count never grows. Each step aggregates a
minimum per node and joins it back, so a node's neighbours are never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.joins import lookup_join
from duebook.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node in its component.

    The label is returned in the ``root`` column. Self-loops are ignored.
    """
    endpoints = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("parent")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    is_smallest = F.col("parent") == F.col("smallest")
    child = F.when(is_smallest, F.col("node")).otherwise(F.col("parent"))
    joined = lookup_join(edges, _smallest_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one incident edge."""
    endpoints = F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False))
    return (
        edges.select(endpoints.alias("end", "has_parent"))
        .groupBy("end")
        .agg((F.bool_or("has_parent") & (F.count("*") > 1)).alias("unsettled"))
        .filter(F.col("unsettled"))
        .isEmpty()
    )
