"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of
iterations is logarithmic in the longest path length. Each step is a per-node minimum with map-side
aggregation followed by a skew join, so a high-degree node is never handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from aidmatch.operators.joins import lookup
from aidmatch.runtime import materialize


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("n_neighbours"))
        .filter("least < node AND n_neighbours > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = lookup(edges, min_parents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    parent_edges = (
        lookup(edges, min_parents, "node")
        .filter("parent != least")
        .select("parent", "least")
    )
    return min_parents.union(parent_edges).toDF("node", "parent").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked ``node`` to the smallest node in its ``component``. Roots get no row."""
    edges = links.select(greatest(left, right), least(left, right)).toDF(
        "node", "parent"
    )
    edges = materialize(edges.filter("node != parent").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
