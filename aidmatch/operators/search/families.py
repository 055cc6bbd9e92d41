"""Single-linkage clustering of vectors, computed as the connected components of a radius graph."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from aidmatch.operators.arrow import Batches
from aidmatch.operators.components import connected_components
from aidmatch.operators.joins import lookup
from aidmatch.operators.search.cells import Route
from aidmatch.operators.search.exact import ExactSearch
from aidmatch.operators.search.kernel import ItemBlock, QueryBatch, SearchRule
from aidmatch.runtime import materialize


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the pairs in place, pointing each node at its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


@dataclass(frozen=True)
class _SpanningForestKernel:
    """Builds a spanning forest of the radius graph, emitting at most one edge per row.

    Output size is therefore linear, rather than quadratic, in the size of a near-duplicate cluster.
    Edges can represent multi-hop paths, so their distance is null.
    """

    rule: SearchRule
    routes: Sequence[Broadcast[Route]]

    def _links(
        self, block: ItemBlock, queries: QueryBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs within the radius as query indices and indices into the sorted item IDs."""
        for rows, items, lower_bounds in block.candidates(queries):
            in_radius = queries.upper_bounds(rows, lower_bounds) <= self.rule.radius
            needs_check = ~in_radius
            distances = block.distances(queries, rows[needs_check], items[needs_check])
            in_radius[needs_check] = distances <= self.rule.radius
            yield rows[in_radius], block.id_places[items[in_radius]]

    def __call__(self, batches: Batches, items: pa.Table) -> Batches:
        block = ItemBlock(items, self.rule, self.routes)
        item_ids = block.columns["item_id"].sort()
        roots = np.arange(len(item_ids))
        edge_batches = [(item_ids, roots.copy())]
        for queries in QueryBatch.from_batches(batches, self.rule):
            # Link each query to one representative neighbour and union its other neighbours with it.
            representatives = np.full(len(queries.vectors), -1)
            for rows, item_indices in self._links(block, queries):
                is_unassigned = representatives[rows] < 0
                representatives[rows[is_unassigned]] = item_indices[is_unassigned]
                _union_components(roots, representatives[rows], item_indices)
            has_neighbour = representatives >= 0
            edge_batches.append(
                (
                    queries.columns["query_id"].filter(has_neighbour),
                    representatives[has_neighbour],
                )
            )
        for source_ids, item_indices in edge_batches:
            yield pa.record_batch(
                {
                    "query_id": source_ids,
                    "item_id": item_ids.take(roots[item_indices]),
                    "distance": pa.nulls(len(source_ids), pa.float64()),
                }
            )


def find_connected_components(vectors: DataFrame, key: str, radius: float) -> DataFrame:
    """Return each row's ``family_id`` (the minimum key in its component) and ``family_size``.

    Two rows share an edge if their squared distance is at most ``radius``. Identical vectors are
    deduplicated before the search.
    """
    vectors = vectors.select(key, "embedding")
    distinct = materialize(vectors.groupBy("embedding").agg(F.min(key).alias("node")))
    items = distinct.withColumnRenamed("node", "other")
    search = ExactSearch(
        items, "other", SearchRule(radius=radius), _SpanningForestKernel
    )
    edges = search.search(distinct, "node")
    nodes = lookup(vectors, distinct, "embedding").select(key, "node")
    node_components = lookup(
        nodes, connected_components(edges, "node", "other"), "node", "left"
    )
    members = materialize(
        node_components.select(key, coalesce("component", "node").alias("family_id"))
    )
    sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return lookup(members, sizes, "family_id").select(key, "family_id", "family_size")
