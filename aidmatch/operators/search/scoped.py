"""Nearest-neighbour searches that restrict each query to specific cells or scopes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, isnotnull, pmod

from aidmatch.operators.search.blocks import JoinSide, join_small_items
from aidmatch.operators.search.cells import ShardedCells, count_items_per_cell
from aidmatch.operators.search.conditions import within_scope
from aidmatch.operators.search.exact import build_hits_schema, knn_join, merge_hits
from aidmatch.operators.search.kernel import NearestKernel, SearchRule
from aidmatch.runtime import materialize_wide

# Number of cells that scopes are hashed into. Collisions cost time but do not affect results.
SCOPE_CELLS = 4096


class CellSearch:
    """Search over items with a ``cell`` below ``n_cells``; queries list the ``cells`` to probe.

    This is an equi-join on the cell, with skewed cells split into as many tiles as needed.
    """

    def __init__(self, items: DataFrame, n_cells: int):
        self._items = JoinSide(items)
        self._n_cells = n_cells

    @cached_property
    def _shards(self) -> ShardedCells:
        return ShardedCells(
            self._items, count_items_per_cell(self._items.rows, self._n_cells)
        )

    def search(self, queries: DataFrame, rule: SearchRule) -> DataFrame:
        """Return each query's hits among the items in its listed cells."""
        kernel = NearestKernel(rule)
        schema = build_hits_schema(queries, self._items.rows, rule)
        if self._items.is_small:
            return join_small_items(queries, self._items, kernel, schema)
        query_side = JoinSide(materialize_wide(queries))
        shards = self._shards.holding("cells")
        return merge_hits(self._shards.join(query_side, shards, kernel, schema), rule)


def scoped_knn_join(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest items whose ``scope`` matches its own or is null.

    ``queries`` has ``query_id`` and ``items`` has ``item_id``; both have ``embedding`` and
    ``scope``. Hash partitioning by scope avoids most cross-scope comparisons. Unscoped items are
    candidates for every query, so they use a separate search that prunes distant cells.
    """
    rule = SearchRule(k=k, condition=within_scope)
    queries = materialize_wide(queries)
    cell = pmod(F.hash("scope"), SCOPE_CELLS)
    has_scope = isnotnull("scope")
    search = CellSearch(items.filter(has_scope).withColumn("cell", cell), SCOPE_CELLS)
    scoped_hits = search.search(
        queries.filter(has_scope).withColumn("cells", array(cell)), rule
    )
    unscoped_items = items.filter(~has_scope).drop("scope")
    unscoped_hits = knn_join(
        queries.drop("scope"), unscoped_items, k, "query_id", "item_id"
    )
    return merge_hits(scoped_hits.unionByName(unscoped_hits), rule)
