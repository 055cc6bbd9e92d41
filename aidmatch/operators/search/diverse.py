"""Diversify nearest-neighbour results using maximal marginal relevance (MMR)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    pmod,
    sort_array,
    xxhash64,
)

from aidmatch.functions.columns import array_literal
from aidmatch.operators.arrow import Batches, round_half_up, squared_norms, to_matrix
from aidmatch.operators.joins import lookup
from aidmatch.operators.search.blocks import JoinSide, Tiles, join_small_items
from aidmatch.operators.search.cells import count_items_per_cell, assign_cells
from aidmatch.operators.search.exact import ExactSearch, build_hits_schema
from aidmatch.operators.search.kernel import SearchRule
from aidmatch.runtime import materialize_wide

_QUERY_BATCH_SIZE = 16

# Item blocks per tile in the worst case, where its queries share no candidates.
_BLOCKS_PER_TILE = 4


@dataclass(frozen=True)
class DiversityConfig:
    """MMR settings: result count, candidate pool size, and relevance and diversity weights."""

    picks: int = 5
    candidates: int = 20
    nearness_weight: float = 7
    novelty_weight: float = 3

    def _pick(
        self, queries: np.ndarray, pools: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pool indices and query distances of the candidates selected by MMR."""
        rows = np.arange(len(queries))
        query_dists = squared_norms(pools - queries[:, None])
        min_selected_dists = np.full_like(query_dists, np.inf)
        selected = [round_half_up(query_dists).argmin(axis=1)]
        while len(selected) < min(self.picks, pools.shape[1]):
            min_selected_dists = np.minimum(
                min_selected_dists,
                squared_norms(pools - pools[rows, selected[-1], None]),
            )
            costs = round_half_up(
                self.nearness_weight * query_dists
                - self.novelty_weight * min_selected_dists
            )
            costs[rows, np.array(selected)] = np.inf
            selected.append(costs.argmin(axis=1))
        indices = np.transpose(selected)
        return indices, round_half_up(np.take_along_axis(query_dists, indices, axis=1))

    def choose(
        self,
        queries: pa.RecordBatch,
        item_ids: pa.Array,
        vectors: np.ndarray,
        pools: np.ndarray,
    ) -> pa.RecordBatch:
        """Select hits for a query batch. Each row of ``pools`` holds item indices in ID order."""
        query_vectors = to_matrix(queries["embedding"], np.float64)
        slices = (
            slice(i, i + _QUERY_BATCH_SIZE)
            for i in range(0, len(pools), _QUERY_BATCH_SIZE)
        )
        selections = [
            self._pick(query_vectors[s], vectors[pools[s]].astype(np.float64))
            for s in slices
        ]
        indices, distances = map(np.concatenate, zip(*selections))
        rows, ranks = np.indices(indices.shape, dtype=np.int32)
        return pa.record_batch(
            {
                "query_id": queries["query_id"].take(rows.ravel()),
                "hit_rank": ranks.ravel() + 1,
                "item_id": item_ids.take(pools[rows, indices].ravel()),
                "distance": distances.ravel(),
            }
        )

    def from_shared_items(self, batches: Batches, items: pa.Table) -> Batches:
        """Select hits for queries whose ``pool`` column holds candidate IDs from ``items``."""
        item_ids = items["item_id"].combine_chunks()
        vectors = to_matrix(items["embedding"])
        for queries in batches:
            pools = pc.index_in(queries["pool"].flatten(), item_ids).to_numpy()
            yield self.choose(
                queries, item_ids, vectors, pools.reshape(len(queries), -1)
            )


def _build_candidate_tiles(
    queries: DataFrame,
    items: JoinSide,
    pools: DataFrame,
    centroids: np.ndarray,
    pool_size: int,
) -> Tiles:
    """Group nearby queries into tiles and deduplicate the candidates within each tile."""
    items_per_tile = (
        _BLOCKS_PER_TILE * items.settings.block_bytes * items.n_rows // items.n_bytes
    )
    queries_per_tile = max(1, items_per_tile // pool_size)
    query_cells = assign_cells(queries.dropna(subset="embedding"), centroids).select(
        "query_id", "cell"
    )
    pools_with_cells = materialize_wide(pools.join(query_cells, "query_id"))
    sizes = count_items_per_cell(pools_with_cells, len(centroids))
    cell_offset, cell_size = (
        array_literal(values.tolist(), "bigint")[col("cell")]
        for values in (np.cumsum(sizes) - sizes, sizes)
    )
    # Hash queries across their cell's position range, so a skewed cell spans multiple tiles.
    position = cell_offset + pmod(xxhash64("query_id"), cell_size)
    tiled_pools = pools_with_cells.select(
        "query_id", "pool", floor(position / queries_per_tile).alias("tile")
    )
    tile_candidates = tiled_pools.select(
        "tile", explode("pool").alias("item_id")
    ).distinct()
    return Tiles(
        queries.select("query_id", "embedding").join(tiled_pools, "query_id"),
        lookup(tile_candidates, items.rows.select("item_id", "embedding"), "item_id"),
        int(sizes.sum()) // queries_per_tile + 1,
    )


def find_diverse_neighbours(
    queries: DataFrame, items: DataFrame, config: DiversityConfig = DiversityConfig()
) -> DataFrame:
    """Select each query's nearest item, then greedily add the candidates with the lowest MMR cost.

    ``queries`` has ``query_id`` and ``items`` has ``item_id``; both have ``embedding``. A
    candidate's cost is its weighted distance to the query minus its weighted distance to the
    nearest selected item. Each group holds at most ``config.candidates`` rows.
    """
    schema = build_hits_schema(queries, items, SearchRule(k=config.picks))
    search = ExactSearch(items, "item_id", SearchRule(k=config.candidates))
    candidates = search.search(queries, "query_id")
    pools = candidates.groupBy("query_id").agg(
        sort_array(collect_list("item_id")).alias("pool")
    )
    item_side = JoinSide(items.dropna(subset="embedding"))
    if item_side.is_small:
        queries_with_pools = queries.join(pools, "query_id")
        return join_small_items(
            queries_with_pools, item_side, config.from_shared_items, schema
        )
    tiles = _build_candidate_tiles(
        queries, item_side, pools, search.centres, config.candidates
    )
    return tiles.join(config.from_shared_items, schema)
