"""Cluster vectors into cells so that a search can prune most of a large index.

Each item is assigned to the cell of its nearest centroid, and neighbouring cells share a block.
Each query is stored once with the cells it must probe, and is compared only with those cells in
each block. Queries that list just a few cells are instead shuffled to the *shards* containing
them, each about one block in size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, col, explode, transform

from aidmatch.functions.columns import array_literal
from aidmatch.models.kmeans import centre_scores, nearest_centre, refine_on_sample
from aidmatch.operators.arrow import (
    Batches,
    hash_sample,
    map_batches,
    reduce_batches,
    sample_matrix,
    squared_norms,
    to_matrix,
    to_vectors,
)
from aidmatch.operators.search.blocks import (
    Kernel,
    JoinSide,
    BlockScan,
    partition_into_tiles,
    join_blocks,
    join_small_queries,
    stored_blocks,
    estimate_tile_shuffle_bytes,
)
from aidmatch.runtime import materialize, ship_package

# Maps query vectors and their squared search radii (``reach``) to a boolean matrix of the cells
# that each query must probe.
Route = Callable[[np.ndarray, np.ndarray], np.ndarray]

SAMPLE_ROWS_PER_CELL = 24

# Up to this many centroids are fitted on the driver from a sample. More are fitted on executors.
COARSE_CELLS = 1024

# Well above the relative error of double-precision products, and well below any useful bound.
_TOLERANCE = 1e-10

# Limits memory use, since routing allocates several (n_queries, n_cells) matrices.
_ROUTING_BATCH_SIZE = 256

# Maximum average replication factor at which rows are still shuffled to tiles.
_MAX_TILE_COPIES = 3


def _parts(vectors: np.ndarray) -> list[slice]:
    return [
        slice(i, i + _ROUTING_BATCH_SIZE)
        for i in range(0, len(vectors), _ROUTING_BATCH_SIZE)
    ]


def route_queries(route: Route, vectors: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Compute the probe mask for ``route`` in small query batches to limit memory use."""
    return np.vstack(
        [route(vectors[s].astype(np.float64), reach[s]) for s in _parts(vectors)]
    )


def _fit_kmeans_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit k-means centroids and order them so that nearby centroids are adjacent."""
    seeds = np.unique(np.random.default_rng(0).permutation(sample)[:n_cells], axis=0)
    centres = refine_on_sample(sample, seeds, passes=6)
    scores = centre_scores(centres, centres)
    order = [0]
    for _ in centres[1:]:
        scores[:, order[-1]] = np.inf
        order.append(scores[order[-1]].argmin())
    return centres[order]


def _fit_fine_centroids(batches: Batches) -> Batches:
    for batch in batches:
        n_cells = math.ceil(len(batch) / SAMPLE_ROWS_PER_CELL)
        centres = _fit_kmeans_centroids(
            to_matrix(batch["embedding"], np.float64), n_cells
        )
        yield pa.record_batch({"centre": to_vectors(centres.astype(np.float32))})


def fit_centroids(items: DataFrame, n_rows: int, max_cells: int) -> np.ndarray:
    """Fit approximately ``sqrt(n_rows)`` centroids, using a few sampled rows per centroid.

    For large cell counts, the sample is first sorted by coarse centroid so that each batch covers
    one region and can be clustered independently.
    """
    n_cells = min(max_cells, math.isqrt(n_rows))
    n_coarse = min(n_cells, COARSE_CELLS)
    driver_sample = sample_matrix(
        items, "item_id", n_rows, n_coarse * SAMPLE_ROWS_PER_CELL
    )
    coarse_centres = _fit_kmeans_centroids(driver_sample, n_coarse)
    if n_cells == n_coarse:
        return coarse_centres
    sample = hash_sample(items, "item_id", n_rows, n_cells * SAMPLE_ROWS_PER_CELL)
    fine_centres = map_batches(
        sort_into_cells(sample, coarse_centres),
        _fit_fine_centroids,
        "centre array<float>",
    )
    return to_matrix(fine_centres.toArrow()["centre"], np.float64)


def assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add a ``cell`` column with the index of the centroid nearest to each embedding."""
    ship_package(df.sparkSession)

    @arrow_udf("int")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        cells = [
            nearest_centre(matrix[s].astype(np.float64), centres)
            for s in _parts(matrix)
        ]
        return pa.array(np.concatenate(cells))

    return df.withColumn("cell", find_nearest_cell("embedding"))


def sort_into_cells(items: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cell``, then range-partition and sort by it. A skewed cell spans many partitions."""
    assigned_df = assign_cells(items, centres)
    return assigned_df.repartitionByRange("cell", "item_id").sortWithinPartitions(
        "cell"
    )


def count_items_per_cell(items: DataFrame, n_cells: int) -> np.ndarray:
    """Return the number of items in each cell."""
    counts = dict(items.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)], dtype=np.int64)


@dataclass(frozen=True)
class NearestCellsRoute:
    """Probe cells in order of distance until they contain at least ``n_items`` items.

    ``holders`` lists the cells containing each given label. The nearest per label is also probed.
    """

    centres: np.ndarray
    sizes: np.ndarray
    n_items: int
    holders: Sequence[np.ndarray] = ()

    def __call__(self, vectors: np.ndarray, reach: np.ndarray) -> np.ndarray:
        scores = centre_scores(vectors, self.centres)
        nearest_cells = scores.argmin(axis=1)
        mask = np.zeros(scores.shape, dtype=bool)
        mask[np.arange(len(nearest_cells)), nearest_cells] = True
        underfilled = np.flatnonzero(self.sizes[nearest_cells] < self.n_items)
        order = np.argsort(scores[underfilled], axis=1)
        sizes = self.sizes[order]
        mask[underfilled[:, None], order] = (
            np.cumsum(sizes, axis=1) - sizes < self.n_items
        )
        for cells in self.holders:
            # A label present in every non-empty cell is already covered by the probed cells.
            if len(cells) < np.count_nonzero(self.sizes):
                mask[
                    np.arange(len(nearest_cells)),
                    cells[scores[:, cells].argmin(axis=1)],
                ] = True
        return mask


@dataclass(frozen=True)
class RadiusCellsRoute:
    """Probe every cell that may contain an item within the search radius, so results are exact.

    The difference between the squared distances to two centroids varies linearly along the line
    joining them. ``gaps[i, j]`` is its minimum over the items of cell j, relative to centroid i.
    This defines a separating hyperplane, and a query's distance to it is a lower bound on its
    distance to all of those items (Ramaswamy and Rose, IEEE TKDE 23(6), 2011).
    """

    centres: np.ndarray
    gaps: np.ndarray
    separations: np.ndarray

    @classmethod
    def measure(cls, items: DataFrame, centres: np.ndarray) -> RadiusCellsRoute:
        """Compute the hyperplane bounds in one pass over items with a ``cell`` column."""
        sq_norms = squared_norms(centres)

        def compute_min_gaps(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_matrix(batch["embedding"], np.float64)
            item_cells = batch["cell"].to_numpy()
            gaps = np.full((len(centres), len(centres)), np.inf)
            for chunk in _parts(matrix):
                vectors, cells = matrix[chunk], item_cells[chunk]
                scores = centre_scores(vectors, centres)
                tolerance = _TOLERANCE * squared_norms(vectors)
                scores -= (scores[np.arange(len(cells)), cells] + tolerance)[:, None]
                for cell in np.unique(cells):
                    gaps[:, cell] = np.minimum(
                        gaps[:, cell], scores[cells == cell].min(axis=0)
                    )
            return gaps

        gaps = reduce_batches(
            items.select("embedding", "cell"), compute_min_gaps, np.minimum
        )
        tolerance = _TOLERANCE * np.add.outer(sq_norms, sq_norms)
        separations = np.sqrt(
            centre_scores(centres, centres) + sq_norms[:, None] + tolerance
        )
        return cls(centres, gaps - tolerance, separations)

    def __call__(self, vectors: np.ndarray, reach: np.ndarray) -> np.ndarray:
        scores = centre_scores(vectors, self.centres)
        nearest_cells = scores.argmin(axis=1)
        scores -= (scores.min(axis=1) + _TOLERANCE * squared_norms(vectors))[:, None]
        radii = np.sqrt(np.minimum(reach, np.finfo(np.float64).max))
        return (
            scores + self.gaps[nearest_cells]
            <= 2 * radii[:, None] * self.separations[nearest_cells]
        )


def estimate_scan_fraction(
    sample: DataFrame, centres: np.ndarray, queries: pa.Table
) -> float:
    """Estimate the fraction of items scanned by queries with an ``embedding`` and ``reach``.

    It is computed on a sample of the items, which biases the estimate low.
    """
    assigned_df = materialize(sort_into_cells(sample, centres))
    sizes = count_items_per_cell(assigned_df, len(centres))
    route = RadiusCellsRoute.measure(assigned_df, centres)
    mask = route(
        to_matrix(queries["embedding"], np.float64), queries["reach"].to_numpy()
    )
    return (mask @ sizes).mean() / sizes.sum()


def _pack_into_shards(cell_bytes: np.ndarray, block_bytes: int) -> list[int]:
    shards, shard, shard_bytes = [], 0, 0
    for n_bytes in cell_bytes:
        if shard_bytes and shard_bytes + n_bytes > block_bytes:
            shard, shard_bytes = shard + 1, 0
        shards.append(shard)
        shard_bytes += n_bytes
    return shards


def _add_probe_bitmap(route: Broadcast[Route], batches: Batches) -> Batches:
    """Add ``visits``, a bitmap of the cells to probe, to avoid recomputing the route per tile."""
    for batch in batches:
        mask = route_queries(
            route.value, to_matrix(batch["embedding"]), batch["reach"].to_numpy()
        )
        base_batch = batch.select(
            [name for name in batch.column_names if name != "visits"]
        )
        yield base_batch.append_column("visits", to_vectors(np.packbits(mask, axis=1)))


def get_probe_mask(queries: pa.RecordBatch, cells: np.ndarray) -> np.ndarray | None:
    """Return a boolean mask of which ``cells`` each query probes. ``cells`` must be sorted.

    Return None if the queries have neither a ``visits`` nor a ``cells`` column.
    """
    if "visits" in queries.column_names:
        bits = to_matrix(queries["visits"], np.uint8)[:, cells >> 3]
        return bits & (128 >> (cells & 7)).astype(np.uint8) > 0
    if "cells" not in queries.column_names:
        return None
    cell_lists = queries["cells"]
    mask = np.zeros((len(queries), len(cells)), dtype=bool)
    row_indices = cell_lists.value_parent_indices().to_numpy()
    probe_cells = cell_lists.flatten().to_numpy()
    is_present = np.isin(probe_cells, cells)
    mask[row_indices[is_present], np.searchsorted(cells, probe_cells[is_present])] = (
        True
    )
    return mask


def _filter_probing_queries(batches: Batches, items: pa.Table) -> Batches:
    cells = np.unique(items["cell"])
    return (batch.filter(get_probe_mask(batch, cells).any(axis=1)) for batch in batches)


def build_routed_sweep(kernel: Kernel) -> BlockScan:
    """Build a scan in which each query probes only the cells on the kernel's single route."""
    return BlockScan(
        kernel, partial(_add_probe_bitmap, *kernel.routes), _filter_probing_queries
    )


class ShardedCells:
    """Items that are too large to broadcast, sharded by their ``cell`` column."""

    def __init__(self, items: JoinSide, sizes: np.ndarray):
        # Account for the shard column so that a full shard still fits in one block.
        row_bytes = items.n_bytes / items.n_rows + 8
        shards = _pack_into_shards(sizes * row_bytes, items.settings.block_bytes)
        self._shards = shards
        self._shard_of = array_literal(shards, "int")
        self._items = JoinSide(
            items.rows.withColumn("shard", self._shard_of[col("cell")])
        )
        self._n_blocks = items.n_blocks()

    @cached_property
    def _blocks(self) -> DataFrame:
        df = self._items.rows.drop("shard").coalesce(2 * self._n_blocks)
        return stored_blocks(df, lasting=True)

    def holding(self, cells_col: str) -> Column:
        """Return the distinct shards containing the cells listed in ``cells_col``."""
        return array_distinct(transform(cells_col, lambda cell: self._shard_of[cell]))

    def on_route(self, route: Broadcast[Route]) -> Column:
        """Return the shards containing each query's routed cells. Requires a ``reach`` column."""
        shard_starts = np.unique(self._shards, return_index=True)[1]

        @arrow_udf("array<int>")
        def route_to_shards(vectors: pa.Array, reach: pa.Array) -> pa.Array:
            cell_mask = route_queries(route.value, to_matrix(vectors), reach.to_numpy())
            shard_mask = np.logical_or.reduceat(cell_mask, shard_starts, axis=1)
            offsets = np.append(0, np.cumsum(shard_mask.sum(axis=1))).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.nonzero(shard_mask)[1].astype(np.int32)
            )

        return route_to_shards("embedding", "reach")

    def _visited(self, queries: DataFrame, shards: Column) -> DataFrame:
        """Prune the items to the probed shards. The filter lets a stored index skip most files."""
        probed_shards = {
            row[0] for row in queries.select(explode(shards)).distinct().collect()
        }
        cells = [
            cell for cell, shard in enumerate(self._shards) if shard in probed_shards
        ]
        if not 0 < len(cells) <= len(self._shards) / 2:
            return self._items.rows
        return self._items.rows.filter(f"cell IN ({', '.join(map(str, cells))})")

    def join(
        self, queries: JoinSide, shards: Column, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run the kernel for each query on at least the cells it probes within its ``shards``.

        The cells come from the kernel's single route or, if it has none, the query's cell list.
        """
        if queries.is_small:
            return join_small_queries(
                queries, self._visited(queries.rows, shards), kernel, schema
            )
        if kernel.routes:
            prepare = partial(_add_probe_bitmap, *kernel.routes)
            return join_blocks(
                queries, self._blocks, kernel, schema, prepare, _filter_probing_queries
            )
        sharded_queries = JoinSide(queries.rows.withColumn("shard", explode(shards)))
        input_bytes = sharded_queries.n_bytes + self._items.n_bytes
        if (
            estimate_tile_shuffle_bytes(sharded_queries, self._items)
            > _MAX_TILE_COPIES * input_bytes
        ):
            return join_blocks(
                queries, self._blocks, kernel, schema, choose=_filter_probing_queries
            )
        return partition_into_tiles(sharded_queries, self._items).join(kernel, schema)
