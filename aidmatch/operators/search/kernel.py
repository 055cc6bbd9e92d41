"""Per-task nearest-neighbour search over a block of items, using filter-and-refine.

A single-precision matrix product gives a guaranteed lower bound on every distance. Only candidate
pairs that pass this filter are recomputed in double precision, so the results are exact. When a few
principal components explain most of the variance, low-dimensional sketches prune most pairs first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from aidmatch.functions.vectors import DECIMALS
from aidmatch.operators.arrow import Batches, round_half_up, squared_norms, to_matrix
from aidmatch.operators.search.cells import Route, route_queries, get_probe_mask
from aidmatch.operators.search.sketches import Sketches

# Maps a query batch and an item batch, without embeddings, to a boolean mask of allowed pairs.
Condition = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

# Distances within this margin may tie after rounding.
TIE_MARGIN = 2 * 10.0**-DECIMALS

# Batch sizes that limit a task's temporary matrices to a few megabytes.
_BATCH_ROWS = 8192
_SPAN_ITEMS = 8192
_MATRIX_ENTRIES = 1 << 21
_PAIR_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 32
_HIT_BATCH_SIZE = 1 << 16

# Single precision cannot distinguish near-duplicates. If candidates beyond the top k exceed this
# fraction of all pairs, filtering again in double precision is cheaper than exact distances.
_DENSITY_THRESHOLD = 0.03

# Approximate cost of computing one exact distance, relative to filtering one pair.
_EXACT_DISTANCE_COST = 64


@dataclass(frozen=True)
class SearchRule:
    """Selection criteria for a query's hits. Distance ties are broken by the smaller id."""

    # Maximum number of hits per query, nearest first; None for no limit.
    k: int | None = None
    # Maximum squared distance, inclusive.
    radius: float = math.inf
    # Keep only the nearest item for each value of the items' ``label`` column.
    one_per_label: bool = False
    # Optional predicate that query-item pairs must satisfy.
    condition: Condition | None = None
    # Track a search radius per label. Does not affect results; faster if k is the number of labels.
    limits_by_label: bool = False

    def __post_init__(self):
        if self.k is not None and self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    @property
    def is_competitive(self) -> bool:
        """Whether selecting an item depends on its rank among the other items."""
        return self.k is not None or self.one_per_label

    def select(
        self,
        queries: np.ndarray,
        distances: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the selected pairs, sorted by query and rank if ranking applies."""
        if not self.is_competitive:
            return np.flatnonzero(distances <= self.radius)
        indices = np.lexsort((ids, distances, queries))
        indices = indices[distances[indices] <= self.radius]
        if self.one_per_label:
            group_keys = queries[indices].astype(np.int64) << 32 | labels[indices]
            indices = indices[np.sort(np.unique(group_keys, return_index=True)[1])]
        return (
            indices[get_offsets_in_runs(queries[indices]) < self.k]
            if self.k
            else indices
        )


class PairIndices(NamedTuple):
    """Query indices within a batch and item indices within a block, with their distances."""

    rows: np.ndarray
    items: np.ndarray
    distances: np.ndarray


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def get_offsets_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run of consecutive equal keys."""
    positions = np.arange(len(keys[0]))
    return positions - np.maximum.accumulate(np.where(_run_starts(*keys), positions, 0))


def value_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return the dense rank of each value, with nulls first as in Spark."""
    if pa.types.is_struct(values.type):
        field_ranks = np.column_stack(
            [values.is_valid(), *map(value_ranks, values.flatten())]
        )
        return np.unique(field_ranks, axis=0, return_inverse=True)[1].ravel()
    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
    return np.where(values.is_valid(), ranks, 0)


def _rounding_error_bound(width: int, precision: type) -> float:
    """Bound the rounding error of |q|^2 - 2 q.x + |x|^2, relative to |q|^2 + |x|^2."""
    return (width + 4) * float(np.finfo(precision).eps)


def _assign_duplicate_group_ids(vectors: np.ndarray) -> np.ndarray:
    """Assign group ids shared only by identical rows, sorting by hash to find duplicates."""
    weights = np.random.default_rng(0).integers(
        1 << 63, size=vectors.shape[1], dtype=np.uint64
    )
    hashes = np.einsum("ij,j->i", vectors.view(np.uint32), weights)
    order = np.argsort(hashes)
    is_group_start = _run_starts(hashes[order])
    same_hash = np.flatnonzero(~is_group_start)
    for chunk in np.split(
        same_hash, range(_PAIR_BATCH_SIZE, len(same_hash), _PAIR_BATCH_SIZE)
    ):
        is_group_start[chunk] = (
            vectors[order[chunk]] != vectors[order[chunk - 1]]
        ).any(axis=1)
    return (np.cumsum(is_group_start) - 1)[np.argsort(order)]


def _take_rows(matrix: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Select rows by distinct indices, in place unless the matrix is read-only (Arrow-backed)."""
    if not matrix.flags.writeable:
        return matrix[row_idx]
    for start in range(0, matrix.shape[1], _COLUMN_BATCH_SIZE):
        columns = slice(start, start + _COLUMN_BATCH_SIZE)
        matrix[: len(row_idx), columns] = matrix[row_idx, columns]
    return matrix[: len(row_idx)]


class QueryBatch:
    """A batch of queries, each with a search radius (``reach``) that shrinks during the search."""

    def __init__(self, batch: pa.RecordBatch, rule: SearchRule):
        self.columns = batch.drop_columns("embedding")
        self.vectors = to_matrix(batch["embedding"])
        self.lengths = squared_norms(self.vectors)
        self.reach = np.full(len(batch), rule.radius + TIE_MARGIN)
        if "reach" in batch.column_names:
            np.minimum(self.reach, batch["reach"].to_numpy(), out=self.reach)
        self.label_reach: np.ndarray | None = None

    def limit_labels(self, labels: pa.Array) -> None:
        """Initialise a search radius for each label, using any previously found hits."""
        self.label_reach = np.full((len(self.reach), len(labels)), np.inf)
        if "known_labels" in self.columns.column_names:
            known_labels = self.columns["known_labels"]
            codes = pc.index_in(known_labels.flatten(), labels).fill_null(-1).to_numpy()
            query_idx = known_labels.value_parent_indices().to_numpy()
            valid = codes >= 0
            distances = self.columns["known_distances"].flatten().to_numpy()
            self.label_reach[query_idx[valid], codes[valid]] = (
                distances[valid] + TIE_MARGIN
            )

    @classmethod
    def from_batches(cls, batches: Batches, rule: SearchRule) -> Iterator[QueryBatch]:
        """Yield query batches of at most ``_BATCH_ROWS`` rows."""
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield cls(batch.slice(start, _BATCH_ROWS), rule)

    def is_bounded(self, query_idx: np.ndarray) -> bool:
        """Return whether any of the given queries has a finite search radius."""
        return np.isfinite(self.reach[query_idx]).any()

    def upper_bounds(
        self, query_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Convert distance lower bounds to upper bounds, including the tie margin.

        Item norms are not needed, since |x|^2 is at most 2 |q|^2 plus twice the distance.
        """
        error = _rounding_error_bound(self.vectors.shape[1], lower_bounds.dtype)
        return (lower_bounds + 6 * error * self.lengths[query_idx]) / (
            1 - 4 * error
        ) + TIE_MARGIN


class ItemBlock:
    """A task's items, sorted by cell, label, vector and id.

    If the items have a ``cell`` column, each query probes only the cells in its ``cells`` column,
    falling back to those selected by the routes.
    """

    def __init__(
        self, items: pa.Table, rule: SearchRule, routes: Sequence[Broadcast[Route]]
    ):
        vectors = to_matrix(items["embedding"])
        (columns,) = items.drop_columns("embedding").combine_chunks().to_batches()
        id_ranks = np.argsort(pc.sort_indices(columns["item_id"]))
        group_ids = _assign_duplicate_group_ids(vectors)
        labels = cells = np.zeros_like(group_ids)
        if rule.one_per_label:
            encoded = columns["label"].dictionary_encode("encode")
            labels = encoded.indices.to_numpy()
            self.label_values = encoded.dictionary
        if "cell" in columns.column_names:
            cells = columns["cell"].to_numpy()
        order = np.lexsort((id_ranks, group_ids, labels, cells))
        if rule.is_competitive and not rule.condition:
            # Duplicate vectors tie for every query, so drop those the tie-break always excludes.
            selected = rule.select(
                group_ids, np.zeros(len(group_ids)), id_ranks, labels
            )
            order = order[np.isin(order, selected)]
        self.rule = rule
        self.routes = [route.value for route in routes]
        self.columns = columns.take(order)
        self.vectors = _take_rows(vectors, order)
        self.id_places = id_ranks[order]
        self.copies = group_ids[order]
        self.labels = labels[order]
        self.cells = cells[order]
        self.lengths = squared_norms(self.vectors)

    @cached_property
    def _sketches(self) -> Sketches | None:
        return Sketches.fit(self.vectors)

    def _visits(self, queries: QueryBatch, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Yield query-by-cell probe masks. Each route is evaluated with the latest search radii."""
        if (explicit_mask := get_probe_mask(queries.columns, cells)) is not None:
            yield explicit_mask
            return
        probed = np.zeros((len(queries.vectors), len(cells)), dtype=bool)
        if not self.routes:
            yield ~probed
        for route in self.routes:
            probe_mask = route_queries(route, queries.vectors, queries.reach)[:, cells]
            yield probe_mask & ~probed
            probed |= probe_mask

    def _meetings(self, queries: QueryBatch) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield query indices and a slice of one cell's items, sized to fit one distance matrix."""
        cells, offsets, sizes = np.unique(
            self.cells, return_index=True, return_counts=True
        )
        for probe_mask in self._visits(queries, cells):
            for query_mask, cell_start, end in zip(
                probe_mask.T, offsets, offsets + sizes
            ):
                query_idx = np.flatnonzero(query_mask)
                step = _MATRIX_ENTRIES // min(end - cell_start, _SPAN_ITEMS)
                for start in range(cell_start, end, _SPAN_ITEMS):
                    for i in range(0, len(query_idx), step):
                        yield query_idx[i : i + step], slice(
                            start, min(start + _SPAN_ITEMS, end)
                        )

    def _lower_bounds(
        self, queries: QueryBatch, query_idx: np.ndarray, span: slice, precision: type
    ) -> np.ndarray:
        scale = 1 - _rounding_error_bound(self.vectors.shape[1], precision)
        bounds = (queries.vectors[query_idx] * precision(-2)) @ self.vectors[span].T
        bounds += (scale * self.lengths[span]).astype(precision)
        bounds += (scale * queries.lengths[query_idx, None]).astype(precision)
        if self.rule.condition:
            allowed = self.rule.condition(
                queries.columns.take(query_idx), self.columns[span]
            )
            np.putmask(bounds, ~allowed, np.inf)
        return bounds

    def _passing(
        self,
        queries: QueryBatch,
        query_idx: np.ndarray,
        span: slice,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Tighten the search radii and return the flat indices of candidate pairs in ``bounds``."""
        k, ranking_bounds = self.rule.k, bounds
        if self.rule.one_per_label:
            starts = _run_starts(self.labels[span])
            ranking_bounds = np.minimum.reduceat(bounds, np.flatnonzero(starts), axis=1)
        if k and k <= ranking_bounds.shape[1]:
            kth = np.partition(ranking_bounds, k - 1, axis=1)[:, k - 1]
            queries.reach[query_idx] = np.minimum(
                queries.reach[query_idx], queries.upper_bounds(query_idx, kth)
            )
        radii = np.minimum(queries.reach[query_idx], np.finfo(bounds.dtype).max / 2)[
            :, None
        ]
        if self.rule.one_per_label:
            radii = np.minimum(
                radii, queries.upper_bounds(query_idx[:, None], ranking_bounds)
            )
            if queries.label_reach is not None:
                radii = np.minimum(
                    radii, queries.label_reach[query_idx][:, self.labels[span][starts]]
                )
            return np.flatnonzero(
                bounds <= radii.astype(bounds.dtype)[:, np.cumsum(starts) - 1]
            )
        return np.flatnonzero(bounds <= radii.astype(bounds.dtype))

    def _screen(
        self, queries: QueryBatch, query_idx: np.ndarray, span: slice, precision: type
    ) -> PairIndices:
        bounds = self._lower_bounds(queries, query_idx, span, precision)
        within_radius = bounds.min(axis=1) <= queries.reach[query_idx]
        if not within_radius.all():
            query_idx = query_idx[within_radius]
            bounds = bounds[within_radius]
        rows, cols = np.divmod(
            self._passing(queries, query_idx, span, bounds), bounds.shape[1]
        )
        if self.rule.is_competitive and self.rule.condition:
            # Duplicate vectors can only be pruned after the condition has been applied.
            ranks = get_offsets_in_runs(
                rows, self.labels[span][cols], self.copies[span][cols]
            )
            in_top_k = ranks < (self.rule.k or 1)
            rows, cols = rows[in_top_k], cols[in_top_k]
        return PairIndices(query_idx[rows], span.start + cols, bounds[rows, cols])

    def _overflows(self, queries: QueryBatch) -> bool:
        return max(queries.lengths.max(), self.lengths.max()) > 1e30

    def _screened(
        self,
        queries: QueryBatch,
        query_idx: np.ndarray,
        span: slice,
        may_overflow: bool,
    ) -> PairIndices:
        max_pairs = len(query_idx) * (
            (self.rule.k or 0) + _DENSITY_THRESHOLD * (span.stop - span.start)
        )
        pairs = (
            None if may_overflow else self._screen(queries, query_idx, span, np.float32)
        )
        if pairs is None or len(pairs.rows) > max_pairs:
            pairs = self._screen(queries, query_idx, span, np.float64)
        return pairs

    def candidates(self, queries: QueryBatch) -> Iterator[PairIndices]:
        """Yield all candidate pairs in batches, with lower bounds in place of exact distances."""
        may_overflow = self._overflows(queries)
        for query_idx, span in self._meetings(queries):
            yield self._screened(queries, query_idx, span, may_overflow)

    def _limit_new_labels(
        self,
        queries: QueryBatch,
        query_idx: np.ndarray,
        span: slice,
        bounds: np.ndarray,
    ) -> None:
        """Initialise each unbounded label radius from the item with the smallest lower bound."""
        labels, starts = np.unique(self.labels[span], return_index=True)
        seed_queries, seed_items = [], []
        for label, start, label_bounds in zip(
            labels, starts, np.split(bounds, starts[1:], axis=1)
        ):
            is_unbounded = np.isinf(queries.label_reach[query_idx, label])
            seed_queries.append(query_idx[is_unbounded])
            seed_items.append(
                span.start + start + label_bounds[is_unbounded].argmin(axis=1)
            )
        self._measured(
            queries, np.concatenate(seed_queries), np.concatenate(seed_items)
        )

    def _by_sketch(
        self,
        queries: QueryBatch,
        query_idx: np.ndarray,
        span: slice,
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune by sketch bounds and return the remaining query indices and candidate mask."""
        if queries.label_reach is not None:
            self._limit_new_labels(queries, query_idx, span, bounds)
        radii = queries.reach[query_idx].clip(max=1e38).astype(np.float32)
        active = np.flatnonzero(bounds.min(axis=1) <= radii)
        if queries.label_reach is None:
            mask = bounds[active] <= radii[active, None]
        else:
            labels, sizes = np.unique(self.labels[span], return_counts=True)
            label_radii = np.minimum(
                queries.label_reach[query_idx[active]][:, labels], radii[active, None]
            )
            mask = bounds[active] <= np.repeat(
                label_radii.astype(np.float32), sizes, axis=1
            )
        if self.rule.condition and len(active):
            mask &= self.rule.condition(
                queries.columns.take(query_idx[active]), self.columns[span]
            )
        return query_idx[active], mask

    def _shortlists(
        self, queries: QueryBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``candidates``, but skip the full-width filter where sketches leave few items."""
        may_overflow = self._overflows(queries)
        sketches = None if may_overflow else self._sketches
        query_sketches = sketches.of_queries(queries.vectors) if sketches else None
        for query_idx, span in self._meetings(queries):
            if sketches and (
                queries.label_reach is not None or queries.is_bounded(query_idx)
            ):
                bounds = query_sketches[query_idx] @ sketches.items[span].T
                query_idx, mask = self._by_sketch(queries, query_idx, span, bounds)
                max_candidates = (self.rule.k or 0) + mask.shape[
                    1
                ] // _EXACT_DISTANCE_COST
                is_sparse = mask.sum(axis=1, dtype=np.uint16) <= max_candidates
                rows, cols = np.divmod(np.flatnonzero(mask[is_sparse]), mask.shape[1])
                if len(rows):
                    yield query_idx[is_sparse][rows], span.start + cols
                query_idx = query_idx[~is_sparse]
            if len(query_idx):
                yield self._screened(queries, query_idx, span, may_overflow)[:2]

    def distances(
        self, queries: QueryBatch, query_idx: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Compute exact, rounded distances for the pairs, once per run of duplicate vectors."""
        is_run_start = _run_starts(query_idx, self.copies[items])
        query_idx = query_idx[is_run_start]
        items = items[is_run_start]
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            differences = queries.vectors[query_idx[chunk]].astype(np.float64)
            differences -= self.vectors[items[chunk]]
            distances[chunk] = squared_norms(differences)
        return round_half_up(distances)[np.cumsum(is_run_start) - 1]

    def _best(
        self, query_idx: np.ndarray, items: np.ndarray, distances: np.ndarray
    ) -> PairIndices:
        selected = self.rule.select(
            query_idx, distances, self.id_places[items], self.labels[items]
        )
        return PairIndices(query_idx[selected], items[selected], distances[selected])

    def _measured(
        self, queries: QueryBatch, query_idx: np.ndarray, items: np.ndarray
    ) -> PairIndices:
        """Select the best pairs by exact distance and tighten their queries' search radii."""
        best = self._best(query_idx, items, self.distances(queries, query_idx, items))
        radii = best.distances + TIE_MARGIN
        if self.rule.k:
            is_kth = get_offsets_in_runs(best.rows) == self.rule.k - 1
            np.minimum.at(queries.reach, best.rows[is_kth], radii[is_kth])
        if queries.label_reach is not None:
            indices = best.rows, self.labels[best.items]
            within_radius = best.distances <= queries.label_reach[indices]
            queries.label_reach[indices] = np.minimum(
                queries.label_reach[indices], radii
            )
            if len(self.label_values) == self.rule.k:
                query_idx = best.rows[_run_starts(best.rows)]
                np.minimum.at(
                    queries.reach, query_idx, queries.label_reach[query_idx].max(axis=1)
                )
            return PairIndices(*(values[within_radius] for values in best))
        return best

    def hits(self, queries: QueryBatch) -> Iterator[PairIndices]:
        """Yield the pairs selected by the rule, discarding the rest as distances are computed."""
        if self.rule.one_per_label and self.rule.limits_by_label:
            queries.limit_labels(self.label_values)
        candidates = self._shortlists(queries)
        if not self.rule.is_competitive:
            for query_idx, item_idx in candidates:
                for start in range(0, len(query_idx), _HIT_BATCH_SIZE):
                    chunk = slice(start, start + _HIT_BATCH_SIZE)
                    yield self._measured(queries, query_idx[chunk], item_idx[chunk])
        elif partial_hits := [self._measured(queries, *pairs) for pairs in candidates]:
            yield self._best(*map(np.concatenate, zip(*partial_hits)))


@dataclass(frozen=True)
class NearestKernel:
    """Block join kernel that finds each query's nearest items according to a search rule."""

    rule: SearchRule
    routes: Sequence[Broadcast[Route]] = ()

    @property
    def best_of(self) -> Callable[[pa.Table], pa.Table] | None:
        """A function that merges hits from several blocks into the top k, or None if k is unset."""
        return self._winners if self.rule.k else None

    def _winners(self, hits: pa.Table) -> pa.Table:
        query_keys = value_ranks(hits["query_id"])
        id_ranks = value_ranks(hits["item_id"])
        labels = value_ranks(hits["label"]) if self.rule.one_per_label else id_ranks
        return hits.take(
            self.rule.select(query_keys, hits["distance"].to_numpy(), id_ranks, labels)
        )

    def within_kth(self, queries: pa.Table, top_hits: pa.Table) -> pa.Table:
        """Return the queries with ``reach`` capped at the k-th hit selected by ``best_of``."""
        keys = value_ranks(
            pa.chunked_array(queries["query_id"].chunks + top_hits["query_id"].chunks)
        )
        query_keys, hit_keys = np.split(keys, [len(queries)])
        counts = np.bincount(hit_keys, minlength=keys.max() + 1)
        ends = np.cumsum(counts)
        kth = np.where(
            counts == self.rule.k, top_hits["distance"].to_numpy()[ends - 1], np.inf
        )
        bounds = {
            "reach": np.minimum(
                queries["reach"].to_numpy(), kth[query_keys] + TIE_MARGIN
            )
        }
        if self.rule.one_per_label and self.rule.limits_by_label:
            offsets = np.append(0, ends).astype(np.int32)
            for name in ("label", "distance"):
                values_by_query = pa.ListArray.from_arrays(
                    offsets, top_hits[name].combine_chunks()
                )
                bounds[f"known_{name}s"] = values_by_query.take(query_keys)
        return pa.table(dict(zip(queries.column_names, queries.columns)) | bounds)

    def __call__(self, batches: Batches, items: pa.Table) -> Batches:
        block = ItemBlock(items, self.rule, self.routes)
        for queries in QueryBatch.from_batches(batches, self.rule):
            for pairs in block.hits(queries):
                hits = {"query_id": queries.columns["query_id"].take(pairs.rows)}
                if self.rule.k:
                    hits["hit_rank"] = (
                        get_offsets_in_runs(pairs.rows).astype(np.int32) + 1
                    )
                hits["item_id"] = block.columns["item_id"].take(pairs.items)
                if self.rule.one_per_label:
                    hits["label"] = block.columns["label"].take(pairs.items)
                yield pa.record_batch(hits | {"distance": pairs.distances})
