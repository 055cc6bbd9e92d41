"""Exact nearest-neighbour search by squared Euclidean distance.

Both tables need a unique key and an ``embedding``. Null vectors are skipped. Vectors with the
wrong dimension or an invalid element fail the job; filter them out with
``aidmatch.functions.vectors.is_valid_vector``. All other columns are carried through the search
for use in conditions, so select only those needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aidmatch import files
from aidmatch.functions.columns import array_literal, alias_columns
from aidmatch.functions.vectors import validate_vector, distance
from aidmatch.operators.arrow import hash_sample
from aidmatch.operators.joins import lookup
from aidmatch.operators.ranking import top_k
from aidmatch.operators.search.blocks import (
    Kernel,
    JoinSide,
    BlockScan,
    join_large_items,
    join_small_items,
    scan_blocks,
)
from aidmatch.operators.search.cells import (
    SAMPLE_ROWS_PER_CELL,
    RadiusCellsRoute,
    NearestCellsRoute,
    Route,
    ShardedCells,
    count_items_per_cell,
    fit_centroids,
    build_routed_sweep,
    estimate_scan_fraction,
    sort_into_cells,
)
from aidmatch.operators.search.conditions import not_itself
from aidmatch.operators.search.kernel import TIE_MARGIN, NearestKernel, SearchRule
from aidmatch.runtime import (
    is_evenly_partitioned,
    materialize,
    materialize_wide,
    repartition_for_compute,
)

DEFAULT_K = 2

# The separating hyperplanes take 16 bytes per pair of cells, so 16 MB at most.
MAX_CELLS = 1024

# Build the cell index only if this many sampled queries scan less than this fraction of the items.
_TRIAL_QUERIES = 128
_MAX_SCAN_FRACTION = 0.8

# Maximum number of duplicate queries for which a single task may replicate one query's hits.
_MAX_BROADCAST_DUPLICATES = 10_000

# Maximum label count for per-label distance bounds, and the approximate number of items per label
# scanned in the initial pass that computes them.
_MAX_LIMITED_LABELS = 256
_INITIAL_ITEMS_PER_LABEL = 128

_HAS_VECTOR = "embedding IS NOT NULL"

RoutedKernelFactory = Callable[[SearchRule, Sequence[Broadcast[Route]]], Kernel]


def build_hits_schema(queries: DataFrame, items: DataFrame, rule: SearchRule) -> str:
    """Return the output schema of ``NearestKernel`` as a DDL string."""
    dtypes = dict(queries.dtypes + items.dtypes)
    rank_field = "hit_rank int, " if rule.k else ""
    label_field = f"label {dtypes['label']}, " if rule.one_per_label else ""
    return f"query_id {dtypes['query_id']}, {rank_field}item_id {dtypes['item_id']}, {label_field}distance double"


def merge_hits(hits: DataFrame, rule: SearchRule) -> DataFrame:
    """Merge hits from multiple item blocks, applying the rule's per-label and top-k limits."""
    order_by = ["distance", "item_id"]
    if rule.one_per_label:
        # When k is set, each block returns few rows per query, so both steps share one shuffle.
        hits = hits.repartition("query_id") if rule.k else hits
        hits = top_k(hits, ["query_id", "label"], order_by, 1, rank=None)
    return top_k(hits, ["query_id"], order_by, rule.k) if rule.k else hits


def drop_excess_duplicates(items: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` items, by ID, from each group that differs only in ``item_id``.

    The extra item allows for searches that exclude self-matches. Hashes are counted first so that
    only heavily duplicated vectors are shuffled.
    """
    value_cols = [name for name in items.columns if name != "item_id"]
    hashed = items.withColumn("_hash", xxhash64(*value_cols))
    counts = hashed.groupBy("_hash").count()
    frequent_hashes = JoinSide(
        materialize(counts.filter(col("count") > k + 1).select("_hash"))
    )

    def limit_duplicates(df: DataFrame) -> DataFrame:
        return top_k(df, ["_hash", *value_cols], ["item_id"], k + 1, rank=None)

    if not frequent_hashes.n_rows:
        return items
    if not frequent_hashes.is_tiny:
        return limit_duplicates(hashed).select(items.columns)
    rare, frequent = (
        hashed.join(F.broadcast(frequent_hashes.rows), "_hash", how)
        for how in ("anti", "semi")
    )
    return rare.unionByName(limit_duplicates(frequent)).select(items.columns)


def _limit_radius_to_kth_hit(
    queries: JoinSide, hits: DataFrame, rule: SearchRule
) -> JoinSide:
    """Limit each query's search radius (``reach``) to its k-th hit's distance, if any."""
    bounds = hits.filter(col("hit_rank") == rule.k).select("query_id", "distance")
    if rule.limits_by_label:
        bounds = (
            hits.groupBy("query_id")
            .agg(
                F.max(when(col("hit_rank") == rule.k, col("distance"))).alias(
                    "distance"
                ),
                collect_list(struct("label", "distance")).alias("known"),
            )
            .selectExpr(
                "*", "known.label AS known_labels", "known.distance AS known_distances"
            )
            .drop("known")
        )
    bounds_side = JoinSide(
        materialize_wide(bounds) if rule.limits_by_label else materialize(bounds)
    )
    if bounds_side.is_tiny:
        joined = queries.rows.join(F.broadcast(bounds_side.rows), "query_id", "left")
    else:
        # Block-sized partitions can be sorted without spilling.
        n_partitions = max(
            queries.n_blocks(), hits.sparkSession.sparkContext.defaultParallelism
        )
        left, right = (
            side.rows.repartition(n_partitions, "query_id")
            for side in (queries, bounds_side)
        )
        joined = left.join(right, "query_id", "left")
    radius = least("reach", col("distance") + TIE_MARGIN)
    return queries.with_rows(
        joined.withColumn("reach", radius).drop("distance"), bounds_side.n_bytes
    )


def with_max_radius(queries: DataFrame, rule: SearchRule) -> JoinSide:
    """Wrap materialized queries in a ``JoinSide``, setting ``reach`` from the rule's radius."""
    return JoinSide(queries.withColumn("reach", lit(rule.radius + TIE_MARGIN)))


def _search_distinct_vectors(
    queries: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    skip_materialize: bool,
) -> DataFrame:
    """Deduplicate queries by vector, search each once, and replicate the hits to the duplicates.

    When there are few duplicates, broadcast joins remove and restore them without shuffling any
    vectors or hits.
    """
    vector_hash = struct(*(xxhash64(lit(seed), "embedding") for seed in range(2)))
    hashed = queries.withColumn("content", vector_hash)
    hashed = hashed if skip_materialize else materialize_wide(hashed)
    query_hashes = hashed.select("query_id", "content")
    groups = query_hashes.groupBy("content").agg(
        *alias_columns(first=F.min("query_id"), n=count("*"))
    )
    duplicates = JoinSide(
        materialize(
            lookup(query_hashes, groups.filter("n > 1"), "content").drop("content")
        )
    )
    max_group_size, n_ids = duplicates.rows.agg(
        F.max("n"), count_distinct("query_id")
    ).first()
    # Null or repeated IDs cannot distinguish a duplicate from the first query in its group.
    if (
        duplicates.is_tiny
        and (max_group_size or 0) <= _MAX_BROADCAST_DUPLICATES
        and n_ids == duplicates.n_rows
    ):
        redundant = F.broadcast(duplicates.rows.filter("query_id != first"))
        hits = search_fn(
            hashed.drop("content").join(redundant, "query_id", "left_anti")
        )
        id_mapping = F.broadcast(
            duplicates.rows.selectExpr("first AS query_id", "query_id AS heir")
        )
        expanded_hits = hits.filter("query_id IS NOT NULL").join(
            id_mapping, "query_id", "left"
        )
        return expanded_hits.withColumn("query_id", coalesce("heir", "query_id")).drop(
            "heir"
        )
    distinct = materialize_wide(top_k(hashed, ["content"], ["query_id"], 1, rank=None))
    hits = search_fn(distinct.drop("content"))
    hits_by_hash = hits.join(distinct.select("query_id", "content"), "query_id").drop(
        "query_id"
    )
    return lookup(query_hashes, hits_by_hash, "content").select(hits.columns)


def _should_sweep(
    queries: JoinSide, items: JoinSide, kernel_factory: RoutedKernelFactory
) -> bool:
    return (
        kernel_factory is NearestKernel and not queries.is_small and items.can_be_swept
    )


@dataclass(frozen=True)
class CellIndex:
    """Items indexed by ``cell``, with the routes that select which cells each query scans."""

    items: JoinSide
    shards: ShardedCells | None
    home: Broadcast[Route]
    in_reach: Broadcast[Route]

    @classmethod
    def of(
        cls,
        items: DataFrame,
        sizes: np.ndarray,
        radius_route: RadiusCellsRoute,
        k: int | None,
    ) -> CellIndex:
        """Create a cell index for top-``k`` or radius searches."""
        item_side = JoinSide(items)
        broadcast = items.sparkSession.sparkContext.broadcast
        return cls(
            item_side,
            None if item_side.is_small else ShardedCells(item_side, sizes),
            broadcast(
                NearestCellsRoute(radius_route.centres, sizes, n_items=(k or 0) + 1)
            ),
            broadcast(radius_route),
        )

    def covering_labels(self) -> CellIndex:
        """Return a copy whose initial pass scans enough cells to find a nearby item per label."""
        df = self.items.rows
        initial_route = self.home.value
        labels = df.groupBy("label").agg(sort_array(collect_set("cell"))).collect()
        n_items = min(_INITIAL_ITEMS_PER_LABEL * len(labels), self.items.n_rows // 32)
        cells_per_label = [np.array(cells) for _, cells in labels]
        expanded_route = replace(
            initial_route,
            n_items=max(initial_route.n_items, n_items),
            holders=cells_per_label,
        )
        return replace(
            self, home=df.sparkSession.sparkContext.broadcast(expanded_route)
        )

    def search(
        self,
        queries: JoinSide,
        rule: SearchRule,
        kernel_factory: RoutedKernelFactory,
        schema: str,
    ) -> DataFrame:
        """Return hits for ``queries``, which must have a search radius column (``reach``)."""
        routes = [self.home, self.in_reach] if rule.k else [self.in_reach]
        if self.items.is_small:
            repartitioned = queries.spread("query_id")
            return join_small_items(
                repartitioned, self.items, kernel_factory(rule, routes), schema
            )
        if _should_sweep(queries, self.items, kernel_factory):
            scans = [
                build_routed_sweep(kernel_factory(rule, [route])) for route in routes
            ]
            return merge_hits(scan_blocks(queries, self.items, scans, schema), rule)

        def search_route(route: Broadcast[Route], query_side: JoinSide) -> DataFrame:
            shards = self.shards.on_route(route)
            return merge_hits(
                self.shards.join(
                    query_side, shards, kernel_factory(rule, [route]), schema
                ),
                rule,
            )

        if rule.k:
            queries = _limit_radius_to_kth_hit(
                queries, search_route(self.home, queries), rule
            )
        return search_route(self.in_reach, queries)


class ExactSearch:
    """An exact search index that is reusable across query tables, such as streaming micro-batches.

    A small index is broadcast. A large one is partitioned into cells: each query first scans its
    own cell to bound its search radius, then scans only the cells within that radius. Unclustered
    vectors, such as hashed word features, do not benefit from pruning and use a plain tiled join.
    Queries against a large index are deduplicated before searching.
    """

    def __init__(
        self,
        items: DataFrame,
        key: str = "scheme_id",
        rule: SearchRule = SearchRule(k=DEFAULT_K),
        kernel_factory: RoutedKernelFactory = NearestKernel,
    ):
        self.key = key
        self.rule = rule
        self._kernel = kernel_factory
        self._items = JoinSide(
            items.withColumnRenamed(key, "item_id").filter(_HAS_VECTOR)
        )
        self._cells_help: bool | None = None

    def save(self, folder: str) -> None:
        """Save the cell index for later jobs to ``load``. Only plain k-NN search is supported."""
        if self.rule != SearchRule(k=self.rule.k or 1) or not self._items.n_rows:
            raise ValueError(
                "Only a search for k neighbours among some items can be stored"
            )
        index, items = self._cells, self._cells.items.rows
        items.write.mode("overwrite").parquet(f"{folder}/items")
        metadata = {"sizes": index.home.value.sizes, "key": self.key, "k": self.rule.k}
        route_arrays = asdict(index.in_reach.value)
        files.write_arrays(
            items.sparkSession, f"{folder}/cells.npz", **metadata, **route_arrays
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ExactSearch:
        """Load a saved index without reclustering or reshuffling its items."""
        metadata = files.read_arrays(spark, f"{folder}/cells.npz")
        sizes = metadata.pop("sizes")
        key = str(metadata.pop("key"))
        k = int(metadata.pop("k"))
        items = spark.read.parquet(f"{folder}/items")
        search = cls(items.drop("cell"), key, SearchRule(k=k))
        search._cells = CellIndex.of(items, sizes, RadiusCellsRoute(**metadata), k)
        search._cells_help = True
        return search

    def search(
        self, queries: DataFrame, key: str = "profile_id", is_stored: bool = False
    ) -> DataFrame:
        """Return one row per hit: query key, ``hit_rank`` (if k is set), item key, ``distance``.

        A large search reads its queries several times, so it materializes them first. This is
        skipped if ``is_stored`` is true and the queries have enough partitions to use all cores.
        """
        hits = self._hits(
            queries.withColumnRenamed(key, "query_id").filter(_HAS_VECTOR), is_stored
        )
        column_mapping = {"query_id": key, "item_id": self.key}
        return hits.toDF(*(column_mapping.get(name, name) for name in hits.columns))

    def _hits(self, queries: DataFrame, is_stored: bool) -> DataFrame:
        items = self._items
        is_large = items.n_rows >= items.settings.pruning_rows or not items.is_small
        if not is_large:
            schema = build_hits_schema(queries, items.rows, self.rule)
            return join_small_items(queries, items, self._kernel(self.rule, []), schema)
        skip_materialize = is_stored and is_evenly_partitioned(queries)
        # With a condition or a custom kernel, identical vectors may have different hits.
        if self.rule.condition or self._kernel is not NearestKernel:
            return self._hits_of_each(
                queries if skip_materialize else materialize_wide(queries)
            )
        return _search_distinct_vectors(queries, self._hits_of_each, skip_materialize)

    def _hits_of_each(self, stored_queries: DataFrame) -> DataFrame:
        items, rule = self._items, self.rule
        schema = build_hits_schema(stored_queries, items.rows, rule)
        full_scan_kernel = self._kernel(rule, [])
        has_bound = rule.k is not None or rule.radius < math.inf
        can_prune = has_bound and items.n_rows >= items.settings.pruning_rows
        query_side = with_max_radius(stored_queries, rule)
        if can_prune and self._is_worth_cells(query_side, schema):
            return self._cells.search(query_side, rule, self._kernel, schema)
        if items.is_small:
            return join_small_items(
                query_side.spread("query_id"), items, full_scan_kernel, schema
            )
        if _should_sweep(query_side, items, self._kernel):
            return merge_hits(
                scan_blocks(query_side, items, [BlockScan(full_scan_kernel)], schema),
                rule,
            )
        return merge_hits(
            join_large_items(query_side, items, full_scan_kernel, schema), rule
        )

    def _is_worth_cells(self, queries: JoinSide, schema: str) -> bool:
        """Sample both sides to decide whether to prune cells. Affects the plan, not the results."""
        items, rule = self._items, self.rule
        # Building the cell index costs as much as running a few queries per cell.
        too_few_queries = queries.n_rows < 4 * min(MAX_CELLS, math.isqrt(items.n_rows))
        if self._cells_help is None and not too_few_queries:
            query_sample = hash_sample(
                queries.rows, "query_id", queries.n_rows, _TRIAL_QUERIES
            )
            trial_queries = JoinSide(materialize(query_sample))
            if rule.k:
                hits = join_large_items(
                    trial_queries, items, self._kernel(rule, []), schema
                )
                trial_queries = _limit_radius_to_kth_hit(
                    trial_queries, merge_hits(hits, rule), rule
                )
            sample_size = len(self.centres) * SAMPLE_ROWS_PER_CELL
            item_sample = hash_sample(items.rows, "item_id", items.n_rows, sample_size)
            scan_fraction = estimate_scan_fraction(
                item_sample, self.centres, trial_queries.rows.toArrow()
            )
            self._cells_help = scan_fraction < _MAX_SCAN_FRACTION
        return bool(self._cells_help)

    @cached_property
    def centres(self) -> np.ndarray:
        """The cell centroids, ordered to preserve spatial locality."""
        return fit_centroids(self._items.rows, self._items.n_rows, MAX_CELLS)

    @cached_property
    def _cells(self) -> CellIndex:
        items = self._items.rows
        centroids = self.centres
        k = self.rule.k
        candidates = drop_excess_duplicates(items, k) if k else items
        clustered = materialize_wide(
            sort_into_cells(candidates, centroids), lasting=True
        )
        radius_route = RadiusCellsRoute.measure(clustered, centroids)
        index = CellIndex.of(
            clustered, count_items_per_cell(clustered, len(centroids)), radius_route, k
        )
        return index.covering_labels() if self.rule.limits_by_label else index


def knn_join(
    queries: DataFrame,
    items: DataFrame,
    k: int = DEFAULT_K,
    query_key: str = "profile_id",
    item_key: str = "scheme_id",
    is_stored: bool = False,
) -> DataFrame:
    """Return each query's ``k`` nearest items: query key, ``hit_rank``, item key, ``distance``."""
    return ExactSearch(items, item_key, SearchRule(k=k)).search(
        queries, query_key, is_stored
    )


def knn_self_join(
    vectors: DataFrame, k: int, key: str, neighbour_key: str
) -> DataFrame:
    """Return each row's ``k`` nearest other rows, with their keys in ``neighbour_key``."""
    items = vectors.withColumnRenamed(key, neighbour_key)
    search = ExactSearch(items, neighbour_key, SearchRule(k=k, condition=not_itself))
    return search.search(repartition_for_compute(vectors, key), key)


def find_nearest_per_label(
    queries: DataFrame,
    items: DataFrame,
    query_key: str = "profile_id",
    item_key: str = "scheme_id",
) -> DataFrame:
    """Return each query's nearest item per label: both keys, ``label`` and ``distance``.

    Once a query has a hit for every label, the farthest hit bounds its search radius. Setting k to
    the number of labels therefore lets a large index prune cells. In the remaining cells, an
    item's distance is computed only if it could improve on the current hit for its label.
    """
    k = max(items.select("label").distinct().count(), 1)
    rule = SearchRule(k=k, one_per_label=True, limits_by_label=k <= _MAX_LIMITED_LABELS)
    return (
        ExactSearch(items, item_key, rule).search(queries, query_key).drop("hit_rank")
    )


def nearest(
    items: DataFrame, query: Sequence[float], k: int = DEFAULT_K, key: str = "scheme_id"
) -> DataFrame:
    """Return the ``k`` items nearest to a vector in a single scan, keeping ``k`` rows per task."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not all(element is not None and math.isfinite(element) for element in query):
        raise ValueError("The query vector must have only finite elements")
    distance_col = distance(
        validate_vector("embedding", len(query)), array_literal(query, "float")
    )
    scored = items.dropna(subset="embedding").select(
        key, distance_col.alias("distance")
    )
    top_hits = scored.orderBy("distance", key).limit(k)
    ranked = top_hits.agg(
        sort_array(collect_list(struct("distance", key))).alias("hits")
    )
    return ranked.select(posexplode("hits")).select(
        (col("pos") + 1).alias("hit_rank"), f"col.{key}", "col.distance"
    )
