"""Large searches shuffle each vector a fixed number of times and keep task memory bounded."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from aidmatch import files
from aidmatch.operators.arrow import to_matrix, to_vectors
from aidmatch.operators.search import blocks, kernel
from aidmatch.operators.search.cells import NearestCellsRoute, ShardedCells
from aidmatch.operators.search.conditions import not_itself
from aidmatch.operators.search.diverse import find_diverse_neighbours
from aidmatch.operators.search.exact import (
    ExactSearch,
    knn_join,
    find_nearest_per_label,
)
from aidmatch.operators.search.kernel import NearestKernel, SearchRule
from aidmatch.operators.search.keywords import bm25_search
from aidmatch.operators.search.scoped import scoped_knn_join
from aidmatch.operators.stored_matches import ProfileMatches
from aidmatch.runtime import batch_scope, materialize_wide
from tests.brute_force import (
    assert_same_hits,
    diverse_picks,
    neighbours,
    make_vector_df,
)
from tests.test_search import ITEMS, QUERIES, use_plan


def make_high_dim_table(id_col, n_rows, seed, scale=1.0):
    """Build a table of 96-dimensional vectors near a 10-dimensional subspace, with duplicates."""
    basis = np.random.default_rng(0).normal(size=(10, 96))
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(n_rows, 10)) @ basis + rng.normal(0, 0.1, (n_rows, 96))
    matrix[::50] = basis[0]
    vectors = to_vectors((scale * matrix).astype(np.float32))
    return pa.table({id_col: rng.permutation(n_rows), "embedding": vectors})


def collect_kernel_hits(rule, queries, items, routes=()):
    hit_batches = NearestKernel(rule, routes)(queries.to_batches(), items)
    return sorted(
        tuple(hit.values()) for batch in hit_batches for hit in batch.to_pylist()
    )


@pytest.fixture
def sides(spark):
    return make_vector_df(spark, "query_id", QUERIES), make_vector_df(
        spark, "item_id", ITEMS
    )


@pytest.fixture
def shuffled_vectors(monkeypatch):
    """Record the number of vectors shuffled by each tiled join."""
    original_join, counts = blocks.Tiles.join, []

    def join_spy(self, *args):
        counts.append(self.queries.count() + self.items.count())
        return original_join(self, *args)

    monkeypatch.setattr(blocks.Tiles, "join", join_spy)
    return counts


@pytest.fixture
def shuffled_hits(monkeypatch):
    """Record the number of hits each stored-block search produces before merging."""
    original_join, counts = blocks.join_blocks, []

    def join_spy(*args):
        hits = materialize_wide(original_join(*args))
        counts.append(hits.count())
        return hits

    monkeypatch.setattr(blocks, "join_blocks", join_spy)
    return counts


@pytest.mark.parametrize("plan", ["tiles", "sharded_cells"])
def test_vectors_are_not_replicated_per_tile(configure, sides, shuffled_vectors, plan):
    use_plan(configure, plan)
    assert_same_hits(
        knn_join(*sides, 2, "query_id", "item_id"), neighbours(QUERIES, ITEMS, 2)
    )
    assert not shuffled_vectors


def test_block_search_supports_unmounted_file_system(configure, sides, monkeypatch):
    use_plan(configure, "tiles")
    monkeypatch.setattr(blocks, "_mounted", lambda spark, path: None)
    assert_same_hits(
        knn_join(*sides, 2, "query_id", "item_id"), neighbours(QUERIES, ITEMS, 2)
    )


def test_nearby_queries_share_candidates(configure, sides, shuffled_vectors):
    use_plan(configure, "tiles")
    assert_same_hits(find_diverse_neighbours(*sides), diverse_picks(QUERIES, ITEMS))
    assert sum(shuffled_vectors) < 5 * len(QUERIES)


def test_batch_scope_deletes_temporary_vectors_but_keeps_index(configure, spark, sides):
    use_plan(configure, "sharded_cells")
    queries, items = sides
    search = ExactSearch(items, "item_id")
    for _ in range(2):
        with batch_scope(spark):
            temp_files = materialize_wide(queries).inputFiles()
            assert_same_hits(
                search.search(queries, "query_id"), neighbours(QUERIES, ITEMS, 2)
            )
        assert temp_files and not any(files.exists(spark, path) for path in temp_files)


@pytest.mark.parametrize("scale", [1e-3, 1, 1e9])
def test_sketches_prune_most_pairs_without_losing_hits(monkeypatch, scale):
    queries, items = make_high_dim_table(
        "query_id", 200, 1, scale
    ), make_high_dim_table("item_id", 6000, 2, scale)
    items = items.append_column("label", pa.array(np.arange(6000) % 7))
    rules = [
        SearchRule(k=3),
        SearchRule(radius=300 * scale**2),
        SearchRule(k=2, one_per_label=True),
        SearchRule(k=2, condition=not_itself),
    ]
    original_lower_bounds = kernel.ItemBlock._lower_bounds
    pair_counts = []

    def lower_bounds_spy(self, query_batch, rows, span, precision):
        pair_counts.append(len(rows) * (span.stop - span.start))
        return original_lower_bounds(self, query_batch, rows, span, precision)

    monkeypatch.setattr(kernel, "_SPAN_ITEMS", 500)
    monkeypatch.setattr(kernel.ItemBlock, "_lower_bounds", lower_bounds_spy)
    hits_with_sketches = [collect_kernel_hits(rule, queries, items) for rule in rules]
    assert sum(pair_counts) < len(rules) * len(queries) * len(items) / 4
    monkeypatch.setattr(kernel.Sketches, "fit", lambda items: None)
    assert hits_with_sketches == [
        collect_kernel_hits(rule, queries, items) for rule in rules
    ]


def test_search_radius_stays_finite_with_rare_label(
    configure, spark, sides, monkeypatch
):
    def get_label(key):
        return "rare" if key == 17 else None if key % 50 == 0 else str(key % 3)

    use_plan(configure, "sharded_cells")
    original_join, max_radii = ShardedCells.join, []

    def join_spy(self, queries, *args):
        max_radii.append(queries.rows.agg({"reach": "max"}).first()[0])
        return original_join(self, queries, *args)

    monkeypatch.setattr(ShardedCells, "join", join_spy)
    items = make_vector_df(spark, "item_id", ITEMS, label=get_label)
    hits = find_nearest_per_label(sides[0], items, "query_id", "item_id")
    expected = [
        (query, item, distance)
        for target_label in set(map(get_label, ITEMS))
        for query, _, item, distance in neighbours(
            QUERIES, ITEMS, 1, lambda _, key: get_label(key) == target_label
        )
    ]
    assert_same_hits(hits.drop("label"), expected)
    assert np.isfinite(max_radii[-1])


def test_hot_scope_is_not_replicated_per_tile(configure, spark, shuffled_vectors):
    use_plan(configure, "tiles")
    configure({"spark.aidmatch.search.block_bytes": 2_500})
    queries = make_vector_df(spark, "query_id", QUERIES, scope=lambda _: "hot")
    items = make_vector_df(spark, "item_id", ITEMS, scope=lambda _: "hot")
    assert_same_hits(scoped_knn_join(queries, items, 1), neighbours(QUERIES, ITEMS, 1))
    assert sum(shuffled_vectors) <= 3 * (len(QUERIES) + len(ITEMS))


def test_routing_full_batch_uses_bounded_memory():
    queries = make_high_dim_table("query_id", 8192, 1)
    # Drop duplicates so each cell holds exactly one item, as the route assumes.
    items = make_high_dim_table("item_id", 1100, 2).filter(np.arange(1100) % 50 > 0)[
        :1024
    ]
    centroids = to_matrix(items["embedding"], np.float64)
    route = SimpleNamespace(
        value=NearestCellsRoute(centroids, np.ones(1024, dtype=np.int64), 3)
    )
    assigned_items = items.append_column("cell", pa.array(range(1024)))
    tracemalloc.start()
    try:
        hits = collect_kernel_hits(SearchRule(k=2), queries, assigned_items, [route])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(hits) == 2 * len(queries) and peak < 80 << 20


def test_hits_are_not_shuffled_per_block(configure, sides, shuffled_hits):
    use_plan(configure, "tiles")
    configure({"spark.aidmatch.search.block_bytes": 2_500})
    assert_same_hits(
        knn_join(*sides, 2, "query_id", "item_id"), neighbours(QUERIES, ITEMS, 2)
    )
    assert 0 < sum(shuffled_hits) <= 3 * 2 * len(QUERIES)


def test_bm25_hits_are_not_shuffled_per_block(configure, spark, shuffled_hits):
    text_expr = "concat('aid', id % 5, ' loan', id % 7, ' farm', id % 11) AS text"
    queries = spark.range(40).selectExpr("id AS query_id", text_expr)
    items = spark.range(500).selectExpr("id AS item_id", text_expr)
    expected = [tuple(hit) for hit in bm25_search(queries, items, 4).collect()]
    use_plan(configure, "tiles")
    configure({"spark.aidmatch.search.block_bytes": 4_000})
    assert_same_hits(bm25_search(queries, items, 4), expected)
    assert 0 < sum(shuffled_hits) <= 3 * len(expected)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("batch_rows", [1000, 8000])
def test_item_block_copies_vectors_once(batch_rows):
    matrix = np.random.default_rng(0).normal(size=(8000, 384)).astype(np.float32)
    table = pa.table(
        {"item_id": np.arange(8000), "embedding": to_vectors(matrix.copy())}
    )
    items = pa.Table.from_batches(table.to_batches(batch_rows))
    block, peak = measure_peak_memory(
        lambda: kernel.ItemBlock(items, SearchRule(k=1), [])
    )
    assert np.array_equal(block.vectors, matrix[block.columns["item_id"].to_numpy()])
    assert np.array_equal(to_matrix(items["embedding"]), matrix)
    assert peak < 1.5 * matrix.nbytes


def test_dense_radius_search_yields_small_batches():
    vectors = to_vectors(np.ones((2000, 8), dtype=np.float32))
    queries = pa.table({"query_id": np.arange(2000), "embedding": vectors})
    items = pa.table({"item_id": np.arange(2000), "embedding": vectors})
    hit_batches = NearestKernel(SearchRule(radius=1))(queries.to_batches(), items)
    sizes, peak = measure_peak_memory(lambda: list(map(len, hit_batches)))
    assert sum(sizes) == 2000 * 2000 and max(sizes) < 100_000 and peak < 200 << 20


def test_add_schemes_shuffles_bounded_number_of_hits(
    configure, spark, tmp_path, shuffled_hits
):
    profiles = make_vector_df(spark, "profile_id", QUERIES)
    schemes = make_vector_df(spark, "scheme_id", ITEMS)
    matches = ProfileMatches(spark, str(tmp_path))
    matches.rebuild(profiles, schemes.filter("scheme_id < 50"))
    use_plan(configure, "tiles")
    configure({"spark.aidmatch.search.block_bytes": 2_500})
    matches.add_schemes(profiles, schemes.filter("scheme_id >= 50"))
    hits = matches.read().select("profile_id", "hit_rank", "scheme_id", "distance")
    assert_same_hits(hits, neighbours(QUERIES, ITEMS, 2))
    assert 0 < sum(shuffled_hits) <= 3 * 2 * len(QUERIES)


@pytest.mark.parametrize(
    "key", [int, str, lambda n: bytes([n]), lambda n: {"low": n, "high": 0}]
)
def test_merges_hits_across_blocks_for_any_key_type(key):
    hits = pa.table(
        {
            "query_id": [key(1), None, key(1), key(2), None, key(1), None],
            "item_id": [9, 4, 3, 7, None, 5, 1],
            "label": ["a", "a", "a", None, "b", None, "c"],
            "distance": [1.0, 2.0, 1.0, 8.0, 2.0, 3.0, 2.0],
        }
    )
    top_hits = NearestKernel(SearchRule(k=2)).best_of(hits)
    distinct_label_hits = NearestKernel(SearchRule(k=2, one_per_label=True)).best_of(
        hits
    )
    assert top_hits["item_id"].to_pylist() == [None, 1, 3, 9, 7]
    assert distinct_label_hits["item_id"].to_pylist() == [None, 1, 3, 5, 7]
