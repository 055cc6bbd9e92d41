"""Every search plan returns the same rows as a brute-force search."""

import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmatch.operators.search.approximate import ApproximateIndex
from aidmatch.operators.search.blocks import JoinSide, partition_into_tiles
from aidmatch.operators.search.cells import (
    RadiusCellsRoute,
    count_items_per_cell,
    fit_centroids,
    sort_into_cells,
)
from aidmatch.operators.search.compact import CompactIndex
from aidmatch.operators.search.conditions import not_itself, within_scope
from aidmatch.operators.search.diverse import find_diverse_neighbours
from aidmatch.operators.search.exact import (
    CellIndex,
    ExactSearch,
    knn_join,
    knn_self_join,
    nearest,
)
from aidmatch.operators.search.families import find_connected_components
from aidmatch.operators.search.kernel import NearestKernel, SearchRule
from aidmatch.operators.search.keywords import bm25_search
from aidmatch.operators.search.scoped import scoped_knn_join
from aidmatch.operators.search.unseen import find_nearest_unseen
from tests import brute_force
from tests.brute_force import (
    assert_same_hits,
    neighbours,
    rank_by_distance,
    make_vector_df,
)

VECTOR_DIM = 12

PLAN_CONFIGS = {
    "broadcast": {},
    "broadcast_cells": {"pruning_rows": 1},
    "tiles": {"broadcast_bytes": 1, "block_bytes": 12_000},
    "sharded_cells": {"broadcast_bytes": 1, "block_bytes": 12_000, "pruning_rows": 1},
    "broadcast_queries": {
        "broadcast_bytes": 14_000,
        "block_bytes": 4_000,
        "pruning_rows": 1,
    },
}


def make_clustered_vectors(n_rows, seed):
    """Generate clustered vectors with a large duplicate group, near-duplicates and outliers."""
    centroids = np.random.default_rng(0).normal(size=(8, VECTOR_DIM))
    rng = np.random.default_rng(seed)
    matrix = centroids[rng.integers(8, size=n_rows)] + rng.normal(
        0, 0.15, (n_rows, VECTOR_DIM)
    )
    matrix[::3] = centroids[0]
    matrix[1::10] = centroids[1] + rng.normal(0, 1e-5, matrix[1::10].shape)
    matrix[2], matrix[5], matrix[8] = 0, 1e4, 1e-30
    return dict(
        zip(rng.permutation(n_rows).tolist(), matrix.astype(np.float32).astype(float))
    )


ITEMS = make_clustered_vectors(400, seed=1)
QUERIES = make_clustered_vectors(150, seed=2)


def use_plan(configure, name):
    configure(
        {
            f"spark.aidmatch.search.{key}": value
            for key, value in PLAN_CONFIGS[name].items()
        }
    )


@pytest.fixture(params=PLAN_CONFIGS)
def each_plan(request, configure):
    use_plan(configure, request.param)


@pytest.fixture(params=["broadcast", "sharded_cells"])
def small_and_large(request, configure):
    use_plan(configure, request.param)


@pytest.fixture
def queries(spark):
    return make_vector_df(spark, "query_id", QUERIES)


@pytest.fixture
def items(spark):
    return make_vector_df(spark, "item_id", ITEMS)


def test_knn_join_matches_brute_force(each_plan, queries, items):
    assert_same_hits(
        knn_join(queries, items, 3, "query_id", "item_id"),
        neighbours(QUERIES, ITEMS, 3),
    )


def test_radius_search_keeps_duplicate_vectors(each_plan, queries, items):
    expected = [
        (q, i, d) for q, _, i, d in neighbours(QUERIES, ITEMS, len(ITEMS)) if d <= 0.3
    ]
    search = ExactSearch(items, "item_id", SearchRule(radius=0.3))
    assert_same_hits(search.search(queries, "query_id"), expected)


def test_connected_components_match_brute_force(each_plan, items):
    assert_same_hits(
        find_connected_components(items, "item_id", 0.2),
        brute_force.families(ITEMS, 0.2),
    )


def test_self_join_excludes_self_but_keeps_duplicates(small_and_large, items):
    expected = neighbours(ITEMS, ITEMS, 4, lambda query, item: query != item)
    assert_same_hits(knn_self_join(items, 4, "item_id", "other_id"), expected)


def test_scoped_search_finds_nearest_in_scope_at_any_distance(small_and_large, spark):
    def item_scope(key):
        return None if key == 7 else str(key % 100)

    def query_scope(key):
        return None if key % 10 == 0 else str(key)

    items_df = make_vector_df(spark, "item_id", ITEMS, scope=item_scope)
    queries_df = make_vector_df(spark, "query_id", QUERIES, scope=query_scope)
    expected = neighbours(
        QUERIES, ITEMS, 2, lambda q, i: item_scope(i) in (None, query_scope(q))
    )
    filtered_search = ExactSearch(
        items_df, "item_id", SearchRule(k=2, condition=within_scope)
    )
    assert_same_hits(filtered_search.search(queries_df, "query_id"), expected)
    assert_same_hits(scoped_knn_join(queries_df, items_df, 2), expected)


@pytest.mark.parametrize("k", [None, 3])
def test_returns_nearest_per_label(small_and_large, spark, queries, k):
    def get_label(key):
        return "hot" if key % 2 else str(key % 14)

    expected = []
    for query_id, query in QUERIES.items():
        nearest_by_label = {}
        for distance, item_id in rank_by_distance(query, ITEMS):
            nearest_by_label.setdefault(
                get_label(item_id), (item_id, get_label(item_id), distance)
            )
        for rank, hit in enumerate(list(nearest_by_label.values())[:k], 1):
            expected.append((query_id, rank, *hit) if k else (query_id, *hit))
    labelled_df = make_vector_df(spark, "item_id", ITEMS, label=get_label)
    search = ExactSearch(labelled_df, "item_id", SearchRule(k=k, one_per_label=True))
    assert_same_hits(search.search(queries, "query_id"), expected)


def test_unseen_search_when_most_or_all_items_are_seen(
    small_and_large, spark, items, monkeypatch
):
    monkeypatch.setattr("aidmatch.operators.search.unseen.BUSIEST_VIEWERS", 2)

    def viewer(key):
        return (
            "kiosk",
            "everything",
            "kiosk",
            "everything",
            "office",
            str(key),
            str(key),
        )[key % 7]

    seen = {
        (hot_key, item)
        for hot_key in ("kiosk", "office")
        for item in ITEMS
        if item % 40
    }
    seen |= {("everything", item) for item in ITEMS}
    seen |= {
        (viewer(query), item) for query, _, item, _ in neighbours(QUERIES, ITEMS, 1)
    }
    hits = find_nearest_unseen(
        make_vector_df(spark, "query_id", QUERIES, viewer=viewer),
        items,
        spark.createDataFrame(sorted(seen), "viewer string, item_id long"),
        k=2,
    )
    assert_same_hits(
        hits, neighbours(QUERIES, ITEMS, 2, lambda q, i: (viewer(q), i) not in seen)
    )


def test_diverse_neighbours_match_brute_force(small_and_large, queries, items):
    assert_same_hits(
        find_diverse_neighbours(queries, items),
        brute_force.diverse_picks(QUERIES, ITEMS),
    )


def test_single_query_search_matches_brute_force(items):
    expected = [hit[1:] for hit in neighbours({0: QUERIES[0]}, ITEMS, 3)]
    assert_same_hits(nearest(items, QUERIES[0].tolist(), 3, "item_id"), expected)


def test_handles_fewer_items_than_k_and_empty_inputs(
    small_and_large, spark, queries, items
):
    single_item = {5: ITEMS[5]}
    hits = knn_join(
        queries, make_vector_df(spark, "item_id", single_item), 2, "query_id", "item_id"
    )
    assert_same_hits(hits, neighbours(QUERIES, single_item, 2))
    assert knn_join(queries, items.limit(0), 2, "query_id", "item_id").isEmpty()
    assert knn_join(queries.limit(0), items, 2, "query_id", "item_id").isEmpty()


def test_rejects_invalid_arguments(queries, items):
    with pytest.raises(ValueError, match="at least 1"):
        knn_join(queries, items, 0, "query_id", "item_id")
    with pytest.raises(ValueError, match="finite"):
        nearest(items, [math.nan] * VECTOR_DIM, key="item_id")
    with pytest.raises(Exception, match="wrong_width"):
        nearest(items, [1.0], key="item_id").collect()


def test_null_vectors_are_skipped(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0]), (4, None)]
    vectors = spark.createDataFrame(rows, "id long, embedding array<float>")
    hits = knn_join(
        vectors.filter("id >= 3"), vectors.toDF("item", "embedding"), 2, "id", "item"
    )
    assert_same_hits(hits, [(3, 1, 3, 0.0), (3, 2, 1, 1.0)])


@pytest.mark.parametrize(
    "flawed", [[[1.0], [1.0, 2.0, 3.0]], [[1.0, None]], [[math.inf, 0.0]]]
)
def test_rejects_invalid_vectors(spark, flawed):
    valid_df = spark.createDataFrame(
        [(1, [1.0, 0.0])], "id long, embedding array<float>"
    )
    invalid_df = spark.createDataFrame(
        list(enumerate(flawed)), "other long, embedding array<float>"
    )
    with pytest.raises(Exception, match="one width and only finite"):
        knn_join(valid_df, invalid_df, 2, "id", "other").collect()


def test_broadcast_rejects_oversized_join_side(configure, items):
    use_plan(configure, "tiles")
    with pytest.raises(ValueError, match="too large"):
        JoinSide(items).broadcast()


def test_tiles_cover_each_pair_once_at_fifty_terabytes_per_side(queries, items):
    sides = JoinSide(queries.select("query_id").limit(2)), JoinSide(
        items.select("item_id").limit(2)
    )
    for side in sides:
        side.shard_bytes = {0: 50 << 40}
    tiles = partition_into_tiles(*sides)
    pairs = tiles.queries.hint("merge").join(tiles.items, "tile").drop("tile").collect()
    assert tiles.n_tiles > 2**31 and len(pairs) == len(set(pairs)) == 4


def test_distant_cells_are_pruned(items):
    centroids = fit_centroids(items, len(ITEMS), max_cells=64)
    assigned = sort_into_cells(items, centroids)
    radii = np.array(
        [rank_by_distance(query, ITEMS)[1][0] for query in QUERIES.values()]
    )
    probes = RadiusCellsRoute.measure(assigned, centroids)(
        np.array(list(QUERIES.values())), radii
    )
    assert (probes @ count_items_per_cell(assigned, len(centroids))).mean() < len(
        ITEMS
    ) / 3


def test_cell_index_is_used_only_when_pruning_helps_and_queries_are_deduplicated(
    configure, spark, queries, items, monkeypatch
):
    use_plan(configure, "sharded_cells")
    original_search = CellIndex.search
    query_counts = []

    def search_spy(self, side, *args):
        query_counts.append(side.n_rows)
        return original_search(self, side, *args)

    monkeypatch.setattr(CellIndex, "search", search_spy)
    knn_join(queries, items, 2, "query_id", "item_id")
    noise = dict(
        enumerate(np.random.default_rng(0).integers(-9, 9, (200, 200)).astype(float))
    )
    noise_dfs = (
        make_vector_df(spark, id_col, noise) for id_col in ("query_id", "item_id")
    )
    assert_same_hits(
        knn_join(*noise_dfs, 2, "query_id", "item_id"), neighbours(noise, noise, 2)
    )
    assert query_counts == [len(set(map(tuple, QUERIES.values())))]


def test_loaded_index_reuses_saved_cells(
    configure, spark, queries, items, tmp_path, monkeypatch
):
    use_plan(configure, "sharded_cells")
    ExactSearch(items, "item_id", SearchRule(k=3)).save(str(tmp_path))
    monkeypatch.delattr("aidmatch.operators.search.exact.sort_into_cells")
    hits = ExactSearch.load(spark, str(tmp_path)).search(queries, "query_id")
    assert_same_hits(hits, neighbours(QUERIES, ITEMS, 3))


elements = st.floats(width=32, allow_nan=False, allow_infinity=False) | st.sampled_from(
    [0.0, 1.0]
)
vector_lists = st.lists(
    st.lists(elements, min_size=3, max_size=3), min_size=1, max_size=12
)


@given(vector_lists, vector_lists, st.integers(1, 4))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_pruning_preserves_top_k_at_any_magnitude(query_rows, item_rows, k):
    def make_table(id_col, rows):
        return pa.table(
            {
                id_col: range(len(rows)),
                "embedding": pa.array(rows, pa.list_(pa.float32())),
            }
        )

    def collect_hits(limit):
        batches = make_table("query_id", query_rows).to_batches()
        hit_batches = NearestKernel(SearchRule(k=limit))(
            batches, make_table("item_id", item_rows)
        )
        return [hit for batch in hit_batches for hit in batch.to_pylist()]

    unpruned_hits = collect_hits(len(item_rows) + 1)
    assert len(unpruned_hits) == len(query_rows) * len(item_rows)
    assert collect_hits(k) == [hit for hit in unpruned_hits if hit["hit_rank"] <= k]


@given(
    points=st.lists(
        st.tuples(st.integers(-2, 2), st.sampled_from("abc")), min_size=1, max_size=25
    ),
    rule=st.builds(
        SearchRule,
        k=st.none() | st.integers(1, 3),
        radius=st.sampled_from([1, math.inf]),
        one_per_label=st.booleans(),
        condition=st.sampled_from([None, not_itself]),
    ),
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_every_rule_breaks_ties_by_id(points, rule):
    expected = []
    for query, (position, _) in enumerate(points):
        best = {}
        for distance, item in sorted(
            ((position - x) ** 2, n) for n, (x, _) in enumerate(points)
        ):
            if distance <= rule.radius and not (rule.condition and item == query):
                best.setdefault(points[item][1] if rule.one_per_label else item, item)
        expected += [(query, item) for item in list(best.values())[: rule.k]]
    vectors = pa.array([[x] for x, _ in points], pa.list_(pa.float32()))
    ids = range(len(points))
    labels = [label for _, label in points]
    batches = pa.table({"query_id": ids, "embedding": vectors}).to_batches()
    block = pa.table({"item_id": ids, "embedding": vectors, "label": labels})[::-1]
    with mock.patch("aidmatch.operators.search.kernel._SPAN_ITEMS", 4):
        hits = [
            hit
            for batch in NearestKernel(rule)(batches, block)
            for hit in batch.to_pylist()
        ]
    assert sorted((hit["query_id"], hit["item_id"]) for hit in hits) == sorted(expected)


def test_saved_approximate_index_meets_recall_on_new_queries(
    small_and_large, spark, items, queries, tmp_path
):
    ApproximateIndex.build(
        items, str(tmp_path), SearchRule(k=2), typical_queries=queries
    )
    index = ApproximateIndex(spark, str(tmp_path))
    new_queries = make_clustered_vectors(200, seed=3)
    hits = index.search(
        make_vector_df(spark, "query_id", new_queries), SearchRule(k=2)
    ).collect()
    kth_distances = {
        query: distance for query, _, _, distance in neighbours(new_queries, ITEMS, 2)
    }
    assert Counter(hit.query_id for hit in hits) == dict.fromkeys(new_queries, 2)
    assert np.mean([hit.distance <= kth_distances[hit.query_id] for hit in hits]) >= 0.9
    assert index.n_probes < len(index.centres) / 2
    with pytest.raises(ValueError, match="built for"):
        index.search(queries, SearchRule(k=3))


def test_single_query_pushes_down_cell_filter_on_large_index(
    configure, spark, items, tmp_path
):
    use_plan(configure, "broadcast_queries")
    query = {1: min(ITEMS.values(), key=lambda vector: vector[0])}
    query_df = make_vector_df(spark, "query_id", query)
    configure({"spark.aidmatch.search.broadcast_bytes": 1_000})
    hits = ApproximateIndex.build(
        items, str(tmp_path), SearchRule(k=2), query_df
    ).search(query_df, SearchRule(k=2))
    assert_same_hits(hits, neighbours(query, ITEMS, 2))
    assert (
        "PushedFilters: [In(cell"
        in hits._jdf.queryExecution().executedPlan().toString()
    )


def test_many_centroids_are_fitted_on_executors(items, monkeypatch):
    def median_distance(centroids):
        return np.median(
            [
                rank_by_distance(item, dict(enumerate(centroids)))[0][0]
                for item in ITEMS.values()
            ]
        )

    monkeypatch.setattr("aidmatch.operators.search.cells.COARSE_CELLS", 2)
    coarse, fine = (
        fit_centroids(items, len(ITEMS), max_cells) for max_cells in (2, 64)
    )
    assert len(coarse) <= 2 < len(fine) <= 20
    assert median_distance(fine) < median_distance(coarse) / 4


def test_compact_search_returns_same_hits_when_tiled(
    configure, queries, items, tmp_path
):
    index = CompactIndex.build(items, str(tmp_path), VECTOR_DIM, code_bytes=12)
    assert (
        {len(row.code) for row in index.codes.collect()} == {index.code_bytes} == {12}
    )
    expected = list(map(tuple, index.search(queries, 2).collect()))
    use_plan(configure, "tiles")
    assert_same_hits(index.search(queries, 2), expected)


@pytest.mark.parametrize("plan", ["broadcast", "tiles", "broadcast_queries"])
def test_bm25_search_matches_brute_force(configure, spark, plan):
    use_plan(configure, plan)
    rng = np.random.default_rng(4)

    def make_texts(n_rows):
        texts = [
            [f"w{n}" for n in rng.zipf(1.3, rng.integers(30))] for _ in range(n_rows)
        ]
        return [texts[1] if i % 3 == 0 else text for i, text in enumerate(texts)]

    def make_text_df(id_col, rows):
        return spark.createDataFrame(
            list(enumerate(map(" ".join, rows))), f"{id_col} long, text string"
        )

    query_texts = make_texts(60)
    documents = make_texts(200)
    mean_length = np.mean([len(text) for text in documents])
    doc_freq = Counter(term for text in documents for term in set(text))

    def score_term(term, text):
        idf = max(
            0,
            math.log((len(documents) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)),
        )
        tf = text.count(term)
        return idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(text) / mean_length))

    expected = []
    for query_id, query in enumerate(query_texts):
        scores = [
            round(sum(score_term(t, text) for t in set(query)), 9) for text in documents
        ]
        best = sorted((-score, item) for item, score in enumerate(scores) if score > 0)[
            :5
        ]
        expected += [
            (query_id, rank, item, -score) for rank, (score, item) in enumerate(best, 1)
        ]
    assert_same_hits(
        bm25_search(
            make_text_df("query_id", query_texts), make_text_df("item_id", documents), 5
        ),
        expected,
    )
