"""Tests that searches over a large index prune cells without losing recall."""

import numpy as np
import pyarrow as pa
import pytest

from aidmatch.operators.arrow import to_matrix
from aidmatch.operators.search import keywords
from aidmatch.operators.search.cells import ShardedCells
from aidmatch.operators.search.compact import CompactIndex
from aidmatch.operators.search.exact import find_nearest_per_label
from aidmatch.operators.search.scoped import scoped_knn_join
from aidmatch.operators.search.unseen import find_nearest_unseen
from tests.brute_force import assert_same_hits, neighbours, make_vector_df
from tests.test_search import ITEMS, QUERIES, VECTOR_DIM, use_plan


@pytest.fixture
def visited_shares(configure, monkeypatch):
    """Record the mean fraction of cells probed per query in each routed sharded-index pass."""
    use_plan(configure, "sharded_cells")
    original_join, fractions = ShardedCells.join, []

    def spy_join(self, queries, shards, kernel, schema):
        for route in kernel.routes:
            query_table = queries.rows.toArrow()
            vectors = to_matrix(query_table["embedding"], np.float64)
            fractions.append(
                route.value(vectors, query_table["reach"].to_numpy()).mean()
            )
        return original_join(self, queries, shards, kernel, schema)

    monkeypatch.setattr(ShardedCells, "join", spy_join)
    return fractions


def test_nearest_per_label_prunes_cells(spark, visited_shares):
    expected = [
        (query, item, label, distance)
        for label in range(3)
        for query, _, item, distance in neighbours(
            QUERIES, ITEMS, 1, lambda _, i: i % 3 == label
        )
    ]
    queries_df = make_vector_df(spark, "query_id", QUERIES)
    items_df = make_vector_df(spark, "item_id", ITEMS, label=lambda key: key % 3)
    assert_same_hits(
        find_nearest_per_label(queries_df, items_df, "query_id", "item_id"), expected
    )
    assert max(visited_shares) < 0.5


def test_compact_index_search_prunes_cells(spark, configure, visited_shares, tmp_path):
    index = CompactIndex.build(
        make_vector_df(spark, "item_id", ITEMS), str(tmp_path), VECTOR_DIM, 12
    )
    codes = index.codes.toArrow()
    decoded = to_matrix(index.codec.decode_column(codes["code"]), np.float64)
    expected = neighbours(QUERIES, dict(zip(codes["item_id"].to_pylist(), decoded)), 2)
    queries_df = make_vector_df(spark, "query_id", QUERIES)
    assert_same_hits(index.search(queries_df, 2), expected)
    assert max(visited_shares) < 0.5
    configure({"spark.aidmatch.search.broadcast_bytes": 1 << 20})
    assert_same_hits(index.search(queries_df, 2), expected)


def test_scoped_knn_join_prunes_cells_with_unscoped_items(spark, visited_shares):
    def get_scope(key):
        return None if key % 5 else str(key % 3)

    queries_df = make_vector_df(spark, "query_id", QUERIES, scope=get_scope)
    items_df = make_vector_df(spark, "item_id", ITEMS, scope=get_scope)
    expected = neighbours(
        QUERIES, ITEMS, 2, lambda q, i: get_scope(i) in (None, get_scope(q))
    )
    assert_same_hits(scoped_knn_join(queries_df, items_df, 2), expected)
    assert max(visited_shares) < 0.5


def test_nearest_unseen_prunes_cells_when_most_items_are_seen(
    spark, visited_shares, monkeypatch
):
    monkeypatch.setattr("aidmatch.operators.search.unseen.SPARE_HITS", 0)
    seen = [("kiosk", item) for item in ITEMS if item % 4]
    hits = find_nearest_unseen(
        make_vector_df(spark, "query_id", QUERIES, viewer=lambda _: "kiosk"),
        make_vector_df(spark, "item_id", ITEMS),
        spark.createDataFrame(seen, "viewer string, item_id long"),
        k=3,
    )
    assert_same_hits(hits, neighbours(QUERIES, ITEMS, 3, lambda _, item: item % 4 == 0))
    # The initial search and the search with seen items masked out take two passes each.
    assert len(visited_shares) == 4 and max(visited_shares) < 0.5


def test_keyword_search_prunes_dissimilar_item_groups(monkeypatch):
    rng = np.random.default_rng(5)

    def make_term_lists(n_rows):
        """Generate rows of terms from one of 20 topics plus generic terms; a third are duplicates."""
        rows = [
            [f"{topic}-{word}" for word in set(rng.integers(30, size=12))]
            + [f"any-{word}" for word in set(rng.integers(200, size=3))]
            for topic in rng.integers(20, size=n_rows)
        ]
        return [terms if i % 3 else rows[1] for i, terms in enumerate(rows)]

    item_terms = make_term_lists(3000)
    query_terms = make_term_lists(300) + [[], ["unknown"], ["any-7"]]
    weights = [[1 + len(term) / len(terms) for term in terms] for terms in item_terms]
    items = pa.table(
        {"item_id": rng.permutation(3000), "terms": item_terms, "weights": weights}
    )
    queries = pa.table(
        {"query_id": range(len(query_terms)), "terms": query_terms}
    ).to_batches(200)
    original_scores = keywords._InvertedIndex.scores
    n_scored = []

    def spy_scores(self, terms):
        n_scored.append(len(terms) * self.dense.shape[1])
        return original_scores(self, terms)

    monkeypatch.setattr(keywords._InvertedIndex, "scores", spy_scores)
    pruned_hits = pa.Table.from_batches(keywords._KeywordKernel(10)(queries, items))
    assert sum(n_scored) < len(query_terms) * len(item_terms) / 3
    monkeypatch.setattr(keywords, "_like_items", lambda block: [np.arange(len(block))])
    assert (
        pa.Table.from_batches(keywords._KeywordKernel(10)(queries, items))
        == pruned_hits
    )
