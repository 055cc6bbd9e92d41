"""Large searches avoid copying query vectors when tasks can read the item blocks directly."""

import pytest

from aidmatch.operators.search import blocks, cells, exact
from aidmatch.operators.search.exact import (
    ExactSearch,
    knn_join,
    find_nearest_per_label,
)
from aidmatch.operators.search.kernel import SearchRule
from aidmatch.operators.stored_matches import ProfileMatches
from tests.brute_force import assert_same_hits, neighbours, make_vector_df
from tests.test_search import ITEMS, QUERIES

DISTINCT_QUERIES = {
    key: vector for i, (key, vector) in enumerate(QUERIES.items()) if i % 3
}


@pytest.fixture
def large(configure, monkeypatch):
    """Allow broadcasting the trial query sample and the block list, but neither join side."""
    monkeypatch.setattr(exact, "_TRIAL_QUERIES", 16)
    settings = {"broadcast_bytes": 5_000, "block_bytes": 5_000, "pruning_rows": 1}
    configure(
        {f"spark.aidmatch.search.{name}": value for name, value in settings.items()}
    )


@pytest.fixture
def copied_queries(monkeypatch):
    """Record the number of query vectors in each write the search performs."""
    counts = []

    def spy_on_writer(module, name):
        original_write = getattr(module, name)

        def write_spy(df, *args, **kwargs):
            if {"query_id", "embedding"} <= set(df.columns):
                counts.append(df.count())
            return original_write(df, *args, **kwargs)

        monkeypatch.setattr(module, name, write_spy)

    spy_on_writer(exact, "materialize_wide")
    spy_on_writer(blocks, "stored_blocks")
    spy_on_writer(cells, "stored_blocks")
    return counts


def test_stored_matches_do_not_copy_profile_vectors(
    large, spark, tmp_path, copied_queries
):
    profiles = make_vector_df(spark, "profile_id", DISTINCT_QUERIES).coalesce(1)
    profiles = profiles.repartition(
        spark.sparkContext.defaultParallelism
    ).localCheckpoint()
    schemes = make_vector_df(spark, "scheme_id", ITEMS)
    matches = ProfileMatches(spark, str(tmp_path))
    matches.rebuild(profiles, schemes.filter("scheme_id >= 50"))
    matches.add_schemes(profiles, schemes.filter("scheme_id < 50"))
    hits = matches.read().select("profile_id", "hit_rank", "scheme_id", "distance")
    assert_same_hits(hits, neighbours(DISTINCT_QUERIES, ITEMS, 2))
    assert not copied_queries


def test_single_partition_stored_queries_are_copied_once(large, spark, copied_queries):
    queries = make_vector_df(spark, "profile_id", DISTINCT_QUERIES).coalesce(1)
    hits = knn_join(
        queries, make_vector_df(spark, "scheme_id", ITEMS), 3, is_stored=True
    )
    assert_same_hits(hits, neighbours(DISTINCT_QUERIES, ITEMS, 3))
    assert copied_queries == [len(DISTINCT_QUERIES)] * (
        spark.sparkContext.defaultParallelism > 2
    )


def test_block_scan_finds_nearest_item_with_rare_label(large, spark):
    def get_label(key):
        return "rare" if key == 17 else None if key % 50 == 0 else str(key % 3)

    queries = make_vector_df(spark, "profile_id", QUERIES)
    hits = find_nearest_per_label(
        queries, make_vector_df(spark, "scheme_id", ITEMS, label=get_label)
    )
    expected = [
        (query, item, distance)
        for target_label in set(map(get_label, ITEMS))
        for query, _, item, distance in neighbours(
            QUERIES, ITEMS, 1, lambda _, key: get_label(key) == target_label
        )
    ]
    assert_same_hits(hits.drop("label"), expected)


def test_block_scan_finds_all_items_within_radius(large, spark):
    search = ExactSearch(
        make_vector_df(spark, "scheme_id", ITEMS), rule=SearchRule(radius=0.3)
    )
    expected = [
        (query, item, distance)
        for query, _, item, distance in neighbours(DISTINCT_QUERIES, ITEMS, len(ITEMS))
        if distance <= 0.3
    ]
    assert_same_hits(
        search.search(make_vector_df(spark, "profile_id", DISTINCT_QUERIES)), expected
    )


@pytest.mark.parametrize("pruning_rows", [1, 30_000])
def test_materializes_derived_queries_once(
    large, configure, spark, copied_queries, pruning_rows
):
    configure({"spark.aidmatch.search.pruning_rows": pruning_rows})
    queries = make_vector_df(spark, "number", DISTINCT_QUERIES)
    binary_id_queries = queries.selectExpr(
        "binary(string(number)) AS profile_id", "embedding"
    )
    hits = knn_join(binary_id_queries, make_vector_df(spark, "scheme_id", ITEMS))
    numeric_id_hits = hits.withColumn(
        "profile_id", hits.profile_id.cast("string").cast("bigint")
    )
    assert_same_hits(numeric_id_hits, neighbours(DISTINCT_QUERIES, ITEMS, 2))
    assert copied_queries == [len(DISTINCT_QUERIES)]
