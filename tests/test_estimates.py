"""Tests for jobs with no fixed expected output, compared with exact results or held-out labels."""

import numpy as np
import pytest
from aidmatch.plans import answers, approximate, retrieval, usage
from aidmatch.plans.usage_sql import EXACT_REACH_SQL, SORTED_LATENCIES_SQL
from tests import brute_force
from tests.brute_force import assert_same_hits, neighbours, read_vectors, squared_l2
from tests.comparison import run_sql


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def profiles(data_dir):
    return read_vectors(data_dir, "profile_vectors")


@pytest.fixture
def schemes(data_dir):
    return read_vectors(data_dir, "scheme_vectors")


def assert_high_recall(hits, exact_hits, queries, items):
    """Assert that top-k lists are full and sorted, with exact distances and at least 90% recall."""
    hits = sorted(map(tuple, hits.collect()))
    assert [hit[:2] for hit in hits] == sorted(hit[:2] for hit in exact_hits)
    assert hits == sorted(hits, key=lambda hit: (hit[0], hit[3], hit[2]))
    assert len({(query_id, item_id) for query_id, _, item_id, _ in hits}) == len(hits)
    assert all(
        abs(distance - squared_l2(queries[q], items[i])) < 1e-9
        for q, _, i, distance in hits
    )
    max_distances = {query_id: distance for query_id, _, _, distance in exact_hits}
    assert (
        np.mean(
            [distance <= max_distances[query_id] for query_id, _, _, distance in hits]
        )
        >= 0.9
    )


def test_approximate_nearest_schemes(spark, data_dir, profiles, schemes):
    hits = approximate.approx_nearest_schemes(spark, data_dir)
    assert_high_recall(hits, neighbours(profiles, schemes, 2), profiles, schemes)


def test_approximate_related_schemes(spark, data_dir, schemes):
    hits = approximate.approx_related_schemes(spark, data_dir)
    assert hits.filter("scheme_id = related_id").isEmpty()
    assert_high_recall(
        hits, neighbours(schemes, schemes, 5, int.__ne__), schemes, schemes
    )


def test_compact_index(spark, small_dir):
    profiles, schemes = (
        read_vectors(small_dir, t) for t in ("profile_vectors", "scheme_vectors")
    )
    hits = approximate.compact_index_search(spark, small_dir).collect()
    max_distances = {
        query_id: distance
        for query_id, _, _, distance in neighbours(profiles, schemes, 2)
    }
    exact = np.array(
        [squared_l2(profiles[hit.profile_id], schemes[hit.scheme_id]) for hit in hits]
    )
    assert len(hits) == 2 * len(profiles) and {hit.code_bytes for hit in hits} == {96}
    assert (
        np.mean(exact <= [1.1 * max_distances[hit.profile_id] for hit in hits]) >= 0.98
    )
    assert (
        np.mean(abs(exact - [hit.estimated_distance for hit in hits]) <= 0.05) >= 0.98
    )


def test_diverse_matches(spark, data_dir, profiles, schemes):
    assert_same_hits(
        retrieval.diverse_matches(spark, data_dir),
        brute_force.diverse_picks(profiles, schemes),
    )


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_sketch_estimates_are_within_tolerance(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    exact = {
        row["scheme_id"]: row for row in run_sql(EXACT_REACH_SQL, input_dir).to_pylist()
    }
    reach = usage.approx_scheme_reach(spark, input_dir).collect()
    n_days = {scheme_id: row["n_days"] for scheme_id, row in exact.items()}
    assert {row.scheme_id: row.n_days for row in reach} == n_days
    for row in reach:
        assert row.approx_sessions == pytest.approx(
            exact[row.scheme_id]["n_sessions"], rel=0.05
        )

    daily_latencies = {
        row["call_date"]: row["latencies"]
        for row in run_sql(SORTED_LATENCIES_SQL, input_dir).to_pylist()
    }
    estimates = usage.approx_latency_percentiles(spark, input_dir).collect()
    assert {row.call_date: row.n_calls for row in estimates} == {
        k: len(v) for k, v in daily_latencies.items()
    }
    for row in estimates:
        for name, quantile in usage.PERCENTILES.items():
            ranks = 1 + np.flatnonzero(
                np.array(daily_latencies[row.call_date]) == row[name]
            )
            assert abs(ranks - quantile * row.n_calls).min() <= 0.005 * row.n_calls + 1


def compute_converged_kmeans_cost(matrix, k, seed):
    centroids = np.random.default_rng(seed).permutation(matrix)[:k]
    cost = np.inf
    while True:
        distances = (
            (centroids**2).sum(axis=1)
            - 2 * matrix @ centroids.T
            + (matrix**2).sum(axis=1)[:, None]
        )
        if distances.min(axis=1).sum() >= cost:
            return cost
        cost, labels = distances.min(axis=1).sum(), distances.argmin(axis=1)
        centroids = np.array(
            [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
