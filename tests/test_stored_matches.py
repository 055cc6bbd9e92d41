"""Stored matches are updated incrementally, rewriting only the affected profiles."""

import numpy as np
import pytest

from aidmatch.operators.stored_matches import ProfileMatches
from tests.brute_force import assert_same_hits, neighbours, make_vector_df


def make_1d_vectors(*positions):
    return {position: np.array([float(position)]) for position in positions}


PROFILES = make_1d_vectors(0, 100)
SCHEMES = make_1d_vectors(2, 3, 102, 103)


@pytest.fixture
def profiles(spark):
    return make_vector_df(spark, "profile_id", PROFILES)


@pytest.fixture
def schemes(spark):
    return make_vector_df(spark, "scheme_id", SCHEMES)


@pytest.fixture
def matches(spark, profiles, schemes, tmp_path):
    profile_matches = ProfileMatches(spark, str(tmp_path))
    profile_matches.rebuild(profiles, schemes)
    return profile_matches


def assert_equals_full_search(matches, schemes):
    hits = matches.read().select("profile_id", "hit_rank", "scheme_id", "distance")
    assert_same_hits(hits, neighbours(PROFILES, schemes, 2))


def read_changed_profile_ids(spark, table_dir):
    return [
        row.profile_id
        for row in spark.read.parquet(str(table_dir / "changes")).collect()
    ]


def test_adding_a_scheme_twice_rewrites_one_profile_once(
    spark, matches, profiles, tmp_path
):
    for _ in range(2):
        matches.add_schemes(
            profiles, make_vector_df(spark, "scheme_id", make_1d_vectors(1))
        )
    assert_equals_full_search(matches, SCHEMES | make_1d_vectors(1))
    assert read_changed_profile_ids(spark, tmp_path) == [0]


def test_withdrawals_rewrite_only_affected_profiles(
    spark, matches, profiles, schemes, tmp_path
):
    matches.withdraw_schemes(profiles, schemes, spark.range(103, 104).toDF("scheme_id"))
    assert_equals_full_search(matches, make_1d_vectors(2, 3, 102))
    assert read_changed_profile_ids(spark, tmp_path) == [100]
    matches.withdraw_schemes(profiles, schemes, schemes.select("scheme_id"))
    assert matches.read().isEmpty()
