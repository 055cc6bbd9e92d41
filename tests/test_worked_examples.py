"""Test jobs on small synthetic datasets against hand-calculated results."""

import pytest

from aidmatch.plans import evaluation, retrieval, revisions
from aidmatch.streaming.answers import stream_unanswered_profiles
from tests import odd_tables
from tests.odd_tables import at, scheme, vector


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *columns, **tables):
        result_df = job(spark, odd_tables.write(tmp_path, tables))
        return sorted(map(tuple, result_df.select(*columns or "*").collect()))

    return run_job


def make_request(profile_id, text=None, state=None):
    timestamps = {"submitted_at": at(0), "received_at": at(profile_id)}
    return {
        "profile_id": profile_id,
        "profile": text,
        "state_name": state,
        **timestamps,
    }


def make_revision(revision_id, minute, row, change_type="upsert"):
    timestamps = {"revised_at": at(minute), "received_at": at(-revision_id)}
    return {"revision_id": revision_id, "change_type": change_type, **timestamps, **row}


def make_completion(
    completion_id, minute, profile_id=1, scheme_id=1, text="Eligible.", arrives=0
):
    ids = {
        "completion_id": completion_id,
        "profile_id": profile_id,
        "scheme_id": scheme_id,
    }
    timestamps = {"created_at": at(minute), "received_at": at(arrives)}
    return {
        **ids,
        **timestamps,
        "hit_rank": 1,
        "response": {"choices": [{"text": text}]},
    }


def make_collinear_vectors(id_column, positions):
    """Build embedding rows with collinear vectors from an ID-to-position mapping."""
    return [
        {id_column: n, "embedded_at": at(5), "embedding": vector(x)}
        for n, x in positions.items()
    ]


def test_missing_schemes_include_only_schemes_from_other_states(run):
    actual = run(
        evaluation.schemes_missing_by_state,
        schemes=[
            scheme(1, "Nets", level="State", state_name="Moor"),
            scheme(2, "Of no state", level="State"),
            scheme(3, "For all", level="Central"),
        ],
        scheme_vectors=make_collinear_vectors("scheme_id", {1: 1, 2: 0, 3: 3, 99: 0.5}),
        profiles=[
            *(make_request(n, state="Vale") for n in (1, 2, 3)),
            make_request(4, state="Moor"),
        ],
        profile_vectors=make_collinear_vectors(
            "profile_id", {1: 0, 2: 0.5, 3: 2, 4: 0}
        ),
    )
    assert actual == [("vale", 1, "Nets", "moor", 2, (1 + 0.25) / 2)]


def test_analysis_is_outdated_by_first_subsequent_relevant_revision(run):
    actual = run(
        revisions.outdated_analyses,
        "completion_id",
        "revision_id",
        "withdrawn",
        schemes=[scheme(1, "A", benefits="10")],
        scheme_revisions=[
            make_revision(7, 10, scheme(1, "Renamed", benefits="10", eligibility="")),
            make_revision(6, 20, scheme(1, "Renamed", benefits="20")),
            make_revision(5, 30, scheme(1), "delete"),
        ],
        completions=[
            make_completion(1, 5),
            make_completion(1, 5),
            make_completion(2, 20),
            make_completion(3, 30),
            make_completion(4, 5, text=None),
        ],
    )
    assert actual == [(1, 6, False), (2, 5, True)]


def test_change_report_compares_initial_and_final_state(run):
    actual = run(
        revisions.catalog_change_report,
        schemes=[scheme(n, "A") for n in (1, 2, 3, 4)],
        scheme_revisions=[
            make_revision(1, 1, scheme(1, "A", benefits="more", application="online")),
            make_revision(2, 1, scheme(2, "B")),
            make_revision(3, 1, scheme(3), "delete"),
            make_revision(4, 2, scheme(4, "A", "")),
            make_revision(5, 1, scheme(4, "For a while")),
            make_revision(6, 1, scheme(5, "New")),
            make_revision(7, 1, scheme(6, "Brief")),
            make_revision(8, 1, scheme(6), "delete"),
        ],
    )
    assert actual == [
        (1, "changed", "application,benefits", False),
        (2, "changed", "scheme_name", True),
        (3, "removed", None, False),
        (5, "added", None, True),
    ]


def test_index_audit_returns_first_matching_status(run):
    actual = run(
        revisions.audit_index_alignment,
        "scheme_id",
        "status",
        schemes=[scheme(n) for n in (1, 2, 3, 4, 5)],
        scheme_revisions=[
            make_revision(1, 5, scheme(1)),
            make_revision(2, 6, scheme(2)),
            make_revision(3, 6, scheme(3)),
            make_revision(4, 6, scheme(5), "delete"),
        ],
        scheme_vectors=make_collinear_vectors(
            "scheme_id", {1: 1, 2: 1, 3: None, 5: None}
        ),
    )
    assert actual == list(
        enumerate(["ok", "stale", "unusable", "missing", "orphan"], 1)
    )


def test_hybrid_search_ranks_hit_in_both_rankings_above_top_hit_in_one(run):
    actual = run(
        retrieval.hybrid_search,
        schemes=[
            scheme(n, name)
            for n, name in enumerate(["boat net", "boat", "a", "b", "c"], 1)
        ],
        scheme_vectors=make_collinear_vectors("scheme_id", {2: 2, 3: 1, 99: 0}),
        profiles=[make_request(1, "Boat, net!")],
        profile_vectors=make_collinear_vectors("profile_id", {1: 0}),
    )
    assert actual == [
        (1, 1, 2, round(2 / 62, 9), 2, 2),
        (1, 2, 1, round(1 / 61, 9), 1, None),
    ]


def test_profile_is_unanswered_unless_answer_is_created_within_ten_minutes(run):
    actual = run(
        stream_unanswered_profiles,
        "profile_id",
        profiles=[make_request(n) for n in (1, 2, 3, 4, 5, 6, 6)],
        completions=[
            make_completion(1, 10, profile_id=1, arrives=9000),
            make_completion(2, 10.1, profile_id=2),
            make_completion(3, -1, profile_id=3),
            make_completion(4, 1, profile_id=4, text=None),
            make_completion(5, 0, profile_id=5),
        ],
    )
    assert actual == [(2,), (3,), (4,), (6,)]
