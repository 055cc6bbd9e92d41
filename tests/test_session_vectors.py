"""The latest profile per session is selected without the embedding column."""

from aidmatch.operators import stored_matches
from aidmatch.operators.search.exact import ExactSearch


def test_latest_profile_is_selected_without_embeddings(spark, tmp_path, monkeypatch):
    original_latest = stored_matches.latest
    ranked_columns = []

    def latest_spy(df, *args):
        ranked_columns.extend(df.columns)
        return original_latest(df, *args)

    monkeypatch.setattr(stored_matches, "latest", latest_spy)
    rows = [(1, [0.0]), (2, [3.0]), (2, [3.0])]
    vectors = spark.createDataFrame(rows, "profile_id long, embedding array<float>")
    schemes = spark.createDataFrame(rows[:2], "scheme_id long, embedding array<float>")
    profiles = spark.createDataFrame(
        [(7, 1, 1), (7, 2, 2), (7, 3, 3)],
        "session_id long, submitted_at long, profile_id long",
    )
    matches = stored_matches.SessionMatches(spark, str(tmp_path), ExactSearch(schemes))
    matches.upsert(profiles, vectors)
    assert sorted(matches.read().collect()) == [(7, 2, 1, 0.0, 2), (7, 2, 2, 9.0, 1)]
    assert ranked_columns and "embedding" not in ranked_columns
