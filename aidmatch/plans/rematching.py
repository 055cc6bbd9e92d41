"""Jobs that update stored matches incrementally, without rerunning the full search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aidmatch.functions.times import utc_date
from aidmatch.operators.revisions import last_revisions
from aidmatch.operators.search.exact import ExactSearch
from aidmatch.operators.stored_matches import ProfileMatches, SessionMatches
from aidmatch.plans.outputs import JobOutput
from aidmatch.sources.arrivals import DEFAULT_BATCHES, arrival_batches
from aidmatch.sources.dataset import Dataset
from aidmatch.sources.provenance import require_same_input


def _load_or_compute_matches(
    output: str | None, profiles: DataFrame, schemes: DataFrame
) -> ProfileMatches:
    """Load matches from the output directory, or run a full search if none are stored."""
    job_output = JobOutput.of(profiles.sparkSession, output, "matches")
    require_same_input(profiles, job_output.path("inputs/profiles.json"))
    require_same_input(schemes, job_output.path("inputs/schemes.json"))
    matches = ProfileMatches(job_output.spark, job_output.path("matches"))
    if matches.table.last_batch < 0:
        matches.rebuild(profiles, schemes)
    return matches


def _flag_updates(matches: ProfileMatches, flag_column: str) -> DataFrame:
    flagged = matches.read().withColumn(flag_column, col("found_in") > 0)
    return flagged.select(
        "profile_id", "hit_rank", "scheme_id", "distance", flag_column
    )


def rematch_after_withdrawals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all matches, then recompute those with a scheme whose latest revision is a delete."""
    dataset = Dataset(spark, data_dir)
    profiles = dataset.profile_vectors()
    schemes = dataset.scheme_vectors()
    matches = _load_or_compute_matches(output, profiles, schemes)
    withdrawn_ids = (
        last_revisions(dataset.table("scheme_revisions"))
        .filter("deleted")
        .select("scheme_id")
    )
    matches.withdraw_schemes(profiles, schemes, withdrawn_ids)
    return _flag_updates(matches, "rematched")


def rematch_after_additions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store matches for schemes embedded on the first day, then merge in those embedded later."""
    dataset = Dataset(spark, data_dir)
    profiles = dataset.profile_vectors()
    schemes = dataset.scheme_vectors("embedded_at")
    (first_day,) = (
        dataset.table("scheme_vectors").agg(utc_date(F.min("embedded_at"))).first()
    )
    is_initial = utc_date("embedded_at") == lit(first_day)
    matches = _load_or_compute_matches(
        output, profiles, schemes.filter(is_initial).drop("embedded_at")
    )
    matches.add_schemes(profiles, schemes.filter(~is_initial).drop("embedded_at"))
    return _flag_updates(matches, "is_new")


def upsert_session_matches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert matches for each session's latest request, processing batches in arrival order."""
    dataset = Dataset(spark, data_dir)
    matches_dir = JobOutput.of(spark, output, "matches").path("session_matches")
    matches = SessionMatches(spark, matches_dir, ExactSearch(dataset.scheme_vectors()))
    for batch in arrival_batches(dataset.table("profiles"), n_batches):
        matches.upsert(batch, dataset.profile_vectors())
    return matches.read().select(
        "session_id", "hit_rank", "profile_id", "scheme_id", "distance"
    )
