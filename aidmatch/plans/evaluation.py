"""Jobs that evaluate search results, coverage gaps and quality against relevance labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
)

from aidmatch.functions.text import folded
from aidmatch.models.encoders import Encoder, HashingEncoder, embed_text_by_key
from aidmatch.operators.curation import SEARCH_COLUMNS, search_context
from aidmatch.operators.joins import lookup
from aidmatch.operators.labels import relevance_labels, relevant_pairs, with_distance
from aidmatch.operators.running import exact_medians, with_running_totals
from aidmatch.operators.search.exact import knn_join
from aidmatch.operators.wide_joins import join_with_minimal_shuffle
from aidmatch.plans.retrieval import nearest_in_home_state, nearest_schemes
from aidmatch.runtime import materialize, spread
from aidmatch.sources.dataset import PAIR_KEYS, Dataset

# Candidate column sets for the search context.
CONTEXT_RECIPES = {
    "standard": SEARCH_COLUMNS,
    "with_benefits": (*SEARCH_COLUMNS, "benefits"),
    "without_details": tuple(
        column for column in SEARCH_COLUMNS if column != "details"
    ),
}


def served_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served pair's current distance; null if either vector is missing or invalid."""
    dataset = Dataset(spark, data_dir)
    return with_distance(
        dataset.served_pairs(),
        dataset.profile_vectors(),
        dataset.scheme_vectors(),
        "left",
    )


def served_match_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the matches served to each profile with its current search results."""
    dataset = Dataset(spark, data_dir)
    served = served_pair_distances(spark, data_dir).selectExpr(
        *PAIR_KEYS, "true AS served", "distance AS served_distance"
    )
    completions = dataset.table("completions")
    queries = join_with_minimal_shuffle(
        dataset.profile_vectors(), completions, "profile_id", "left_semi"
    )
    drift = (
        served.join(knn_join(queries, dataset.scheme_vectors()), PAIR_KEYS, "full")
        .groupBy("profile_id")
        .agg(
            count("served").cast("int").alias("n_served"),
            count_if(col("served") & isnotnull("hit_rank")).cast("int").alias("n_kept"),
            F.min("distance").alias("best_distance"),
            F.min("served_distance").alias("served_distance"),
        )
    )
    return drift.join(dataset.profile_vectors(), "profile_id", "left_semi")


def scheme_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scheme's rank 1 and rank 2 hits, to find overly broad or never retrieved schemes."""
    schemes = Dataset(spark, data_dir).scheme_vectors().select("scheme_id")
    return (
        nearest_schemes(spark, data_dir, k=2)
        .unionByName(schemes, allowMissingColumns=True)
        .groupBy("scheme_id")
        .agg(
            count_if(col("hit_rank") == 1).alias("n_first"),
            count_if(col("hit_rank") == 2).alias("n_second"),
            avg("distance").alias("mean_distance"),
        )
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, max_distance: float = 0.7
) -> DataFrame:
    """Count profiles per state whose top hit is beyond ``max_distance``, with the median distance."""
    profiles = Dataset(spark, data_dir).table("profiles")
    profile_states = profiles.select(
        "profile_id", folded("state_name").alias("state_name")
    ).distinct()
    top_hits = nearest_schemes(spark, data_dir, k=1).join(profile_states, "profile_id")
    distances = materialize(top_hits.select("state_name", "distance"))
    counts = distances.groupBy("state_name").agg(
        count("*").alias("n_profiles"),
        count_if(col("distance") > max_distance).alias("n_uncovered"),
    )
    medians = exact_medians(distances, "state_name", "distance")
    return counts.join(
        medians.withColumnRenamed("median", "median_distance"), "state_name"
    )


def schemes_missing_by_state(
    spark: SparkSession, data_dir: str, margin: float = 0.1
) -> DataFrame:
    """List, per state, the out-of-state schemes that match its profiles and have no local equivalent.

    A profile counts toward its nearest out-of-state scheme if every scheme available in its home
    state is more than ``margin`` farther away.
    """
    dataset = Dataset(spark, data_dir)
    state_schemes = (
        dataset.table("schemes")
        .filter(folded("level") != "central")
        .select("scheme_id", "scheme_name", folded("state_name").alias("offered_in"))
        .filter("offered_in != ''")
    )
    candidates = materialize(
        dataset.scheme_vectors().join(state_schemes, "scheme_id", "left_semi")
    )
    home_state_hits = nearest_in_home_state(spark, data_dir, k=1)
    profile_states = dataset.table("profiles").select(
        "profile_id", folded("state_name").alias("state_name")
    )
    # A nearest candidate from the profile's own state is available to it, so it fails the margin check.
    unmet_demand = (
        knn_join(dataset.profile_vectors(), candidates, k=1)
        .join(
            home_state_hits.selectExpr("profile_id", "distance AS at_home"),
            "profile_id",
            "left",
        )
        .filter(isnull("at_home") | (col("at_home") > col("distance") + margin))
        .join(profile_states.filter("state_name != ''").distinct(), "profile_id")
        .groupBy("state_name", "scheme_id")
        .agg(count("*").alias("n_profiles"), avg("distance").alias("mean_distance"))
    )
    return lookup(unmet_demand, state_schemes, "scheme_id").select(
        "state_name",
        "scheme_id",
        "scheme_name",
        "offered_in",
        "n_profiles",
        "mean_distance",
    )


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@2, recall@10 and reciprocal rank for each profile with a relevant scheme."""
    dataset = Dataset(spark, data_dir)
    relevant = relevant_pairs(dataset.table("judgements"))
    relevant_counts = relevant.groupBy("profile_id").agg(
        count("*").cast("int").alias("n_relevant")
    )
    queries = materialize(dataset.profile_vectors().join(relevant_counts, "profile_id"))
    hits = knn_join(queries.drop("n_relevant"), dataset.scheme_vectors(), k=10)
    n_relevant = F.max("n_relevant")
    return (
        hits.join(relevant, PAIR_KEYS, "left_semi")
        .unionByName(queries.drop("embedding"), allowMissingColumns=True)
        .groupBy("profile_id")
        .agg(
            n_relevant.alias("n_relevant"),
            (count_if(col("hit_rank") <= 2) / 2).alias("precision_at_2"),
            (count("hit_rank") / n_relevant).alias("recall_at_10"),
            coalesce(1 / F.min("hit_rank"), lit(0.0)).alias("reciprocal_rank"),
        )
    )


def context_recipe_comparison(
    spark: SparkSession,
    data_dir: str,
    recipes: Mapping[str, Sequence[str]] = CONTEXT_RECIPES,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Compare column sets for the search context by how often each retrieves a relevant scheme."""
    dataset = Dataset(spark, data_dir)
    relevant = relevant_pairs(dataset.table("judgements"))
    judged_profiles = dataset.profiles("profile").join(
        relevant.select("profile_id").distinct(), "profile_id"
    )
    queries = materialize(
        embed_text_by_key(judged_profiles, "profile_id", "profile", encoder)
    )
    n_profiles = lit(queries.count()).cast("long")
    schemes = spread(dataset.table("schemes"), "scheme_id")

    def evaluate_recipe(recipe: str) -> DataFrame:
        vectors = embed_text_by_key(
            schemes, "scheme_id", search_context(recipes[recipe]), encoder
        )
        relevant_hits = knn_join(queries, materialize(vectors)).join(
            relevant, PAIR_KEYS, "left_semi"
        )
        return relevant_hits.agg(
            lit(recipe).alias("recipe"),
            n_profiles.alias("n_profiles"),
            count_distinct("profile_id").alias("n_found"),
            count_if(col("hit_rank") == 1).alias("n_first"),
        )

    return reduce(DataFrame.unionByName, map(evaluate_recipe, recipes))


def compute_judged_distances(dataset: Dataset) -> DataFrame:
    """Return the ``relevant`` label and ``distance`` of each judged pair that has both vectors."""
    labels = relevance_labels(dataset.table("judgements"))
    return with_distance(labels, dataset.profile_vectors(), dataset.scheme_vectors())


def choose_distance_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the distance threshold for filtering hits that gives the best F1 score."""
    counts_by_distance = materialize(
        compute_judged_distances(Dataset(spark, data_dir))
        .groupBy(col("distance").alias("cutoff"))
        .agg(count("*").alias("pairs"), count_if("relevant").alias("relevant"))
    )
    totals = counts_by_distance.agg(F.sum("pairs"), F.sum("relevant")).first()
    n_pairs, n_relevant = (lit(total).cast("long") for total in totals)
    cumulative_counts = with_running_totals(
        counts_by_distance,
        [],
        ["cutoff"],
        n_shown=col("pairs"),
        n_shown_relevant=col("relevant"),
    )
    cutoff_scores = cumulative_counts.select(
        "cutoff",
        (2 * col("n_shown_relevant") / (col("n_shown") + n_relevant)).alias("f1"),
        n_pairs.alias("n_pairs"),
        n_relevant.alias("n_relevant"),
        "n_shown",
        "n_shown_relevant",
    )
    return cutoff_scores.orderBy(desc("f1"), "cutoff").limit(1)
