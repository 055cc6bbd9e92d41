"""Jobs for exact search over precomputed vectors and for keyword search.

Invalid vectors are excluded. Distances are squared Euclidean, with ties broken by ascending id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    desc,
    lit,
    struct,
    when,
)

from aidmatch.functions.text import folded, normalize_label
from aidmatch.functions.vectors import DECIMALS, is_valid_vector
from aidmatch.operators.curation import search_context
from aidmatch.operators.joins import lookup
from aidmatch.operators.ranking import top_k
from aidmatch.operators.search.diverse import DiversityConfig, find_diverse_neighbours
from aidmatch.operators.search.exact import (
    DEFAULT_K,
    ExactSearch,
    knn_join,
    knn_self_join,
    nearest,
    find_nearest_per_label,
)
from aidmatch.operators.search.kernel import SearchRule
from aidmatch.operators.search.keywords import bm25_search
from aidmatch.operators.search.scoped import scoped_knn_join
from aidmatch.operators.search.unseen import find_nearest_unseen
from aidmatch.operators.wide_joins import join_with_minimal_shuffle
from aidmatch.runtime import materialize_wide, spread
from aidmatch.sources.dataset import PAIR_KEYS, Dataset

# Rank constant for reciprocal rank fusion (Cormack et al., SIGIR 2009).
FUSION_OFFSET = 60

_SEARCH_KEYS = {"profile_id": "query_id", "scheme_id": "item_id"}


def to_search_keys(df: DataFrame) -> DataFrame:
    """Rename the profile and scheme keys to the query and item keys the search operators use."""
    return df.withColumnsRenamed(_SEARCH_KEYS)


def from_search_keys(df: DataFrame) -> DataFrame:
    """Restore the key columns renamed by ``to_search_keys``."""
    return df.withColumnsRenamed({new: old for old, new in _SEARCH_KEYS.items()})


def _load_catalog_vectors(dataset: Dataset, schemes: DataFrame) -> DataFrame:
    """Load valid vectors for the given schemes, along with the columns a search rule needs."""
    return materialize_wide(
        join_with_minimal_shuffle(dataset.scheme_vectors(), schemes, "scheme_id")
    )


def nearest_schemes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find the ``k`` nearest index entries for each encoded request."""
    dataset = Dataset(spark, data_dir)
    return knn_join(dataset.profile_vectors(), dataset.scheme_vectors(), k)


def search_one_profile(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find the nearest schemes for the latest encoded request in a single index scan."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset.profile_vectors()
    encoded = lookup(dataset.table("profiles"), vectors, "profile_id")
    (latest_id,) = encoded.agg(
        F.max(struct("submitted_at", "profile_id"))["profile_id"]
    ).first()
    if latest_id is None:
        schema = "profile_id bigint, hit_rank int, scheme_id bigint, distance double"
        return spark.createDataFrame([], schema)
    request = vectors.filter(col("profile_id") == latest_id).first()
    hits = nearest(dataset.scheme_vectors(), request.embedding, k)
    return hits.select(lit(latest_id).cast("long").alias("profile_id"), "*")


def outreach_profiles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest requests for each scheme, as candidates for outreach."""
    dataset = Dataset(spark, data_dir)
    schemes = spread(dataset.scheme_vectors(), "scheme_id")
    return knn_join(schemes, dataset.profile_vectors(), k, "scheme_id", "profile_id")


def related_schemes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` most similar schemes for each scheme, excluding self-matches."""
    return knn_self_join(
        Dataset(spark, data_dir).scheme_vectors(), k, "scheme_id", "related_id"
    )


def neighbours_any_width(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find nearest neighbours among external embeddings that have the most common dimension."""
    vectors = Dataset(spark, data_dir).table("embeddings")
    width = array_size("embedding")
    width_counts = vectors.filter(width > 0).groupBy(width.alias("width")).count()
    most_common = width_counts.orderBy(desc("count"), "width").first()
    valid_vectors = vectors.filter(
        is_valid_vector("embedding", most_common.width if most_common else 1)
    )
    return knn_self_join(valid_vectors, k, "vec_id", "neighbour_id")


def schemes_within_radius(
    spark: SparkSession, data_dir: str, radius: float = 0.3
) -> DataFrame:
    """Find all schemes within ``radius`` of each request, with no top-k limit."""
    dataset = Dataset(spark, data_dir)
    searcher = ExactSearch(dataset.scheme_vectors(), rule=SearchRule(radius=radius))
    return searcher.search(dataset.profile_vectors())


def nearest_in_home_state(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find each request's nearest schemes, restricted to central and home-state schemes."""
    dataset = Dataset(spark, data_dir)
    state = normalize_label("state_name")
    is_central = folded("level") == "central"
    candidates = dataset.table("schemes").filter(is_central | state.isNotNull())
    scheme_scopes = candidates.select(
        "scheme_id", when(~is_central, state).alias("scope")
    )
    profile_scopes = (
        dataset.table("profiles").select("profile_id", state.alias("scope")).distinct()
    )
    requests = to_search_keys(
        dataset.profile_vectors().join(profile_scopes, "profile_id")
    )
    schemes = to_search_keys(_load_catalog_vectors(dataset, scheme_scopes))
    return from_search_keys(scoped_knn_join(requests, schemes, k))


def _load_labelled_vectors(dataset: Dataset, label: Column) -> DataFrame:
    labels = dataset.table("schemes").select("scheme_id", label.alias("label")).dropna()
    return _load_catalog_vectors(dataset, labels)


def nearest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's nearest scheme per category, so no category dominates the results."""
    dataset = Dataset(spark, data_dir)
    schemes = _load_labelled_vectors(dataset, normalize_label("schemecategory"))
    hits = find_nearest_per_label(dataset.profile_vectors(), schemes)
    return hits.select(
        "profile_id", col("label").alias("category"), "scheme_id", "distance"
    )


def nearest_distinct_names(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find each request's nearest schemes, deduplicated by name to avoid repeats in a report."""
    # Give each unnamed scheme a unique label. Normalized names never start with a space, so the
    # prefix prevents collisions.
    label = coalesce(normalize_label("scheme_name"), concat(lit(" "), "scheme_id"))
    dataset = Dataset(spark, data_dir)
    searcher = ExactSearch(
        _load_labelled_vectors(dataset, label), rule=SearchRule(k=k, one_per_label=True)
    )
    return searcher.search(dataset.profile_vectors()).drop("label")


def next_unseen_schemes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Find each request's nearest schemes, excluding those already shown in its session."""
    dataset = Dataset(spark, data_dir)
    viewer_key = coalesce(
        concat(lit("s"), "session_id"), concat(lit("p"), "profile_id")
    )
    viewers = (
        dataset.table("profiles")
        .select("profile_id", viewer_key.alias("viewer"))
        .distinct()
    )
    impressions = lookup(dataset.table("completions"), viewers, "profile_id")
    hits = find_nearest_unseen(
        queries=to_search_keys(dataset.profile_vectors().join(viewers, "profile_id")),
        items=to_search_keys(dataset.scheme_vectors()),
        seen=to_search_keys(impressions.select("viewer", "scheme_id").distinct()),
        k=k,
    )
    return from_search_keys(hits)


def diverse_matches(
    spark: SparkSession, data_dir: str, config: DiversityConfig = DiversityConfig()
) -> DataFrame:
    """Select a diverse subset of each request's nearest schemes (five of twenty by default)."""
    dataset = Dataset(spark, data_dir)
    queries = to_search_keys(dataset.profile_vectors())
    items = to_search_keys(dataset.scheme_vectors())
    return from_search_keys(find_diverse_neighbours(queries, items, config))


def keyword_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank schemes for each request by BM25, which matches local terms and needs no encoder."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.profiles("profile").withColumnRenamed("profile", "text")
    schemes = dataset.table("schemes").select(
        "scheme_id", search_context().alias("text")
    )
    return from_search_keys(
        bm25_search(to_search_keys(requests), to_search_keys(schemes), k)
    )


def hybrid_search(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K, depth: int = 10
) -> DataFrame:
    """Return each request's top ``k`` hits by reciprocal rank fusion of BM25 and vector search."""
    dataset = Dataset(spark, data_dir)
    requests = join_with_minimal_shuffle(
        dataset.profile_vectors(), dataset.profiles(), "profile_id", "left_semi"
    )
    catalog_vectors = _load_catalog_vectors(
        dataset, dataset.table("schemes").select("scheme_id")
    )
    vector_hits = knn_join(requests, catalog_vectors, depth)
    keyword_hits = keyword_search(spark, data_dir, depth)
    ranks = keyword_hits.selectExpr(*PAIR_KEYS, "hit_rank AS keyword_rank").unionByName(
        vector_hits.selectExpr(*PAIR_KEYS, "hit_rank AS vector_rank"),
        allowMissingColumns=True,
    )
    reciprocal_rank = 1 / (FUSION_OFFSET + coalesce("keyword_rank", "vector_rank"))
    # Each request has at most 2 * depth rows, so a single shuffle on profile_id covers both the
    # aggregation and the top-k.
    fused_hits = (
        ranks.repartition("profile_id")
        .groupBy(PAIR_KEYS)
        .agg(
            F.round(F.sum(reciprocal_rank), DECIMALS).alias("score"),
            F.min("keyword_rank").alias("keyword_rank"),
            F.min("vector_rank").alias("vector_rank"),
        )
    )
    top_hits = top_k(fused_hits, ["profile_id"], [desc("score"), "scheme_id"], k)
    return top_hits.select(
        "profile_id", "hit_rank", "scheme_id", "score", "keyword_rank", "vector_rank"
    )
