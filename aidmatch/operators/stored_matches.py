"""Match tables that are updated incrementally when the index or the requests change.

All hits for a profile are stored in one row, so that an upsert replaces them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
)

from aidmatch.operators.joins import lookup
from aidmatch.operators.ranking import latest, deduplicate_by_key
from aidmatch.operators.search.exact import DEFAULT_K, ExactSearch, knn_join
from aidmatch.operators.wide_joins import join_with_minimal_shuffle
from aidmatch.runtime import batch_scope, materialize, materialize_wide
from aidmatch.sources.batches import UpsertTable

REQUEST_ORDER = ["submitted_at", "profile_id"]


def _collect_sorted_hits(*extra_cols: Column) -> Column:
    return sort_array(collect_list(struct("distance", "scheme_id", *extra_cols))).alias(
        "hits"
    )


def _explode_hits(df: DataFrame, *columns: str) -> DataFrame:
    exploded = df.select(*columns, posexplode("hits").alias("pos", "hit"))
    return exploded.select(*columns, (col("pos") + 1).alias("hit_rank"), "hit.*")


class ProfileMatches:
    """Table of each profile's ``k`` nearest schemes. ``found_in`` is the batch that added a hit.

    Every search scans the profiles several times, so they should come from a stored table.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_K):
        self.table = UpsertTable(spark, folder, ["profile_id"])
        self.k = k

    def _search(self, profiles: DataFrame, schemes: DataFrame) -> DataFrame:
        batch_id = lit(self.table.last_batch + 1).alias("found_in")
        hits = knn_join(profiles, schemes, self.k, is_stored=True)
        return hits.groupBy("profile_id").agg(_collect_sorted_hits(batch_id))

    def rebuild(self, profiles: DataFrame, schemes: DataFrame) -> None:
        """Overwrite all matches with the results of a full search."""
        self.table.overwrite(self._search(profiles, schemes))

    def add_schemes(self, profiles: DataFrame, new_schemes: DataFrame) -> None:
        """Search only the new schemes and upsert only the profiles whose top ``k`` hits change."""
        stored = self.table.read().withColumnRenamed("hits", "stored")
        candidates = self._search(profiles, new_schemes).join(
            stored, "profile_id", "left"
        )
        # Exclude schemes already stored for the profile so that the update is idempotent.
        new_hits = F.filter(
            "hits", lambda hit: ~array_contains("stored.scheme_id", hit.scheme_id)
        )
        top_hits = F.slice(
            sort_array(coalesce(concat(new_hits, "stored"), "hits")), 1, self.k
        )
        merged = candidates.withColumn("hits", top_hits)
        self.table.upsert(merged.filter("hits IS DISTINCT FROM stored").drop("stored"))

    def withdraw_schemes(
        self, profiles: DataFrame, schemes: DataFrame, withdrawn: DataFrame
    ) -> None:
        """Recompute matches from the remaining schemes for profiles matched to a withdrawn one."""
        affected_ids = lookup(self.read(), withdrawn, "scheme_id", "left_semi").select(
            "profile_id"
        )
        affected = materialize_wide(
            join_with_minimal_shuffle(profiles, affected_ids, "profile_id", "left_semi")
        )
        remaining = materialize_wide(
            join_with_minimal_shuffle(schemes, withdrawn, "scheme_id", "left_anti")
        )
        matches = self._search(affected, remaining)
        self.table.upsert(
            affected.select("profile_id").join(matches, "profile_id", "left")
        )

    def read(self) -> DataFrame:
        """Return the stored matches with one row per hit."""
        return _explode_hits(self.table.read(), "profile_id")


class SessionMatches:
    """Table of matches for each session's latest profile, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, search: ExactSearch):
        self.table = UpsertTable(spark, folder, ["session_id"], REQUEST_ORDER)
        self.search = search

    def upsert(self, profiles: DataFrame, vectors: DataFrame) -> None:
        """Upsert matches for each session's latest profile in the batch that has an embedding."""
        requests = profiles.select("session_id", *REQUEST_ORDER).dropna().distinct()
        # Select the latest requests by id first, so only their embeddings go beyond one join.
        embedded_requests = requests.join(vectors, "profile_id", "left_semi")
        latest_requests = materialize(
            latest(embedded_requests, ["session_id"], REQUEST_ORDER)
        )
        queries = vectors.select("profile_id", "embedding").join(
            latest_requests, "profile_id", "left_semi"
        )
        with batch_scope(profiles.sparkSession):
            hits = self.search.search(deduplicate_by_key(queries, "profile_id"))
            matches = hits.groupBy("profile_id").agg(_collect_sorted_hits())
            self.table.upsert(latest_requests.join(matches, "profile_id", "left"))

    def read(self) -> DataFrame:
        """Return the stored matches with one row per hit."""
        return _explode_hits(self.table.read(), "session_id", "profile_id")
