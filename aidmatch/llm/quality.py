"""A quality filter that rejects documents that are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    max_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from aidmatch.llm.corpus import join_on_doc_key, doc_key, temp_column_name
from aidmatch.llm.robust_covariance import RobustCovariance, mahalanobis
from aidmatch.llm.storage import Store, scratch, store
from aidmatch.llm.text_statistics import STATISTICS, with_statistics
from aidmatch.operators.joins import lookup, might_contain_key

# Log and square-root transforms make the ratios roughly symmetric and comparable in scale.
FEATURES = (
    "ln(word_chars / n_words) / 2",
    "sqrt(n_short_words / n_words)",
    "sqrt(n_doubled_words / n_words)",
    "sqrt(n_symbols / word_chars)",
    "sqrt(n_punctuation / word_chars)",
    "sqrt(n_capitals / word_chars)",
    "sqrt(n_dup_lines / n_lines) / 6",
    "sqrt(n_repeat_words / n_words) / 6",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on a document's length, repetition and distance from its peer group.

    Peers are documents that pass the base checks (length and repetition) and have the same values
    in the ``groups`` columns. Groups smaller than ``min_peers`` fall back to coarser groups by
    dropping columns from the right. If the entire corpus is too small, only the base checks apply.
    Peers are deduplicated by feature vector so that duplicates cannot dominate the estimate.

    ``max_distance`` is high because real text has much heavier tails than a normal distribution.
    Ratios are also noisier for short texts, so a text of ``n`` words is allowed
    ``1 + noisy_words / n`` times the variance.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_distance: float = 10.0
    noisy_words: int = 30
    groups: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50
    estimator: RobustCovariance = RobustCovariance(
        len(FEATURES), support=0.6, min_spread=0.02
    )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the text ``STATISTICS``, ``base_failed``, the Mahalanobis ``distance`` and ``kept``.

        Null and empty texts have no words, so they fail the base checks and get a null distance. A
        null language or source is a regular group value. Ids do not affect the result, and
        duplicate rows get the same result. Texts are never truncated. Empty input produces empty
        output.
        """
        return join_on_doc_key(docs, self._verdicts(docs), self._key())

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, with only their original columns.

        Only rows whose id might match a rejected document are shuffled.
        """
        key = temp_column_name()
        rejected = store(
            self._verdicts(docs).filter("NOT kept").select(col("doc").alias(key))
        )
        is_candidate = might_contain_key(rejected.select(f"{key}.doc.doc_id"), "doc_id")
        candidates = docs.filter(is_candidate).withColumn(key, self._key())
        return docs.filter(~is_candidate).union(
            lookup(candidates, rejected, key, "anti").drop(key)
        )

    def _key(self) -> Column:
        group = array(*(col(name).cast("string") for name in self.groups))
        return struct(
            doc_key().alias("doc"), group.cast("array<string>").alias("group")
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        failed = expr(
            f"n_words < {max(self.min_words, 1)}"
            f" OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )
        vector = when(
            ~failed, expr(f"array({', '.join(FEATURES)})").cast("array<float>")
        )
        stats = with_statistics(docs.select(self._key().alias("doc"), "text")).drop(
            "text"
        )
        features = store(
            stats.distinct().withColumns({"base_failed": failed, "vector": vector})
        )
        features = features.withColumn("group", col("doc.group"))
        with scratch(docs.sparkSession, "quality") as store_temp:
            peers = (
                features.filter("NOT base_failed").select("group", "vector").distinct()
            )
            estimates = store(self._estimates(store_temp(peers), store_temp))
        length_factor = sqrt(try_divide("n_words", col("n_words") + self.noisy_words))
        distance = (mahalanobis("vector", "centre", "precision") * length_factor).alias(
            "distance"
        )
        scored = lookup(features, estimates, "group", "left")
        kept = expr(
            f"NOT base_failed AND coalesce(distance <= {self.max_distance}, true)"
        )
        return scored.select("doc", *STATISTICS, "base_failed", distance).withColumn(
            "kept", kept
        )

    def _estimates(self, peers: DataFrame, store_temp: Store) -> DataFrame:
        """Fit each ``group`` on its most specific population with at least ``min_peers`` rows."""
        prefixes = [
            to_json(F.slice("group", 1, n)) for n in range(len(self.groups) + 1)
        ]
        populations = posexplode(array(*prefixes)).alias("depth", "population")
        groups = peers.groupBy("group").count().select("*", populations)
        sizes = groups.groupBy("population").agg(F.sum("count").alias("n"))
        group_populations = store_temp(
            lookup(groups, sizes.filter(col("n") >= self.min_peers), "population")
            .groupBy("group")
            .agg(max_by("population", "depth").alias("population"))
        )
        members = lookup(
            peers.select("*", populations), group_populations, "population", "semi"
        )
        return lookup(
            group_populations, self.estimator.fit(members, store_temp), "population"
        )
