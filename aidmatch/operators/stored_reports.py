"""A report table that is refreshed as the catalog changes, reusing cached model answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count_if, expr, inline, lit, struct

from aidmatch.operators.joins import lookup
from aidmatch.operators.matching import Matcher, distinct_texts
from aidmatch.operators.reports import attach_reports
from aidmatch.sources.batches import UpsertTable

_ANSWER_CACHE_SCHEMA = "text_id binary, prompt_digest binary, analysis string"


class StoredReports:
    """A table with one row per profile, holding both its report and the cached model answers.

    ``changed`` and ``n_new_prompts`` describe the last refresh that updated the row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = UpsertTable(spark, path, ["profile_id"])

    def rebuild(self, matcher: Matcher, profiles: DataFrame) -> None:
        """Overwrite all reports, calling the model for every search hit."""
        reports = self._reported(
            matcher, profiles, self.spark.createDataFrame([], _ANSWER_CACHE_SCHEMA)
        )
        self.table.overwrite(
            reports.withColumns({"n_new_prompts": lit(0), "changed": lit(False)})
        )

    def refresh(self, matcher: Matcher, profiles: DataFrame) -> None:
        """Rerun the search and upsert only the rows with a changed report or new prompts."""
        stored = self.table.read()
        cached_answers = stored.select("text_id", inline("answers"))
        reports = self._reported(
            matcher,
            profiles,
            cached_answers.dropDuplicates(["text_id", "prompt_digest"]),
        )
        previous_reports = stored.selectExpr("profile_id", "report AS before")
        joined = reports.join(previous_reports, "profile_id", "left")
        flagged = joined.withColumn("changed", expr("report IS DISTINCT FROM before"))
        self.table.upsert(flagged.filter("changed OR n_new_prompts > 0").drop("before"))

    def read(self) -> DataFrame:
        """Return the current reports."""
        return self.table.read().select(
            "profile_id", "report", "changed", "n_new_prompts"
        )

    @staticmethod
    def _reported(
        matcher: Matcher, profiles: DataFrame, cached_answers: DataFrame
    ) -> DataFrame:
        profile_text_ids, texts = distinct_texts(profiles)
        analyses = matcher.analyses_reusing(cached_answers, texts, "text_id")
        answers = analyses.groupBy("text_id").agg(
            collect_list(struct("prompt_digest", "analysis")).alias("answers"),
            count_if("is_new").cast("int").alias("n_new_prompts"),
        )
        reports = attach_reports(profile_text_ids, analyses, "text_id", matcher.title)
        return lookup(reports, answers, "text_id", "left").fillna({"n_new_prompts": 0})
