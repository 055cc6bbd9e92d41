"""Streaming jobs over model answers, which may arrive out of order and arbitrarily late.

Both are streaming aggregations with a few state values per key. Min and max are unaffected by
duplicates, and Spark partially aggregates them before the shuffle, so hot keys cause no skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    forall,
    inline,
    isnotnull,
    pmod,
    struct,
    unix_micros,
    when,
)

from aidmatch.functions.chat import extract_completion_text, has_answer
from aidmatch.operators.generation import CALL_ORDER
from aidmatch.operators.joins import lookup
from aidmatch.operators.reports import reports_of_hits
from aidmatch.operators.search.exact import DEFAULT_K
from aidmatch.plans.outputs import JobOutput
from aidmatch.sources.arrivals import arrival_batches
from aidmatch.sources.batches import UpsertTable
from aidmatch.sources.dataset import Dataset
from aidmatch.streaming.job import StreamJob


class ReportAssemblyStream(StreamJob):
    """Publishes a report once every hit rank has an answer, and updates it on newer answers."""

    output_mode = "update"

    def __init__(self, schemes: DataFrame, folder: str, k: int = DEFAULT_K):
        super().__init__(schemes.sparkSession, folder)
        self.names = schemes.select("scheme_id", "scheme_name")
        self.ranks = range(1, k + 1)
        self.reports = UpsertTable(self.spark, f"{folder}/reports", ["profile_id"])

    def transform(self, completions: DataFrame) -> DataFrame:
        answer = struct(
            *CALL_ORDER,
            "hit_rank",
            "scheme_id",
            extract_completion_text().alias("analysis"),
        )
        latest_answers = [
            F.max(when(col("hit_rank") == rank, answer)) for rank in self.ranks
        ]
        return (
            completions.filter(has_answer() & col("hit_rank").isin(*self.ranks))
            .groupBy("profile_id")
            .agg(array(*latest_answers).alias("answers"))
            .filter(forall("answers", isnotnull))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        answers = batch_df.select("profile_id", inline("answers"))
        hits = lookup(answers, self.names, "scheme_id", "left")
        self.reports.upsert(reports_of_hits(hits, "profile_id"), batch_id)


class UnansweredStream(StreamJob):
    """Tracks each request as unanswered until an answer created within the deadline arrives.

    Event time is bucketed into tumbling windows (slots) as long as the deadline. A request was
    answered on time if the last answer in its slot does not precede it, or the first answer in
    the next slot meets the deadline. Two timestamps per slot therefore summarize any number of
    answers, regardless of which stream arrives first.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.deadline_micros = deadline // timedelta(microseconds=1)
        self.unanswered = UpsertTable(spark, f"{folder}/unanswered", ["profile_id"])

    def transform(self, profiles: DataFrame, completions: DataFrame) -> DataFrame:
        deadline_us = self.deadline_micros
        request_us = unix_micros("submitted_at")
        answer_us = unix_micros("created_at")
        requests = profiles.withColumn(
            "slot", request_us - pmod(request_us, deadline_us)
        )
        answer_slot = answer_us - pmod(answer_us, deadline_us)
        slots = explode(array(answer_slot, answer_slot - deadline_us)).alias("slot")
        answers = completions.filter(has_answer()).select(
            "profile_id", "created_at", slots
        )
        in_slot = col("slot") == answer_slot
        on_time = (col("last_in_slot") >= request_us) | (
            col("first_in_next") <= request_us + deadline_us
        )
        return (
            requests.unionByName(answers, allowMissingColumns=True)
            .groupBy("profile_id", "slot")
            .agg(
                F.max("submitted_at").alias("submitted_at"),
                F.max("session_id").alias("session_id"),
                F.max(when(in_slot, answer_us)).alias("last_in_slot"),
                F.min(when(~in_slot, answer_us)).alias("first_in_next"),
            )
            .filter("submitted_at IS NOT NULL")
            .withColumn("deleted", on_time.eqNullSafe(True))
            .select("profile_id", "submitted_at", "session_id", "deleted")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.unanswered.upsert(batch_df, batch_id)


def stream_report_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream answers and return the report for every request with both hits answered."""
    data = Dataset(spark, data_dir)
    folder = JobOutput.of(spark, output, "report-stream").folder
    job = ReportAssemblyStream(data.table("schemes"), folder)
    job.replay(arrival_batches(data.table("completions")))
    return job.reports.read()


def stream_unanswered_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream requests and answers, and return the requests not answered within ten minutes."""
    data = Dataset(spark, data_dir)
    job = UnansweredStream(
        spark, JobOutput.of(spark, output, "unanswered-stream").folder
    )
    job.replay(
        arrival_batches(data.table("profiles")),
        arrival_batches(data.table("completions")),
    )
    return job.unanswered.read()
