"""Jobs that report language model usage and the reach of each scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from aidmatch.functions.chat import get_first_choice_field
from aidmatch.functions.times import utc_date
from aidmatch.operators.joins import lookup
from aidmatch.plans.outputs import JobOutput
from aidmatch.sources.dataset import Dataset
from aidmatch.sources.tables import store

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A percentile's rank error is at most the number of calls divided by this value.
PERCENTILE_ACCURACY = 2_000

# A HyperLogLog sketch with 2**13 registers uses at most 8 KB, with about 1% relative error.
SKETCH_LOG_REGISTERS = 13


def generation_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, truncations, tokens and latency by UTC day to plan capacity."""
    calls = (
        Dataset(spark, data_dir)
        .table("completions")
        .select(
            "completion_id",
            "profile_id",
            "latency_ms",
            "response.usage.*",
            utc_date("created_at").alias("call_date"),
            isnotnull("error").alias("failed"),
            (get_first_choice_field("finish_reason") == "length").alias("cut"),
        )
    )
    return (
        calls.distinct()
        .fillna({"prompt_tokens": 0, "completion_tokens": 0})
        .groupBy("call_date")
        .agg(
            count("*").alias("n_calls"),
            count_distinct("profile_id").alias("n_profiles"),
            count_if("failed").alias("n_failed"),
            count_if("cut").alias("n_cut"),
            F.sum("prompt_tokens").alias("prompt_tokens"),
            F.sum("completion_tokens").alias("completion_tokens"),
            avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency of successful calls per UTC day with quantile sketches."""
    estimates = percentile_approx(
        "latency_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        Dataset(spark, data_dir)
        .table("completions")
        .filter("error IS NULL AND latency_ms IS NOT NULL")
        .select(
            "completion_id", "latency_ms", utc_date("created_at").alias("call_date")
        )
        .distinct()
        .groupBy("call_date")
        .agg(
            count("*").alias("n_calls"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_scheme_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct sessions shown each scheme by merging stored daily HLL sketches."""
    dataset = Dataset(spark, data_dir)
    sessions = (
        dataset.table("profiles").select("profile_id", "session_id").dropna().distinct()
    )
    daily_sketches = (
        lookup(dataset.table("completions"), sessions, "profile_id")
        .groupBy("scheme_id", utc_date("created_at").alias("call_date"))
        .agg(hll_sketch_agg("session_id", SKETCH_LOG_REGISTERS).alias("sessions"))
    )
    return (
        store(
            daily_sketches, JobOutput.of(spark, output, "reach").path("daily_sketches")
        )
        .groupBy("scheme_id")
        .agg(
            count("*").cast("int").alias("n_days"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )
