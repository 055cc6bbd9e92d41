"""Approximate nearest neighbour search jobs that trade some accuracy for speed or memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aidmatch.functions.vectors import DEFAULT_WIDTH
from aidmatch.operators.search.approximate import ApproximateIndex
from aidmatch.operators.search.compact import CompactIndex
from aidmatch.operators.search.conditions import not_itself
from aidmatch.operators.search.exact import DEFAULT_K
from aidmatch.operators.search.kernel import SearchRule
from aidmatch.plans.outputs import JobOutput
from aidmatch.plans.retrieval import from_search_keys, to_search_keys
from aidmatch.sources.dataset import Dataset


def approx_nearest_schemes(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Build an inverted file (IVF) index and probe only the cells nearest to each profile."""
    dataset = Dataset(spark, data_dir)
    index_dir = JobOutput.of(spark, output, "cells").path("index")
    queries = to_search_keys(dataset.profile_vectors())
    items = to_search_keys(dataset.scheme_vectors())
    index = ApproximateIndex.build(
        items, index_dir, SearchRule(k=k), typical_queries=queries
    )
    return from_search_keys(index.search(queries, SearchRule(k=k)))


def approx_related_schemes(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Find similar schemes for each scheme, probing only the nearest index cells."""
    vectors = Dataset(spark, data_dir).scheme_vectors()
    queries = vectors.withColumnRenamed("scheme_id", "query_id")
    items = to_search_keys(vectors)
    rule = SearchRule(k=k, condition=not_itself)
    index_dir = JobOutput.of(spark, output, "cells").path("index")
    index = ApproximateIndex.build(items, index_dir, rule, typical_queries=queries)
    hits = index.search(queries, rule)
    return hits.withColumnsRenamed({"query_id": "scheme_id", "item_id": "related_id"})


def compact_index_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = DEFAULT_K,
    code_bytes: int = 96,
) -> DataFrame:
    """Store quantized scheme vectors (1/16 of their size by default) and search only the codes."""
    dataset = Dataset(spark, data_dir)
    index_dir = JobOutput.of(spark, output, "codes").path("index")
    queries = to_search_keys(dataset.profile_vectors())
    items = to_search_keys(dataset.scheme_vectors())
    index = CompactIndex.build(items, index_dir, DEFAULT_WIDTH, code_bytes)
    hits = from_search_keys(index.search(queries, k))
    approx_hits = hits.withColumnRenamed("distance", "estimated_distance")
    return approx_hits.withColumn("code_bytes", lit(index.code_bytes))
