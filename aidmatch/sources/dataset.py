"""Schemas and readers for the service's input tables, each a Parquet file or folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aidmatch.functions.vectors import is_valid_vector
from aidmatch.operators.ranking import deduplicate_by_key

_SCHEME_TEXT = (
    "scheme_name string, details string, benefits string, eligibility string, "
    "schemecategory string, tags string, level string, application string, state_name string"
)

RESPONSE_TYPE = (
    "struct<choices: array<struct<text: string, finish_reason: string>>, "
    "usage: struct<prompt_tokens: int, completion_tokens: int>>"
)

SCHEMAS = {
    "catalog_files": "file_id bigint, file_name string, received_at timestamp, content string",
    "schemes": f"scheme_id bigint, {_SCHEME_TEXT}",
    "scheme_revisions": (
        "revision_id bigint, scheme_id bigint, change_type string, revised_at timestamp, "
        f"received_at timestamp, {_SCHEME_TEXT}"
    ),
    "scheme_vectors": "scheme_id bigint, embedded_at timestamp, embedding array<float>",
    "profiles": (
        "profile_id bigint, session_id bigint, submitted_at timestamp, received_at timestamp, "
        "state_name string, profile string"
    ),
    "profile_vectors": "profile_id bigint, embedding array<float>",
    "completions": (
        "completion_id bigint, profile_id bigint, scheme_id bigint, hit_rank int, "
        "created_at timestamp, received_at timestamp, latency_ms int, "
        f"response {RESPONSE_TYPE}, error string"
    ),
    "judgements": (
        "judgement_id bigint, profile_id bigint, scheme_id bigint, received_at timestamp, "
        "relevance int, eligible boolean"
    ),
    "documents": "doc_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

PAIR_KEYS = ["profile_id", "scheme_id"]


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a folder. Explicit schemas avoid a schema inference job per read."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table, including duplicate and invalid rows."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def profiles(self, *columns: str) -> DataFrame:
        """Return profile IDs and the given columns, deduplicated by ``profile_id``."""
        return deduplicate_by_key(
            self.table("profiles").select("profile_id", *columns), "profile_id"
        )

    def served_pairs(self) -> DataFrame:
        """Return the distinct profile and scheme pairs sent to the model."""
        return self.table("completions").select(PAIR_KEYS).distinct()

    def scheme_vectors(self, *columns: str) -> DataFrame:
        """Return the valid scheme vectors with their IDs and the given columns."""
        valid_vectors = self.table("scheme_vectors").filter(
            is_valid_vector("embedding")
        )
        return valid_vectors.select("scheme_id", "embedding", *columns)

    def profile_vectors(self) -> DataFrame:
        """Return the valid profile vectors."""
        return self.table("profile_vectors").filter(is_valid_vector("embedding"))
