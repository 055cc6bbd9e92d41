"""Jobs that curate, export and inspect the catalog, keyed by ``scheme_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    length,
    lit,
    octet_length,
    size,
    struct,
)

from aidmatch.functions.text import or_empty, tokens
from aidmatch.operators.curation import (
    TEXT_COLUMNS,
    curate,
    fill_missing_text,
    preview,
    search_context,
)
from aidmatch.plans.outputs import JobOutput
from aidmatch.runtime import spread
from aidmatch.sources.csv_export import export_csv, read_exported_csv
from aidmatch.sources.dataset import Dataset

CURATED_TABLE = "curated_schemes"

# Maximum input length of a typical sentence encoder, in tokens.
ENCODER_TOKEN_LIMIT = 256


def search_contexts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing text, add the search context, and overwrite the curated table."""
    schemes = Dataset(spark, data_dir).table("schemes")
    return JobOutput.of(spark, output, "curation").store_table(
        curate(schemes), CURATED_TABLE
    )


def export_catalog_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the curated catalog and read it back."""
    curated = curate(Dataset(spark, data_dir).table("schemes"))
    export_dir = JobOutput.of(spark, output, "export").path("catalog_csv")
    export_csv(curated, export_dir)
    return read_exported_csv(spark, export_dir, curated.schema)


def preview_catalog(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` schemes before (``raw``) and after (``filled``) filling missing text."""
    schemes = Dataset(spark, data_dir).table("schemes")
    raw = preview(schemes, n, ["scheme_id", *TEXT_COLUMNS], order_by="scheme_id")

    def with_stage(df: DataFrame, stage: str) -> DataFrame:
        return df.select("scheme_id", lit(stage).alias("stage"), *TEXT_COLUMNS)

    return with_stage(raw, "raw").unionByName(
        with_stage(fill_missing_text(raw), "filled")
    )


def catalog_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per text column; curation makes the two indistinguishable."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(column)).alias("n_null"),
            count_if(col(column).rlike(r"\A[ \t\n\r]*\z")).alias("n_blank"),
            avg(length(column)).alias("mean_chars"),
            F.max(length(column)).alias("max_chars"),
        )
        for column in TEXT_COLUMNS
    ]
    schemes = Dataset(spark, data_dir).table("schemes")
    return schemes.agg(array(*column_stats).alias("summaries")).select(
        inline("summaries")
    )


def context_truncation_audit(
    spark: SparkSession, data_dir: str, limit: int = ENCODER_TOKEN_LIMIT
) -> DataFrame:
    """List the schemes truncated by the encoder's token limit and count the eligibility tokens lost.

    The eligibility text comes last in the search context, so it is truncated first.
    """
    token_counts = struct(
        size(tokens(search_context())).alias("n_tokens"),
        size(tokens(or_empty("eligibility"))).alias("eligibility_tokens"),
    )
    # Tokens are separated by at least one character, so shorter texts cannot exceed the limit.
    may_exceed_limit = octet_length(search_context()) > 2 * limit
    return (
        spread(
            Dataset(spark, data_dir).table("schemes").filter(may_exceed_limit),
            "scheme_id",
        )
        .select("scheme_id", inline(array(token_counts)))
        .filter(col("n_tokens") > limit)
        .withColumn(
            "eligibility_lost", least("eligibility_tokens", col("n_tokens") - limit)
        )
    )
