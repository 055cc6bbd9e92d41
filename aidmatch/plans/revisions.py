"""Jobs that apply revisions to the catalog table and index, and detect outdated answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from aidmatch.functions.chat import has_answer
from aidmatch.functions.text import digest, or_empty
from aidmatch.functions.vectors import is_valid_vector
from aidmatch.models.encoders import Encoder, HashingEncoder
from aidmatch.operators.curation import SEARCH_COLUMNS, curate
from aidmatch.operators.indexing import apply_revisions
from aidmatch.operators.revisions import (
    REVISION_ORDER,
    as_first_versions,
    is_delete,
    last_revisions,
)
from aidmatch.operators.running import with_preceding
from aidmatch.plans.indexing import get_or_build_index, explode_nonzero_elements
from aidmatch.plans.outputs import JobOutput
from aidmatch.sources.arrivals import DEFAULT_BATCHES, arrival_batches
from aidmatch.sources.batches import UpsertTable
from aidmatch.sources.dataset import PAIR_KEYS, Dataset


def merge_catalog_revisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert revisions into the stored curated catalog, processing batches in arrival order."""
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "revisions")
    job_output.require_unchanged(dataset, "schemes")
    table = UpsertTable(
        spark, job_output.path("catalog"), ["scheme_id"], REVISION_ORDER
    )
    curated = curate(dataset.table("schemes"))
    if table.last_batch < 0:
        table.overwrite(as_first_versions(curated))
    for batch in arrival_batches(dataset.table("scheme_revisions"), n_batches):
        table.upsert(curate(last_revisions(batch)))
    return table.read().select(*curated.columns, "revision_id")


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schemes added, removed or changed by revisions, flagging those that need embedding."""
    dataset = Dataset(spark, data_dir)
    schemes = dataset.table("schemes")
    columns = sorted(schemes.drop("scheme_id").columns)
    originals = schemes.select("scheme_id", struct(*columns).alias("old"))
    column_diffs = [
        when(or_empty(name) != or_empty(f"old.{name}"), name) for name in columns
    ]
    change_type = (
        when(col("deleted"), when(isnotnull("old"), "removed"))
        .when(isnull("old"), "added")
        .when(size("differing") > 0, "changed")
    )
    is_changed = col("change") == "changed"
    affects_search = is_changed & arrays_overlap("differing", lit(list(SEARCH_COLUMNS)))
    return (
        last_revisions(dataset.table("scheme_revisions"))
        .join(originals, "scheme_id", "left")
        .withColumn("differing", array_compact(array(*column_diffs)))
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .select(
            "scheme_id",
            "change",
            when(is_changed, array_join("differing", ",")).alias("changed_columns"),
            ((col("change") == "added") | affects_search).alias("needs_embedding"),
        )
    )


def refresh_vector_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Refresh a stored index incrementally, embedding only new or changed search strings."""
    dataset = Dataset(spark, data_dir)
    index = get_or_build_index(dataset, JobOutput.of(spark, output, "index"), encoder)
    apply_revisions(index, dataset.table("scheme_revisions"), encoder)
    flags = index.changes.read().select("scheme_id", "reembedded")
    flagged = (
        index.vectors().join(flags, "scheme_id", "left").fillna({"reembedded": False})
    )
    return explode_nonzero_elements(flagged, "scheme_id", "reembedded")


def audit_index_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the index against the revised catalog for orphan, missing, invalid or stale vectors."""
    dataset = Dataset(spark, data_dir)
    catalog_ids = dataset.table("schemes").select(
        "scheme_id", lit(True).alias("listed")
    )
    latest_revisions = last_revisions(dataset.table("scheme_revisions")).select(
        "scheme_id", "revised_at", "deleted"
    )
    vectors = dataset.table("scheme_vectors").withColumn(
        "usable", is_valid_vector("embedding")
    )
    status = (
        when(coalesce("deleted", isnull("listed")), "orphan")
        .when(isnull("usable"), "missing")
        .when(~col("usable"), "unusable")
        .when(col("revised_at") > col("embedded_at"), "stale")
        .otherwise("ok")
    )
    combined = catalog_ids.unionByName(
        latest_revisions, allowMissingColumns=True
    ).unionByName(vectors.drop("embedding"), allowMissingColumns=True)
    return (
        combined.groupBy("scheme_id")
        .agg(*(F.max(name).alias(name) for name in combined.drop("scheme_id").columns))
        .filter((status != "orphan") | isnotnull("usable"))
        .select("scheme_id", status.alias("status"), "embedded_at", "revised_at")
    )


def _filter_material_revisions(schemes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return revisions that withdraw a scheme or change its eligibility criteria or benefits."""
    terms_hash = concat(
        digest(or_empty("eligibility")), digest(or_empty("benefits"))
    ).alias("terms")
    changelog = revisions.select(
        "scheme_id", *REVISION_ORDER, is_delete().alias("withdrawn"), terms_hash
    )
    originals = schemes.select("scheme_id", terms_hash)
    versions = changelog.distinct().unionByName(originals, allowMissingColumns=True)
    with_previous = with_preceding(
        versions,
        ["scheme_id"],
        REVISION_ORDER,
        F.max,
        before=struct(*REVISION_ORDER, "terms"),
    )
    return with_previous.filter("withdrawn OR terms != before.terms").drop(
        "terms", "before"
    )


def outdated_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outdated answers and the first revision that invalidated each one.

    Answers and revisions are unioned into one timeline per scheme and scanned in reverse
    chronological order. This avoids joining each answer to every revision of its scheme.
    """
    dataset = Dataset(spark, data_dir)
    revisions = _filter_material_revisions(
        dataset.table("schemes"), dataset.table("scheme_revisions")
    )
    answers = dataset.table("completions").filter(has_answer())
    timeline = (
        answers.select("completion_id", *PAIR_KEYS, col("created_at").alias("at"))
        .distinct()
        .unionByName(
            revisions.withColumnRenamed("revised_at", "at"), allowMissingColumns=True
        )
    )
    revision = when(isnotnull("revision_id"), struct("at", "revision_id", "withdrawn"))
    # Sort answers first on timestamp ties, since only a strictly later revision invalidates them.
    latest_first = [desc("at"), asc_nulls_last("completion_id"), "revision_id"]
    return (
        with_preceding(timeline, ["scheme_id"], latest_first, F.min, upcoming=revision)
        .dropna(subset=["completion_id", "upcoming"])
        .select(
            "completion_id", *PAIR_KEYS, "upcoming.revision_id", "upcoming.withdrawn"
        )
    )
