"""Streaming jobs that keep the catalog and its index up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidmatch.models.encoders import Encoder, HashingEncoder
from aidmatch.operators import ingestion
from aidmatch.operators.indexing import apply_revisions
from aidmatch.plans.indexing import get_or_build_index, explode_nonzero_elements
from aidmatch.plans.outputs import JobOutput
from aidmatch.sources.arrivals import arrival_batches
from aidmatch.sources.batches import AppendTable
from aidmatch.sources.dataset import Dataset
from aidmatch.sources.index_store import StoredIndex
from aidmatch.streaming.job import StreamJob


class CatalogIngestStream(StreamJob):
    """Deduplicates incoming files by ``file_id`` and appends their curated rows.

    ``aidmatch.sources.deliveries.watch_folder`` builds its input from a folder of CSV files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.curated = AppendTable(spark, f"{folder}/curated")
        self.rejects = AppendTable(spark, f"{folder}/rejects")

    def transform(self, deliveries: DataFrame) -> DataFrame:
        unique_files = deliveries.select("file_id", "content").dropDuplicates(
            ["file_id"]
        )
        return ingestion.parse_contents(unique_files)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejects.append(ingestion.rejects(batch_df), batch_id)
        self.curated.append(ingestion.curated_rows(batch_df), batch_id)


class IndexUpsertStream(StreamJob):
    """Applies revisions to a stored index and its catalog copy.

    The index tracks each entry's version, so the stream is stateless and replays are idempotent.
    """

    has_state = False

    def __init__(self, index: StoredIndex, encoder: Encoder, folder: str):
        super().__init__(index.spark, folder)
        self.index, self.encoder = index, encoder

    def transform(self, revisions: DataFrame) -> DataFrame:
        return revisions

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        apply_revisions(self.index, batch_df, self.encoder)


def stream_catalog_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest catalog files as they arrive. A rejected file does not stop the stream."""
    job = CatalogIngestStream(
        spark, JobOutput.of(spark, output, "ingest-stream").folder
    )
    job.replay(arrival_batches(Dataset(spark, data_dir).table("catalog_files")))
    return job.curated.read().drop("item_id", "application", "other_columns")


def stream_index_upserts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Keep the index and its catalog copy in sync with revisions as they arrive."""
    dataset = Dataset(spark, data_dir)
    job_output = JobOutput.of(spark, output, "index-stream")
    index = get_or_build_index(dataset, job_output, encoder)
    job = IndexUpsertStream(index, encoder, job_output.folder)
    job.replay(arrival_batches(dataset.table("scheme_revisions")))
    versions = index.changes.read().select("scheme_id", "revision_id")
    entries = (
        index.vectors()
        .join(index.catalog(), "scheme_id")
        .join(versions, "scheme_id", "left")
    )
    return explode_nonzero_elements(entries, "scheme_id", "scheme_name", "revision_id")
