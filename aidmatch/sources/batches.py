"""Parquet tables with atomic batch commits, for crash-safe appends and upserts.

Each batch is a subfolder that becomes visible only once its commit marker, written last, exists.
A table supports one writer at a time. Committed batches are immutable, so reads are always safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aidmatch import files
from aidmatch.operators.ranking import latest


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that commits each batch ID exactly once."""

    spark: SparkSession
    folder: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            map(int, files.list_names(self.spark, f"{self.folder}/_finished"))
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, self._marker(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any uncommitted attempt. Skip it if already committed."""
        if not self.has(batch_id):
            df.write.mode("overwrite").parquet(self._path(batch_id))
            files.publish_json(
                self.spark, self._marker(batch_id), {"schema": df.schema.toDDL()}
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, with each row's batch ID in a ``batch`` column."""
        if not batch_ids:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet")
        schema = files.read_json(self.spark, self._marker(batch_ids[-1]))["schema"]
        reader = self.spark.read.schema(f"{schema}, batch bigint").option(
            "basePath", self.folder
        )
        return reader.parquet(*map(self._path, batch_ids))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/_finished/{batch_id}"


class UpsertTable:
    """A merge-on-read table that keeps the highest version per key, breaking ties by latest batch.

    An upsert writes only the incoming rows, regardless of table size, and readers merge recent
    batches with a snapshot. After ``compact_after`` batches the table is compacted into a new
    snapshot. A row with ``deleted`` set to true is a tombstone: it hides its key and is retained
    so that a late-arriving older version cannot restore the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.key = list(key)
        self.version = list(version)
        self.compact_after = compact_after
        self._snapshots = AppendTable(spark, f"{folder}/snapshots")
        self._changes = AppendTable(spark, f"{folder}/changes")

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch for batch in self._changes.batches() if batch > compacted_id
        ]

    @property
    def last_batch(self) -> int:
        """The latest batch ID, or -1 if nothing has been written yet."""
        snapshot_ids, change_ids = self._current_batches()
        return max([-1, *snapshot_ids, *change_ids])

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with ``df``, whose keys must be unique."""
        self._snapshots.append(df, self.last_batch + 1)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows into the table. Streams pass ``batch_id`` to make replays idempotent."""
        self._changes.append(df, self.last_batch + 1 if batch_id is None else batch_id)
        if len(self._current_batches()[1]) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot so that reads need no merge."""
        self._snapshots.append(self.read_with_deleted(), self.last_batch)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys`` on a subset of the key columns."""
        df = self.read_with_deleted(keys)
        return (
            df.filter(~col("deleted")).drop("deleted")
            if "deleted" in df.columns
            else df
        )

    def read_with_deleted(self, keys: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include tombstones."""

        def scan(table: AppendTable, batch_ids: list[int]) -> DataFrame:
            df = table.read_batches(batch_ids)
            return df if keys is None else df.join(keys, keys.columns, "left_semi")

        def deduplicate(df: DataFrame) -> DataFrame:
            return latest(df, self.key, [*self.version, "batch"])

        snapshot_ids, change_ids = self._current_batches()
        if not change_ids:
            return scan(self._snapshots, snapshot_ids).drop("batch")
        changes = scan(self._changes, change_ids)
        if not snapshot_ids:
            return deduplicate(changes).drop("batch")
        # Unchanged rows pass through without a shuffle if the changed keys can be broadcast.
        base = scan(self._snapshots, snapshot_ids)
        changed_keys = changes.select(self.key)
        if self.version:
            changes = changes.unionByName(
                base.join(changed_keys, self.key, "left_semi")
            )
        return (
            base.join(changed_keys, self.key, "left_anti")
            .unionByName(deduplicate(changes))
            .drop("batch")
        )
