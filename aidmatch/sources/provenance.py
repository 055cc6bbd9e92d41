"""Input fingerprints for stored results, so that a rerun never reuses stale output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from aidmatch import files
from aidmatch.functions.columns import exact


class InputChanged(RuntimeError):
    """Raised when a job is resumed with input that differs from the original run's."""

    def __init__(self, place: str):
        super().__init__(
            f"The input differs from that recorded in {place}; use a new folder"
        )


def fingerprint(df: DataFrame) -> str:
    """Return the row count and sum of row hashes, independent of row order and file layout."""
    columns = [*map(exact, df.columns)]
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    return "{}:{}".format(*df.agg(count("*"), F.sum(row_hash)).first())


def require_same_input(df: DataFrame, fingerprint_path: str) -> None:
    """Save the input fingerprint on the first run, and raise if it differs on a later run."""
    spark = df.sparkSession
    current_fingerprint = fingerprint(df)
    if not files.exists(spark, fingerprint_path):
        files.publish_json(spark, fingerprint_path, current_fingerprint)
    elif files.read_json(spark, fingerprint_path) != current_fingerprint:
        raise InputChanged(fingerprint_path)
