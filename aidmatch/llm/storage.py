"""Persist intermediate tables and files to shared storage so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from aidmatch import files
from aidmatch.runtime import new_shared_path

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
}


def store(
    rows: DataFrame, path: str | None = None, dictionaries: bool = True
) -> DataFrame:
    """Write rows to a new Parquet table, in shared storage by default, and read them back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    The write's shuffle files are not needed afterwards, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = path or new_shared_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        writer = rows.write.options(**_PARQUET_OPTIONS).option(
            "parquet.enable.dictionary", dictionaries
        )
        writer.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a ``store`` function for temporary tables that last until the context exits.

    Dictionary encoding is disabled because the tables hold mostly hashes, so it only adds overhead.
    """
    with files.own_folder(spark, new_shared_path(spark, purpose)) as folder:
        yield lambda rows: store(
            rows, f"{folder}/{uuid.uuid4().hex[:12]}", dictionaries=False
        )


def _get_filesystem_and_path(path: str) -> tuple[fs.FileSystem, str]:
    # Spark formats local paths as file:/name, without the percent-encoding a URI requires.
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for range reads from within a task."""
    file_system, fs_path = _get_filesystem_and_path(path)
    return file_system.open_input_file(fs_path)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file in shared storage from within a task and return its path and output stream.

    File names are unique, so task attempts never overwrite each other's output. Writers return the
    paths as rows, and only the paths that Spark commits are valid.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    file_system, fs_path = _get_filesystem_and_path(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return path, file_system.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )
