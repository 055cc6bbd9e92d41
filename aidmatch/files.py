"""I/O for small files, such as manifests and model weights, on Hadoop-compatible file systems."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, for APIs that would resolve it differently."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: one Py4J call per marker file is slow for a long-running stream.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith("."))


def input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every file Spark listed for a scan, including files it will skip."""
    spark = df.sparkSession
    paths = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a unique temporary directory whose path starts with ``prefix``; delete it on exit."""
    temp_dir = f"{prefix}-{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"{temp_dir} could not be made anew")
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file, creating any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a JSON file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write_json(spark, temp_path, value)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was already published by another writer")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write named NumPy arrays to a single ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read named NumPy arrays from an ``.npz`` file."""
    return dict(np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False))
