"""Cluster utilities for shared storage, checkpointing, partitioning and package distribution."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from aidmatch import files

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_setup_lock = threading.RLock()
_batch_folder: ContextVar[str | None] = ContextVar("batch_folder", default=None)

# Small row groups let Spark split compute-heavy rows across many tasks.
_ROW_GROUP_BYTES = 8 << 20


def _create_temp_folder(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="aidmatch-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder, which lasts as long as the
    process. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/aidmatch/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def new_scratch_path(spark: SparkSession, lasting: bool = False) -> str:
    """Return a unique shared path, deleted when any active ``batch_scope`` exits.

    Set ``lasting`` to keep the path after the scope exits.
    """
    batch_dir = None if lasting else _batch_folder.get()
    return (
        f"{batch_dir}/{uuid.uuid4().hex[:12]}"
        if batch_dir
        else new_shared_path(spark, "scratch")
    )


def materialize_wide(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame with vectors as compressed Parquet at a ``new_scratch_path``."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, lasting)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def batch_scope(spark: SparkSession) -> Iterator[None]:
    """Set up a scratch folder that is deleted on exit. Results must be saved within the block."""
    with files.own_folder(spark, new_shared_path(spark, "batch")) as folder:
        token = _batch_folder.set(folder)
        try:
            yield
        finally:
            _batch_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages: max of shuffle partitions and cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a unique key for work that is compute-heavy relative to its data size.

    AQE sizes partitions by bytes and would coalesce such work into a few tasks. The key is hashed
    because Spark would eliminate a shuffle on the key itself after an aggregation on that key.
    """
    return rows.repartition(get_task_count(rows.sparkSession), xxhash64(*keys))


def spread(scan: DataFrame, *keys: str) -> DataFrame:
    """Apply ``repartition_for_compute`` to a file scan unless it has more splits than cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() > cores
        else repartition_for_compute(scan, *keys)
    )


def is_evenly_partitioned(rows: DataFrame) -> bool:
    """Return whether every partition holds at most twice the average row count per core."""
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    max_size, total = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return (
        not total
        or max_size * rows.sparkSession.sparkContext.defaultParallelism <= 2 * total
    )


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that do not have it installed."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext not in _contexts_with_package and package_dir.is_dir():
            path = f"{new_shared_path(spark, 'package')}.zip"
            files.write_bytes(spark, path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _contexts_with_package.add(spark.sparkContext)
