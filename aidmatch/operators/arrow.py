"""Arrow helpers for converting embeddings between DataFrames and NumPy matrices inside tasks."""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from aidmatch.functions.vectors import DECIMALS
from aidmatch.runtime import ship_package

Batches = Iterable[pa.RecordBatch]
Summary = TypeVar("Summary")

# With up to this many partitions, summaries are collected directly to the driver.
_MAX_DRIVER_SUMMARIES = 32
_HASH_RANGE = 1 << 62


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float32
) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a matrix with one row per vector."""
    flat = pc.list_flatten(vectors)
    if isinstance(flat, pa.ChunkedArray) and flat.num_chunks > 1:
        # Concatenate in NumPy: Arrow would use its own memory pool, which releases memory slowly.
        elements = np.concatenate(
            [np.asarray(chunk) for chunk in flat.chunks], dtype=dtype
        )
    else:
        elements = np.asarray(flat, dtype=dtype)
    if (
        len(pc.list_value_length(vectors).unique()) > 1
        or not np.isfinite(elements).all()
    ):
        raise ValueError("Vectors must have one width and only finite elements")
    return elements.reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray, is_valid: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, inserting nulls where ``is_valid`` is false."""
    if is_valid is None:
        is_valid = np.ones(len(matrix), dtype=bool)
    offsets = np.append(0, np.cumsum(is_valid) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return squared L2 norms along the last axis, in double precision."""
    return np.einsum("...i,...i->...", matrix, matrix, dtype=np.float64)


def round_half_up(values: np.ndarray) -> np.ndarray:
    """Round non-negative values half up to ``DECIMALS`` places, as Spark does."""
    scale = 10.0**DECIMALS
    return np.floor(values * scale + 0.5) / scale


def pair_distance(left: Column | str, right: Column | str) -> Column:
    """Return the rounded squared Euclidean distance between two columns of valid or null vectors.

    Spark interprets array lambdas element by element, so on wide vectors this is about four times
    as fast as ``aidmatch.functions.vectors.distance``.
    """
    ship_package(SparkSession.active())

    @arrow_udf("double")
    def distance(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        is_valid = np.asarray(
            pc.and_(left_vectors.is_valid(), right_vectors.is_valid())
        )
        sq_dists = np.zeros(len(is_valid))
        if is_valid.any():
            a, b = (
                to_matrix(side.filter(is_valid), np.float64)
                for side in (left_vectors, right_vectors)
            )
            sq_dists[is_valid] = squared_norms(a - b)
        return pa.array(round_half_up(sq_dists), mask=~is_valid)

    return distance(left, right)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and run ``mapInArrow``, skipping empty input batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(filter(len, batches))), schema)


def add_arrays(left: tuple, right: tuple) -> tuple:
    """Return the element-wise sum of two tuples of arrays or numbers."""
    return tuple(a + b for a, b in zip(left, right))


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add_arrays,
) -> Summary | None:
    """Compute a fixed-size summary per batch and merge them. Return None for empty input.

    Each task produces one partial summary. With many partitions, these are tree-aggregated on the
    executors so that the driver receives only a few.
    """

    def reduce_partition(summaries: Iterator[Summary]) -> Batches:
        first = next(summaries, None)
        if first is not None:
            total = functools.reduce(merge, summaries, first)
            yield pa.record_batch({"summary": [pickle.dumps(total)]})

    def merge_optional(left: Summary | None, right: Summary | None) -> Summary | None:
        return right if left is None else left if right is None else merge(left, right)

    def merge_row(acc: Summary | None, row: Row) -> Summary:
        return merge_optional(acc, pickle.loads(row.summary))

    partials = map_batches(
        df, lambda batches: reduce_partition(map(summarise, batches)), "summary binary"
    )
    if partials.rdd.getNumPartitions() > _MAX_DRIVER_SUMMARIES:
        return partials.rdd.treeAggregate(None, merge_row, merge_optional, depth=4)
    return functools.reduce(merge_row, partials.collect(), None)


def hash_sample(df: DataFrame, key: str, n_rows: int, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` of ``n_rows`` rows by hashing a unique key."""
    if n_rows <= sample_size:
        return df
    key_hash = pmod(xxhash64(lit("sample"), key), lit(_HASH_RANGE))
    return df.filter(key_hash < _HASH_RANGE * sample_size // n_rows)


def sample_matrix(
    vectors: DataFrame, key: str, n_rows: int, sample_size: int
) -> np.ndarray:
    """Collect a ``hash_sample`` of the embeddings into a matrix, ordered by key."""
    sample = hash_sample(
        vectors.select(key, "embedding"), key, n_rows, sample_size
    ).toArrow()
    return to_matrix(sample.sort_by(key)["embedding"], np.float64)
