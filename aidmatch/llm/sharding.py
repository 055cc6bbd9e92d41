"""Split rows into contiguous shards of nearly equal size using a global prefix sum of bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from aidmatch.functions.columns import as_column
from aidmatch.llm.corpus import temp_column_name
from aidmatch.operators.arrow import Batches, map_batches
from aidmatch.runtime import materialize

MAX_SHARDS = 1_000_000
_ID_BYTES = 8


def document_size() -> Column:
    """Return the size in bytes of a document's id plus its UTF-8 text (zero for null text)."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + _ID_BYTES


def assign_shards(
    df: DataFrame, n_shards: int, size: Column | str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``shard``, a contiguous range of ``order``, and ``slot``, the 0-based index within it.

    Rows are range-partitioned and sorted. Only per-partition totals are collected, and their prefix
    sums let each task compute the running total independently. The total is split into ``n_shards``
    equal ranges, and each row is assigned by its midpoint byte. A shard's size therefore differs
    from the mean by at most the size of the largest row.

    Null or negative sizes count as zero, and nulls in ``order`` sort first. Tied and duplicate rows
    each get their own slot and may be split across shards. A shard can be empty if there are few
    rows or a row is larger than a shard. Empty input produces empty output.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    size_col, partition_col, shard_col, rank_col, min_rank_col = (
        temp_column_name() for _ in range(5)
    )
    # Break ties by input partition so that a skewed sort key can span many range partitions.
    sorted_df = materialize(
        df.withColumn(size_col, greatest(as_column(size).cast("bigint"), lit(0)))
        .withColumn(partition_col, spark_partition_id())
        .repartitionByRange(*order, partition_col)
        .sortWithinPartitions(*order, partition_col)
        .withColumn(partition_col, spark_partition_id())
    )
    partition_totals = (
        sorted_df.groupBy(partition_col).agg(F.sum(size_col), count("*")).collect()
    )
    partition_offsets, n_bytes, n_rows = {}, 0, 0
    for partition_id, partition_bytes, partition_rows in sorted(partition_totals):
        partition_offsets[partition_id] = n_bytes, n_rows
        n_bytes, n_rows = n_bytes + partition_bytes, n_rows + partition_rows
    boundaries = np.array(
        [-(-n_bytes * i // n_shards) for i in range(1, n_shards)], np.int64
    )

    def assign_partition_shards(batches: Batches) -> Batches:
        next_offsets = None
        for batch in batches:
            *_, sizes, partition_ids = batch.columns
            byte_offset, row_offset = (
                next_offsets or partition_offsets[partition_ids[0].as_py()]
            )
            end_offsets = byte_offset + np.cumsum(sizes)
            shards = np.searchsorted(
                boundaries, end_offsets - (np.asarray(sizes) + 1) // 2, side="right"
            )
            batch = batch.append_column(shard_col, pa.array(shards, pa.int32()))
            yield batch.append_column(
                rank_col, pa.array(row_offset + np.arange(len(batch)))
            )
            next_offsets = end_offsets[-1], row_offset + len(batch)

    def with_shards(input_df: DataFrame) -> DataFrame:
        # Arrow functions don't support duplicate column names or names containing a period.
        renamed_df = input_df.toDF(
            *(f"column_{i}" for i in range(len(input_df.columns)))
        )
        schema = (
            StructType([*renamed_df.schema])
            .add(shard_col, "integer")
            .add(rank_col, "long")
        )
        return map_batches(renamed_df, assign_partition_shards, schema).toDF(
            *input_df.columns, shard_col, rank_col
        )

    shard_offsets = (
        with_shards(sorted_df.select(size_col, partition_col))
        .groupBy(shard_col)
        .agg(F.min(rank_col).alias(min_rank_col))
    )
    return (
        with_shards(sorted_df)
        .join(broadcast(shard_offsets), shard_col)
        .withColumns(
            {"shard": col(shard_col), "slot": col(rank_col) - col(min_rank_col)}
        )
        .drop(size_col, partition_col, shard_col, rank_col, min_rank_col)
    )


def write_shards(
    sharded_df: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by ``shard``.

    Large shards are written by multiple tasks. Rows within each file are sorted by ``slot``.
    """
    chunk_id = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", chunk_id).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
