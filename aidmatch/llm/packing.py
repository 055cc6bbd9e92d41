"""Best-fit packing of tokenised documents into training sequences without unnecessary splits.

Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024), pack on a single machine.
Here each partition packs its own chunks and finalises the bins that are nearly full. Underfull
bins are then treated as items and repacked at each level of a merge tree.
"""

from __future__ import annotations

import bisect
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    shiftright,
    sort_array,
    struct,
)

from aidmatch.llm.corpus import rebatch, slice_by_bytes
from aidmatch.llm.storage import store
from aidmatch.llm.tokenizing import Tokenizer
from aidmatch.llm.words import concat_ranges
from aidmatch.operators.arrow import Batches, map_batches

# Maximum number of items held in memory per best-fit pass. Any excess goes into the next batch.
ITEMS_PER_BATCH = 200_000
_PLACEMENT_SCHEMA = "bin bigint, offset bigint, fill bigint"
_NODE_SHIFT, _LEVEL_SHIFT = 32, 58


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, largest first, into the fullest bin with room; return their bins and offsets."""
    bins, offsets = np.empty((2, len(sizes)), dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _assign_bins(items: Batches, capacity: int, level: int, node: int) -> Batches:
    """Pack items by ``length``, adding a globally unique ``bin``, ``offset`` and bin ``fill``."""
    first_bin = level << _LEVEL_SHIFT | node << _NODE_SHIFT
    for table in rebatch(items, ITEMS_PER_BATCH):
        sizes = np.asarray(table["length"])
        bins, offsets = best_fit_decreasing(sizes, capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)
        for name, values in dict(
            bin=first_bin + bins, offset=offsets, fill=fills[bins]
        ).items():
            table = table.append_column(name, pa.array(values))
        first_bin += len(fills)
        yield from table.to_batches()


def _chunk_documents(
    docs: Batches, tokenizer: Tokenizer, capacity: int, with_ids: bool
) -> Batches:
    for batch in docs:
        for batch_slice in slice_by_bytes(batch["text"]):
            ids, doc_offsets = tokenizer.encode(batch["text"][batch_slice])
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            offsets = np.append(doc_offsets[doc_idx] + chunk_idx * capacity, len(ids))
            columns = {
                "doc_id": batch["doc_id"][batch_slice].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view("<i4")
                )
            yield pa.record_batch(columns)


def _merge_level(bins: DataFrame, capacity: int, level: int, n_nodes: int) -> DataFrame:
    def merge(node: tuple[pa.Scalar], items: pa.Table) -> pa.Table:
        sorted_batches = items.sort_by("item").to_batches()
        return pa.Table.from_batches(
            _assign_bins(sorted_batches, capacity, level, node[0].as_py())
        )

    by_parent = bins.withColumn("node", col("node") % n_nodes).groupBy("node")
    schema = f"node bigint, item bigint, length bigint, {_PLACEMENT_SCHEMA}"
    return store(by_parent.applyInArrow(merge, schema))


def _resolve_placements(
    items: DataFrame, capacity: int, min_fill: int, fan_in: int, level: int
) -> DataFrame:
    """Recursively merge underfull bins and return items with their final ``bin`` and ``offset``."""
    is_underfull = col("fill") < min_fill
    node = shiftright(col("bin") % (1 << _LEVEL_SHIFT), _NODE_SHIFT)
    bins = items.filter(is_underfull & (col("offset") == 0)).select(node, "bin", "fill")
    bins = bins.toDF("node", "item", "length")
    by_length = (
        bins.groupBy("length").agg(count("*"), F.min("node"), F.max("node")).collect()
    )
    max_free = capacity - min((length for length, *_ in by_length), default=capacity)
    eligible = np.array(
        [row[1:] for row in by_length if row.length <= max_free], dtype=np.int64
    )
    # After best-fit packing, no two bins from the same node can be merged.
    if not len(eligible) or eligible[:, 1].min() == eligible[:, 2].max():
        return items
    n_children = int(eligible[:, 2].max()) + 1
    n_nodes = max(
        math.ceil(n_children / fan_in),
        math.ceil(eligible[:, 0].sum() / ITEMS_PER_BATCH),
    )
    if n_nodes >= n_children:
        return items
    merged = _merge_level(
        bins.filter(col("length") <= max_free), capacity, level + 1, n_nodes
    )
    bin_mapping = _resolve_placements(
        merged, capacity, min_fill, fan_in, level + 1
    ).selectExpr("item AS bin", "bin AS parent", "offset AS shift")
    remapped = items.filter(is_underfull).join(bin_mapping, "bin", "left")
    remapped = remapped.withColumns(
        {
            "bin": coalesce("parent", "bin"),
            "offset": expr("offset + coalesce(shift, 0)"),
        }
    )
    return items.filter(~is_underfull).union(remapped.select(items.columns))


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    fan_in: int = 8,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens using best fit.

    Only documents longer than ``capacity`` are split, into full chunks plus a remainder. Returns
    one row per chunk with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids`` (if
    ``with_ids``), ``sequence_id`` and ``offset``. Texts are read once and never shuffled. Only bins
    with a fill ratio below ``fill_threshold`` enter the merge tree, as one row each. Each tree node
    has ``fan_in`` children.

    Null or empty text yields one chunk containing the end-of-document token. Duplicate rows are
    packed separately, and null ids stay null. Other columns are ignored. Empty input produces empty
    output.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError("The capacity must be at least 1 and the fan-in at least 2")

    def pack_partition(batches: Batches) -> Batches:
        chunks = _chunk_documents(batches, tokenizer, capacity, with_ids)
        return _assign_bins(chunks, capacity, 0, TaskContext.get().partitionId())

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", ids array<int>" if with_ids else ""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    packed = store(map_batches(texts, pack_partition, f"{schema}, {_PLACEMENT_SCHEMA}"))
    merged = _resolve_placements(
        packed, capacity, math.ceil(fill_threshold * capacity), fan_in, 0
    )
    return merged.drop("fill").withColumnRenamed("bin", "sequence_id")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Group ``pack_documents`` output by sequence into ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        chunks.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
