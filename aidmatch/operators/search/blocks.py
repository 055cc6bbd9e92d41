"""Join queries and items in blocks of bounded size, without materializing every pair.

A *kernel* takes batches of queries and one block of items, and returns only the qualifying pairs.
There are three join strategies, selected by the measured size of the two sides:

* if the items are small, they are broadcast and the queries are never shuffled;
* if the queries are small, they are broadcast and the items are never shuffled;
* otherwise both are written once as blocks, and a cross join of the blocks assigns each task its
  *tiles*: pairs of a query block and an item block. This avoids shuffling each row once per tile.

A top-k kernel provides ``best_of``, which reduces a table of hits to the top-ranked ones. One task
then processes many item blocks in sequence, so shuffle volume does not grow with the block count.

If tasks can read the item blocks as files, ``scan_blocks`` avoids moving the queries: each task
scans all blocks for its own queries, in as many passes as the search needs.

If each row belongs to only a few tiles, ``partition_into_tiles`` shuffles it to just those.
"""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import accumulate, chain, groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from aidmatch import files
from aidmatch.functions.columns import array_literal
from aidmatch.operators.arrow import Batches, map_batches
from aidmatch.runtime import (
    materialize,
    new_scratch_path,
    repartition_for_compute,
    ship_package,
)

Kernel = Callable[[Batches, pa.Table], Batches]

MAX_TASKS = 200_000

# Target size of the query batches passed to a kernel.
_BATCH_BYTES = 8 << 20
# A JVM hash table of narrow rows takes up to this multiple of the raw data size.
_HASH_TABLE_GROWTH = 8
# For top-k kernels, the items are split across at most this many tasks per query partition.
_LANES = 3
# Approximate size of the file paths for one block's worth of items.
_PATH_BYTES = 512


@dataclass(frozen=True)
class SearchSettings:
    """Sizes that steer a search. Each can be set as ``spark.aidmatch.search.<name>``."""

    # Maximum size of a broadcast side. Each Python worker uses about three times this much memory.
    broadcast_bytes: int = 128 << 20
    # Target size of one query or item block.
    block_bytes: int = 64 << 20
    # Minimum item count at which an exact search clusters items into cells and prunes distant ones.
    pruning_rows: int = 30_000

    @classmethod
    def of(cls, spark: SparkSession) -> SearchSettings:
        """Read the settings from the session configuration."""
        prefix = "spark.aidmatch.search."
        return cls(
            *(int(spark.conf.get(prefix + f.name, str(f.default))) for f in fields(cls))
        )


def _estimate_value_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return octet_length(field.name)
    if not isinstance(data_type, ArrayType):
        return lit(8 * len(data_type) if isinstance(data_type, StructType) else 0)
    length = array_size(field.name).cast("long")
    if isinstance(data_type.elementType, StringType):
        return 4 * length + octet_length(array_join(field.name, ""))
    return length * (4 if isinstance(data_type.elementType, FloatType) else 8)


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = (coalesce(_estimate_value_bytes(field), lit(0)) for field in df.schema)
    return sum(sizes, lit(8 * len(df.columns)).cast("long"))


class JoinSide:
    """One side of a join, with size statistics computed once.

    An optional ``shard`` column, zero-based and of bounded cardinality, restricts tiles to queries
    and items in the same shard. The DataFrame is read again later, so it should be cheap to scan.
    """

    def __init__(self, df: DataFrame):
        self.rows = df
        self.settings = SearchSettings.of(df.sparkSession)
        self.shard = col("shard") if "shard" in df.columns else lit(0)
        stats_df = df.groupBy(self.shard.alias("shard")).agg(
            count("*"), F.sum(_estimate_row_bytes(df))
        )
        shard_stats = stats_df.collect()
        self.n_rows = sum(n_rows for _, n_rows, _ in shard_stats)
        self.shard_bytes = {shard: n_bytes for shard, _, n_bytes in shard_stats}
        self._shared: Broadcast[pa.Table] | None = None
        self._blocks: DataFrame | None = None
        self._files: Broadcast[pa.Table] | None = None

    @property
    def n_bytes(self) -> int:
        """Estimated total size in bytes."""
        return sum(self.shard_bytes.values())

    @property
    def is_small(self) -> bool:
        """Whether this side is within the broadcast threshold."""
        return self.n_bytes <= self.settings.broadcast_bytes

    @property
    def is_tiny(self) -> bool:
        """Whether this side is small enough for a broadcast hash join, assuming narrow rows."""
        return self.n_bytes * _HASH_TABLE_GROWTH <= self.settings.broadcast_bytes

    @property
    def can_be_swept(self) -> bool:
        """Whether tasks can read the blocks as files and the file list can be broadcast."""
        spark = self.rows.sparkSession
        can_broadcast_paths = (
            self.n_blocks() * _PATH_BYTES <= self.settings.broadcast_bytes
        )
        return (
            can_broadcast_paths
            and _mounted(spark, new_scratch_path(spark, lasting=True)) is not None
        )

    def with_rows(self, df: DataFrame, added_bytes: int = 0) -> JoinSide:
        """Return an unsharded copy for ``df``, reusing statistics after a column-only change."""
        side = copy.copy(self)
        side.rows, side.shard_bytes = df, {0: self.n_bytes + added_bytes}
        side._shared = side._blocks = side._files = None
        return side

    def spread(self, key: str) -> DataFrame:
        """Repartition a small side to use all cores. A large side already has enough partitions."""
        return repartition_for_compute(self.rows, key) if self.is_small else self.rows

    def n_blocks(self, shard: int = 0) -> int:
        """Return the number of blocks needed for a shard."""
        return math.ceil(self.shard_bytes.get(shard, 1) / self.settings.block_bytes)

    def broadcast(self) -> Broadcast[pa.Table]:
        """Broadcast the rows as an Arrow table, reusing the broadcast on later calls."""
        if not self.is_small:
            raise ValueError("This side of the join is too large to broadcast")
        if self._shared is None:
            self._shared = self.rows.sparkSession.sparkContext.broadcast(
                self.rows.toArrow()
            )
        return self._shared

    def blocks(self) -> DataFrame:
        """Return the items as evenly sized ``stored_blocks``, writing them on the first call."""
        if self._blocks is None:
            # Use one extra partition so that none overflows into a tiny trailing block.
            balanced_df = self.rows.repartition(
                self.n_blocks() + 1, xxhash64("item_id")
            )
            self._blocks = stored_blocks(balanced_df, lasting=True)
        return self._blocks

    def block_files(self) -> Broadcast[pa.Table]:
        """Broadcast the list of the items' ``stored_blocks``, written once without a shuffle."""
        if not self.can_be_swept:
            raise ValueError("Tasks cannot be given this side of the join as files")
        if self._files is None:
            blocks = stored_blocks(
                self.rows.coalesce(2 * self.n_blocks()), lasting=True
            )
            self._files = self.rows.sparkSession.sparkContext.broadcast(
                blocks.toArrow()
            )
        return self._files


def join_small_items(
    queries: DataFrame, items: JoinSide, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast all items and run the kernel on each query partition. Results need no merging."""
    items_bc = items.broadcast()
    return map_batches(
        queries,
        lambda batches: kernel(batches, items_bc.value) if len(items_bc.value) else (),
        schema,
    )


def coalesce_batches(batches: Batches, n_bytes: int) -> Iterator[pa.Table]:
    """Combine batches into tables of approximately ``n_bytes``."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= n_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _rebatch_evenly(batches: Batches) -> Batches:
    for table in coalesce_batches(filter(len, batches), _BATCH_BYTES):
        yield from table.combine_chunks().to_batches()


def join_small_queries(
    queries: JoinSide, items: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Broadcast the queries and run the kernel once per item block."""
    queries_bc = queries.broadcast()
    block_bytes = queries.settings.block_bytes

    def join_partition(batches: Batches) -> Batches:
        for block in coalesce_batches(batches, block_bytes):
            yield from kernel(_rebatch_evenly(queries_bc.value.to_batches()), block)

    return map_batches(
        items if queries.n_rows else items.limit(0), join_partition, schema
    )


def _mounted(spark: SparkSession, path: str) -> Path | None:
    """Resolve a shared path to a locally mounted one, or None if only Spark can access it."""
    scheme, _, name = files.qualify_path(spark, path).partition(":")
    return Path("/", name.lstrip("/")) if scheme == "file" else None


def _serialize_block(content: pa.Buffer, block_dir: Path | None) -> pa.RecordBatch:
    """Return a row with the block's file path, or its inline content if ``block_dir`` is None.

    Retries are safe: each task attempt uses unique file names, and only committed rows are read.
    """
    name = uuid.uuid4().hex
    if block_dir is None:
        return pa.record_batch({"name": [name], "content": [content.to_pybytes()]})
    block_dir.mkdir(parents=True, exist_ok=True)
    (block_dir / name).write_bytes(content)
    return pa.record_batch(
        {"name": [str(block_dir / name)], "content": pa.nulls(1, pa.binary())}
    )


def _deserialize_block(name: pa.StringScalar, content: pa.BinaryScalar) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    source = (
        pa.BufferReader(content.as_buffer())
        if content.is_valid
        else pa.OSFile(name.as_py())
    )
    with source:
        yield from pa.ipc.open_stream(source, options=options)


def stored_blocks(
    df: DataFrame, prepare: Callable[[Batches], Batches] = iter, lasting: bool = False
) -> DataFrame:
    """Store ``df`` as blocks of compressed Arrow streams and return one row per block.

    If the shared directory is mounted, ``name`` is the path of the block's file, which a task reads
    much faster than the JVM could transfer it. Otherwise the block is stored inline in ``content``.
    """
    spark = df.sparkSession
    block_bytes = SearchSettings.of(spark).block_bytes
    block_dir = _mounted(spark, new_scratch_path(spark, lasting))

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * block_bytes // (16 * batch.nbytes))
            yield from (
                batch.slice(offset, step) for offset in range(0, len(batch), step)
            )

    def write_blocks(batches: Batches) -> Batches:
        chunks = iter(prepare(split_batches(batches)))
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for first in chunks:
            sink, bytes_written = pa.BufferOutputStream(), 0
            with pa.ipc.new_stream(sink, first.schema, options=options) as writer:
                for chunk in chain([first], chunks):
                    writer.write_batch(chunk)
                    if (bytes_written := bytes_written + chunk.nbytes) >= block_bytes:
                        break
            yield _serialize_block(sink.getvalue(), block_dir)

    return materialize(map_batches(df, write_blocks, "name string, content binary"))


def _select_all_queries(batches: Batches, items: pa.Table) -> Batches:
    return batches


def _search_block(
    kernel: Kernel, choose: Kernel, query_batches: Batches, item_batches: Batches
) -> Batches:
    items = pa.Table.from_batches(item_batches)
    selected_batches = _rebatch_evenly(choose(query_batches, items))
    for first in selected_batches:
        yield from kernel(chain([first], selected_batches), items)


@dataclass(frozen=True)
class BlockScan:
    """One pass over all item blocks.

    ``prepare`` transforms the queries before the pass, and ``choose`` filters them for each block.
    """

    kernel: Kernel
    prepare: Callable[[Batches], Batches] = iter
    choose: Kernel = _select_all_queries


def _run_scans(
    queries: pa.Table, blocks: pa.Table, scans: Sequence[BlockScan]
) -> Batches:
    for scan_index, scan in enumerate(scans):
        kernel, top_batches = scan.kernel, []
        queries = pa.Table.from_batches(scan.prepare(queries.to_batches()))
        for block in zip(*blocks.columns):
            hits = _search_block(
                kernel, scan.choose, queries.to_batches(), _deserialize_block(*block)
            )
            if not kernel.best_of:
                yield from hits
            elif hit_batches := list(filter(len, hits)):
                top_hits = kernel.best_of(
                    pa.Table.from_batches(top_batches + hit_batches)
                )
                top_batches = top_hits.to_batches()
                if scan_index == 0:
                    queries = kernel.within_kth(queries, top_hits)
            pa.default_memory_pool().release_unused()
    yield from top_batches


def scan_blocks(
    queries: JoinSide, items: JoinSide, scans: Sequence[BlockScan], schema: str
) -> DataFrame:
    """Run the scans and return the last one's hits, without storing or shuffling the queries.

    A task holds two query blocks and one item block at a time. For top-k kernels, hits from the
    first scan tighten each query's search radius through the kernel's ``within_kth``.
    """
    blocks = items.block_files()
    n_bytes = 2 * queries.settings.block_bytes

    def join_partition(batches: Batches) -> Batches:
        for query_table in coalesce_batches(batches, n_bytes):
            yield from _run_scans(query_table, blocks.value, scans)

    return map_batches(queries.rows, join_partition, schema)


def join_blocks(
    queries: JoinSide,
    item_blocks: DataFrame,
    kernel: Kernel,
    schema: str,
    prepare: Callable[[Batches], Batches] = iter,
    choose: Kernel = _select_all_queries,
) -> DataFrame:
    """Run the kernel on the cross join of query blocks and item blocks from ``stored_blocks``.

    Tasks read blocks directly from storage, so each side is written once regardless of tile count.
    ``prepare`` transforms the queries before they are stored, and ``choose`` filters them per tile.
    """
    best_of = getattr(kernel, "best_of", None)

    def search_tiles(tiles: Iterator[tuple[pa.Scalar, ...]]) -> Batches:
        first = next(tiles)
        query_batches = (
            batch
            for tile in chain([first], tiles)
            for batch in _deserialize_block(*tile[2:])
        )
        return _search_block(
            kernel, choose, query_batches, _deserialize_block(*first[:2])
        )

    def join_partition(batches: Batches) -> Batches:
        tiles = (tile for batch in batches for tile in zip(*batch.columns))
        top_batches = []
        # Group consecutive tiles by item block so that the block is prepared only once.
        for _, tile_group in groupby(tiles, lambda tile: tile[0].as_py()):
            if not best_of:
                yield from search_tiles(tile_group)
            elif hits := list(filter(len, search_tiles(tile_group))):
                top_batches = (
                    best_of(pa.Table.from_batches(top_batches + hits)).to_batches()
                    if top_batches
                    else hits
                )
            pa.default_memory_pool().release_unused()
        yield from top_batches

    cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    query_blocks = stored_blocks(
        queries.rows.coalesce(max(queries.n_blocks(), cores)), prepare
    )
    # Despite its name, this hint causes no shuffle: each task reads one partition of each side.
    renamed_blocks = query_blocks.toDF("query_name", "query_content").hint(
        "shuffle_replicate_nl"
    )
    item_partitions = item_blocks.coalesce(_LANES) if best_of else item_blocks
    return map_batches(
        item_partitions.crossJoin(renamed_blocks), join_partition, schema
    )


@dataclass(frozen=True)
class Tiles:
    """Queries and items, with each row replicated for every ``tile`` it belongs to."""

    queries: DataFrame
    items: DataFrame
    n_tiles: int

    def join(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run the kernel once for each tile."""
        query_columns = self.queries.columns
        item_columns = self.items.columns

        def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, items = [], []
            for batch in batches:
                queries.append(
                    batch.select(query_columns).filter(pc.is_valid(batch["query_id"]))
                )
                items.append(
                    batch.select(item_columns).filter(pc.is_valid(batch["item_id"]))
                )
            if any(map(len, queries)) and any(map(len, items)):
                yield from kernel(
                    _rebatch_evenly(queries), pa.Table.from_batches(items)
                )

        ship_package(self.queries.sparkSession)
        n_tasks = max(1, min(self.n_tiles, MAX_TASKS))
        return (
            self.queries.unionByName(self.items, allowMissingColumns=True)
            .withColumn("task", pmod("tile", lit(n_tasks)).cast("int"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
            .applyInArrow(join_tile, schema)
        )


def _grid_shapes(queries: JoinSide, items: JoinSide) -> list[tuple[int, int]]:
    """Return the query and item block counts per shard, or (0, 0) where either side is empty."""
    block_bytes = items.settings.block_bytes
    shapes = [(0, 0)] * (max([0, *queries.shard_bytes, *items.shard_bytes]) + 1)
    common_shards = items.shard_bytes.keys() & queries.shard_bytes.keys()
    item_blocks = {shard: items.n_blocks(shard) for shard in common_shards}
    # Shrink query blocks until each core has two tiles, with a minimum size so that replicating
    # the items does not cost more than the comparisons.
    cores = items.rows.sparkSession.sparkContext.defaultParallelism
    shuffle_bytes = sum(
        queries.shard_bytes[shard] * n for shard, n in item_blocks.items()
    )
    query_block_bytes = min(
        block_bytes, max(block_bytes / 8, shuffle_bytes / (2 * cores))
    )
    for shard, n_blocks in item_blocks.items():
        shapes[shard] = (
            math.ceil(queries.shard_bytes[shard] / query_block_bytes),
            n_blocks,
        )
    return shapes


def estimate_tile_shuffle_bytes(queries: JoinSide, items: JoinSide) -> int:
    """Estimate the number of bytes that ``partition_into_tiles`` would shuffle."""
    return sum(
        width * queries.shard_bytes.get(shard, 0)
        + height * items.shard_bytes.get(shard, 0)
        for shard, (height, width) in enumerate(_grid_shapes(queries, items))
    )


def partition_into_tiles(queries: JoinSide, items: JoinSide) -> Tiles:
    """Partition each shard into a grid of tiles, sized to both of its sides to handle skew.

    Tiles are numbered in row-major order. Each query is replicated across one grid row, and each
    item across one grid column.
    """
    shapes = _grid_shapes(queries, items)
    offsets = [0, *accumulate(height * width for height, width in shapes)]

    def lookup_grid(side: JoinSide) -> list[Column]:
        return [
            array_literal(values, "bigint")[side.shard]
            for values in (offsets, *zip(*shapes))
        ]

    def replicate(
        side: JoinSide, first: Column, step: Column, n_copies: Column
    ) -> DataFrame:
        tiles = sequence(first, first + step * (n_copies - 1), step)
        return side.rows.withColumn("tile", explode(when(n_copies > 0, tiles))).drop(
            "shard"
        )

    offset, height, width = lookup_grid(queries)
    grid_row = pmod(F.hash("query_id"), height)
    tiled_queries = replicate(queries, offset + grid_row * width, lit(1), width)
    offset, height, width = lookup_grid(items)
    grid_column = pmod(F.hash("item_id"), width)
    tiled_items = replicate(items, offset + grid_column, width, height)
    return Tiles(tiled_queries, tiled_items, offsets[-1])


def join_large_items(
    queries: JoinSide, items: JoinSide, kernel: Kernel, schema: str
) -> DataFrame:
    """Run the kernel on each item block. The caller must merge the partial results."""
    if queries.is_small:
        return join_small_queries(queries, items.rows, kernel, schema)
    return join_blocks(queries, items.blocks(), kernel, schema)


def block_join(
    queries: DataFrame,
    items: JoinSide,
    kernel: Kernel,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Search all items for every query. ``merge`` combines results from multiple item blocks."""
    if items.is_small:
        return join_small_items(queries, items, kernel, schema)
    return merge(
        join_large_items(JoinSide(materialize(queries)), items, kernel, schema)
    )
