"""A quantised vector index that stores a compact code for each vector.

Each code holds the vector's norm and its quantised direction in the PCA basis. Components with
higher variance get more bits (Brandt, "Transform coding for fast approximate nearest neighbor
search", CVPR 2010). Vectors stay encoded when stored, shuffled and broadcast; tasks decode them
in batches.

A large index is partitioned into cells, and a query scans only cells that could contain a hit.
Cells are derived from the decoded vectors, so they affect neither the code size nor the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from aidmatch import files
from aidmatch.models.projections import compute_moments, normalize_rows
from aidmatch.operators.arrow import Batches, to_matrix, to_vectors
from aidmatch.operators.search.blocks import (
    SearchSettings,
    JoinSide,
    block_join,
    coalesce_batches,
)
from aidmatch.operators.search.cells import (
    RadiusCellsRoute,
    Route,
    count_items_per_cell,
    fit_centroids,
    sort_into_cells,
)
from aidmatch.operators.search.exact import (
    MAX_CELLS,
    CellIndex,
    build_hits_schema,
    merge_hits,
    with_max_radius,
)
from aidmatch.operators.search.kernel import (
    TIE_MARGIN,
    NearestKernel,
    SearchRule,
    get_offsets_in_runs,
)
from aidmatch.runtime import materialize, ship_package

# Optimal uniform quantiser step sizes for a standard normal variable, for 0 to 8 bits.
_GAUSSIAN_STEP_SIZES = np.array(
    [1, 1.596, 0.996, 0.586, 0.335, 0.188, 0.104, 0.057, 0.031]
)
_MAX_BITS = len(_GAUSSIAN_STEP_SIZES) - 1
_NORM_DTYPE = np.dtype("<f4")
_DECODE_BATCH_SIZE = 16_384
# Codes are decoded once per query batch of this size, which fits all of a tile's queries.
_QUERY_BYTES = 96 << 20


@dataclass(frozen=True)
class VectorCodec:
    """Encodes and decodes vectors. The codec's size depends only on the vector dimension."""

    mean: np.ndarray
    axes: np.ndarray
    bits: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dim: int, code_bytes: int) -> VectorCodec:
        """Fit a codec by greedy bit allocation. Each bit divides a component's error by four."""
        moments = compute_moments(vectors, dim, normalise=True)
        variances, axes = moments.principal_axes()
        variances = variances.clip(1e-18)
        gains = variances[:, None] / 4.0 ** np.arange(_MAX_BITS)
        top_indices = np.argsort(-gains.ravel(), kind="stable")[
            : 8 * (code_bytes - _NORM_DTYPE.itemsize)
        ]
        bits = np.bincount(top_indices // _MAX_BITS)
        steps = np.sqrt(variances[: len(bits)]) * _GAUSSIAN_STEP_SIZES[bits]
        return cls(moments.mean, axes[: len(bits)], bits, steps)

    @property
    def _bits_in_use(self) -> np.ndarray:
        return (np.arange(8) >= 8 - self.bits[:, None]).ravel()

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes."""
        scaled = (normalize_rows(vectors) - self.mean) @ self.axes.T / self.steps
        levels = (
            np.floor(scaled + 2 ** (self.bits - 1))
            .clip(0, 2**self.bits - 1)
            .astype(np.uint8)
        )
        packed = np.packbits(
            np.unpackbits(levels, axis=1)[:, self._bits_in_use], axis=1
        )
        norms = np.linalg.norm(vectors, axis=1, keepdims=True).clip(
            0, np.finfo(_NORM_DTYPE).max
        )
        return np.hstack([norms.astype(_NORM_DTYPE).view(np.uint8), packed])

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        norms, packed = np.hsplit(codes, [_NORM_DTYPE.itemsize])
        unpacked = np.zeros((len(codes), 8 * len(self.bits)), dtype=np.uint8)
        unpacked[:, self._bits_in_use] = np.unpackbits(packed, axis=1)
        scaled = np.packbits(unpacked, axis=1) + 0.5 - 2 ** (self.bits - 1)
        directions = normalize_rows((scaled * self.steps) @ self.axes + self.mean)
        return (directions * norms.copy().view(_NORM_DTYPE)).astype(np.float32)

    def decode_column(self, codes: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Decode an Arrow column of binary codes into vectors."""
        flat_codes = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8)
        return to_vectors(self.decode(flat_codes.reshape(len(codes), -1)))


@dataclass(frozen=True)
class _DecodingKernel:
    """A ``NearestKernel`` for items that have a ``code`` instead of an embedding."""

    codec: VectorCodec
    rule: SearchRule
    routes: Sequence[Broadcast[Route]]

    def _decoded(self, items: pa.Table) -> pa.Table:
        vectors = self.codec.decode_column(items["code"])
        return items.drop_columns("code").append_column("embedding", vectors)

    def _hits(
        self, queries: pa.Table, items: pa.Table, routes: Sequence
    ) -> pa.RecordBatch | None:
        """Return each query's top-k hits, or None if the routes select none of the items."""
        kernel = NearestKernel(self.rule, routes)
        batches = queries.to_batches()
        chunks = (
            items.slice(i, _DECODE_BATCH_SIZE)
            for i in range(0, len(items), _DECODE_BATCH_SIZE)
        )
        hit_batches = [
            hits for chunk in chunks for hits in kernel(batches, self._decoded(chunk))
        ]
        if not hit_batches:
            return None
        sort_keys = [
            (name, "ascending") for name in ("query_id", "distance", "item_id")
        ]
        hits = pa.concat_batches(hit_batches).sort_by(sort_keys)
        ranks = get_offsets_in_runs(np.asarray(hits["query_id"])).astype(np.int32) + 1
        return hits.set_column(1, "hit_rank", pa.array(ranks)).filter(
            ranks <= self.rule.k
        )

    def _with_reach(self, queries: pa.Table, hits: pa.RecordBatch) -> pa.Table:
        """Limit each query's search radius (``reach``) to its k-th hit's distance, if any."""
        kth_hits = hits.filter(pc.equal(hits["hit_rank"], self.rule.k))
        indices = pc.index_in(
            queries["query_id"].combine_chunks(), kth_hits["query_id"]
        )
        radii = pc.add(kth_hits["distance"].take(indices), TIE_MARGIN).fill_null(
            math.inf
        )
        return queries.drop_columns("reach").append_column("reach", radii)

    def __call__(self, batches: Batches, items: pa.Table) -> Batches:
        items = items.sort_by("cell") if self.routes else items
        for queries in coalesce_batches(batches, _QUERY_BYTES):
            # Codes are decoded in chunks, so a route must scan every chunk before its hits can
            # bound the next route's search radius.
            for route in self.routes[:-1]:
                queries = self._with_reach(queries, self._hits(queries, items, [route]))
            if hits := self._hits(queries, items, self.routes[-1:]):
                yield hits


def _cluster_codes_by_cell(
    codes: DataFrame, n_rows: int, codec: VectorCodec, path: str
) -> DataFrame:
    """Assign each code a ``cell``, sort by it, and write the cell metadata to ``path``."""

    @arrow_udf("array<float>")
    def decode_udf(values: pa.Array) -> pa.Array:
        return codec.decode_column(values)

    vectors = codes.withColumn("embedding", decode_udf("code"))
    centroids = fit_centroids(vectors, n_rows, MAX_CELLS)
    clustered = materialize(sort_into_cells(vectors, centroids).drop("embedding"))
    radius_route = RadiusCellsRoute.measure(
        clustered.withColumn("embedding", decode_udf("code")), centroids
    )
    sizes = count_items_per_cell(clustered, len(centroids))
    files.write_arrays(codes.sparkSession, path, sizes=sizes, **asdict(radius_route))
    return clustered


class CompactIndex:
    """Persisted codes and their codec. Queries are keyed by ``query_id``, items by ``item_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.codec = VectorCodec(**files.read_arrays(spark, f"{folder}/codec.npz"))
        self.codes = spark.read.parquet(f"{folder}/codes")
        self._cells: tuple[np.ndarray, RadiusCellsRoute] | None = None
        if "cell" in self.codes.columns:
            metadata = files.read_arrays(spark, f"{folder}/cells.npz")
            self._cells = metadata.pop("sizes"), RadiusCellsRoute(**metadata)

    @classmethod
    def build(
        cls, items: DataFrame, folder: str, dim: int, code_bytes: int
    ) -> CompactIndex:
        """Build and save an index that encodes each embedding in at most ``code_bytes`` bytes."""
        spark = items.sparkSession
        codec = VectorCodec.fit(items, dim, code_bytes)
        ship_package(spark)

        @arrow_udf("binary")
        def encode_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, codec.encode(to_matrix(vectors, np.float64))), pa.binary()
            )

        codes = items.select("item_id", encode_udf("embedding").alias("code"))
        if (n_rows := items.count()) >= max(SearchSettings.of(spark).pruning_rows, 1):
            codes = _cluster_codes_by_cell(
                materialize(codes), n_rows, codec, f"{folder}/cells.npz"
            )
        codes.write.mode("overwrite").parquet(f"{folder}/codes")
        files.write_arrays(spark, f"{folder}/codec.npz", **asdict(codec))
        return cls(spark, folder)

    @property
    def code_bytes(self) -> int:
        """The size of each code in bytes."""
        return _NORM_DTYPE.itemsize + int(self.codec.bits.sum()) // 8

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's ``k`` nearest items, with ``distance`` estimated from the codes."""
        rule = SearchRule(k=k)
        kernel_factory = partial(_DecodingKernel, self.codec)
        schema = build_hits_schema(queries, self.codes, rule)
        if self._cells:
            index = CellIndex.of(self.codes, *self._cells, k)
            query_side = with_max_radius(materialize(queries), rule)
            return index.search(query_side, rule, kernel_factory, schema)
        merge = partial(merge_hits, rule=rule)
        return block_join(
            queries, JoinSide(self.codes), kernel_factory(rule, []), schema, merge
        )
