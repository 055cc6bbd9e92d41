"""A persisted inverted-file (IVF) index in which each query probes only its nearest cells."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from aidmatch import files
from aidmatch.models.kmeans import iter_centre_scores
from aidmatch.operators.arrow import hash_sample, to_matrix, to_vectors
from aidmatch.operators.search.cells import (
    count_items_per_cell,
    fit_centroids,
    sort_into_cells,
)
from aidmatch.operators.search.exact import ExactSearch, drop_excess_duplicates
from aidmatch.operators.search.kernel import SearchRule
from aidmatch.operators.search.scoped import CellSearch
from aidmatch.runtime import materialize, ship_package
from aidmatch.sources.tables import store

# Caps the centroid broadcast at 200 MB for 384 dimensions. Four billion items reach this limit.
MAX_CELLS = 65_536
TUNING_QUERIES = 512


def _tune_probe_count(
    items: DataFrame,
    centroids: np.ndarray,
    queries: DataFrame,
    rule: SearchRule,
    recall: float,
) -> int:
    """Return the number of cells to probe to reach the target recall on a sample of queries."""
    sample = materialize(
        hash_sample(queries, "query_id", queries.count(), TUNING_QUERIES)
    )
    hits = ExactSearch(items.drop("cell"), "item_id", rule).search(sample, "query_id")
    hit_cells = items.select("item_id", "cell").join(broadcast(hits), "item_id")
    ground_truth = (
        hit_cells.join(sample, "query_id").select("embedding", "cell").toArrow()
    )
    if len(ground_truth) == 0:
        return len(centroids)
    score_chunks = iter_centre_scores(
        to_matrix(ground_truth["embedding"], np.float64), centroids
    )
    scores = (row for chunk in score_chunks for row in chunk)
    cell_ranks = [
        (row <= row[cell]).sum()
        for row, cell in zip(scores, ground_truth["cell"].to_pylist())
    ]
    return int(np.quantile(cell_ranks, recall, method="higher"))


class ApproximateIndex:
    """An IVF index that stores items sorted by cell, the centroids and the probe count.

    Queries need a ``query_id`` and items an ``item_id``. Both need a valid ``embedding``.
    """

    def __init__(self, spark: SparkSession, index_dir: str):
        metadata = files.read_arrays(spark, f"{index_dir}/cells.npz")
        self.spark = spark
        self.centres = metadata["centres"]
        self.sizes = metadata["sizes"]
        self.n_probes = int(metadata["n_probes"])
        self.max_k = int(metadata["max_k"])
        items = spark.read.schema(str(metadata["schema"])).parquet(f"{index_dir}/items")
        self._cells = CellSearch(items, len(self.centres))

    @classmethod
    def build(
        cls,
        items: DataFrame,
        index_dir: str,
        rule: SearchRule,
        typical_queries: DataFrame,
        recall: float = 0.97,
    ) -> ApproximateIndex:
        """Build and persist an index tuned to approximately ``recall`` on ``typical_queries``.

        The probe count is calibrated against an exact search on a sample of the queries, so
        poorly clustered data gets more probes instead of lower recall.
        """
        items = materialize(drop_excess_duplicates(items, rule.k))
        n_rows = items.count()
        centroids = (
            fit_centroids(items, n_rows, MAX_CELLS) if n_rows else np.empty((0, 0))
        )
        stored_items = store(sort_into_cells(items, centroids), f"{index_dir}/items")
        files.write_arrays(
            items.sparkSession,
            f"{index_dir}/cells.npz",
            centres=centroids,
            sizes=count_items_per_cell(stored_items, len(centroids)),
            n_probes=_tune_probe_count(
                stored_items, centroids, typical_queries, rule, recall
            ),
            max_k=rule.k,
            schema=stored_items.schema.toDDL(),
        )
        return cls(items.sparkSession, index_dir)

    def search(self, queries: DataFrame, rule: SearchRule) -> DataFrame:
        """Return each query's ``rule.k`` nearest items in probed cells, with exact distances."""
        if not rule.k or rule.k > self.max_k:
            raise ValueError(
                f"This index was built for searches of 1 to {self.max_k} neighbours"
            )
        routed_queries = (
            self._with_cells(queries, rule.k) if len(self.centres) else queries
        )
        return self._cells.search(routed_queries, rule)

    @cached_property
    def _occupied(self) -> Broadcast[tuple[np.ndarray, np.ndarray]]:
        cells = np.flatnonzero(self.sizes).astype(np.int32)
        return self.spark.sparkContext.broadcast((cells, self.centres[cells]))

    def _with_cells(self, queries: DataFrame, k: int) -> DataFrame:
        """Add the ``cells`` to probe, enough to exceed k items even with the smallest cells."""
        nonempty_cells = self._occupied
        sizes = np.sort(self.sizes[self.sizes > 0])
        min_probes = 1 + np.searchsorted(np.cumsum(sizes), k + 1)
        n_cells = min(len(sizes), max(self.n_probes, min_probes))
        ship_package(self.spark)

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            cells, centroids = nonempty_cells.value
            score_chunks = iter_centre_scores(to_matrix(vectors, np.float64), centroids)
            nearest = [
                cells[scores.argpartition(n_cells - 1)[:, :n_cells]]
                for scores in score_chunks
            ]
            return to_vectors(np.concatenate(nearest))

        return queries.withColumn("cells", find_nearest_cells("embedding"))
