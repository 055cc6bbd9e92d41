"""K-means over ``array<float>`` embeddings, with the same result under any partitioning."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aidmatch.operators.arrow import (
    Batches,
    map_batches,
    reduce_batches,
    round_half_up,
    sample_matrix,
    squared_norms,
    to_matrix,
    to_vectors,
)

logger = logging.getLogger(__name__)

SEED_ROWS_PER_CLUSTER = 256
_SEED = 7
_SEED_TRIALS = 6
_SCORES_PER_BATCH = 1 << 23


def centre_scores(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distances to the centres, minus each vector's own squared norm."""
    scores = (-2 * vectors) @ centres.T
    scores += squared_norms(centres)
    return scores


def iter_centre_scores(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``centre_scores`` in batches to bound memory use when there are many centres."""
    batch_size = max(1, _SCORES_PER_BATCH // len(centres))
    for start in range(0, len(vectors), batch_size):
        yield centre_scores(vectors[start : start + batch_size], centres)


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre."""
    score_batches = iter_centre_scores(vectors, centres)
    return np.concatenate([scores.argmin(axis=1) for scores in score_batches]).astype(
        np.int32
    )


def cluster_sums(
    vectors: np.ndarray, cluster_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row count and vector sum for each of ``k`` clusters."""
    sizes = np.bincount(cluster_ids, minlength=k)
    member_indices = np.split(
        np.argsort(cluster_ids, kind="stable"), np.cumsum(sizes)[:-1]
    )
    return sizes, np.array([vectors[indices].sum(axis=0) for indices in member_indices])


def _cluster_means(
    sizes: np.ndarray, sums: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean. Empty clusters keep their current centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def refine_on_sample(
    sample: np.ndarray, centres: np.ndarray, passes: int
) -> np.ndarray:
    """Refine the centres with ``passes`` iterations of Lloyd's algorithm on a sample."""
    for _ in range(passes):
        cluster_ids = nearest_centre(sample, centres)
        centres = _cluster_means(
            *cluster_sums(sample, cluster_ids, len(centres)), centres
        )
    return centres


def _kmeans_plus_plus(sample: np.ndarray, k: int) -> np.ndarray:
    """Select up to ``k`` distinct rows as initial centres using greedy k-means++."""
    rng = np.random.default_rng(_SEED)
    sq_norms = squared_norms(sample)[:, None]
    seed_indices = [rng.integers(len(sample))]
    min_sq_dists = squared_norms(sample - sample[seed_indices[0]])
    while len(seed_indices) < k and min_sq_dists.any():
        candidates = rng.choice(
            len(sample), _SEED_TRIALS, p=min_sq_dists / min_sq_dists.sum()
        )
        sq_dists = np.clip(
            centre_scores(sample, sample[candidates]) + sq_norms,
            0,
            min_sq_dists[:, None],
        )
        best = sq_dists.sum(axis=0).argmin()
        seed_indices.append(candidates[best])
        min_sq_dists = sq_dists[:, best]
    return np.unique(sample[seed_indices], axis=0)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with the ``means`` and ``sizes`` given by nearest-centre assignment."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the ``size`` and ``mean`` of each non-empty cluster."""
        cluster_ids = np.arange(len(self.sizes), dtype=np.int32)
        columns = {
            "cluster_id": cluster_ids,
            "size": self.sizes,
            "mean": to_vectors(self.means),
        }
        return spark.createDataFrame(pa.table(columns)).filter("size > 0").coalesce(1)

    def assign(self, vectors: DataFrame, key: str) -> DataFrame:
        """Return each vector's ``cluster_id`` and squared ``distance`` to that cluster's mean."""

        def assign_clusters(batches: Batches) -> Batches:
            for batch in batches:
                matrix = to_matrix(batch["embedding"], np.float64)
                cluster_ids = nearest_centre(matrix, self.centres)
                distances = round_half_up(
                    squared_norms(matrix - self.means[cluster_ids])
                )
                yield pa.record_batch(
                    {key: batch[key], "cluster_id": cluster_ids, "distance": distances}
                )

        schema = f"{key} {dict(vectors.dtypes)[key]}, cluster_id int, distance double"
        return map_batches(vectors.select(key, "embedding"), assign_clusters, schema)


def _run_lloyd_iteration(
    vectors: DataFrame, prev_centres: np.ndarray, centres: np.ndarray
) -> tuple:
    """Return the clustering for ``centres`` and the reassignment count since ``prev_centres``."""

    def summarise(batch: pa.RecordBatch) -> tuple:
        matrix = to_matrix(batch["embedding"], np.float64)
        cluster_ids = nearest_centre(matrix, centres)
        n_reassigned = np.count_nonzero(
            cluster_ids != nearest_centre(matrix, prev_centres)
        )
        return n_reassigned, *cluster_sums(matrix, cluster_ids, len(centres))

    n_reassigned, sizes, sums = reduce_batches(vectors.select("embedding"), summarise)
    return (
        Clustering(centres, _cluster_means(sizes, sums, centres), sizes),
        n_reassigned,
    )


def fit_kmeans(
    vectors: DataFrame, key: str, k: int, tolerance: float = 0.01, max_passes: int = 100
) -> Clustering:
    """Fit k-means, stopping once at most a ``tolerance`` fraction of vectors would be reassigned.

    Centres are initialized from a fixed-size sample, so few passes over the full table are needed.
    Each pass returns one sum per cluster without shuffling the vectors.
    """
    n_rows = vectors.count()
    if n_rows == 0:
        return Clustering(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0, dtype=np.int64)
        )
    sample = sample_matrix(vectors, key, n_rows, k * SEED_ROWS_PER_CLUSTER)
    centres = refine_on_sample(sample, _kmeans_plus_plus(sample, k), passes=12)
    clustering, _ = _run_lloyd_iteration(vectors, centres, centres)
    for _ in range(max_passes):
        next_clustering, n_reassigned = _run_lloyd_iteration(
            vectors, clustering.centres, clustering.means
        )
        if n_reassigned <= tolerance * n_rows:
            break
        clustering = next_clustering
    else:
        logger.warning("The clusters were still moving after %d passes", max_passes)
    return clustering
