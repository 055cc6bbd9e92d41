"""Classify embeddings using linear discriminant analysis.

After whitening by the within-class covariance, the most likely label is the one with the nearest
class mean. The class means stay in a DataFrame and are searched like any other index, so there is
no limit on the number of labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from aidmatch.models.kmeans import cluster_sums
from aidmatch.models.projections import LinearMap, compute_moments
from aidmatch.operators.arrow import (
    Batches,
    map_batches,
    reduce_batches,
    to_matrix,
    to_vectors,
)
from aidmatch.operators.search.exact import knn_join
from aidmatch.runtime import materialize

# Regularization: this fraction of the mean variance is added in every direction, to avoid
# overweighting directions in which a small training set happens to have no variance.
SHRINKAGE = 1.0


def compute_label_means(examples: DataFrame) -> DataFrame:
    """Return the example count ``n`` and mean ``embedding`` for each string ``label``."""

    def sum_by_label(batches: Batches) -> Batches:
        for batch in batches:
            labels = batch["label"].dictionary_encode()
            vectors = to_matrix(batch["embedding"], np.float64)
            sizes, sums = cluster_sums(
                vectors, labels.indices.to_numpy(), len(labels.dictionary)
            )
            yield pa.record_batch(
                {"label": labels.dictionary, "n": sizes, "sums": to_vectors(sums)}
            )

    schema = "label string, n bigint, sums array<double>"
    elements = sort_array(collect_list(struct("pos", "mean")))
    return (
        map_batches(examples.select("label", "embedding"), sum_by_label, schema)
        .select("label", "n", posexplode("sums"))
        .groupBy("label", "pos")
        .agg(F.sum("n").alias("n"), (F.sum("col") / F.sum("n")).alias("mean"))
        .groupBy("label", "n")
        .agg(elements["mean"].alias("embedding"))
    )


def _fit_whitening(examples: DataFrame, means: DataFrame, width: int) -> LinearMap:
    moments = compute_moments(examples, width)

    def compute_between_scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = to_matrix(batch["embedding"], np.float64) - moments.mean
        return centred.T @ (centred * batch["n"].to_numpy()[:, None])

    regularization = SHRINKAGE * np.trace(moments.scatter) / width
    if regularization == 0:
        return LinearMap(np.eye(width), moments.mean)
    within_scatter = moments.scatter - reduce_batches(
        means, compute_between_scatter, np.add
    )
    eigenvalues, eigenvectors = np.linalg.eigh(within_scatter)
    std_devs = np.sqrt((eigenvalues.clip(0) + regularization) / moments.n_rows)
    return LinearMap((eigenvectors / std_devs).T, moments.mean)


def classify(examples: DataFrame, df: DataFrame, key: str, width: int) -> DataFrame:
    """Return each row's key and predicted ``label``, or no rows if ``examples`` is empty."""
    means = materialize(compute_label_means(examples))
    whitened = _fit_whitening(examples, means, width).apply("embedding")
    embedding = whitened.cast("array<float>").alias("embedding")
    centroids = materialize(means.select("label", embedding))
    return knn_join(df.select(key, embedding), centroids, 1, key, "label").select(
        key, "label"
    )
