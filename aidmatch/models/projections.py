"""Linear transformations of embeddings, each fitted from a single-pass aggregation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from aidmatch import files
from aidmatch.operators.arrow import reduce_batches, to_matrix, to_vectors
from aidmatch.runtime import ship_package


@dataclass(frozen=True)
class LinearMap:
    """Maps a vector ``x`` to ``matrix @ (x - origin)``."""

    matrix: np.ndarray
    origin: np.ndarray

    def apply(self, vector: Column | str) -> Column:
        """The image of a usable vector, as ``array<double>``."""
        ship_package(SparkSession.active())

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return to_vectors(
                (to_matrix(vectors, np.float64) - self.origin) @ self.matrix.T
            )

        return project.asNondeterministic()(vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the map to a single file."""
        files.write_arrays(spark, path, matrix=self.matrix, origin=self.origin)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearMap:
        """Load a saved map."""
        return cls(**files.read_arrays(spark, path))


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of vectors."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows."""
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    def merge(self, other: Moments) -> Moments:
        """Combine moments, avoiding the catastrophic cancellation of raw sums of squares."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        mean = self.mean + delta * (other.n_rows / n_rows)
        return Moments(n_rows, mean, self.scatter + other.scatter + between_scatter)

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the variances in descending order and their unit eigenvectors as rows."""
        variances, eigenvectors = np.linalg.eigh(self.scatter / max(self.n_rows, 1))
        return variances[::-1].clip(0), np.ascontiguousarray(eigenvectors.T[::-1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def compute_moments(vectors: DataFrame, width: int, normalise: bool = False) -> Moments:
    """Compute the moments of the ``embedding`` column, optionally L2-normalizing it first."""

    def summarise(batch: pa.RecordBatch) -> Moments:
        matrix = to_matrix(batch["embedding"], np.float64)
        return Moments.of(normalize_rows(matrix) if normalise else matrix)

    moments = reduce_batches(vectors.select("embedding"), summarise, Moments.merge)
    return moments or Moments(0, np.zeros(width), np.zeros((width, width)))


def fit_principal_projection(
    vectors: DataFrame, width: int, reduced_width: int
) -> LinearMap:
    """Fit a PCA projection onto the top ``reduced_width`` principal components."""
    moments = compute_moments(vectors, width)
    return LinearMap(moments.principal_axes()[1][:reduced_width], moments.mean)


def fit_adapter(pairs: DataFrame, source: str, target: str, width: int) -> LinearMap:
    """Fit W by ridge regression toward the identity: min sum(|W source - target|^2) + |W - I|^2."""

    def summarise(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sources = to_matrix(batch[source], np.float64)
        return sources.T @ sources, sources.T @ to_matrix(batch[target], np.float64)

    gram, cross = reduce_batches(pairs.select(source, target), summarise) or (0, 0)
    identity = np.eye(width)
    return LinearMap(
        np.linalg.solve(gram + identity, cross + identity).T, np.zeros(width)
    )
