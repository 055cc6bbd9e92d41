"""Distributed minimum covariance determinant (MCD) estimation for many populations of any size.

The estimate is the mean and covariance of the most concentrated subset of a population. It is
computed with concentration steps (C-steps; Rousseeuw and Van Driessen, Technometrics 1999),
starting from a ball around the coordinate-wise medians. Ridge regularisation keeps the covariance
invertible when a coordinate is mostly constant (Boudt et al., Statistics and Computing 2020).

Each step scans every row without sorting. Moments are summed by distance bucket (ring) within each
chunk of rows, then aggregated per population, and the innermost buckets give the next estimate.
The bucket at the cutoff is weighted by the fraction of its rows that is needed.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    collect_list,
    count,
    flatten,
    percentile_approx,
    pmod,
    xxhash64,
)

from aidmatch.llm.storage import Store
from aidmatch.operators.arrow import Batches, map_batches, to_matrix, to_vectors
from aidmatch.operators.joins import lookup

_log = logging.getLogger(__name__)

_RING_EDGES = np.geomspace(0.01, 1000, 63)
_POPULATIONS_PER_TASK = 2000
_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)
_ESTIMATE_SCHEMA = (
    "population string, centre array<double>, precision array<double>, log_det double"
)


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    """Approximate a chi-squared quantile using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3
    )


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the covariance scale factor from trimming a normal distribution to ``support``."""
    variance = 2 / (9 * (dimensions + 2))
    radius = math.cbrt(chi_squared_quantile(support, dimensions) / (dimensions + 2))
    return NormalDist(1 - variance, math.sqrt(variance)).cdf(radius) / support


def mahalanobis(
    vector: Column | str, centre: Column | str, precision: Column | str
) -> Column:
    """Return the Mahalanobis distance of ``vector`` from ``centre``, or null if either is null."""

    @arrow_udf("double")
    def distance(
        vectors: pa.Array, centres: pa.Array, precisions: pa.Array
    ) -> pa.Array:
        valid = np.asarray(vectors.is_valid()) & np.asarray(centres.is_valid())
        squared_distances = np.zeros(len(valid))
        if valid.any():
            x, mean, inv_cov = (
                to_matrix(col.filter(valid), np.float64)
                for col in (vectors, centres, precisions)
            )
            inv_cov = inv_cov.reshape(*x.shape, -1)
            squared_distances[valid] = np.einsum(
                "ni,nij,nj->n", x - mean, inv_cov, x - mean
            )
        return pa.array(np.sqrt(np.maximum(squared_distances, 0)), mask=~valid)

    return distance(vector, centre, precision)


@dataclass(frozen=True)
class RobustCovariance:
    """An MCD estimator that tolerates arbitrary outliers in up to ``1 - support`` of a population.

    ``min_spread`` is the standard deviation of the ridge term. A population has converged when a
    step reduces its covariance log-determinant by less than ``tolerance``.
    """

    dimensions: int
    support: float = 0.75
    min_spread: float = 0.05
    tolerance: float = 0.01
    max_steps: int = 50
    chunk_rows: int = 4096

    def fit(self, df: DataFrame, store: Store) -> DataFrame:
        """Estimate the ``centre`` and flattened ``precision`` of ``vector`` per ``population``."""
        initial_estimates = store(self._starts(df))
        chunks = store(self._chunks(df, initial_estimates))
        active = initial_estimates.drop("n")
        converged = []
        for _ in range(self.max_steps):
            if not (n_active := active.count()):
                break
            updated = store(self._step(chunks, active, n_active))
            converged.append(updated.filter("converged").drop("converged"))
            active = updated.filter("NOT converged").drop("converged")
        else:
            _log.warning(
                "Some estimates were still improving after %d steps", self.max_steps
            )
        for estimates in converged:
            active = active.union(estimates)
        return active

    def _starts(self, df: DataFrame) -> DataFrame:
        quartiles = [
            percentile_approx(F.col("vector")[dim], [0.25, 0.5, 0.75], 1000)
            for dim in range(self.dimensions)
        ]
        variance = f"pow((q[2] - q[0]) / {_NORMAL_IQR}D, 2) + {self.min_spread**2}D"
        precision_row = (
            f"transform(quartiles, (_, j) -> if(i = j, 1 / ({variance}), 0D))"
        )
        return (
            df.groupBy("population")
            .agg(array(*quartiles).alias("quartiles"), count("*").alias("n"))
            .selectExpr(
                "population",
                "transform(quartiles, q -> double(q[1])) AS centre",
                f"flatten(transform(quartiles, (q, i) -> {precision_row})) AS precision",
                "double('inf') AS log_det",
                "n",
            )
        )

    def _chunks(self, df: DataFrame, sizes: DataFrame) -> DataFrame:
        """Salt each population into chunks of about ``chunk_rows`` vectors to avoid data skew."""
        salt = pmod(xxhash64(*df.columns), ceil(F.col("n") / self.chunk_rows))
        return (
            lookup(df, sizes.select("population", "n"), "population")
            .groupBy("population", salt.alias("salt"))
            .agg(flatten(collect_list("vector")).alias("vectors"))
        )

    def _step(
        self, chunks: DataFrame, estimates: DataFrame, n_estimates: int
    ) -> DataFrame:
        partial_moments = map_batches(
            lookup(chunks, estimates, "population"),
            self._ring_moments,
            "population string, log_det double, moments array<double>",
        )
        total = vector_to_array(Summarizer.sum(array_to_vector(F.col("moments"))))
        sums = partial_moments.groupBy("population", "log_det").agg(
            total.alias("moments")
        )
        sums = sums.coalesce(math.ceil(n_estimates / _POPULATIONS_PER_TASK))
        return map_batches(
            sums, self._concentrated, f"{_ESTIMATE_SCHEMA}, converged boolean"
        )

    def _ring_moments(self, batches: Batches) -> Batches:
        """Yield each chunk's count, coordinate sums and cross-product sums per distance bucket."""
        upper = np.triu_indices(self.dimensions + 1)
        for batch in batches:
            for i in range(len(batch)):
                x, centre, precision = (
                    np.asarray(batch[name][i].values, np.float64).reshape(
                        -1, self.dimensions
                    )
                    for name in ("vectors", "centre", "precision")
                )
                squared_distances = ((x - centre) @ precision * (x - centre)).sum(
                    axis=1
                )
                bucket = np.searchsorted(_RING_EDGES, squared_distances)
                terms = np.vstack([np.ones(len(x)), x.T])
                products = terms[upper[0]] * terms[upper[1]]
                sums = [
                    np.bincount(bucket, product, len(_RING_EDGES) + 1)
                    for product in products
                ]
                moments = to_vectors(np.stack(sums, axis=1).reshape(1, -1))
                chunk = batch.select(["population", "log_det"])[i : i + 1]
                yield chunk.append_column("moments", moments)

    def _concentrated(self, batches: Batches) -> Batches:
        upper = np.triu_indices(self.dimensions + 1)
        for batch in batches:
            buckets = to_matrix(batch["moments"], np.float64).reshape(
                len(batch), -1, len(upper[0])
            )
            counts = buckets[:, :, 0]
            n_needed = self.support * counts.sum(1, keepdims=True) - (
                counts.cumsum(1) - counts
            )
            sums = np.einsum(
                "pr,prm->pm", np.clip(n_needed / np.maximum(counts, 1), 0, 1), buckets
            )
            moments = np.empty((len(batch), self.dimensions + 1, self.dimensions + 1))
            moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = (
                sums / sums[:, :1]
            )
            centre = moments[:, 0, 1:]
            covariance = moments[:, 1:, 1:] - centre[:, :, None] * centre[:, None, :]
            covariance /= _consistency_factor(self.support, self.dimensions)
            covariance += self.min_spread**2 * np.eye(self.dimensions)
            log_det = np.linalg.slogdet(covariance).logabsdet
            yield pa.record_batch(
                {
                    "population": batch["population"],
                    "centre": to_vectors(centre),
                    "precision": to_vectors(
                        np.linalg.inv(covariance).reshape(len(batch), -1)
                    ),
                    "log_det": log_det,
                    "converged": np.asarray(batch["log_det"]) - log_det
                    < self.tolerance,
                }
            )
