"""Low-dimensional sketches whose distances are lower bounds on those of the original vectors.

A sketch stores a vector's projection onto a few orthogonal axes and the norm of the residual. Any
such axes give a valid lower bound; the items' principal components give a tight one.
"""

from __future__ import annotations

import numpy as np

from aidmatch.operators.arrow import squared_norms

_SAMPLE_ROWS = 2048
# The projection may lose this fraction of the variance and must cut dimensions by this factor.
_MAX_VARIANCE_LOSS = 0.02
_MIN_REDUCTION_FACTOR = 2
_MIN_WIDTH = 64

# Well above the relative error of single-precision products, but well below any useful bound.
_TOLERANCE_PER_ELEMENT = 4 * float(np.finfo(np.float32).eps)


class Sketches:
    """Item sketches, laid out so that a single matrix product gives distance lower bounds."""

    def __init__(self, items: np.ndarray, axes: np.ndarray):
        self._axes = axes
        self.items = self._sketch(items)

    @classmethod
    def fit(cls, items: np.ndarray) -> Sketches | None:
        """Fit sketches by PCA; return None if items are too few, low-dimensional or isotropic."""
        if len(items) < _SAMPLE_ROWS or items.shape[1] < _MIN_WIDTH:
            return None
        sample = items[:: len(items) // _SAMPLE_ROWS].astype(np.float64)
        sample -= sample.mean(axis=0)
        variances, axes = np.linalg.eigh(sample.T @ sample)
        is_selected = np.cumsum(variances) > _MAX_VARIANCE_LOSS * variances.sum()
        # Also keep axes well above the noise floor, as the tighter bounds outweigh their cost.
        is_selected |= variances > variances.mean() / 8
        if _MIN_REDUCTION_FACTOR * is_selected.sum() > len(is_selected):
            return None
        return cls(items, axes[:, is_selected])

    def _sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector: its projection, residual norm, squared norm and 1."""
        sketches = np.ones((len(vectors), self._axes.shape[1] + 3), dtype=np.float32)
        for i in range(0, len(vectors), _SAMPLE_ROWS):
            chunk = vectors[i : i + _SAMPLE_ROWS].astype(np.float64)
            projected = chunk @ self._axes
            sq_norms = squared_norms(chunk)
            residuals = np.sqrt((sq_norms - squared_norms(projected)).clip(0))
            sq_norms *= 1 - _TOLERANCE_PER_ELEMENT * chunk.shape[1]
            sketches[i : i + _SAMPLE_ROWS, :-1] = np.column_stack(
                [projected, residuals, sq_norms]
            )
        return sketches

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Return query sketches whose dot products with ``items`` lower-bound squared distances."""
        sketches = self._sketch(vectors)
        return np.column_stack(
            [-2 * sketches[:, :-2], sketches[:, -1], sketches[:, -2]]
        )
