"""NumPy routines for the anomaly model, run by each task on its own batches of amounts."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rounding can shift a proportion by this much, even when the relationship is exact in nearly all rows.
_NOISE = 5e-4


def _normalize_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L1-normalized rows and their norms (at least 1). This preserves sum and ratio relationships."""
    norms = np.maximum(np.abs(values).sum(axis=1), 1.0)
    return values / norms[:, None], norms


@dataclass(frozen=True)
class Proportions:
    """A multivariate normal model of a tax return's L1-normalized amounts."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def unknown(cls, n_features: int) -> Proportions:
        """Return an uninformative model that treats every row as an inlier."""
        return cls(np.zeros(n_features), np.zeros((n_features, n_features)))

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> Proportions:
        means = moments / max(moments[0, 0], 1.0)
        mean = means[0, 1:]
        return cls(
            mean,
            np.linalg.inv(
                means[1:, 1:] - np.outer(mean, mean) + _NOISE**2 * np.eye(len(mean))
            ),
        )

    def _matrix(self, amounts: pa.Array) -> np.ndarray:
        return amounts.flatten().to_numpy().reshape(-1, len(self.mean))

    def _inner(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left @ self.precision * right).sum(axis=1)

    def _squared_distance(self, shares: np.ndarray) -> np.ndarray:
        return np.maximum(self._inner(shares - self.mean, shares - self.mean), 0.0)

    def moments_of_usual_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the count, sums and cross-products of a task's normalized rows, skipping outliers and all-zero rows."""
        n_features = len(self.mean)
        # The squared Mahalanobis distance is roughly chi-squared; use its mean plus five standard deviations.
        cutoff = n_features + 5 * np.sqrt(2 * n_features)
        moments = np.zeros((n_features + 1, n_features + 1))
        for batch in batches:
            shares, _ = _normalize_rows(self._matrix(batch.column(0)))
            inliers = np.insert(
                shares[shares.any(axis=1) & (self._squared_distance(shares) <= cutoff)],
                0,
                1.0,
                axis=1,
            )
            moments += inliers.T @ inliers
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    def _repair(self, values: np.ndarray, column: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's best-fitting non-negative amount for a column and the residual squared distance.

        When scaled by the norm of the other columns, the row's offset from the mean is linear in the amount,
        so the best fit is a projection.
        """
        one_hot = np.eye(len(self.mean))[[column]]
        others, other_norms = _normalize_rows(values * (1 - one_hot))
        slope = one_hot - self.mean
        scale = np.maximum(self._inner(self.mean - others, slope), 0.0) / np.maximum(
            self._inner(slope, slope), 1.0
        )
        return other_norms * scale, self._squared_distance(
            others + scale[:, None] * slope
        )

    def assess(self, amounts: pa.Array) -> pa.Array:
        """Return each row's Mahalanobis distance, the best column to correct, and that column's expected amount."""
        values = self._matrix(amounts)
        score = np.sqrt(
            self._squared_distance(_normalize_rows(values)[0])
        ) * values.any(axis=1)
        repaired, residuals = map(
            np.array,
            zip(*(self._repair(values, column) for column in range(len(self.mean)))),
        )
        suspect = residuals.argmin(axis=0).astype(np.int32)
        expected = repaired[suspect, np.arange(len(values))]
        return pa.StructArray.from_arrays(
            [score, suspect, expected], ["score", "suspect", "expected"]
        )
