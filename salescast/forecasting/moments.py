"""Executor-side linear algebra for ridge regression: mergeable moments and a closed-form solver."""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# A standard deviation below this fraction of the mean is rounding noise, so the column is treated as constant.
CONSTANT_TOLERANCE = 1e-12

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Moments(NamedTuple):
    """Row count, column means and centred cross-products; the last column is the target.

    These are sufficient statistics for ridge regression, and their size is independent of the row count.
    """

    rows: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a non-empty matrix with one observation per row."""
        means = values[0] + (values - values[0]).mean(axis=0)
        centred = values - means
        return cls(len(values), means, centred.T @ centred)

    def merge(self, other: "Moments | None") -> "Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        if other is None:
            return self
        row_count = self.rows + other.rows
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta) * (self.rows / row_count * other.rows)
        return Moments(
            row_count,
            self.means + delta * (other.rows / row_count),
            self.scatter + other.scatter + between_scatter,
        )

    def solve_ridge(self, alpha: float) -> dict:
        """Solve for the standardised weights that minimise the sum of squared errors with L2 penalty ``alpha``.

        ``constant`` and ``slopes`` are the equivalent intercept and coefficients on the original feature scale.
        """
        stddevs = np.sqrt(np.diag(self.scatter)[:-1] / self.rows)
        is_non_constant = stddevs > CONSTANT_TOLERANCE * np.abs(self.means[:-1])
        scales = np.where(is_non_constant, stddevs, 1.0)
        inv_scales = is_non_constant / scales
        gram = self.scatter[:-1, :-1] * np.outer(inv_scales, inv_scales)
        weights = np.linalg.solve(
            gram + alpha * np.eye(len(scales)), self.scatter[:-1, -1] * inv_scales
        )
        slopes = weights * inv_scales
        return {
            "alpha": alpha,
            "train_rows": self.rows,
            "intercept": self.means[-1],
            "means": self.means[:-1],
            "scales": scales,
            "weights": np.where(is_non_constant, weights, 0.0),
            "constant": self.means[-1] - slopes @ self.means[:-1],
            "slopes": slopes,
        }


def cumulative_moments(partials: Iterable[tuple]) -> Iterator[tuple[int, Moments]]:
    """Yield each block and its inclusive cumulative moments from sorted ``(block, rows, means, flat scatter)`` rows."""
    total = None
    for block, block_partials in groupby(partials, key=lambda row: row[0]):
        for _, row_count, means, scatter in block_partials:
            total = Moments(row_count, means, scatter.reshape(len(means), -1)).merge(
                total
            )
        yield block, total
