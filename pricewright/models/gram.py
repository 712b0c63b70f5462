"""In-memory linear algebra on the sufficient statistics aggregated by Spark.

Coefficients are ordered as intercept, z-scores, indicators.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Eigenvalues below this fraction of the largest eigenvalue are numerically zero.
_ZERO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Parameters for converting median-centred values to z-scores.

    Spark aggregates each value minus its column's origin (the median). The median is within one standard deviation
    of the mean, so sums of squares stay precise, and a constant column becomes exactly 0. The last origin belongs to
    the target.
    """

    origins: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(cls, totals: np.ndarray, origins: np.ndarray) -> Scaling:
        """Compute means and population standard deviations from cross-product sums. Constant columns get scale 1."""
        moments = unpack(totals) / totals[0]
        mean_offsets = moments[0, 1:-1]
        variances = np.diag(moments)[1:-1] - mean_offsets**2
        return cls(
            origins,
            origins[:-1] + mean_offsets,
            np.sqrt(np.where(variances > 0, variances, 1.0)),
        )

    def to_scores(self) -> np.ndarray:
        """Return the matrix that maps (1, centred features, centred target) to (1, z-scores, centred target)."""
        matrix = np.diag(np.concatenate([[1.0], 1 / self.scales, [1.0]]))
        matrix[1:-1, 0] = (self.origins[:-1] - self.means) / self.scales
        return matrix


def unpack(upper_triangle: np.ndarray) -> np.ndarray:
    """Rebuild a symmetric matrix from its packed upper triangle."""
    size = math.isqrt(2 * len(upper_triangle))
    upper_mask = ~np.tri(size, k=-1, dtype=bool)
    matrix = np.empty((size, size))
    matrix[upper_mask] = matrix.T[upper_mask] = upper_triangle
    return matrix


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system, returning a minimum-norm solution if it is singular."""
    scales = _unit_scales(matrix)
    solution = np.linalg.lstsq(
        matrix * np.outer(scales, scales), (rhs.T * scales).T, rcond=_ZERO_TOLERANCE
    )[0]
    return (solution.T * scales).T


def solve_ridge(
    gram: np.ndarray, rhs: np.ndarray, alpha: float, is_penalised: np.ndarray
) -> np.ndarray:
    """Solve the normal equations with `alpha` added to the diagonal of the penalised features.

    Some features are collinear: for example, a column's indicators sum to the intercept. Within the null space only
    the penalty determines the solution, and on large datasets it would be lost to rounding. The null space is
    therefore removed from the system, and its components are then chosen to minimise the penalty.
    """
    if alpha == 0:
        return solve_symmetric(gram, rhs)
    scales = _unit_scales(gram)
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scales, scales))
    scaled_null_space = eigenvectors[
        :, eigenvalues <= _ZERO_TOLERANCE * eigenvalues.max(initial=0)
    ]
    null_space = scaled_null_space * scales[:, None]
    q, r = np.linalg.qr(null_space * is_penalised[:, None])
    penalty = alpha * (np.diag(is_penalised) - q @ q.T)
    scaled_matrix = (gram + penalty) * np.outer(scales, scales)
    scaled_matrix += (
        scaled_null_space
        @ scaled_null_space.T
        * (1 + alpha * scales.min(initial=1) ** 2)
    )
    solution = (np.linalg.solve(scaled_matrix, (rhs.T * scales).T).T * scales).T
    return solution - null_space @ np.linalg.solve(r, q.T @ solution)


def solve_lasso(
    matrix: np.ndarray,
    rhs: np.ndarray,
    l1: np.ndarray,
    initial_weights: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> tuple[np.ndarray, int, bool]:
    """Minimise w'Mw / 2 - rhs'w + l1'|w| by coordinate descent (Friedman, Hastie and Tibshirani, 2010).

    Returns (weights, iterations, converged). The solver converges when every coordinate's squared update, weighted by
    its curvature, is at most `tolerance`.
    """
    weights = initial_weights.copy()
    curvatures = np.diag(matrix)
    iterations = 0
    converged = False
    while not converged and iterations < max_iter:
        previous_weights = weights.copy()
        iterations = iterations + 1
        for index in np.flatnonzero(curvatures > 0):
            correlation = (
                rhs[index]
                - matrix[index] @ weights
                + curvatures[index] * weights[index]
            )
            weights[index] = (
                correlation - min(max(correlation, -l1[index]), l1[index])
            ) / curvatures[index]
        converged = bool(
            np.all(curvatures * (weights - previous_weights) ** 2 <= tolerance)
        )
    return weights, iterations, converged


def _unit_scales(matrix: np.ndarray) -> np.ndarray:
    diagonal = np.diag(matrix)
    return 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1.0))


@dataclass(frozen=True)
class Gram:
    """Gram matrix of (1, z-scores, indicators, target - offset) over the training rows.

    It is sufficient to compute any least-squares fit and its training error without another pass over the data.
    """

    matrix: np.ndarray
    offset: float

    @classmethod
    def of_blocks(
        cls,
        totals: np.ndarray,
        level_sums: np.ndarray,
        cooccurrence: np.ndarray,
        scaling: Scaling,
    ) -> Gram:
        """Build from cross-product sums, per-level counts and sums, and level co-occurrence counts."""
        transform = scaling.to_scores()
        numeric_block = transform @ unpack(totals) @ transform.T
        cross_block = level_sums @ transform.T
        matrix = np.vstack(
            [
                np.hstack([numeric_block, cross_block.T]),
                np.hstack([cross_block, cooccurrence]),
            ]
        )
        target_index = len(numeric_block) - 1
        order = [
            *range(target_index),
            *range(target_index + 1, len(matrix)),
            target_index,
        ]
        return cls(matrix[order][:, order], float(scaling.origins[-1]))

    @classmethod
    def of_cells(
        cls, sums: np.ndarray, positions: np.ndarray, width: int, scaling: Scaling
    ) -> Gram:
        """Build from the cross-product sums and level positions of each cell (combination of levels)."""
        first_order = sums[:, None, : len(scaling.origins) + 1]
        level_sums = np.zeros((width + 1, first_order.shape[2]))
        cooccurrence = np.zeros((width + 1, width + 1))
        np.add.at(level_sums, positions, first_order)
        np.add.at(
            cooccurrence,
            (positions[:, :, None], positions[:, None, :]),
            first_order[:, :, :1],
        )
        return cls.of_blocks(
            sums.sum(axis=0), level_sums[:width], cooccurrence[:width, :width], scaling
        )

    @property
    def rows(self) -> int:
        """The number of rows aggregated."""
        return int(self.matrix[0, 0])

    @property
    def target_mean(self) -> float:
        """The mean of the target."""
        return self.offset + float(self.matrix[0, -1]) / self.rows

    def ridge(
        self, alpha: float, fit_intercept: bool = True, excluded: Sequence[int] = ()
    ) -> np.ndarray:
        """Return the coefficients that minimise the squared error plus `alpha` times the squared weights."""
        rhs = self.matrix[:-1, -1] + (
            0 if fit_intercept else self.offset * self.matrix[:-1, 0]
        )
        coefficients = self.solve(rhs, alpha, fit_intercept, excluded)
        coefficients[0] += self.offset if fit_intercept else 0
        return coefficients

    def solve(
        self,
        rhs: np.ndarray,
        alpha: float,
        fit_intercept: bool = True,
        excluded: Sequence[int] = (),
    ) -> np.ndarray:
        """Solve the penalised normal equations. Excluded and constant features get a coefficient of exactly 0."""
        gram = self.matrix[:-1, :-1]
        sum_squares = np.diag(gram)
        is_all_ones = (sum_squares == self.rows) & (gram[0] == self.rows)
        active = (sum_squares > 0) & ~(is_all_ones & fit_intercept)
        active[0] = fit_intercept
        active[list(excluded)] = False
        solution = np.zeros_like(rhs)
        solution[active] = solve_ridge(
            gram[active][:, active], rhs[active], alpha, np.flatnonzero(active) > 0
        )
        return solution

    def elastic_net(
        self, l1: float, l2: float, tolerance: float, max_iter: int
    ) -> tuple[np.ndarray, int, bool]:
        """Minimise MSE / 2 + l1 * sum(|w|) + l2 * sum(w^2), where w are the weights.

        Returns (coefficients, iterations, converged).
        """
        means = self.matrix[0, 1:] / self.rows
        covariance = self.matrix[1:, 1:] / self.rows - np.outer(means, means)
        zeros = np.zeros(len(means) - 1)
        scaled_tolerance = tolerance**2 * covariance[-1, -1]
        matrix = covariance[:-1, :-1] + np.diag(zeros + 2 * l2)
        rhs = covariance[:-1, -1]
        weights, iterations, converged = solve_lasso(
            matrix, rhs, zeros + l1, zeros, scaled_tolerance, max_iter
        )
        return (
            np.concatenate([[self.target_mean - means[:-1] @ weights], weights]),
            iterations,
            converged,
        )

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Return a linear model's sum of squared errors on the aggregated rows."""
        residual = np.concatenate(
            [[coefficients[0] - self.offset], coefficients[1:], [-1.0]]
        )
        return max(float(residual @ self.matrix @ residual), 0.0)

    def quality(self, squared_error: float) -> tuple[int, float, float | None]:
        """Return the row count, MSE and R-squared for the given sum of squared errors."""
        mse = squared_error / self.rows
        variance = float(
            self.matrix[-1, -1] / self.rows - (self.matrix[0, -1] / self.rows) ** 2
        )
        return self.rows, mse, compute_r2(self.rows, mse, variance)


def compute_r2(row_count: int, mse: float, variance: float) -> float | None:
    """Compute R-squared. Returns None for fewer than two rows, and 1 (perfect fit) or 0 for a constant target."""
    if row_count < 2:
        return None
    return 1 - mse / variance if variance > 0 else float(mse == 0)


def indicator_matrix(positions: np.ndarray, width: int) -> np.ndarray:
    """One-hot encode each row's level positions, dropping the last level (position `width`)."""
    indicators = np.zeros((len(positions), width + 1))
    np.put_along_axis(indicators, positions, 1.0, axis=1)
    return indicators[:, :width]
