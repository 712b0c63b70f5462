"""Step selection for a damped Newton search, based on the aggregates of the previous trials."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pricewright.models.gram import solve_lasso, solve_symmetric
from pricewright.regressors.losses import Loss, RowLossTerms

# Each pass tries these multiples of the last successful damping.
_DAMPING_FACTORS = (1 / 4, 1.0, 4.0)
# Initial damping, also used to estimate the remaining gain.
_LOW_DAMPING = 1 / 64
# Above this damping, steps are lost to floating-point rounding.
_MAX_DAMPING = 1e16
_LASSO_SWEEPS = 2000


class Penalty(NamedTuple):
    """L2 and L1 regularisation strengths, applied to the sums of squared and absolute weights."""

    l2: float = 0.0
    l1: float = 0.0


class TrialStep(NamedTuple):
    """Head coefficients after a step from `origin`, with the step's expected `gain`. Infinite damping means no step.

    `moving` holds the positions of the tail levels that the step updates.
    """

    coefficients: np.ndarray
    damping: float = math.inf
    origin: TrialEvaluation | None = None
    gain: float = 0.0
    moving: range = range(0)


def compute_head_sums(features: np.ndarray, terms: RowLossTerms) -> np.ndarray:
    """Compute the partial sums that these rows contribute to a `TrialEvaluation`.

    The first two entries are reserved for the sums of the squared and absolute tail weights.
    """
    totals = [
        0.0,
        0.0,
        terms.loss.sum(),
        terms.smooth.sum(),
        np.sum(terms.slack),
        terms.error @ terms.error,
    ]
    hessians = [
        ((features.T * curvature) @ features).ravel() for curvature in terms.curvatures
    ]
    return np.concatenate([totals, terms.slope @ features, *hessians])


@dataclass(frozen=True)
class TrialEvaluation:
    """Penalised objective and head derivatives at a trial point. `number` is the trial's index within its pass."""

    coefficients: np.ndarray
    number: int
    loss: Loss
    penalty: Penalty
    objective: float
    smooth: float
    slack: float
    squared_error: float
    gradient: np.ndarray
    hessians: np.ndarray

    @classmethod
    def of(
        cls, search: NewtonSearch, trial: TrialStep, trial_index: int, sums: np.ndarray
    ) -> TrialEvaluation:
        """Build from `compute_head_sums` totals over all rows. On overflow, the smoothed objective is infinite."""
        coefficients = trial.coefficients
        penalty = search.penalty
        head_size = len(trial.coefficients)
        tail_sum_squares, tail_sum_abs, loss, smooth_loss, slack, squared_error = sums[
            :6
        ].tolist()
        weights = np.append(0.0, coefficients[1:])
        penalty_term = float(
            penalty.l2 * (tail_sum_squares + weights @ weights)
            + penalty.l1 * (tail_sum_abs + np.abs(weights).sum())
        )
        metrics = (
            loss + penalty_term,
            smooth_loss + penalty_term if np.isfinite(sums).all() else math.inf,
            slack,
            squared_error,
        )
        gradient = sums[6 : 6 + head_size] + 2 * penalty.l2 * weights
        hessians = sums[6 + head_size :].reshape(-1, head_size, head_size)
        return cls(
            coefficients,
            trial_index,
            search.loss,
            penalty,
            *metrics,
            gradient,
            hessians,
        )

    def step(self, damping: float, schur_term: np.ndarray | None = None) -> TrialStep:
        """Compute the Newton step from this point. Damping shortens it where the loss is nearly flat.

        `schur_term` is the Schur complement correction from eliminating the tail weights. It is subtracted from the
        head Hessian; its last row and column hold the correction to the gradient.
        """
        is_weight = np.arange(len(self.gradient)) > 0
        hessian = (
            self.hessians[0]
            + damping * self.hessians[-1]
            + np.diag(2 * self.penalty.l2 * is_weight)
        )
        gradient = self.gradient
        gain = 0.0
        current = self.coefficients
        if schur_term is not None:
            hessian = hessian - schur_term[:-1, :-1]
            gradient = gradient - schur_term[-1, :-1]
            gain = schur_term[-1, -1]
        l1 = self.penalty.l1 * is_weight
        if l1.any():
            updated, _, _ = solve_lasso(
                hessian,
                hessian @ current - gradient,
                l1,
                current,
                1e-22 * self.objective,
                _LASSO_SWEEPS,
            )
        else:
            updated = current - solve_symmetric(hessian, gradient)
        return TrialStep(
            updated,
            damping,
            self,
            float(
                gain
                - gradient @ (updated - current)
                - l1 @ (abs(updated) - abs(current))
            ),
        )


class NewtonSearch:
    """Damped Newton minimisation of a summed loss plus a regularisation penalty.

    The search converges when the estimated optimality gap is below `tolerance` times the objective, or
    the objective itself is below `negligible`.
    """

    def __init__(
        self,
        loss: Loss,
        penalty: Penalty,
        start: np.ndarray,
        tolerance: float,
        negligible: float,
    ):
        self.loss = loss
        self.penalty = penalty
        self.tolerance = tolerance
        self.negligible = negligible
        self.trials = [TrialStep(start)]
        self.best: TrialEvaluation | None = None
        self.passes = 0
        self.converged = False
        self.damping = _LOW_DAMPING

    @property
    def is_over(self) -> bool:
        """Whether the search has converged or exceeded the maximum damping."""
        return self.converged or self.damping > _MAX_DAMPING

    def choose(self, evaluations: Sequence[TrialEvaluation]) -> list[float]:
        """Keep the trial with the lowest smoothed objective and return the damping values for the next steps."""
        trial, self.best = min(
            zip(self.trials, evaluations), key=lambda pair: pair[1].smooth
        )
        if trial.damping < math.inf:
            self.damping = trial.damping
        elif len(self.trials) > 1:
            self.damping *= _DAMPING_FACTORS[-1] ** 3
        self.trials = [TrialStep(self.best.coefficients, origin=self.best)]
        if self.is_over:
            return []
        self.passes += 1
        return [_LOW_DAMPING, *(self.damping * factor for factor in _DAMPING_FACTORS)]

    def follow(self, steps: Sequence[TrialStep]) -> None:
        """Check convergence using the first step and, if not converged, queue the others as the next trials."""
        gain = steps[0].gain
        slack = self.best.slack
        max_gap = self.tolerance * self.best.objective
        self.converged = (
            gain + slack <= max_gap or self.best.objective <= self.negligible
        )
        if self.converged:
            return
        self.trials += steps[1:]
        if gain < slack:
            # Slack scales with the square of the bandwidth.
            self.loss = self.loss.sharpened(
                float(np.clip(math.sqrt(max_gap / slack) / 2, 0.2, 0.7))
            )


class UndampedNewtonSearch(NewtonSearch):
    """Newton search for squared error, where the full step is always optimal and no other trials are needed."""

    def choose(self, evaluations: Sequence[TrialEvaluation]) -> list[float]:
        return [0.0] if super().choose(evaluations) else []

    def follow(self, steps: Sequence[TrialStep]) -> None:
        super().follow(steps)
        if not self.converged:
            self.trials = list(steps)
