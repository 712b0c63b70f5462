"""Convex loss functions of a linear predictor, with the derivatives required by Newton's method."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np

from pricewright.models.blocks import FeatureBlock


@dataclass(frozen=True)
class RowLossTerms:
    """Per-row loss values for a block, and their derivatives with respect to the linear predictor.

    Attributes:
        smooth: the smoothed loss used for derivatives; equal to `loss` if that is already differentiable.
        curvatures: the exact second derivative and, unless it is constant, an upper bound that prevents overshooting.
        slack: the part of the optimality gap that smoothing may hide.
    """

    error: np.ndarray
    loss: np.ndarray
    smooth: np.ndarray
    slope: np.ndarray
    curvatures: tuple[np.ndarray, ...]
    slack: np.ndarray | float = 0.0


class Loss(Protocol):
    """A loss function that is summed over rows."""

    def terms(self, block: FeatureBlock, predictor: np.ndarray) -> RowLossTerms:
        """Compute the per-row loss and its derivatives at the given linear predictor values."""


@dataclass(frozen=True)
class SquaredLoss:
    """Squared error loss."""

    def counts(self, block: FeatureBlock) -> np.ndarray:
        """Return the sample weight of each row."""
        return np.ones(len(block.target))

    def terms(self, block: FeatureBlock, predictor: np.ndarray) -> RowLossTerms:
        error = predictor - block.target
        sample_weights = self.counts(block)
        loss = sample_weights * error * error
        return RowLossTerms(
            error, loss, loss, 2.0 * sample_weights * error, (2.0 * sample_weights,)
        )


@dataclass(frozen=True)
class HuberLoss:
    """Huber loss: quadratic for errors up to `threshold`, and linear beyond it."""

    threshold: float

    def terms(self, block: FeatureBlock, predictor: np.ndarray) -> RowLossTerms:
        error = predictor - block.target
        clipped = np.clip(error, -self.threshold, self.threshold)
        loss = clipped * (2 * error - clipped)
        curvature_bound = 2 * self.threshold / np.maximum(np.abs(error), self.threshold)
        return RowLossTerms(
            error, loss, loss, 2 * clipped, (2.0 * (clipped == error), curvature_bound)
        )


@dataclass(frozen=True)
class GammaLoss:
    """Half the gamma deviance with a log link. Rows with non-positive targets are ignored."""

    def terms(self, block: FeatureBlock, predictor: np.ndarray) -> RowLossTerms:
        is_positive = block.target > 0
        log_ratio = np.where(
            is_positive,
            np.log(np.where(is_positive, block.target, 1.0)) - predictor,
            0.0,
        )
        ratio = np.exp(log_ratio)
        error = np.where(is_positive, np.exp(predictor) - block.target, 0.0)
        loss = ratio - log_ratio - 1
        return RowLossTerms(
            error,
            loss,
            loss,
            1 - ratio,
            (ratio * is_positive, np.maximum(ratio, 1.0) * is_positive),
        )


@dataclass(frozen=True)
class PinballLoss:
    """Quantile regression loss, smoothed around zero error over a width of about `bandwidth`."""

    quantile: float
    bandwidth: float

    def terms(self, block: FeatureBlock, predictor: np.ndarray) -> RowLossTerms:
        error = predictor - block.target
        abs_error = np.abs(error)
        smooth_abs_error = np.sqrt(error * error + self.bandwidth**2)
        asymmetry = 0.5 - self.quantile
        curvature_bound = 0.5 / smooth_abs_error
        return RowLossTerms(
            error=error,
            loss=asymmetry * error + abs_error / 2,
            smooth=asymmetry * error + smooth_abs_error / 2,
            slope=asymmetry + error * curvature_bound,
            curvatures=(
                curvature_bound * (self.bandwidth / smooth_abs_error) ** 2,
                curvature_bound,
            ),
            # Duality gap of the exact problem at the minimum of the smoothed problem.
            slack=abs_error * (0.5 - abs_error * curvature_bound),
        )

    def sharpened(self, factor: float) -> PinballLoss:
        """Return a copy with the bandwidth scaled by `factor` to reduce smoothing."""
        return replace(self, bandwidth=self.bandwidth * factor)
