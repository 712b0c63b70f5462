"""Linear regressors. All support categorical features of any cardinality and leave the intercept unpenalised."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import functions as F

from pricewright.errors import ColumnValuesError, SettingsError
from pricewright.models.gram import compute_r2
from pricewright.models.model import Fit, LinearModel
from pricewright.models.training_set import TrainingSet
from pricewright.operators.vocabulary import InlineVocabulary
from pricewright.regressors.base import Regressor
from pricewright.regressors.losses import GammaLoss, HuberLoss, PinballLoss, SquaredLoss
from pricewright.regressors.newton import minimise
from pricewright.regressors.steps import Penalty, NewtonSearch

# The ridge penalty of the standard price model. It is not scaled by the number of rows.
DEFAULT_ALPHA = 506.0

# Errors below this fraction of the mean target are treated as rounding noise.
_NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ridge(Regressor):
    """Ridge regression: minimises the sum of squared errors plus `alpha` times the squared L2 norm of the weights.

    `tolerance` (the allowed relative optimality gap) and `max_iterations` apply only when the vocabulary
    is too large for the direct solver.
    """

    name = "ridge"
    positive = ("tolerance", "max_iterations")
    alpha: float = DEFAULT_ALPHA
    fit_intercept: bool = True
    tolerance: float = 1e-16
    max_iterations: int = 200

    def fit(self, data: TrainingSet) -> Fit:
        return data.design.ridge(
            self.alpha, self.fit_intercept, None, self.tolerance, self.max_iterations
        )


@dataclass(frozen=True)
class LeastSquares(Regressor):
    """Ordinary least squares. The one-hot features are collinear, so the returned solution is not unique."""

    name = "least_squares"
    positive = ("max_iterations",)
    fit_intercept: bool = True
    max_iterations: int = 200

    def fit(self, data: TrainingSet) -> Fit:
        return data.design.ridge(
            0.0, self.fit_intercept, max_iterations=self.max_iterations
        )


class NewtonRegressor(Regressor):
    """A regressor fitted by Newton's method in at most `max_iterations` passes over the data."""

    @abstractmethod
    def search(self, data: TrainingSet) -> NewtonSearch:
        """Create the Newton search with this regressor's objective and initial coefficients."""

    def restated(self, fit: Fit, data: TrainingSet) -> Fit:
        """Convert a raw fit (summed objective, errors over all rows) to this model family's conventions."""
        return fit

    def fit(self, data: TrainingSet) -> Fit:
        return self.fit_together([self], data)[0]

    @staticmethod
    def fit_together(
        regressors: Sequence[NewtonRegressor], data: TrainingSet
    ) -> list[Fit]:
        """Fit several robust, gamma or quantile models, sharing each pass over the data."""
        searches = [regressor.search(data) for regressor in regressors]
        tail_weights_df = minimise(
            data.blocks(),
            searches,
            max(regressor.max_iterations for regressor in regressors),
        )
        fits = []
        for index, (regressor, search) in enumerate(zip(regressors, searches)):
            model_tail_df = (
                None
                if tail_weights_df is None
                else tail_weights_df.withColumn("weight", F.get("weights", index))
            )
            model = LinearModel.of(
                data.preparation,
                search.best.coefficients,
                data.head.positions,
                model_tail_df,
            )
            metrics = data.head.gram.quality(search.best.squared_error)
            fit = Fit(
                model, *metrics, search.best.objective, search.passes, search.converged
            )
            fits.append(regressor.restated(fit, data))
        return fits


@dataclass(frozen=True)
class ElasticNet(NewtonRegressor):
    """Elastic net: minimises half the MSE plus `l1` times the weights' L1 norm and `l2` times their squared L2 norm."""

    name = "elastic_net"
    positive = ("tolerance", "max_iterations")
    l1: float = 2000.0
    l2: float = 0.005
    tolerance: float = 1e-10
    max_iterations: int = 20_000

    def fit(self, data: TrainingSet) -> Fit:
        if not isinstance(data.preparation.vocabulary, InlineVocabulary):
            return super().fit(data)
        # For a small vocabulary the Gram matrix is a sufficient statistic, so no further passes are needed.
        gram = data.head.gram
        coefficients, iterations, converged = gram.elastic_net(
            self.l1, self.l2, self.tolerance, self.max_iterations
        )
        row_count, mse, r2_score = gram.quality(gram.squared_error(coefficients))
        weights = coefficients[1:]
        objective = float(
            mse / 2 + self.l1 * np.abs(weights).sum() + self.l2 * weights @ weights
        )
        return Fit(
            LinearModel.of(data.preparation, coefficients),
            row_count,
            mse,
            r2_score,
            objective,
            iterations,
            converged,
        )

    def search(self, data: TrainingSet) -> NewtonSearch:
        penalty = Penalty(l2=2 * data.size * self.l2, l1=2 * data.size * self.l1)
        initial_coefs = data.head.gram.ridge(penalty.l2)
        search = NewtonSearch(
            SquaredLoss(),
            penalty,
            initial_coefs,
            self.tolerance,
            data.size * compute_noise_floor(data) ** 2,
        )
        # With squared loss, a full Newton step is exact unless a weight changes sign.
        search.damping = 1e-9
        return search

    def restated(self, fit: Fit, data: TrainingSet) -> Fit:
        return replace(fit, objective=fit.objective / (2 * data.size))


@dataclass(frozen=True)
class Huber(NewtonRegressor):
    """Huber regression with a ridge penalty. Loss is linear beyond `threshold`, limiting the influence of outliers."""

    name = "huber"
    positive = ("threshold", "tolerance", "max_iterations")
    threshold: float = 100_000.0
    alpha: float = DEFAULT_ALPHA
    tolerance: float = 1e-7
    max_iterations: int = 100

    def search(self, data: TrainingSet) -> NewtonSearch:
        initial_coefs = data.head.gram.ridge(self.alpha)
        abs_tolerance = data.size * compute_noise_floor(data) ** 2
        return NewtonSearch(
            HuberLoss(self.threshold),
            Penalty(self.alpha),
            initial_coefs,
            self.tolerance,
            abs_tolerance,
        )


@dataclass(frozen=True)
class Gamma(NewtonRegressor):
    """Gamma GLM with a log link: minimises half the mean deviance plus `l2` times the squared L2 norm of the weights.

    It is fitted on the rows with a positive target, and its predictions are positive.
    """

    name = "gamma"
    positive = ("tolerance", "max_iterations")
    l2: float = 0.0005
    tolerance: float = 1e-7
    max_iterations: int = 100

    def search(self, data: TrainingSet) -> NewtonSearch:
        row_count, mean, _ = data.positive_targets
        if row_count == 0:
            raise ColumnValuesError(
                f"no training row has a positive '{data.layout.target}'"
            )
        initial_coefs = np.append(
            math.log(mean),
            np.zeros(len(data.layout.numeric) + len(data.head.positions)),
        )
        return NewtonSearch(
            GammaLoss(),
            Penalty(self.l2 * row_count),
            initial_coefs,
            self.tolerance,
            negligible=row_count * 1e-14,
        )

    def restated(self, fit: Fit, data: TrainingSet) -> Fit:
        row_count, _, variance = data.positive_targets
        mse = fit.mse * data.size / row_count
        model = replace(fit.model, log_link=True)
        return Fit(
            model,
            row_count,
            mse,
            compute_r2(row_count, mse, variance),
            fit.objective / row_count,
            fit.iterations,
            fit.converged,
        )


@dataclass(frozen=True)
class Quantile(NewtonRegressor):
    """Unpenalised linear quantile regression for the given `percentile` of the target."""

    name = "quantile"
    positive = ("percentile", "tolerance", "max_iterations")
    percentile: float = 50.0
    tolerance: float = 1e-3
    max_iterations: int = 100

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.percentile >= 100:
            raise SettingsError(
                f"{self.name}: percentile is out of range: {self.percentile}"
            )

    def search(self, data: TrainingSet) -> NewtonSearch:
        gram = data.head.gram
        noise_floor = compute_noise_floor(data)
        initial_coefs = gram.ridge(0.0)
        bandwidth = max(
            math.sqrt(gram.squared_error(initial_coefs) / data.size) / 8, noise_floor
        )
        loss = PinballLoss(self.percentile / 100, bandwidth)
        return NewtonSearch(
            loss, Penalty(), initial_coefs, self.tolerance, data.size * noise_floor
        )

    def restated(self, fit: Fit, data: TrainingSet) -> Fit:
        return replace(fit, objective=fit.objective / data.size)


def compute_noise_floor(data: TrainingSet) -> float:
    """Return the error threshold below which a prediction is treated as exact."""
    return _NOISE_TOLERANCE * (abs(data.head.gram.target_mean) or 1.0)
