"""Model selection and hyperparameter search by cross-validation."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.cars import CARS
from pricewright.errors import ColumnValuesError, PricewrightError, SettingsError
from pricewright.functions.columns import col
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.training import require_converged, save_fit
from pricewright.layout import Layout
from pricewright.models.evaluation import EvaluationMetrics, evaluate
from pricewright.models.model import Fit, Model
from pricewright.models.training_set import TrainingSet, training_set
from pricewright.regressors import Gamma, Huber, Quantile, Regressor
from pricewright.regressors.linear import NewtonRegressor
from pricewright.session import run_concurrently
from pricewright.sources.run_log import Run
from pricewright.sources.scratch import short_lived_scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """A candidate regressor and its per-fold evaluation metrics."""

    regressor: Regressor
    folds: list[EvaluationMetrics]
    has_failed: bool = False
    is_best: bool = False

    def mean(self, metric: str) -> float | None:
        """Return the unweighted mean of a metric over the folds that report it, or None if any fold failed to fit."""
        values = [
            getattr(metrics, metric)
            for metrics in self.folds
            if getattr(metrics, metric) is not None
        ]
        return fmean(values) if values and not self.has_failed else None


def search(
    rows: DataFrame,
    regressors: Sequence[Regressor],
    state_dir: str,
    folds: int = 5,
    layout: Layout = CARS,
    run: Run | None = None,
) -> list[Trial]:
    """Cross-validate the regressors, then refit the one with the best mean R-squared on all rows and promote it.

    Rows are assigned to folds by their order value modulo `folds`. To prevent leakage, rows are deduplicated first
    and preprocessing is refitted on each training split. Ties go to the earlier regressor. A regressor that fails or
    does not converge on any fold gets no metrics and cannot be selected; the search raises if none has metrics. If
    `run` is given, each trial is logged as '<run_id>-<number>'.
    """
    if folds < 2 or not regressors:
        raise SettingsError("a search needs at least two folds and one regressor")
    state = StateFolder(rows.sparkSession, state_dir)
    with short_lived_scratch(state.spark), training_set(rows, layout) as data:
        fold = F.pmod(col(layout.order), F.lit(folds)).cast("int")
        # The last subset has no held-out fold, so it contains all rows.
        *train_splits, full_set = data.subsets(
            F.array_remove(F.sequence(F.lit(0), F.lit(folds)), fold), folds + 1
        )
        models_by_fold = run_concurrently(
            state.spark, partial(_fit_regressors, regressors), train_splits
        )
        models = [
            model
            for regressor_models in zip(*models_by_fold)
            for model in regressor_models
        ]
        metrics = evaluate(
            data.rows, models, F.sequence(fold, F.lit(len(models) - 1), F.lit(folds))
        )

        trials = []
        for index, regressor in enumerate(regressors):
            has_failed = any(
                split and not fitted[index]
                for split, fitted in zip(train_splits, models_by_fold)
            )
            trials.append(
                Trial(
                    regressor, metrics[index * folds : (index + 1) * folds], has_failed
                )
            )
        scored_trials = [
            trial for trial in trials if trial.mean("r2_score") is not None
        ]
        if not scored_trials:
            raise ColumnValuesError(
                "no regressor could be fitted on every fold and measured on one"
            )
        best_trial = max(scored_trials, key=lambda trial: trial.mean("r2_score"))
        fit = best_trial.regressor.fit(full_set or data)
        version = save_fit(state, best_trial.regressor, fit)

    trials = [replace(trial, is_best=trial is best_trial) for trial in trials]
    if run is not None:
        state.runs.record(
            replace(run, run_id=f"{run.run_id}-{number}").record(
                trial.regressor.params(),
                r2_score=trial.mean("r2_score"),
                mse=trial.mean("mse"),
                model_version=version if trial.is_best else None,
            )
            for number, trial in enumerate(trials, 1)
        )
    require_converged(fit, version)
    state.models.promote(version)
    return trials


def _fit_regressors(
    regressors: Sequence[Regressor], data: TrainingSet | None
) -> list[Model | None]:
    """Fit each regressor on one training split, returning None for those that fail or do not converge.

    Newton regressors share their passes over the data, falling back to separate fits if any of them rejects it.
    """
    if data is None:
        return [None] * len(regressors)
    iterative = {
        index: reg
        for index, reg in enumerate(regressors)
        if isinstance(reg, (Huber, Gamma, Quantile))
    }
    joint_fits = {}
    if len(iterative) > 1:
        with suppress(PricewrightError):
            joint_fits = dict(
                zip(
                    iterative,
                    NewtonRegressor.fit_together(list(iterative.values()), data),
                )
            )
    fits = [
        joint_fits.get(index) or _try_fit(regressor, data)
        for index, regressor in enumerate(regressors)
    ]
    return [fit.model if fit and fit.converged else None for fit in fits]


def _try_fit(regressor: Regressor, data: TrainingSet) -> Fit | None:
    try:
        return regressor.fit(data)
    except PricewrightError as error:
        log.warning("%s cannot be fitted on a fold: %s", regressor, error)
        return None
