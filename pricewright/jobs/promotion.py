"""Champion/challenger retraining: promote a new model only if it outperforms the live one."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricewright.cars import CARS
from pricewright.functions.columns import cols
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.training import save_fit
from pricewright.layout import Layout
from pricewright.models.evaluation import evaluate, held_out
from pricewright.models.model import Fit
from pricewright.models.training_set import training_set
from pricewright.operators.vocabulary import filter_known_levels
from pricewright.regressors import Regressor, Ridge
from pricewright.session import run_concurrently


class ChallengerResult(NamedTuple):
    """Evaluation metrics and promotion status of a newly trained model version."""

    version: int
    training_rows: int
    evaluated_rows: int
    mse: float | None
    promoted: bool


def retrain(
    train_dfs: Sequence[DataFrame],
    test_df: DataFrame,
    state_dir: str,
    layout: Layout = CARS,
    regressor: Regressor = Ridge(),
) -> list[ChallengerResult]:
    """Train and save one model version per input, then compare each in turn against the live model.

    A converged version is promoted if there is no live model or its holdout MSE is strictly lower. All versions are
    evaluated on the test rows that every model can score, so none benefits from rejecting difficult rows.
    Versions with the same training data and parameters share metrics, so floating-point noise cannot favour either.
    """

    def fit_model(df: DataFrame) -> tuple[Fit, str]:
        with training_set(df, layout) as dataset:
            return regressor.fit(dataset), dataset.summary().data_id

    state = StateFolder(test_df.sparkSession, state_dir)
    fit_results = run_concurrently(state.spark, fit_model, train_dfs)
    fits = {
        save_fit(state, regressor, fit, data_id=data_id): fit
        for fit, data_id in fit_results
    }

    live_version = state.models.live_version()
    models = {
        version: state.models.load(version)
        for version in [*([live_version] if live_version else []), *fits]
    }
    holdout_df = held_out(test_df, next(iter(models.values())).preparation.layout)
    for model in models.values():
        holdout_df = filter_known_levels(
            holdout_df, model.preparation.vocabulary
        ).select(*cols(holdout_df.columns))
    metrics_by_version = {}
    metrics_by_fingerprint = {}
    for version, raw_metrics in zip(
        models, evaluate(holdout_df, list(models.values()))
    ):
        metadata = state.models.notes(version)
        metrics_by_version[version] = metrics_by_fingerprint.setdefault(
            (metadata.get("data_id", version), str(metadata.get("params"))), raw_metrics
        )

    challenger_results = []
    for version, fit in fits.items():
        metrics = metrics_by_version[version]
        should_promote = fit.converged and (
            live_version is None
            or (
                metrics.row_count > 0
                and metrics.mse < metrics_by_version[live_version].mse
            )
        )
        if should_promote:
            state.models.promote(version)
            live_version = version
        challenger_results.append(
            ChallengerResult(
                version, fit.rows, metrics.row_count, metrics.mse, should_promote
            )
        )
    return challenger_results
