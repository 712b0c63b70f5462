"""Training jobs that fit models on raw rows, save them and log the run."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from pricewright.cars import CARS
from pricewright.errors import NotConvergedError, SettingsError
from pricewright.functions.columns import col, cols
from pricewright.jobs.folders import RejectPolicy, StateFolder, handle_rejected_rows
from pricewright.layout import Layout
from pricewright.models.model import Fit, LinearModel
from pricewright.models.training_set import training_set
from pricewright.operators.screening import IS_MALFORMED_LINE
from pricewright.regressors import Regressor, Ridge, regressor_from
from pricewright.sources.csv_exports import ROW_NUMBER, open_exports
from pricewright.sources.run_log import Run
from pricewright.sources.scratch import short_lived_scratch

log = logging.getLogger(__name__)


def train(
    df: DataFrame,
    state_dir: str,
    layout: Layout = CARS,
    regressor: Regressor = Ridge(),
    run: Run | None = None,
    on_refusal: RejectPolicy = "quarantine",
    accept_unconverged: bool = False,
    source: Mapping | None = None,
) -> Fit:
    """Fit a model on raw rows, save it in `state_dir` and promote it for scoring.

    If `run` is given, the parameters, metrics, input summary and `source` metadata are written to the run log.
    Promotion happens last, so a failed run leaves the previous model live, and a retry does not duplicate the run
    record. An unconverged fit is saved and logged, then raises unless `accept_unconverged` is set.
    """
    state = StateFolder(df.sparkSession, state_dir)
    with short_lived_scratch(state.spark), training_set(df, layout) as data:
        summary = asdict(data.summary()) | dict(source or {})
        log.info("training rows: %s", summary)
        handle_rejected_rows(data.rejected(), state.rejected_rows, on_refusal)
        fit = regressor.fit(data)
        version = save_fit(state, regressor, fit, **summary)
    if run is not None:
        state.runs.record(
            [run.record(**state.models.notes(version) | summary, model_version=version)]
        )
    if not accept_unconverged:
        require_converged(fit, version)
    state.models.promote(version)
    return (
        replace(fit, model=state.models.load(version))
        if fit.model.reads_tables
        else fit
    )


def require_converged(fit: Fit, version: int) -> None:
    """Raise NotConvergedError if a saved fit did not converge, to prevent its promotion."""
    if not fit.converged:
        raise NotConvergedError(
            f"the fit did not converge in {fit.iterations} iterations; it is saved as version {version} but is not "
            "live. Raise max_iterations, or promote that version"
        )


def train_from_exports(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    run: Run,
    regressor: Regressor = Ridge(),
    layout: Layout = CARS,
    further_columns: bool = True,
    on_refusal: RejectPolicy = "quarantine",
    multi_line: bool = False,
) -> Fit:
    """Train on the CSV exports in a folder; see `training_exports`. Malformed lines count as rejected rows."""
    with training_exports(
        spark, input_dir, layout, further_columns, multi_line
    ) as inputs:
        return train(
            inputs.rows,
            state_dir,
            inputs.layout,
            regressor,
            run,
            on_refusal,
            source=inputs.source,
        )


class TrainingInput(NamedTuple):
    """Raw training rows, their layout, and source metadata for the run record."""

    rows: DataFrame
    layout: Layout
    source: dict


@contextmanager
def training_exports(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    further_columns: bool = True,
    multi_line: bool = False,
) -> Iterator[TrainingInput]:
    """Yield CSV exports as raw training rows, valid only within the context. Duplicates are ranked by file order.

    With `further_columns`, columns that are present in every export but not declared in the layout are also read as
    features, with inferred types. All categorical columns are then ordered as in the first file's header.
    """
    with open_exports(spark, folder, multi_line=multi_line) as exports:
        declared_schema = schema = layout.text_schema()
        if further_columns:
            schema = exports.with_further_columns(
                declared_schema, ignore=[layout.order]
            )
        excluded_cols = [
            name
            for name in exports.files_with
            if name not in schema.names or name in layout.dropped
        ]
        log.info(
            "training input: %s; left out of the model: %s",
            exports.shape,
            excluded_cols,
        )

        if extra_fields := schema[len(declared_schema) :]:
            string_cols = [
                field.name for field in extra_fields if field.dataType == StringType()
            ]
            header_positions = {
                name: index for index, name in enumerate(exports.first_header)
            }
            categorical = sorted(
                [*layout.categorical, *string_cols],
                key=lambda name: header_positions.get(name, -1),
            )
            inferred = [name for name in extra_fields.names if name not in string_cols]
            layout = replace(
                layout, categorical=tuple(categorical), inferred=tuple(inferred)
            )
        df = exports.rows(schema).select(
            col(ROW_NUMBER).alias(layout.order), *cols(schema.names), IS_MALFORMED_LINE
        )
        yield TrainingInput(
            df,
            layout,
            {"input_columns": exports.shape.columns, "left_out_columns": excluded_cols},
        )


def train_configurations(
    df: DataFrame,
    configurations: Iterable[tuple[object, Mapping]],
    state_dir: str,
    run: Run,
    layout: Layout = CARS,
) -> dict[object, str]:
    """Save a model and a run record, '<run_id>-<name>', for each (name, settings) pair.

    All configurations share preprocessing, and least-squares fits share a single pass over the data. Invalid
    configurations are skipped and returned as a mapping of name to error message. A restart reuses saved models.
    """
    state = StateFolder(df.sparkSession, state_dir)
    saved_versions = {
        state.models.notes(version).get("run_id"): version
        for version in state.models.versions()
    }
    config_errors, records = {}, []
    with short_lived_scratch(state.spark), training_set(df, layout) as data:
        for name, settings in configurations:
            try:
                regressor = regressor_from(settings)
            except SettingsError as error:
                log.info("configuration %s is invalid: %s", name, error)
                config_errors[name] = str(error)
                continue
            config_run = replace(run, run_id=f"{run.run_id}-{name}")
            version = saved_versions.get(config_run.run_id)
            if (
                version is None
                or state.models.notes(version)["params"] != regressor.params()
            ):
                version = save_fit(
                    state, regressor, regressor.fit(data), run_id=config_run.run_id
                )
            records.append(
                config_run.record(**state.models.notes(version), model_version=version)
            )
    state.runs.record(records)
    return config_errors


def save_fit(state: StateFolder, regressor: Regressor, fit: Fit, **notes) -> int:
    """Save a fitted model with its parameters, metrics and convergence status, and return the new version."""
    fit_summary = {
        "params": regressor.params(),
        "training_rows": fit.rows,
        "features": fit.model.preparation.width,
        "intercept": (
            fit.model.intercept if isinstance(fit.model, LinearModel) else None
        ),
        "mse": fit.mse,
        "r2_score": fit.r2_score,
        "objective": fit.objective,
        "iterations": fit.iterations,
        "converged": fit.converged,
    }
    log.log(
        logging.INFO if fit.converged else logging.WARNING, "fitted %s", fit_summary
    )
    return state.models.save(fit.model, notes | fit_summary)
