"""Evaluates multiple models on held-out rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, finite
from pricewright.functions.metrics import error_metrics
from pricewright.layout import Layout
from pricewright.models import cells
from pricewright.models.dense import get_scaling
from pricewright.models.gram import compute_r2, unpack
from pricewright.models.model import LinearModel, Model
from pricewright.models.shared_cells import SharedCells
from pricewright.operators.screening import parse_and_validate, filter_valid_rows
from pricewright.session import run_concurrently


class EvaluationMetrics(NamedTuple):
    """A model's error metrics over the rows that it could score."""

    row_count: int = 0
    bias: float | None = None
    mse: float | None = None
    r2_score: float | None = None


def filter_labelled(df: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw rows that have a finite target. Held-out targets are never imputed."""
    target = col(layout.target)
    return df.where(target.isNotNull() & finite(target).isNotNull())


def held_out(df: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw rows and return the valid, labelled ones, including duplicates, with any extra columns in `keep`."""
    layout.check_features(df.schema)
    valid_df = filter_valid_rows(
        parse_and_validate(filter_labelled(df, layout), layout)
    )
    return valid_df.select(
        *cols([layout.order, *layout.features, *keep]),
        col(layout.target).cast("double")
    )


def evaluate(
    parsed_df: DataFrame,
    models: Sequence[Model | None],
    model_indices: Column | None = None,
) -> list[EvaluationMetrics]:
    """Compute each model's metrics. `model_indices` lists the models to evaluate on each row; the default is all.

    The models must share one layout. A linear model's squared error can be derived from cell aggregates, so one pass
    evaluates any number of those. Every other model is evaluated from its row-level predictions.
    """
    model_indices = (
        F.lit(list(range(len(models)))) if model_indices is None else model_indices
    )
    reference_model = next(filter(_can_evaluate_from_cells, models), None)
    shared_cells = reference_model and SharedCells.collect(
        parsed_df,
        reference_model.preparation.layout,
        reference_model.preparation.medians,
        model_indices,
    )

    def evaluate_model(index: int) -> EvaluationMetrics:
        model = models[index]
        if model is None:
            return EvaluationMetrics()
        if shared_cells is not None and _can_evaluate_from_cells(model):
            return _evaluate_from_cells(shared_cells.of_set(index), model)
        return _evaluate_from_rows(
            parsed_df.where(F.array_contains(model_indices, index)), model
        )

    return run_concurrently(parsed_df.sparkSession, evaluate_model, range(len(models)))


def _can_evaluate_from_cells(model: Model | None) -> bool:
    is_linear = isinstance(model, LinearModel) and not model.log_link
    return is_linear and cells.can_collect(
        model.preparation.layout, model.preparation.vocabulary
    )


def _evaluate_from_rows(parsed_df: DataFrame, model: Model) -> EvaluationMetrics:
    metrics = error_metrics(
        col("prediction"),
        col(model.preparation.layout.target),
        *EvaluationMetrics._fields
    )
    return EvaluationMetrics(
        *model.predict(model.preparation.encode(parsed_df)).agg(*metrics).first()
    )


def _evaluate_from_cells(
    shared_cells: SharedCells, model: LinearModel
) -> EvaluationMetrics:
    """Compute metrics from cell aggregates. A row's error is its cell's `offset` + centred values @ `error_weights`."""
    scaling = get_scaling(model.preparation)
    vocabulary = model.preparation.vocabulary
    aggregates = shared_cells.moved_to(scaling.origins)
    slopes = np.array(list(model.weights.values())) / scaling.scales
    error_at_origin = (
        model.intercept
        + (scaling.origins[:-1] - scaling.means) @ slopes
        - scaling.origins[-1]
    )
    offset = np.full(len(aggregates.sums), error_at_origin)
    for name in vocabulary.levels:
        offset += (
            aggregates.keys[name].map(vocabulary.level_weights(name)).to_numpy(float)
        )

    is_scorable = ~np.isnan(offset) & aggregates.keys["_lowest"].notna().to_numpy()
    if not is_scorable.any():
        return EvaluationMetrics()
    aggregates = aggregates.where(is_scorable)
    offset = offset[is_scorable]
    counts = aggregates.sums[:, 0]
    products = unpack(aggregates.sums.sum(axis=0))
    error_weights = np.array([0, *slopes, -1])
    row_count = int(counts.sum())
    weighted_sums = aggregates.sums[:, : len(error_weights)] @ error_weights
    bias = float(weighted_sums.sum() + offset @ counts) / row_count
    mse = (
        max(
            float(
                error_weights @ products @ error_weights
                + offset @ (2 * weighted_sums + offset * counts)
            ),
            0.0,
        )
        / row_count
    )
    is_constant = aggregates.keys["_lowest"].min() == aggregates.keys["_highest"].max()
    variance = (
        0.0
        if is_constant
        else float(products[-1, -1] / row_count - (products[0, -1] / row_count) ** 2)
    )
    return EvaluationMetrics(row_count, bias, mse, compute_r2(row_count, mse, variance))
