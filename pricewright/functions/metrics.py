"""Aggregate expressions for model fitting and error metrics."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted


def product_sums(columns: Sequence[str]) -> Column:
    """Compute the upper triangle of the Gram matrix of (1, *columns) as an array starting with the row count."""
    pairs = combinations_with_replacement(["1D", *map(quoted, columns)], 2)
    return F.expr(
        "array(" + ", ".join(f"sum({left} * {right})" for left, right in pairs) + ")"
    )


def r2_score(
    count: Column, mse: Column, variance: Column, is_constant: Column
) -> Column:
    """Compute R-squared, or null for fewer than two rows. A constant target scores 1 if the MSE is zero, else 0."""
    return F.when(
        count >= 2,
        F.when(is_constant, (mse == 0).cast("double")).otherwise(
            1 - F.try_divide(mse, variance)
        ),
    )


def error_metrics(
    prediction: Column, actual: Column, *metric_names: str
) -> list[Column]:
    """Return the requested aggregates from `row_count`, `bias`, `mse` and `r2_score`.

    Only rows with a non-null prediction and actual value are included.
    """
    error = prediction - actual
    scored_actual = F.when(prediction.isNotNull(), actual)
    count, mse = F.count(error), F.avg(error * error)
    metrics = {
        "row_count": count,
        "bias": F.avg(error),
        "mse": mse,
        "r2_score": r2_score(
            count,
            mse,
            F.var_pop(scored_actual),
            F.min(scored_actual) == F.max(scored_actual),
        ),
    }
    return [metrics[name].alias(name) for name in metric_names]
