"""Analyses that fit many ridge models, sharing passes over the data between the fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, collection_literal, finite
from pricewright.layout import Layout
from pricewright.models.evaluation import evaluate, held_out
from pricewright.models.training_set import TrainingSet
from pricewright.operators.dedup import deduplicate
from pricewright.operators.ordering import add_row_numbers
from pricewright.operators.screening import parse_and_validate, filter_valid_rows
from pricewright.sources.scratch import materialized
from pricewright.sources.tables import create_local_table, union_all


def compute_regularisation_path(
    data: TrainingSet, alphas: Sequence[float]
) -> DataFrame:
    """Return each term's `weight` and the training `mse` for each `alpha`."""
    spark, results = data.rows.sparkSession, []
    for alpha in alphas:
        fit = data.design.ridge(alpha)
        terms = fit.model.terms(spark)
        results.append(
            terms.select(
                F.lit(alpha).alias("alpha"),
                "term",
                "weight",
                F.lit(fit.mse).alias("mse"),
            )
        )
    return union_all(results)


def run_feature_ablation(
    data: TrainingSet, test_df: DataFrame, alpha: float
) -> DataFrame:
    """Refit without each input column in turn and report training and test error. The 'none' row is the baseline."""
    preparation = data.preparation
    vocabulary = preparation.vocabulary
    indicator_counts = {
        name: min(span.count, vocabulary.width - span.first)
        for name, span in vocabulary.spans.items()
    }
    dropped_feature_counts = (
        dict.fromkeys(data.layout.numeric, 1) | indicator_counts | {None: 0}
    )
    fits = [data.design.ridge(alpha, without=name) for name in dropped_feature_counts]
    test_metrics = evaluate(held_out(test_df, data.layout), [fit.model for fit in fits])
    return create_local_table(
        data.rows.sparkSession,
        [
            (
                name or "none",
                preparation.width - dropped_feature_counts[name],
                fit.mse,
                metrics.mse,
                metrics.r2_score,
            )
            for name, fit, metrics in zip(dropped_feature_counts, fits, test_metrics)
        ],
        "dropped_column string, features bigint, train_mse double, test_mse double, test_r2 double",
    )


def compute_learning_curve(
    data: TrainingSet, test_df: DataFrame, percents: Sequence[int], alpha: float
) -> DataFrame:
    """Report training and test error after refitting preprocessing and model on the first N percent of rows."""
    order = col(data.layout.order)
    numbered, row_count = add_row_numbers(
        data.rows.select(order), [order], "_size", start=1
    )
    train_sizes = [(row_count * percent + 99) // 100 for percent in percents]
    cutoff_by_size = dict(
        numbered.where(F.col("_size").isin(train_sizes))
        .select("_size", order)
        .collect()
    )
    subset_ids = F.array(
        *[
            F.when(order <= cutoff_by_size.get(size), index)
            for index, size in enumerate(train_sizes)
        ]
    )

    fits = [
        subset and subset.design.ridge(alpha)
        for subset in data.subsets(F.array_compact(subset_ids), len(train_sizes))
    ]
    test_metrics = evaluate(
        held_out(test_df, data.layout), [fit and fit.model for fit in fits]
    )
    return create_local_table(
        data.rows.sparkSession,
        [
            (
                percent,
                size,
                metrics.row_count,
                fit and fit.mse,
                metrics.mse,
                metrics.r2_score,
            )
            for percent, size, fit, metrics in zip(
                percents, train_sizes, fits, test_metrics
            )
        ],
        "train_percent int, training_rows bigint, evaluated_rows bigint, "
        "train_mse double, test_mse double, test_r2 double",
    )


def backtest(df: DataFrame, period_col: str, layout: Layout, alpha: float) -> DataFrame:
    """Run an expanding-window backtest over the date column `period_col`.

    Each period after the first is evaluated with a model trained on all earlier periods.
    """
    layout = layout.resolve(df.drop(period_col).schema)
    periods = sorted(
        value for (value,) in df.select(col(period_col)).dropna().distinct().collect()
    )
    period_index = (
        F.array_position(
            collection_literal(list(map(str, periods)), "array<date>"), col(period_col)
        ).cast("int")
        - 1
    )
    indexed = df.withColumn("_period", period_index).drop(period_col)
    num_folds = max(len(periods) - 1, 0)

    with materialized(
        _deduplicate_by_cutoff(
            indexed.where(F.col("_period") < num_folds), layout, num_folds
        )
    ) as train_df:
        train_sizes = dict(
            train_df.select(F.explode("_refits").alias("refit"))
            .groupBy("refit")
            .count()
            .collect()
        )
        subsets = TrainingSet(train_df, layout).subsets(F.col("_refits"), num_folds)
        models = [subset and subset.design.ridge(alpha).model for subset in subsets]
    test_df = held_out(indexed.where(F.col("_period") > 0), layout, keep=["_period"])
    test_metrics = evaluate(test_df, models, F.array(F.col("_period") - 1))
    return create_local_table(
        df.sparkSession,
        [
            (
                periods[fold + 1],
                train_sizes.get(fold, 0),
                metrics.row_count,
                metrics.bias,
                metrics.mse,
                metrics.r2_score,
            )
            for fold, metrics in enumerate(test_metrics)
        ],
        "period date, training_rows bigint, evaluated_rows bigint, bias double, mse double, r2_score double",
    ).withColumnRenamed("period", period_col)


def _deduplicate_by_cutoff(df: DataFrame, layout: Layout, num_folds: int) -> DataFrame:
    """Deduplicate for all folds at once. `_refits` lists the folds in which a row is its listing's first occurrence.

    Fold k trains on periods 0 to k. A row is the first occurrence from its own period until a row with a lower order
    value supersedes it. The initial deduplication leaves at most one row per listing and period, so the window is small.
    """
    keys = [
        name
        for name in df.columns
        if name not in (layout.order, layout.target, "_period")
    ]
    preceding_window = (
        Window.partitionBy(*cols(keys))
        .orderBy(col(layout.order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = (
        deduplicate(df, layout.order, ignore=[layout.target])
        .withColumn(
            "_ousted",
            F.coalesce(F.min("_period").over(preceding_window), F.lit(num_folds)),
        )
        .where(F.col("_period") < F.col("_ousted"))
    )
    return filter_valid_rows(parse_and_validate(deduplicated, layout)).select(
        *cols([layout.order, *layout.features]),
        finite(col(layout.target)).alias(layout.target),
        F.sequence("_period", F.col("_ousted") - 1).alias("_refits"),
    )
