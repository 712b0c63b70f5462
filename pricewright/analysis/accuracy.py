"""Prediction error and calibration reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, stack
from pricewright.functions.metrics import error_metrics, r2_score
from pricewright.models.evaluation import filter_labelled
from pricewright.models.model import Model
from pricewright.operators.dedup import get_dedup_keys, prefilter_by_hash
from pricewright.operators.medians import compute_group_order_statistic
from pricewright.operators.ordering import add_row_numbers
from pricewright.sources.scratch import materialize


def compute_prediction_errors(df: DataFrame, model: Model) -> DataFrame:
    """Return the raw rows that have both a price and a `prediction`, adding `error` (prediction minus price)."""
    layout = model.preparation.layout
    return model.priced(filter_labelled(df, layout)).withColumn(
        "error", F.col("prediction") - col(layout.target)
    )


def compute_errors_by_train_overlap(
    test_df: DataFrame, train_df: DataFrame, model: Model
) -> DataFrame:
    """Compute error metrics for 'all' test rows, those 'seen' in the training data and the 'new' ones.

    Train/test leakage makes metrics optimistic. Overlap is detected with a union and aggregation instead of a
    join, so duplicate listings are combined before the shuffle.
    """
    layout = model.preparation.layout
    keys = get_dedup_keys(train_df, {layout.order, layout.target})
    price = col(layout.target) - model.preparation.medians[layout.target]
    test_errors = compute_prediction_errors(test_df, model).select(
        F.struct(*keys).alias("listing"), "error", price.alias("price")
    )
    # Hash only string columns: they are compared exactly, so hashes match even if the tables' numeric types differ.
    string_hash = F.xxhash64(
        F.lit(0),
        *[
            col(name)
            for name, dtype in train_df.select(keys).dtypes
            if dtype == "string"
        ],
    )
    candidates = prefilter_by_hash(train_df, test_df, string_hash)
    train_listings = candidates.select(
        F.struct(*keys).alias("listing"), F.lit(True).alias("seen")
    )
    error, price = F.col("error"), F.col("price")
    listing_stats = (
        test_errors.unionByName(train_listings, allowMissingColumns=True)
        .groupBy("listing")
        .agg(
            (F.count("seen") > 0).alias("seen"),
            F.count(error).alias("rows"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(price).alias("price"),
            F.sum(price * price).alias("price_squared"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
        )
    )

    def build_metrics(condition: Column) -> Column:
        def agg_subset(name: str, agg_func=F.sum) -> Column:
            return agg_func(F.when(condition, F.col(name)))

        row_count = F.zeroifnull(agg_subset("rows"))
        mse, mae, mean, mean_square = (
            F.try_divide(agg_subset(name), row_count)
            for name in ("squared", "absolute", "price", "price_squared")
        )
        r2 = r2_score(
            row_count,
            mse,
            mean_square - mean * mean,
            agg_subset("lowest", F.min) == agg_subset("highest", F.max),
        )
        return F.struct(
            row_count.alias("row_count"),
            mse.alias("mse"),
            mae.alias("mae"),
            r2.alias("r2_score"),
        )

    subsets = {
        "all": build_metrics(F.lit(True)),
        "seen": build_metrics(F.col("seen")),
        "new": build_metrics(~F.col("seen")),
    }
    return listing_stats.select(stack(subsets, "metrics")).select(
        F.col("column_name").alias("subset"), "metrics.*"
    )


def compute_errors_by_segment(
    df: DataFrame, model: Model, columns: Sequence[str]
) -> DataFrame:
    """Compute error metrics over a cube of `columns`. A null marks a subtotal across all levels of that column."""
    target = col(model.preparation.layout.target)
    metrics = error_metrics(
        F.col("prediction"), target, "row_count", "bias", "mse", "r2_score"
    )
    return compute_prediction_errors(df, model).cube(*cols(columns)).agg(*metrics)


def compute_errors_by_group(df: DataFrame, model: Model, key: str) -> DataFrame:
    """Compute the row count, bias, exact median absolute error and share of total squared error per `key`."""
    abs_error_counts = (
        compute_prediction_errors(df, model)
        .groupBy(col(key), F.abs("error").alias("size"))
        .agg(F.count("*").alias("count"), F.sum("error").alias("error"))
    )
    aggregates = [
        (F.sum("error") / F.sum("count")).alias("bias"),
        F.sum(F.col("size") ** 2 * F.col("count")).alias("squared"),
    ]
    group_stats = materialize(
        compute_group_order_statistic(
            abs_error_counts, [key], "size", aggregates=aggregates
        )
    )
    total_squared_error = group_stats.agg(F.sum("squared")).first()[0]
    return group_stats.select(
        col(key),
        F.col("value_count").alias("row_count"),
        "bias",
        F.col("statistic").alias("median_abs_error"),
        F.try_divide("squared", F.lit(total_squared_error or 0.0)).alias("error_share"),
    )


def compute_calibration_bins(df: DataFrame, model: Model, num_bins: int) -> DataFrame:
    """Compute mean predicted and actual price in equal-frequency bins, numbered from 1 by ascending prediction."""
    layout = model.preparation.layout
    predictions = compute_prediction_errors(df, model).select(
        "prediction", *cols([layout.order, layout.target])
    )
    ranked, row_count = add_row_numbers(
        predictions, [F.col("prediction"), col(layout.order)], "_rank"
    )
    return ranked.groupBy(
        F.expr(f"int({num_bins} * _rank div {max(row_count, 1)}) + 1").alias("band")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(col(layout.target)).alias("mean_price"),
    )


def compute_daily_errors(df: DataFrame, day: Column, error: Column) -> DataFrame:
    """Compute the row count, non-null error count, bias, MSE and trailing seven-day MSE (inclusive) per `day`."""
    daily_stats = df.groupBy(day.alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count(error).alias("evaluated_rows"),
        F.avg(error).alias("bias"),
        F.sum(error * error).alias("squared"),
    )
    # Explode each day's sums into the seven rolling windows that contain it, each keyed by its end date.
    exploded = daily_stats.select(
        "*", F.explode(F.sequence("day", F.date_add("day", 6))).alias("week")
    )
    week_window = Window.partitionBy("week")
    week_mse = F.try_divide(
        F.sum("squared").over(week_window), F.sum("evaluated_rows").over(week_window)
    )
    weekly_stats = exploded.withColumns(
        {"mse": F.try_divide("squared", "evaluated_rows"), "week_mse": week_mse}
    )
    return weekly_stats.where(F.col("day") == F.col("week")).drop("squared", "week")
