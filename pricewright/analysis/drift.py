"""Data drift reports that compare new data with a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, stack
from pricewright.operators.ordering import add_running_sums
from pricewright.sources.tables import create_local_table


def compute_numeric_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute drift statistics for each parsed numeric column.

    Reports counts, means, the number of test values outside the training range and the exact KS distance.
    """
    cumulative_counts = add_running_sums(
        value_counts(train_df, test_df, columns),
        ["column_name"],
        ["value"],
        ["train", "test"],
    )
    running_totals = {
        split: F.col(f"{split}_before") + F.col(split) for split in ("train", "test")
    }
    ecdf = {
        split: F.try_divide(running_totals[split], f"{split}_total")
        for split in running_totals
    }
    is_out_of_range = (running_totals["train"] == 0) | (
        F.col("train_before") == F.col("train_total")
    )
    drift_stats = cumulative_counts.groupBy("column_name").agg(
        *[F.sum(split).alias(f"{split}_values") for split in running_totals],
        *[
            F.try_divide(F.sum(F.col(split) * F.col("value")), F.sum(split)).alias(
                f"{split}_mean"
            )
            for split in running_totals
        ],
        F.sum(F.when(is_out_of_range, F.col("test")).otherwise(0)).alias(
            "outside_range"
        ),
        F.max(F.abs(ecdf["train"] - ecdf["test"])).alias("ks_distance"),
    )
    # Left join so that columns with no values in either dataset still appear in the result.
    column_names_df = create_local_table(
        train_df.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(drift_stats, "column_name", "left").fillna(
        0, ["train_values", "test_values", "outside_range"]
    )


def compute_categorical_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each level's row count and share in both datasets, and flag levels unseen in training."""
    counts = value_counts(train_df, test_df, columns)
    # One row per column, so this is small enough to broadcast.
    totals = counts.groupBy("column_name").agg(
        F.sum("train").alias("train_total"), F.sum("test").alias("test_total")
    )
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name",
        F.col("value").alias("level"),
        F.col("train").alias("train_rows"),
        F.col("test").alias("test_rows"),
        F.try_divide("train", "train_total").alias("train_share"),
        F.try_divide("test", "test_total").alias("test_share"),
        (F.col("train") == 0).alias("is_unseen"),
    )


def value_counts(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each non-null `value` per column in the training and test data."""
    values = stack({name: col(name) for name in columns}, "value")
    combined = train_df.select(values, F.lit(True).alias("is_train")).union(
        test_df.select(values, F.lit(False))
    )
    return (
        combined.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count_if("is_train").alias("train"),
            F.count_if(~F.col("is_train")).alias("test"),
        )
    )
