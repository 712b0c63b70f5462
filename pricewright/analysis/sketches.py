"""Approximate aggregates using mergeable sketches: single pass, fixed memory and no shuffle of input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, stack
from pricewright.session import limit_partitions

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Distinct counts are exact up to 2^14 values. Beyond that their standard error is 0.8%.
DISTINCT_PRECISION = 14


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `value_count` and the `approx_median` of each column."""
    estimates = {
        name: F.struct(
            F.count(col(name)).alias("value_count"),
            F.percentile_approx(col(name), 0.5, QUANTILE_ACCURACY).alias(
                "approx_median"
            ),
        )
        for name in columns
    }
    return (
        limit_partitions(df)
        .select(stack(estimates, "estimate"))
        .select("column_name", "estimate.*")
    )


def estimate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each `percentile` of `value_col` per group, along with the group's exact non-null `row_count`."""
    estimates = F.percentile_approx(
        col(value_col), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    grouped_df = (
        limit_partitions(df)
        .groupBy(*cols(keys))
        .agg(F.count(col(value_col)).alias("row_count"), estimates.alias("_all"))
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "_all")
    ).alias("percentile", value_col)
    return grouped_df.select("*", by_percentile).select(
        *cols(keys), "percentile", "row_count", col(value_col)
    )


def estimate_distinct(df: DataFrame, expressions: dict[str, Column]) -> DataFrame:
    """Return the exact non-null `value_count` and the `approx_distinct` count of each named expression.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect its estimate. Values are
    hashed first because the sketch would otherwise ignore empty strings.
    """
    estimates = {
        name: F.struct(
            F.count(value).alias("value_count"),
            F.theta_sketch_estimate(
                F.theta_sketch_agg(
                    F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_PRECISION
                )
            ).alias("approx_distinct"),
        )
        for name, value in expressions.items()
    }
    stacked_df = limit_partitions(df).select(stack(estimates, "estimate"))
    return stacked_df.select(F.col("column_name").alias("subject"), "estimate.*")


def estimate_frequent_items(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return all levels with a relative frequency of at least `min_support` per column, and none below half of it.

    The sketch's error is less than a tenth of `min_support`, so a threshold of 0.75 * `min_support` is safe.
    """
    top_k = int(2 / min_support)
    max_items_tracked = int(40 / min_support)
    sketches = {
        name: F.struct(
            F.count(col(name)).alias("values"),
            F.call_function(
                "approx_top_k", col(name), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
        for name in columns
    }
    return (
        limit_partitions(df)
        .select(stack(sketches, "sketch"))
        .select(
            "column_name",
            "sketch.values",
            F.inline("sketch.top").alias("level", "approx_rows"),
        )
        .where(
            F.col("level").isNotNull()
            & (F.col("approx_rows") >= 0.75 * min_support * F.col("values"))
        )
        .drop("values")
    )
