"""Exact medians and other order statistics.

Spark's `median` holds all distinct values of a group in one buffer, while `percentile_approx` is inexact
and does not average the two middle values. These operators are exact at any scale.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, collection_literal
from pricewright.operators.ordering import add_running_sums

# Approximate upper bound on the buckets returned by one pass, regardless of row count.
BUCKETS_PER_PASS = 1 << 21
# Upper bound on abs(ln(abs(x))) for any finite, non-zero double x.
_LOG_RANGE = 750


class _MedianBracket(NamedTuple):
    """A range known to contain the median, and the one-based ranks of the two middle values within it."""

    low: float
    high: float
    ranks: tuple[int, int]


class Median(NamedTuple):
    """A column's median (None if it has no non-null values) and its non-null count."""

    value: float | None
    count: int


def compute_column_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Median]:
    """Compute the median of each column. Values must be finite doubles or null."""
    return compute_subset_medians(rows, columns, F.array(F.lit(0)), 1)[0]


def compute_subset_medians(
    rows: DataFrame, columns: Sequence[str], membership: Column, num_subsets: int
) -> list[dict[str, Median]]:
    """Compute column medians for a few subsets of the rows. `membership` lists each row's zero-based subset indices.

    Input rows are never sorted or shuffled. The first pass counts each value once, in a logarithmic histogram.
    Each later pass subdivides the bucket containing the median until both middle values are known. This usually
    takes two passes, shared by all columns and subsets.
    """
    num_columns = len(columns)
    num_series = num_subsets * num_columns
    values = rows.select(
        membership.alias("subsets"),
        F.posexplode(F.array(*cols(columns))).alias("column", "value"),
    )
    counts, search_states = {}, {}
    for index, buckets in _collect_buckets(
        _build_coarse_buckets(values, num_columns, num_subsets)
    ):
        counts[index] = count = int(buckets["count"].sum())
        search_states[index] = _narrow_bracket(
            buckets, ((count + 1) // 2, count // 2 + 1)
        )
    while brackets := {
        index: state
        for index, state in search_states.items()
        if isinstance(state, _MedianBracket)
    }:
        for index, buckets in _collect_buckets(
            _split_brackets(values, brackets, num_columns, num_series)
        ):
            search_states[index] = _narrow_bracket(buckets, brackets[index].ranks)

    medians = [
        Median(search_states.get(index), counts.get(index, 0))
        for index in range(num_series)
    ]
    return [
        dict(zip(columns, medians[start:]))
        for start in range(0, num_series, num_columns)
    ]


def middle_ranks(count: Column) -> list[Column]:
    """Return the two ranks whose values average to the median."""
    return [F.shiftright(count + 1, 1), F.shiftright(count, 1) + 1]


def compute_group_order_statistic(
    value_counts_df: DataFrame,
    group_keys: Sequence[str],
    value: str,
    ranks: Callable[[Column], list[Column]] = middle_ranks,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's `statistic` (the mean of its values at the given ranks), `value_count` and `aggregates`.

    `value_counts_df` has one row per group and distinct value, with its `count`. `ranks` maps a group's non-null
    count to one-based ranks; the default gives the median, and an out-of-range rank gives null.
    Ranks come from a running sum that splits skewed groups, so this scales to any number or size of groups.
    """
    weighted_df = value_counts_df.withColumn(
        "_values", F.when(col(value).isNotNull(), F.col("count")).otherwise(0)
    )
    preceding_count = F.col("_values_before")
    total_count = F.col("_values_total")
    values_at_ranks = [
        F.max(
            F.when(
                (rank > preceding_count) & (rank <= preceding_count + F.col("_values")),
                col(value).cast("double"),
            )
        )
        for rank in ranks(total_count)
    ]
    grouped = add_running_sums(weighted_df, group_keys, [value], ["_values"]).groupBy(
        *cols(group_keys)
    )
    return grouped.agg(
        (sum(values_at_ranks) / len(values_at_ranks)).alias("statistic"),
        F.max(total_count).alias("value_count"),
        *aggregates,
    )


def _build_coarse_buckets(
    values: DataFrame, num_columns: int, num_subsets: int
) -> DataFrame:
    """Build a logarithmic histogram whose bucket index is non-decreasing in the value, for any sign and magnitude."""
    buckets_per_log_unit = max(
        1, BUCKETS_PER_PASS // (4 * _LOG_RANGE * num_columns * num_subsets)
    )
    bucket = F.expr(
        f"if(value = 0, 0, int(signum(value)) * floor((ln(abs(value)) + {_LOG_RANGE}) * {buckets_per_log_unit}))"
    )
    buckets_df = _explode_series(
        _count_buckets(
            values.where("value is not null"), ["subsets", "column"], bucket
        ),
        num_columns,
    )
    if num_subsets == 1:
        return buckets_df
    aggregates = (
        F.sum("count").alias("count"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return buckets_df.groupBy("series", "bucket").agg(*aggregates)


def _split_brackets(
    values: DataFrame,
    brackets: dict[int, _MedianBracket],
    num_columns: int,
    num_series: int,
) -> DataFrame:
    """Split each bracket into equal-width buckets and count their values."""
    bounds = [
        brackets[index][:2] if index in brackets else (None, None)
        for index in range(num_series)
    ]
    low, high = (
        F.get(collection_literal(endpoints, "array<double>"), "series")
        for endpoints in zip(*bounds)
    )
    value = col("value")
    num_buckets = max(2, BUCKETS_PER_PASS // num_series)
    in_bracket_df = _explode_series(values, num_columns).where(value.between(low, high))
    return _count_buckets(
        in_bracket_df, ["series"], F.floor((value - low) / (high - low) * num_buckets)
    )


def _explode_series(rows: DataFrame, num_columns: int) -> DataFrame:
    """Explode each row into one row per subset it belongs to. `series` identifies a (subset, column) pair."""
    exploded_df = rows.withColumn("subset", F.explode("subsets"))
    return exploded_df.withColumn(
        "series", F.expr(f"subset * {num_columns} + column")
    ).drop("subsets", "subset", "column")


def _count_buckets(
    values: DataFrame, group_keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values.groupBy(*group_keys, bucket.alias("bucket")).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _collect_buckets(buckets_df: DataFrame) -> Iterable[tuple[int, pd.DataFrame]]:
    """Collect the buckets to the driver, grouped by series and in ascending order."""
    return buckets_df.toArrow().to_pandas().sort_values("bucket").groupby("series")


def _narrow_bracket(
    buckets: pd.DataFrame, ranks: tuple[int, int]
) -> float | _MedianBracket:
    """Return the median if the buckets determine both middle values, otherwise the bracket containing them."""
    cumulative_counts = buckets["count"].cumsum().to_numpy()
    lower_index, upper_index = cumulative_counts.searchsorted(ranks)
    lower = buckets.iloc[lower_index]
    upper = buckets.iloc[upper_index]
    if lower_index != upper_index:
        return float(lower["high"] / 2 + upper["low"] / 2)
    if lower["low"] == lower["high"]:
        return float(lower["low"])
    preceding_count = int(cumulative_counts[lower_index - 1]) if lower_index else 0
    return _MedianBracket(
        float(lower["low"]),
        float(lower["high"]),
        (ranks[0] - preceding_count, ranks[1] - preceding_count),
    )
