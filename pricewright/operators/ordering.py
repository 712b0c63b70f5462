"""Order-dependent operations on tables or groups that are too large for a single task.

Groups that fit in one task use a regular window. All other rows are range-partitioned into balanced, sorted
partitions. These are processed in parallel, and only per-partition aggregates are carried between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, collection_literal
from pricewright.operators.skew import materialize_and_split_by_skew, split_by_skew
from pricewright.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from `start`, following a total order. Return the result and its row count."""
    partitioned_df = _range_partition(df, order_by)
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start + total_rows - min_row_id
        total_rows += row_count
    row_number = F.col("_place") + F.get(
        collection_literal(offsets, "array<bigint>"), F.col("_slice")
    )
    return (
        partitioned_df.withColumn(output_col, row_number).drop("_slice", "_place"),
        total_rows,
    )


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_before`, the sum of the group's preceding rows, and `<column>_total`, the group total."""
    non_skewed_df, skewed_df = materialize_and_split_by_skew(df, keys)
    summed_df = _with_window_sums(non_skewed_df, keys, order_by, columns)
    if skewed_df is None:
        return summed_df

    partitioned_df = _range_partition(skewed_df, cols([*keys, *order_by]))
    partition_agg_df = _group_by_key_and_partition(partitioned_df, keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    carry_exprs = {}
    for name in columns:
        carry_exprs[f"{name}_before"] = F.sum(name).over(_preceding_partitions_window())
        carry_exprs[f"{name}_total"] = F.sum(name).over(
            Window.partitionBy("_sliced_group")
        ) - col(name)
    partial_sums_df = _with_window_sums(
        partitioned_df, ["_slice", *keys], ["_place"], columns
    )
    skewed_summed_df = _with_partition_carry(
        partial_sums_df, keys, partition_agg_df, carry_exprs
    ).withColumns(
        {name: col(name) + F.zeroifnull(col("_carry")[name]) for name in carry_exprs}
    )
    return summed_df.unionByName(skewed_summed_df.select(*cols(summed_df.columns)))


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in `column` with the last preceding non-null value in its group, if any.

    Rows that tie on `order_by` must be exact duplicates. Skewed groups are deduplicated, because range
    partitioning cannot split tied rows across partitions.
    """
    non_skewed_df, skewed_df = split_by_skew(df, keys)
    filled_df = _with_forward_fill(non_skewed_df, keys, order_by, column)
    if skewed_df is None:
        return filled_df

    partitioned_df = _range_partition(skewed_df.distinct(), cols([*keys, *order_by]))
    last_value = F.max_by(col(column), F.when(col(column).isNotNull(), F.col("_place")))
    partition_agg_df = _group_by_key_and_partition(partitioned_df, keys).agg(
        last_value.alias("_last")
    )
    carry_exprs = {
        "value": F.last("_last", ignorenulls=True).over(_preceding_partitions_window())
    }
    partially_filled_df = _with_forward_fill(
        partitioned_df, ["_slice", *keys], ["_place"], column
    )
    skewed_filled_df = _with_partition_carry(
        partially_filled_df, keys, partition_agg_df, carry_exprs
    ).withColumn(column, F.coalesce(col(column), "_carry.value"))
    return filled_df.unionByName(skewed_filled_df.select(*cols(df.columns)))


def _with_window_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*cols(keys)).orderBy(*cols(order_by))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = []
    for name in columns:
        sum_exprs.append(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
        )
        sum_exprs.append(F.sum(name).over(full_window).alias(f"{name}_total"))
    return df.select("*", *sum_exprs)


def _with_forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    running_window = (
        Window.partitionBy(*cols(keys))
        .orderBy(*cols(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(
        column, F.last(col(column), ignorenulls=True).over(running_window)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort, adding the partition ID (`_slice`) and a consecutive row ID within it (`_place`).

    Range boundaries are sampled, so the IDs are materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a struct column so that joins on it are null-safe."""
    return df.withColumn("_sliced_group", F.struct(*cols(keys)))


def _group_by_key_and_partition(
    partitioned_df: DataFrame, keys: Sequence[str]
) -> GroupedData:
    return _with_group_key(partitioned_df, keys).groupBy("_sliced_group", "_slice")


def _preceding_partitions_window() -> WindowSpec:
    return (
        Window.partitionBy("_sliced_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_partition_carry(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    partition_agg_df: DataFrame,
    carry_exprs: dict[str, Column],
) -> DataFrame:
    """Add a `_carry` struct of aggregates from the group's other partitions, or null for single-partition groups.

    Only a partition's first and last groups can cross its boundaries, so at most two rows per partition are broadcast.
    """
    partition_count = F.count("*").over(Window.partitionBy("_sliced_group"))
    carry = F.when(
        partition_count > 1,
        F.struct(*[expr.alias(name) for name, expr in carry_exprs.items()]),
    )
    carry_df = partition_agg_df.select(
        "_sliced_group", "_slice", carry.alias("_carry")
    ).where(F.col("_carry").isNotNull())
    return _with_group_key(partitioned_df, keys).join(
        F.broadcast(carry_df), ["_sliced_group", "_slice"], "left"
    )
