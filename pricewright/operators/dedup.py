"""Row deduplication that keeps the first occurrence."""

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, nullify_non_finite
from pricewright.layout import require_columns
from pricewright.operators.skew import materialize_with_size
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import union_all

DUPLICATE_COUNT = "_copies"


def get_dedup_keys(df: DataFrame, excluded_columns: Collection[str]) -> list[Column]:
    """Return the key columns used to identify duplicates. Non-finite numbers are treated as null."""
    return [
        nullify_non_finite(field)
        for field in df.schema
        if field.name not in excluded_columns
    ]


def deduplicate(
    df: DataFrame, order_column: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Deduplicate on all columns except `order_column` and `ignore`, keeping the row with the lowest `order_column`.

    The retained row keeps its own values, including nulls, and `DUPLICATE_COUNT` holds the size of its group.
    Uses a hash aggregate rather than a window, so any number of duplicates are combined before the shuffle
    and no sort is needed.
    """
    require_columns(df.schema, [order_column, *ignore])
    return (
        df.groupBy(*get_dedup_keys(df, {order_column, *ignore}))
        .agg(
            F.min(col(order_column)).alias(order_column),
            *[F.min_by(col(name), col(order_column)).alias(name) for name in ignore],
            F.count("*").alias(DUPLICATE_COUNT),
        )
        .select(*cols(df.columns), DUPLICATE_COUNT)
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Collection[str]
) -> DataFrame:
    """Return rows of `left_df` with no key match in `right_df`. Both inputs are deduplicated, so there is no key skew.

    If `left_df` is small, its key hashes filter `right_df` during the scan, so the discarded rows are never shuffled.
    """

    def add_join_keys(df: DataFrame) -> DataFrame:
        # The hash is the first join key, so the join sorts by a number and rarely has to compare strings.
        return df.withColumns(
            {"_hash": F.xxhash64(*cols(join_keys)), "_key": F.struct(*cols(join_keys))}
        )

    left_df = add_join_keys(materialize(left_df))
    right_df = add_join_keys(right_df)
    right_df = prefilter_by_hash(right_df, left_df, F.col("_hash"))
    return left_df.join(right_df, ["_hash", "_key"], "left_anti").drop("_hash", "_key")


def prefilter_by_hash(
    df: DataFrame, reference_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Filter `df` to rows whose key hash is in `reference_df`, unless those hashes are too large to broadcast."""
    hashes = materialize_with_size(reference_df.select(key_hash.alias("_wanted")))
    if not hashes.fits_broadcast:
        return df
    return df.join(F.broadcast(hashes.table), key_hash == F.col("_wanted"), "left_semi")


def union_in_order(dfs: Sequence[DataFrame], order_column: str) -> DataFrame:
    """Union the DataFrames, widening and offsetting `order_column` so each one's rows sort after the previous one's."""
    offset_dfs = [
        df.withColumn(
            order_column,
            col(order_column).cast("decimal(30,0)") + F.lit(Decimal(index * 2**64)),
        )
        for index, df in enumerate(dfs)
    ]
    return union_all(offset_dfs)
