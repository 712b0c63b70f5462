"""As-of join: match each row to the latest row with the same key in another table, at or before its time."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.operators.ordering import forward_fill


class AsOfJoinSide(NamedTuple):
    """One side of an as-of join: its rows, their time column and the id column that breaks ties."""

    rows: DataFrame
    time: str
    id: str


def asof_join(
    left: AsOfJoinSide, right: AsOfJoinSide, join_key: str, tolerance: timedelta
) -> DataFrame:
    """Add a `match` struct to each left row: the latest right row with the same key, at most `tolerance` earlier.

    Both time bounds are inclusive, ties resolve to the highest id, and null keys never match. Left rows must be
    distinct; right rows may contain duplicates. Both sides are unioned into one timeline per key, which avoids
    generating candidate pairs, and the timelines of skewed keys are split into slices.
    """
    timeline_df = _entries(right, join_key, "match", side=0).where(
        F.col("_key").isNotNull()
    )
    timeline_df = timeline_df.unionByName(
        _entries(left, join_key, "_row", side=1), allowMissingColumns=True
    )
    filled_df = forward_fill(timeline_df, ["_key"], ["_time", "_side", "_id"], "match")
    is_within_tolerance = F.col("match")[right.time] >= F.col("_time") - F.lit(
        tolerance
    )
    return filled_df.where(F.col("_side") == 1).select(
        "_row.*", F.when(is_within_tolerance, F.col("match")).alias("match")
    )


def _entries(
    table: AsOfJoinSide, join_key: str, struct_name: str, side: int
) -> DataFrame:
    return table.rows.select(
        col(join_key).alias("_key"),
        col(table.time).alias("_time"),
        F.lit(side).alias("_side"),
        col(table.id).alias("_id"),
        F.struct(*cols(table.rows.columns)).alias(struct_name),
    )
