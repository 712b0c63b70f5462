"""Detection of likely data entry errors that training accepts or scoring rejects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.analysis.drift import value_counts
from pricewright.functions.columns import col, cols, finite
from pricewright.layout import Layout
from pricewright.operators.dedup import deduplicate
from pricewright.operators.medians import compute_group_order_statistic
from pricewright.operators.skew import lookup_join
from pricewright.sources.scratch import materialize


def find_level_variants(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find categorical levels that differ from a more frequent training level only in case or surrounding spaces.

    Levels are matched exactly, so a variant gets its own poorly estimated indicator in training, and is rejected
    in scoring if it was unseen in training. `suggested_level` is the most frequent spelling in the training data,
    with ties broken by code-point order.
    """
    levels = materialize(
        value_counts(train_df, test_df, columns).withColumn(
            "spelling", F.lower(F.trim("value"))
        )
    )
    most_frequent = F.min(F.struct((-F.col("train")).alias("rarity"), "value"))
    suggestions = (
        levels.where(F.col("train") > 0)
        .groupBy("column_name", "spelling")
        .agg(
            most_frequent["value"].alias("suggested_level"),
            F.max("train").alias("suggested_rows"),
        )
    )
    return (
        lookup_join(levels, suggestions, ["column_name", "spelling"], "inner")
        .where(F.col("value") != F.col("suggested_level"))
        .withColumnsRenamed(
            {"value": "level", "train": "train_rows", "test": "test_rows"}
        )
        .drop("spelling")
    )


def find_target_outliers(
    df: DataFrame, layout: Layout, peers: Sequence[str], factor: float
) -> DataFrame:
    """Find deduplicated rows whose target is above `factor` times, or below 1/`factor` of, their peer group's median.

    A peer group is the deduplicated, labelled rows with the same non-null values in the `peers` columns. Under
    squared error, a single price with an extra zero outweighs hundreds of correct ones.
    """
    target = col(layout.target)
    deduplicated = deduplicate(df, layout.order, ignore=[layout.target]).withColumn(
        layout.target, finite(target)
    )
    labelled = materialize(
        deduplicated.select(*cols([layout.order, *peers, layout.target])).dropna()
    )
    medians = compute_group_order_statistic(
        labelled.groupBy(*cols(peers), target).count(), peers, layout.target
    )
    medians = medians.withColumnsRenamed(
        {"statistic": "peer_median", "value_count": "peer_rows"}
    )
    joined = lookup_join(labelled, medians, peers, "inner")
    median = F.col("peer_median")
    outliers = joined.where((target > median * factor) | (target * factor < median))
    return outliers.select(*cols(labelled.columns), "peer_median", "peer_rows")
