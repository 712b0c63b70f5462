"""Decouple singleton levels (category levels that occur in exactly one row) for unpenalised fits.

A singleton's weight can offset the other levels' contributions to its row, which makes the problem ill-conditioned.
During optimisation it therefore absorbs all of its row's tail levels, and their weights are subtracted afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.models.blocks import BlockDataset
from pricewright.operators.skew import lookup_join, materialize_with_size
from pricewright.sources.scratch import materialize


def collapse_singleton_levels(dataset: BlockDataset) -> tuple[DataFrame, DataFrame]:
    """Mask the levels absorbed by a singleton, returning the masked rows and a (`lone`, `position`) mapping."""
    wide_categories = dataset.wide_categories

    def is_tail_level(name: str) -> Column:
        return ~F.col(name).isin(dataset.head.tolist()) & (
            F.col(name) < wide_categories[name].stop
        )

    tail_levels_df = dataset.frame.select(
        F.explode(
            F.array(
                *[F.when(is_tail_level(name), F.col(name)) for name in wide_categories]
            )
        ).alias("level")
    )
    singletons_df, _, size_bytes = materialize_with_size(
        tail_levels_df.dropna()
        .groupBy("level")
        .count()
        .where("count = 1")
        .select("level")
    )
    flagged_df = dataset.frame
    for name in wide_categories:
        flagged_df = lookup_join(
            flagged_df,
            singletons_df.selectExpr(f"level as {name}", f"level as lone_{name}"),
            [name],
            table_bytes=size_bytes,
        )
    flagged_df = flagged_df.withColumn(
        "lone", F.coalesce(*[f"lone_{name}" for name in wide_categories])
    )

    is_absorbed = {
        name: is_tail_level(name) & (F.col(name) != F.col("lone"))
        for name in wide_categories
    }
    absorbed_position = F.explode(
        F.array(*[F.when(is_absorbed[name], F.col(name)) for name in wide_categories])
    ).alias("position")
    masked_df = flagged_df.withColumns(
        {
            name: F.when(is_absorbed[name], -1).otherwise(F.col(name))
            for name in wide_categories
        }
    )
    return masked_df.select(*dataset.frame.columns), materialize(
        flagged_df.select("lone", absorbed_position).dropna()
    )


def restore_level_weights(
    weights_df: DataFrame, absorbed_df: DataFrame, count: int
) -> DataFrame:
    """Recover per-level weights for `count` models by subtracting the absorbed weights from each singleton's."""
    absorbed_sums = F.array(
        *[F.sum(F.get("weights", index)) for index in range(count)]
    ).alias("taken")
    offsets_df = (
        lookup_join(absorbed_df, weights_df, ["position"], "inner")
        .groupBy(F.col("lone").alias("position"))
        .agg(absorbed_sums)
    )
    restored_weights = F.coalesce(
        F.zip_with("weights", "taken", lambda total, offset: total - offset), "weights"
    )
    return weights_df.join(offsets_df, "position", "left").select(
        "position", restored_weights.alias("weights")
    )
