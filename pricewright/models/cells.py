"""Sufficient statistics for fitting linear models.

A cell is one combination of category levels. Its `SUMS` are the pairwise products of (1, numeric features, target),
summed over its rows. They are additive across tasks, batches and cells, so one hash aggregate
yields the means, the scales and the normal equations together, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import cols, truncate
from pricewright.functions.metrics import product_sums
from pricewright.layout import Layout
from pricewright.models.blocks import sum_over_batches
from pricewright.models.preparation import filled
from pricewright.operators.vocabulary import InlineVocabulary, Vocabulary

SUMS = "_sums"
# With one aggregate per product, the JVM still compiles the generated code for 13 numeric features. Wider inputs use
# matrix multiplication.
AGGREGATED_SUMS = 120
# Cells are collected to the driver only if they hold at most this many values in total.
COLLECTED_SUMS = 1 << 22


@dataclass(frozen=True)
class CellAggregates:
    """Cells collected to the driver: their grouping `keys` and their `sums`, with one row per cell in both."""

    keys: pd.DataFrame
    sums: np.ndarray

    @classmethod
    def collect(cls, aggregated_df: DataFrame, layout: Layout) -> CellAggregates:
        """Collect a result of `aggregate_cells`, which must be small enough for the driver."""
        table = aggregated_df.toArrow()
        sums = (
            table[SUMS]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, sums_per_cell(layout))
        )
        return cls(table.drop_columns(SUMS).to_pandas(), sums)

    def where(self, mask: np.ndarray) -> CellAggregates:
        """Filter the cells by a boolean mask."""
        return CellAggregates(self.keys[mask], self.sums[mask])


def sums_per_cell(layout: Layout) -> int:
    """Return the length of `SUMS`, which starts with the row count and the sum of each numeric column."""
    size = len(layout.numbers) + 1
    return size * (size + 1) // 2


def can_collect(layout: Layout, vocabulary: Vocabulary | None) -> bool:
    """Return whether the cells would be small enough to collect even if every combination of levels occurred."""
    num_sums = sums_per_cell(layout)
    if not isinstance(vocabulary, InlineVocabulary) or num_sums > AGGREGATED_SUMS:
        return False
    return vocabulary.combinations * num_sums <= COLLECTED_SUMS


def origins(layout: Layout, medians: Sequence[float]) -> np.ndarray:
    """Return the origin on which each numeric column is centred, which is its imputation value."""
    return np.where(
        [name in layout.whole for name in layout.numbers], np.trunc(medians), medians
    )


def with_centred_values(
    parsed_df: DataFrame, layout: Layout, get_median: Callable[[str], Column]
) -> DataFrame:
    """Add a copy of each numeric column, imputed and centred on its origin."""
    centred_columns = {}
    for name, centred_name in zip(layout.numbers, _centred_column_names(layout)):
        median = get_median(name)
        centred_columns[centred_name] = filled(layout, name, median) - (
            truncate(median) if name in layout.whole else median
        )
    return parsed_df.withColumns(centred_columns)


def aggregate_cells(
    centred_df: DataFrame, layout: Layout, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute `SUMS` and any additional aggregates."""
    return centred_df.groupBy(*cols(keys)).agg(
        product_sums(_centred_column_names(layout)).alias(SUMS), *aggregates
    )


def total_sums(centred_df: DataFrame, layout: Layout) -> np.ndarray:
    """Compute `SUMS` over all rows."""
    if sums_per_cell(layout) <= AGGREGATED_SUMS:
        return np.array(aggregate_cells(centred_df, layout, []).first()[0])
    return sum_over_batches(
        centred_df.select(F.lit(1.0).alias("one"), *_centred_column_names(layout)),
        _batch_products,
    )


def row_sums(centred_df: DataFrame, layout: Layout) -> DataFrame:
    """Treat each row as its own cell, adding only the leading entries of `SUMS`: 1 and its centred values."""
    return centred_df.withColumn(
        SUMS, F.array(F.lit(1.0), *_centred_column_names(layout))
    )


def roll_up(cells_df: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Group by `keys` and sum the first `length` entries of `SUMS` element-wise."""
    sum_exprs = ", ".join(f"sum({SUMS}[{index}])" for index in range(length))
    return cells_df.groupBy(*cols(keys)).agg(F.expr(f"array({sum_exprs})").alias(SUMS))


def _batch_products(batch: pa.RecordBatch) -> np.ndarray:
    values = np.array([column.to_numpy() for column in batch.columns])
    return (values @ values.T)[np.triu_indices(len(values))]


def _centred_column_names(layout: Layout) -> list[str]:
    return [f"_distance{index}" for index in range(len(layout.numbers))]
