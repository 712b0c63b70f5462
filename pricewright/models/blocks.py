"""Processes encoded rows as numpy blocks, one Arrow batch at a time, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pricewright.functions.columns import col
from pricewright.models.gram import indicator_matrix
from pricewright.models.preparation import Preparation
from pricewright.operators.vocabulary import position_of
from pricewright.session import limit_partitions


def sum_over_batches(
    df: DataFrame, summarise: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the flattened results of `summarise` over all Arrow batches. Partition totals are combined in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summarise(batch).ravel() for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    partial_sums = limit_partitions(df).mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    return (
        partial_sums.groupBy("slot")
        .sum("value")
        .toArrow()
        .sort_by("slot")
        .column(1)
        .to_numpy()
    )


@dataclass(frozen=True)
class FeatureBlock:
    """A batch of encoded rows as arrays.

    Attributes:
        features: an intercept column, the z-scores and the one-hot indicators of the head levels.
        tail: per categorical column, the position of a level whose indicator is outside the head, otherwise -1.
        extras: any additional columns.
    """

    features: np.ndarray
    target: np.ndarray
    tail: np.ndarray
    extras: dict[str, pa.Array]


@dataclass(frozen=True)
class BlockDataset:
    """Encoded rows in numeric form. Levels are stored as vocabulary positions; only `head` levels are one-hot encoded.

    `categories` maps the name of each position column to the range of its indicator positions.
    """

    frame: DataFrame
    scores: int
    categories: dict[str, range]
    head: np.ndarray

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        preparation: Preparation,
        head: Sequence[int],
        **extras: Column,
    ) -> BlockDataset:
        """Build a dataset from encoded rows with an imputed target. `head` positions must be in ascending order."""
        layout = preparation.layout
        vocabulary = preparation.vocabulary
        columns = [
            *map(col, layout.numeric),
            *map(position_of, layout.categorical),
            col(layout.target),
        ]
        df = encoded_df.select(*columns, *extras.values()).toDF(
            *[f"c{index}" for index in range(len(columns))], *extras
        )
        spans = enumerate(
            (vocabulary.spans[name].positions for name in layout.categorical),
            len(layout.numeric),
        )
        categories = {
            f"c{index}": range(span.start, min(span.stop, vocabulary.width))
            for index, span in spans
        }
        return cls(df, len(layout.numeric), categories, np.array(head, dtype=int))

    @property
    def wide_categories(self) -> dict[str, range]:
        """The categorical columns that have indicators outside the head."""
        head_bounds = {
            name: np.searchsorted(self.head, [span.start, span.stop])
            for name, span in self.categories.items()
        }
        return {
            name: span
            for name, span in self.categories.items()
            if np.ptp(head_bounds[name]) < len(span)
        }

    def map(self, transform: Callable[[FeatureBlock], dict], schema) -> DataFrame:
        """Apply `transform` to each block and return the resulting columns as a DataFrame."""
        read_block = self.reader()
        return self.frame.mapInArrow(
            lambda batches: (
                pa.record_batch(transform(read_block(b))) for b in batches
            ),
            schema,
        )

    def sum(self, summarise: Callable[[FeatureBlock], np.ndarray]) -> np.ndarray:
        """Sum the flattened results of `summarise` over all blocks."""
        read_block = self.reader()
        return sum_over_batches(self.frame, lambda batch: summarise(read_block(batch)))

    def reader(self) -> Callable[[pa.RecordBatch], FeatureBlock]:
        """Return a function that converts an Arrow batch of this dataset, with any extra columns, to a block."""
        num_scores = self.scores
        target_index = self.scores + len(self.categories)
        head = self.head
        span_ends = np.array(
            [span.stop for span in self.categories.values()], dtype=int
        )

        def read_block(batch: pa.RecordBatch) -> FeatureBlock:
            columns = dict(zip(batch.schema.names, batch.columns))
            values = [
                columns.pop(f"c{index}").to_numpy() for index in range(target_index + 1)
            ]
            positions = (
                np.array(values[num_scores:target_index], dtype=int)
                .reshape(-1, len(batch))
                .T
            )
            head_indices = np.searchsorted(head, positions)
            in_head = np.append(head, -1)[head_indices] == positions
            indicators = indicator_matrix(
                np.where(in_head, head_indices, len(head)), len(head)
            )
            features = np.column_stack(
                [np.ones(len(batch)), *values[:num_scores], indicators]
            )
            return FeatureBlock(
                features,
                values[target_index],
                np.where(in_head | (positions >= span_ends), -1, positions),
                columns,
            )

        return read_block
