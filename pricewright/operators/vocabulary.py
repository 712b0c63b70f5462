"""Vocabularies that map categorical levels to positions for one-hot encoding.

Levels are indexed across all columns, by column order and then by code point. Every level except the very
last has an indicator, so the last level's position equals the vocabulary's `width`. A linear model also stores
its per-level weights here, so that scoring retrieves a level's position and weight in a single lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col, collection_literal, stack
from pricewright.operators.ordering import add_row_numbers
from pricewright.operators.screening import UNSEEN_LEVEL, ValidationCheck
from pricewright.operators.skew import lookup_join, estimate_row_bytes
from pricewright.sources.tables import create_local_table

# Up to this many levels are held in memory and inlined into query plans. Larger vocabularies stay in a table.
INLINE_LEVELS = 1024
# Map literal lookups are linear scans, so a column with more levels than this uses a hash join instead.
SEARCHED_LEVELS = 64


@dataclass(frozen=True)
class VocabularySpan:
    """The position range of one column's levels in a vocabulary, and their estimated broadcast size."""

    first: int
    count: int
    size_bytes: int = 0

    @property
    def positions(self) -> range:
        """The positions of the column's levels."""
        return range(self.first, self.first + self.count)


@dataclass(frozen=True)
class InlineVocabulary:
    """An in-memory vocabulary of at most `INLINE_LEVELS` levels, applied without a shuffle."""

    levels: dict[str, list[str]]
    weights: Sequence[float] | None = None

    @classmethod
    def of(cls, values: dict[str, Iterable[str]]) -> InlineVocabulary:
        """Build a vocabulary from the distinct values of each column."""
        return cls(
            {name: sorted(set(column_values)) for name, column_values in values.items()}
        )

    @property
    def entries(self) -> list[tuple[str, str]]:
        """The (column, level) pairs in position order."""
        return [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]

    @property
    def width(self) -> int:
        """The number of indicators."""
        return max(sum(map(len, self.levels.values())) - 1, 0)

    @property
    def spans(self) -> dict[str, VocabularySpan]:
        """The position range of each column's levels."""
        counts = [len(levels) for levels in self.levels.values()]
        return dict(
            zip(self.levels, map(VocabularySpan, accumulate(counts, initial=0), counts))
        )

    @property
    def combinations(self) -> int:
        """The number of possible level combinations across all columns."""
        return math.prod(map(len, self.levels.values()))

    def positions(self, name: str) -> dict[str, int]:
        """Return the level-to-position mapping for a column."""
        return dict(zip(self.levels[name], self.spans[name].positions))

    def level_weights(self, name: str) -> dict[str, float]:
        """Return the level-to-weight mapping for a column."""
        return {
            level: self.weights[position]
            for level, position in self.positions(name).items()
        }

    def weighted(self, indicator_weights: Iterable[float]) -> InlineVocabulary:
        """Return a copy with the given indicator weights. The last level gets a weight of 0."""
        return replace(self, weights=[*map(float, indicator_weights), 0.0])

    def locate(self, rows: DataFrame) -> DataFrame:
        """Look up each row's levels, adding the columns read by `position_of` and, if weighted, `get_level_weight`."""
        map_lookups = {}
        for name in self.levels:
            positions = self.positions(name)
            if len(positions) <= SEARCHED_LEVELS:
                map_lookups[_position_column_name(name)] = F.try_element_at(
                    collection_literal(positions, "map<string,bigint>"), col(name)
                )
            else:
                lookup_df = create_local_table(
                    rows.sparkSession,
                    positions.items(),
                    "level string, position bigint",
                )
                rows = rows.join(
                    F.broadcast(lookup_df.toDF(name, _position_column_name(name))),
                    [name],
                    "left",
                )
        indexed_df = rows.withColumns(map_lookups)
        if self.weights is None:
            return indexed_df
        weights = collection_literal(self.weights, "array<double>")
        return indexed_df.withColumns(
            {
                _weight_column_name(name): F.get(weights, position_of(name).cast("int"))
                for name in self.levels
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per level, with `column_name`, `level`, `position` and `weight`."""
        rows = [
            (name, level, position, self.weights[position] if self.weights else None)
            for position, (name, level) in enumerate(self.entries)
        ]
        return create_local_table(
            spark,
            rows,
            "column_name string, level string, position bigint, weight double",
        )


@dataclass(frozen=True)
class TableVocabulary:
    """A DataFrame-backed vocabulary of any size, applied with one join per column."""

    frame: DataFrame
    spans: dict[str, VocabularySpan]

    @property
    def width(self) -> int:
        """The number of indicators."""
        return max(sum(span.count for span in self.spans.values()) - 1, 0)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Look up each row's levels, adding the columns read by `position_of` and `get_level_weight`."""
        for name, span in self.spans.items():
            lookup_df = self.frame.where(F.col("column_name") == name).select(
                F.col("level").alias(name),
                F.col("position").alias(_position_column_name(name)),
                F.col("weight").alias(_weight_column_name(name)),
            )
            rows = lookup_join(rows, lookup_df, [name], table_bytes=span.size_bytes)
        return rows

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per level, with `column_name`, `level`, `position` and `weight`."""
        return self.frame.select("column_name", "level", "position", "weight")

    def describe(self) -> DataFrame:
        """Return each level with its `row_count`, its `level_index` within its column and its `indicator_index`."""
        offsets = collection_literal(
            {name: span.first for name, span in self.spans.items()},
            "map<string,bigint>",
        )
        return self.frame.select(
            "column_name",
            "level",
            "row_count",
            (F.col("position") - offsets[F.col("column_name")]).alias("level_index"),
            indicator_index(F.col("position"), self).alias("indicator_index"),
        )


Vocabulary = InlineVocabulary | TableVocabulary


def count_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each `column_name` and non-null `level`."""
    levels_df = rows.select(stack({name: col(name) for name in columns}, "level"))
    return (
        levels_df.where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("row_count"))
    )


def fit_vocabulary(rows: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Fit an inline vocabulary if cardinality is low, otherwise a table vocabulary."""
    return fit_inline_vocabulary(rows, columns) or fit_table_vocabulary(rows, columns)


def fit_inline_vocabulary(
    rows: DataFrame, columns: Sequence[str]
) -> InlineVocabulary | None:
    """Fit an inline vocabulary, or return None if there are more than `INLINE_LEVELS` levels."""
    level_counts = (
        count_levels(rows, columns).limit(INLINE_LEVELS + 1).collect()
        if columns
        else []
    )
    if len(level_counts) > INLINE_LEVELS:
        return None
    return InlineVocabulary.of(
        {
            name: [row.level for row in level_counts if row.column_name == name]
            for name in columns
        }
    )


def fit_table_vocabulary(rows: DataFrame, columns: Sequence[str]) -> TableVocabulary:
    """Fit a table vocabulary, indexing the levels with a distributed sort."""
    column_order = F.array_position(
        collection_literal(columns, "array<string>"), F.col("column_name")
    )
    numbered_df, _ = add_row_numbers(
        count_levels(rows, columns), [column_order, F.col("level")], "position"
    )
    vocabulary_df = numbered_df.withColumn("weight", F.lit(None).cast("double"))
    span_stats_df = vocabulary_df.groupBy("column_name").agg(
        F.min("position"), F.count("*"), F.sum(estimate_row_bytes(vocabulary_df.schema))
    )
    spans = {name: VocabularySpan(*stats) for name, *stats in span_stats_df.collect()}
    return TableVocabulary(
        vocabulary_df, {name: spans.get(name, VocabularySpan(0, 0)) for name in columns}
    )


def position_of(name: str) -> Column:
    """Return the level position that `locate` added for a column; null if the level is null or unseen."""
    return col(_position_column_name(name))


def get_level_weight(name: str) -> Column:
    """Return the level weight that `locate` added for a column; null if the level is null or unseen."""
    return col(_weight_column_name(name))


def indicator_index(position: Column, vocabulary: Vocabulary) -> Column:
    """Return the one-hot index for a position; null for the last level, which has no indicator."""
    return F.when(position < vocabulary.width, position)


def term_name(column_name: Column, level: Column) -> Column:
    """Build an indicator name of the form '<column>_<level>'."""
    return F.concat(column_name, F.lit("_"), level)


def level_checks(columns: Iterable[str]) -> list[ValidationCheck]:
    """Build checks that flag non-null, out-of-vocabulary levels. Requires the columns added by `locate`."""
    return [
        ValidationCheck(
            UNSEEN_LEVEL, name, col(name).isNotNull() & position_of(name).isNull()
        )
        for name in columns
    ]


def filter_known_levels(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the rows whose levels are all in the vocabulary, with the columns added by `locate`."""
    indexed_df = vocabulary.locate(rows)
    for name in vocabulary.spans:
        indexed_df = indexed_df.where(position_of(name).isNotNull())
    return indexed_df


def _position_column_name(name: str) -> str:
    return f"_position_{name}"


def _weight_column_name(name: str) -> str:
    return f"_weight_{name}"
