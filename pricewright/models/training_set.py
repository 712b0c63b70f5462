"""Build the cleaned rows, statistics and normal equations used by every regressor from raw input."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricewright.errors import ColumnValuesError
from pricewright.functions.columns import col, cols, finite, row_hash
from pricewright.layout import Layout
from pricewright.models import cells
from pricewright.models.blocks import BlockDataset
from pricewright.models.dense import DenseDesign, get_scaling
from pricewright.models.gram import Gram, Scaling, unpack
from pricewright.models.preparation import Preparation, filled
from pricewright.models.shared_cells import SharedCells
from pricewright.models.wide import WideDesign, build_design_by_level
from pricewright.operators.dedup import DUPLICATE_COUNT, deduplicate
from pricewright.operators.medians import compute_column_medians, compute_subset_medians
from pricewright.operators.screening import (
    IS_MALFORMED_LINE,
    REASON,
    get_raw_column,
    parse_and_validate,
    quarantine_record_from_validation,
)
from pricewright.operators.vocabulary import (
    InlineVocabulary,
    Vocabulary,
    fit_vocabulary,
)
from pricewright.session import run_concurrently
from pricewright.sources.scratch import materialize, materialized

Design = DenseDesign | WideDesign

# Number of levels from a table-backed vocabulary that iterative fits include in their dense Hessian.
FREQUENT_LEVELS = 20


class DenseHead(NamedTuple):
    """The levels that iterative fits treat as dense features, and the Gram matrix used to initialize those fits.

    For a table-backed vocabulary, `gram` covers only the numeric columns, so all level weights start at 0.
    """

    positions: Sequence[int]
    gram: Gram


class TrainingSet:
    """Deduplicated, parsed and validated rows, before imputation. Statistics are computed lazily."""

    def __init__(self, rows: DataFrame, layout: Layout):
        self.rows = rows
        self.layout = layout

    @cached_property
    def medians(self) -> dict[str, float]:
        """The exact median of each numeric feature and of the target."""
        medians = {
            name: median.value
            for name, median in compute_column_medians(
                self.rows, self.layout.numbers
            ).items()
        }
        empty_columns = [name for name, median in medians.items() if median is None]
        if empty_columns:
            raise ColumnValuesError(
                "no training row has a value in "
                + ", ".join(f"'{name}'" for name in empty_columns)
            )
        return medians

    @property
    def origins(self) -> dict[str, float]:
        """The imputation value for each numeric column: its median, truncated for integer columns."""
        return dict(
            zip(
                self.medians,
                cells.origins(self.layout, list(self.medians.values())).tolist(),
            )
        )

    @property
    def size(self) -> int:
        """The number of rows."""
        return int(self._totals[0])

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The levels of the categorical features."""
        return fit_vocabulary(self.rows, self.layout.categorical)

    @cached_property
    def preparation(self) -> Preparation:
        """The fitted preprocessing: medians, vocabulary, and the means and scales of the imputed rows."""
        numeric = self.layout.numeric
        for name, sum_of_squares in zip(
            self.layout.numbers, np.diag(unpack(self._totals))[1:]
        ):
            if not np.isfinite(sum_of_squares):
                raise ColumnValuesError(f"'{name}' has values too large to be squared")
        scaling = Scaling.fit(self._totals, np.array(list(self.origins.values())))
        means = dict(zip(numeric, scaling.means.tolist()))
        scales = dict(zip(numeric, scaling.scales.tolist()))
        return Preparation(self.layout, self.medians, means, scales, self.vocabulary)

    @cached_property
    def design(self) -> Design:
        """The normal equations for the training rows."""
        if self._has_few_cells:
            return DenseDesign.of_cells(self._cells, self.preparation)
        return build_design_by_level(
            cells.row_sums(self.distances(), self.layout),
            self._totals,
            self.preparation,
        )

    @cached_property
    def head(self) -> DenseHead:
        """The dense head: all levels of an inline vocabulary, otherwise only the most frequent ones."""
        if isinstance(self.preparation.vocabulary, InlineVocabulary):
            return DenseHead(range(self.vocabulary.width), self.design.gram)
        indicator_levels_df = self.vocabulary.frame.where(
            F.col("position") < self.vocabulary.width
        )
        top_levels = (
            indicator_levels_df.orderBy(F.desc("row_count"), "position")
            .limit(FREQUENT_LEVELS)
            .collect()
        )
        zero_sums = np.zeros((len(top_levels), len(self.layout.numbers) + 1))
        zero_pair_counts = np.zeros((len(top_levels),) * 2)
        gram = Gram.of_blocks(
            self._totals, zero_sums, zero_pair_counts, get_scaling(self.preparation)
        )
        return DenseHead(sorted(level.position for level in top_levels), gram)

    @cached_property
    def positive_targets(self) -> tuple[int, float | None, float | None]:
        """Count, mean and population variance of the positive targets, after imputation."""
        name = self.layout.target
        target = col(name)
        moments = F.count("*"), F.avg(target), F.var_pop(target - self.origins[name])
        return tuple(self.filled().where(target > 0).agg(*moments).first())

    def blocks(self, **extra_columns: Column) -> BlockDataset:
        """Return the encoded rows and any extra columns as blocks for processing in NumPy."""
        return BlockDataset.of(
            self.encoded(), self.preparation, self.head.positions, **extra_columns
        )

    def filled(self) -> DataFrame:
        """Return the rows with missing numeric features and targets imputed."""
        medians = self.medians.items()
        return self.rows.withColumns(
            {name: filled(self.layout, name, F.lit(value)) for name, value in medians}
        )

    def encoded(self) -> DataFrame:
        """Return the rows encoded as z-scores and level positions, with the target imputed."""
        target = self.layout.target
        labelled_df = self.rows.withColumn(
            target, filled(self.layout, target, F.lit(self.medians[target]))
        )
        return self.preparation.encode(labelled_df)

    def distances(self) -> DataFrame:
        """Return the rows with centred numeric values, ready for aggregation into cells."""
        return cells.with_centred_values(
            self.rows, self.layout, lambda name: F.lit(self.medians[name])
        )

    def subsets(self, membership: Column, count: int) -> list[TrainingSet | None]:
        """Build a training set per subset, e.g. per fold. `membership` lists each row's zero-based subset indices.

        Each subset has its own medians, scales and levels, but all are fitted in shared passes that aggregate a
        row once, however many subsets contain it. A subset with an all-null numeric column is returned as None.
        """
        if count == 0:
            return []
        subsets = {}
        for index, medians in enumerate(
            compute_subset_medians(self.rows, self.layout.numbers, membership, count)
        ):
            if all(median.count for median in medians.values()):
                subsets[index] = TrainingSet(
                    self.rows.where(F.array_contains(membership, index)), self.layout
                )
                subsets[index].medians = {
                    name: median.value for name, median in medians.items()
                }
        if subsets and cells.can_collect(self.layout, self.vocabulary):
            self._share_cells(membership, subsets)
        return [subsets.get(index) for index in range(count)]

    def _share_cells(self, membership: Column, subsets: dict[int, TrainingSet]) -> None:
        """Populate each subset's cell aggregates and vocabulary. Skipped subsets aggregate their own rows lazily."""
        shared_cells = SharedCells.collect(
            self.rows, self.layout, subsets[max(subsets)].medians, membership
        )
        if shared_cells is None:
            return
        for index, subset in subsets.items():
            subset_cells = shared_cells.of_set(index)
            recentred = subset_cells.moved_to(np.array(list(subset.origins.values())))
            if subset_cells.keeps_precision(recentred):
                subset._cells = recentred
                subset.vocabulary = InlineVocabulary.of(
                    {name: recentred.keys[name] for name in self.layout.categorical}
                )

    @cached_property
    def _has_few_cells(self) -> bool:
        # Both aggregation paths need the medians next, so compute them concurrently with the vocabulary.
        run_concurrently(
            self.rows.sparkSession, partial(getattr, self), ["medians", "vocabulary"]
        )
        return cells.can_collect(self.layout, self.vocabulary)

    @cached_property
    def _cells(self) -> cells.CellAggregates:
        return cells.CellAggregates.collect(
            cells.aggregate_cells(
                self.distances(), self.layout, self.layout.categorical
            ),
            self.layout,
        )

    @cached_property
    def _totals(self) -> np.ndarray:
        if self._has_few_cells:
            return self._cells.sums.sum(axis=0)
        return cells.total_sums(self.distances(), self.layout)


@dataclass(frozen=True)
class InputSummary:
    """The shape of a training input, with counts of its duplicate, rejected and training rows.

    `data_id` is a digest of the training values. It is independent of row order and row numbering,
    so two runs with the same `data_id` and settings produce the same model.
    """

    data_id: str
    input_columns: int
    input_rows: int
    duplicate_rows: int
    rejected_rows: int
    training_rows: int


class ValidatedTrainingSet(TrainingSet):
    """A training set that also tracks the input rows that failed validation."""

    def __init__(
        self, deduplicated_df: DataFrame, layout: Layout, observation: Observation
    ):
        super().__init__(
            deduplicated_df.where("_is_sound").drop("_is_sound", "_refusal"), layout
        )
        self._firsts = deduplicated_df
        self._input_totals = observation

    def rejected(self) -> DataFrame:
        """Return the deduplicated rows that failed validation, in the quarantine schema."""
        return self._firsts.where(~F.col("_is_sound")).select("_refusal.*")

    def summary(self) -> InputSummary:
        """Return the row counts and data digest observed during validation."""
        checksum, input_count, distinct_count, valid_count = map(
            self._input_totals.get.get, ("checksum", "rows", "firsts", "sound")
        )
        digest = hashlib.md5(str(checksum).encode()).hexdigest()
        return InputSummary(
            digest,
            len(self.layout.columns),
            input_count,
            input_count - distinct_count,
            distinct_count - valid_count,
            valid_count,
        )


@contextmanager
def training_set(rows: DataFrame, layout: Layout) -> Iterator[ValidatedTrainingSet]:
    """Deduplicate, parse and validate raw rows. The result is only usable inside the `with` block.

    Duplicates are detected on the raw text, including dropped columns. This is the only shuffle of the rows.
    Its output is written to shared storage as Parquet, which is much smaller than a cache and survives
    executor loss. Later passes read only the columns they need and shuffle only aggregates.
    """
    deduplicated_df, layout, observation = _deduplicate_and_validate(rows, layout)
    with materialized(deduplicated_df) as materialized_df:
        yield ValidatedTrainingSet(materialized_df, layout, observation)


def persist_training_set(rows: DataFrame, layout: Layout) -> ValidatedTrainingSet:
    """Like `training_set`, but persisted until the application ends, for results that read its rows lazily."""
    deduplicated_df, layout, observation = _deduplicate_and_validate(rows, layout)
    return ValidatedTrainingSet(materialize(deduplicated_df), layout, observation)


def build_design_from_cells(cells_df: DataFrame, preparation: Preparation) -> Design:
    """Build the normal equations from cells aggregated with an existing `Preparation`."""
    layout = preparation.layout
    if cells.can_collect(layout, preparation.vocabulary):
        return DenseDesign.of_cells(
            cells.CellAggregates.collect(cells_df, layout), preparation
        )
    totals = cells.roll_up(cells_df, [], cells.sums_per_cell(layout)).first()[0]
    return build_design_by_level(cells_df, np.array(totals), preparation)


def _deduplicate_and_validate(
    rows: DataFrame, layout: Layout
) -> tuple[DataFrame, Layout, Observation]:
    layout = layout.resolve(rows.drop(IS_MALFORMED_LINE).schema)
    deduplicated_df = parse_and_validate(
        deduplicate(rows, layout.order, ignore=[layout.target]), layout
    ).select(
        *cols([layout.order, *layout.features]),
        finite(col(layout.target)).alias(layout.target),
        DUPLICATE_COUNT,
        F.isnull(REASON).alias("_is_sound"),
        quarantine_record_from_validation(
            [get_raw_column(layout, name) for name in rows.columns]
        ).alias("_refusal"),
    )
    content_hash = row_hash(cols([*layout.features, layout.target]))
    observation = Observation()
    observed_df = deduplicated_df.observe(
        observation,
        F.sum(F.when(col("_is_sound"), content_hash.cast("decimal(38,0)")))
        .cast("string")
        .alias("checksum"),
        F.zeroifnull(F.sum(DUPLICATE_COUNT)).alias("rows"),
        F.count("*").alias("firsts"),
        F.count_if("_is_sound").alias("sound"),
    )
    return observed_df.drop(DUPLICATE_COUNT), layout, observation
