"""Distributed ridge regression for more indicator features than fit on one machine.

The rows are aggregated once into sparse normal equations, which are split into two blocks. The head holds the
intercept, the z-scores and the most frequent levels in a fixed-size matrix that is solved directly. The tail
holds all other levels in a table and is solved by conjugate gradients on its Schur complement. Splitting off
the head removes both key skew and ill-conditioning from the tail, so a few balanced joins suffice and no
vocabulary-sized vector is ever collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import collection_literal
from pricewright.models.cells import SUMS, roll_up
from pricewright.models.dense import DenseDesign, get_scaling
from pricewright.models.gram import Gram
from pricewright.models.model import Fit, LinearModel
from pricewright.models.preparation import Preparation
from pricewright.operators.skew import lookup_join
from pricewright.operators.vocabulary import (
    InlineVocabulary,
    VocabularySpan,
    position_of,
)
from pricewright.session import run_concurrently
from pricewright.sources.scratch import RollingCheckpoint, materialize
from pricewright.sources.tables import create_local_table

HEAD_LEVELS = 512
# Size of one position and one numeric value in a broadcast hash table.
_BYTES_PER_LEVEL = 64


def build_design_by_level(
    cells_df: DataFrame, totals: np.ndarray, preparation: Preparation
) -> DenseDesign | WideDesign:
    """Build the normal equations by reducing any number of cells to per-level sums and co-occurrence counts."""
    spark = cells_df.sparkSession
    vocabulary = preparation.vocabulary
    scaling = get_scaling(preparation)
    levels_df, pairs_df = _sum_by_level(cells_df, preparation)

    is_inline = isinstance(vocabulary, InlineVocabulary)
    by_frequency_df = levels_df.orderBy(F.col(SUMS)[0].desc(), "position")
    head_levels = sorted(
        by_frequency_df.limit(vocabulary.width if is_inline else HEAD_LEVELS).collect()
    )
    head_positions = [position for position, _ in head_levels]
    slots_df = create_local_table(
        spark, enumerate(head_positions), "slot int, position bigint"
    )
    pairs_df = pairs_df.join(F.broadcast(slots_df), "position", "left")
    pairs_df = pairs_df.join(
        F.broadcast(slots_df.toDF("other_slot", "other")), "other", "left"
    )

    level_sums = np.array([sums for _, sums in head_levels]).reshape(
        len(head_levels), len(scaling.origins) + 1
    )
    pair_counts = np.diag(level_sums[:, 0])
    head_pairs = pairs_df.dropna().select("slot", "other_slot", "rows").toArrow()
    pair_counts[head_pairs["slot"].to_numpy(), head_pairs["other_slot"].to_numpy()] = (
        head_pairs["rows"].to_numpy()
    )
    gram = Gram.of_blocks(totals, level_sums, pair_counts, scaling)
    if is_inline:
        return DenseDesign(preparation, gram)

    from_tail_df = pairs_df.where(F.col("slot").isNull())
    tail_df = _build_tail_equations(
        levels_df.join(F.broadcast(slots_df), "position", "left_anti"),
        from_tail_df,
        scaling.to_scores(),
    )
    tail_pairs_df = from_tail_df.where(F.col("other_slot").isNull()).select(
        "position", "other", "rows"
    )
    return WideDesign(
        preparation,
        gram,
        head_positions,
        *run_concurrently(spark, materialize, [tail_df, tail_pairs_df]),
    )


class _TailTotals(NamedTuple):
    """The aggregates over the tail needed by one conjugate gradient iteration."""

    residual_step: float
    step_linked: float
    residual_squared: float
    weight_squared: float
    pull_on_head: np.ndarray


@dataclass(frozen=True)
class WideDesign:
    """Sparse normal equations, reusable across fits without rescanning the training rows.

    Attributes:
        gram: the head's equations; its indicators are the levels at `head_positions`.
        tail: each tail level's row count (`rows`), `target` sum and `couplings` to the head's coefficients.
        links: the co-occurrence count (`rows`) of each pair of tail levels, stored in both directions.
    """

    preparation: Preparation
    gram: Gram
    head_positions: list[int]
    tail: DataFrame
    links: DataFrame

    def ridge(
        self,
        alpha: float,
        fit_intercept: bool = True,
        without: str | None = None,
        tolerance: float = 1e-16,
        max_iterations: int = 200,
    ) -> Fit:
        """Fit a ridge model, optionally excluding the input column named by `without`.

        The squared gradient norm divided by `alpha` bounds the optimality gap. Iteration stops once that bound
        is below `tolerance` times the objective. Uses the conjugate gradient variant of Chronopoulos and
        Gear (1989), which needs only one aggregation per iteration.
        """
        numeric = self.preparation.layout.numeric
        excluded_positions = self.preparation.vocabulary.spans.get(
            without, VocabularySpan(0, 0)
        ).positions
        is_excluded = [
            False,
            *(name == without for name in numeric),
            *(position in excluded_positions for position in self.head_positions),
        ]
        solver_args = (alpha, fit_intercept, np.flatnonzero(is_excluded))

        head_weights = self.gram.ridge(*solver_args)
        objective = self.gram.squared_error(head_weights) + alpha * float(
            head_weights[1:] @ head_weights[1:]
        )
        residual = F.col("target") - _coupling_dot_product(
            np.concatenate([[head_weights[0] - self.gram.offset], head_weights[1:]])
        )
        zero_columns = [
            F.lit(0.0).alias(name) for name in ("weight", "direction", "image")
        ]
        included_df = self.tail.where(
            ~F.col("position").between(
                excluded_positions.start, excluded_positions.stop - 1
            )
        )
        state = included_df.select(
            "position", "rows", residual.alias("residual"), *zero_columns
        )
        checkpoint = RollingCheckpoint(state.sparkSession)
        head_direction = np.zeros_like(head_weights)
        previous_rho = np.inf
        previous_step_size = 1.0
        for iterations in range(max_iterations + 1):
            state = checkpoint.replace(self._with_step(state, alpha))
            # The couplings are static, so use the much smaller state as the lookup side to avoid shuffling them.
            coupled_df = lookup_join(
                self.tail.select("position", "couplings"),
                state,
                ["position"],
                "inner",
                3 * self._bytes,
            )
            totals = _totals(coupled_df, len(head_weights))
            converged = totals.residual_squared <= tolerance * (alpha or 1.0) * max(
                objective, tolerance
            )
            if converged or iterations == max_iterations:
                break
            head_step = self.gram.solve(totals.pull_on_head, *solver_args)
            rho = totals.residual_step
            beta = totals.residual_step / previous_rho
            curvature = (
                rho + totals.step_linked - float(totals.pull_on_head @ head_step)
            )
            step_size = rho / (curvature - beta * rho / previous_step_size)
            state = _conjugate_gradient_step(
                coupled_df, head_step, beta, step_size
            ).drop("couplings")
            head_direction = head_step + beta * head_direction
            head_weights = head_weights - step_size * head_direction
            objective -= step_size * rho
            previous_rho, previous_step_size = rho, step_size

        squared_error = max(
            objective
            - alpha
            * (float(head_weights[1:] @ head_weights[1:]) + totals.weight_squared),
            0.0,
        )
        model = LinearModel.of(
            self.preparation, head_weights, self.head_positions, state
        )
        return Fit(
            model, *self.gram.quality(squared_error), objective, iterations, converged
        )

    @property
    def _bytes(self) -> int:
        return self.preparation.vocabulary.width * _BYTES_PER_LEVEL

    def _with_step(self, state: DataFrame, alpha: float) -> DataFrame:
        """Add the preconditioned residual (`step`) and its count-weighted sum over co-occurring levels (`linked`)."""
        preconditioned_df = state.drop("linked").withColumn(
            "step", F.col("residual") / (F.col("rows") + alpha)
        )
        steps_df = preconditioned_df.select(F.col("position").alias("other"), "step")
        neighbour_sums_df = (
            lookup_join(self.links, steps_df, ["other"], "inner", self._bytes)
            .groupBy("position")
            .agg(F.sum(F.col("rows") * F.col("step")).alias("linked"))
        )
        return preconditioned_df.join(neighbour_sums_df, "position", "left").fillna(
            0.0, "linked"
        )


def _sum_by_level(
    cells_df: DataFrame, preparation: Preparation
) -> tuple[DataFrame, DataFrame]:
    """Return per-level sums and pairwise co-occurrence counts for the levels that have an indicator."""
    layout = preparation.layout
    width = preparation.vocabulary.width
    position_columns = [f"position{index}" for index in range(len(layout.categorical))]
    indexed_df = preparation.vocabulary.locate(cells_df).select(
        SUMS, *map(position_of, layout.categorical)
    )
    indexed_df = materialize(indexed_df.toDF(SUMS, *position_columns))

    exploded_df = indexed_df.select(
        F.explode(F.array(*position_columns)).alias("position"), SUMS
    )
    levels_df = roll_up(
        exploded_df.where(F.col("position") < width),
        ["position"],
        len(layout.numbers) + 1,
    )
    # One entry per pair of categorical columns. Positions increase with column order, so only `other` can be
    # the last level, which has no indicator.
    pair_type = "struct<position:bigint,other:bigint>"
    row_pairs = F.array(
        *[F.struct(*pair).cast(pair_type) for pair in combinations(position_columns, 2)]
    ).cast(f"array<{pair_type}>")
    pairs_df = (
        indexed_df.select(F.inline(row_pairs), SUMS)
        .where(F.col("other") < width)
        .groupBy("position", "other")
        .agg(F.sum(F.col(SUMS)[0]).alias("rows"))
    )
    levels_df, pairs_df = run_concurrently(
        cells_df.sparkSession, materialize, [levels_df, pairs_df]
    )
    return levels_df, pairs_df.union(pairs_df.select("other", "position", "rows"))


def _build_tail_equations(
    levels: DataFrame, pairs_df: DataFrame, to_z_scores: np.ndarray
) -> DataFrame:
    """Build one equation per tail level. The length of its `couplings` array is bounded by the head size."""
    sums = F.col(SUMS)
    first_level_slot = len(to_z_scores) - 1
    numeric_couplings = [_coupling_struct(F.lit(0), sums[0])] + [
        _coupling_struct(
            F.lit(slot),
            sums[0] * float(to_z_scores[slot, 0])
            + sums[slot] * float(to_z_scores[slot, slot]),
        )
        for slot in range(1, first_level_slot)
    ]
    level_couplings_df = (
        pairs_df.where(F.col("other_slot").isNotNull())
        .groupBy("position")
        .agg(
            F.collect_list(
                _coupling_struct(F.col("other_slot") + first_level_slot, F.col("rows"))
            ).alias("to_levels")
        )
    )
    return levels.join(level_couplings_df, "position", "left").select(
        "position",
        sums[0].alias("rows"),
        sums[first_level_slot].alias("target"),
        F.concat(F.array(*numeric_couplings), F.coalesce("to_levels", F.array())).alias(
            "couplings"
        ),
    )


def _coupling_struct(slot: Column, value: Column) -> Column:
    return F.struct(slot.alias("slot"), value.alias("value"))


def _coupling_dot_product(head_vector: np.ndarray) -> Column:
    """Return the dot product of a level's couplings with a vector indexed by head slot."""
    vector = collection_literal(head_vector.tolist(), "array<double>")
    return F.aggregate(
        "couplings",
        F.lit(0.0),
        lambda acc, entry: acc + entry["value"] * vector[entry["slot"]],
    )


def _totals(state: DataFrame, head_size: int) -> _TailTotals:
    """Compute the tail totals in one aggregation: a slot per head coefficient, then four for the inner products."""
    step = F.col("step")
    residual = F.col("residual")
    weight = F.col("weight")
    products = [
        residual * step,
        step * F.col("linked"),
        residual * residual,
        weight * weight,
    ]
    product_entries = [
        _coupling_struct(F.lit(slot), value)
        for slot, value in enumerate(products, head_size)
    ]
    scaled_couplings = F.transform(
        "couplings", lambda entry: entry.withField("value", entry["value"] * step)
    )
    totals_df = (
        state.select(F.inline(F.concat(scaled_couplings, F.array(*product_entries))))
        .groupBy("slot")
        .sum("value")
    )
    totals = np.zeros(head_size + len(products))
    for slot, value in totals_df.collect():
        totals[slot] = value
    return _TailTotals(*totals[head_size:].tolist(), totals[:head_size])


def _conjugate_gradient_step(
    state: DataFrame, head_step: np.ndarray, beta: float, length: float
) -> DataFrame:
    """Update the search direction, weights and residuals. `image` is the Schur complement times `direction`."""
    with_direction_df = state.withColumns(
        {
            "direction": F.col("step") + beta * F.col("direction"),
            "image": F.col("residual")
            + F.col("linked")
            - _coupling_dot_product(head_step)
            + beta * F.col("image"),
        }
    )
    return with_direction_df.withColumns(
        {
            "weight": F.col("weight") + length * F.col("direction"),
            "residual": F.col("residual") - length * F.col("image"),
        }
    )
