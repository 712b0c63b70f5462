"""Cell aggregates shared by overlapping subsets of rows, such as folds, each with its own medians.

Each row is aggregated once, regardless of how many subsets contain it, and the sums are then re-centred
algebraically on each subset's origins. Nulls are imputed with the origin, so their centred value is always 0;
rows are therefore also grouped by their null pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, quoted
from pricewright.layout import Layout
from pricewright.models import cells
from pricewright.models.gram import unpack

# Re-centred sums give reliable scales only if cancellation amplifies rounding error by at most this factor.
MAX_CANCELLATION = 1000


@dataclass(frozen=True)
class SharedCells:
    """Cell aggregates centred on shared `origins`. Keys include the target's min (`_lowest`) and max (`_highest`)."""

    summed: cells.CellAggregates
    origins: np.ndarray

    @classmethod
    def collect(
        cls,
        parsed_df: DataFrame,
        layout: Layout,
        medians: dict[str, float],
        subset_ids: Column,
    ) -> SharedCells | None:
        """Collect cell sums, given each row's `subset_ids`. Returns None on too many cells or numeric overflow."""
        mask_terms = [
            f"if({quoted(name)} is null, 0, {1 << bit})"
            for bit, name in enumerate(layout.numbers)
        ]
        keyed_df = parsed_df.withColumns(
            {"_sets": subset_ids, "_values": F.expr(" + ".join(mask_terms))}
        )
        centred_df = cells.with_centred_values(
            keyed_df, layout, lambda name: F.lit(medians[name])
        )
        target_bounds = F.min(col(layout.target)).alias("_lowest"), F.max(
            col(layout.target)
        ).alias("_highest")
        cells_df = cells.aggregate_cells(
            centred_df,
            layout,
            ["_sets", "_values", *layout.categorical],
            *target_bounds,
        )
        max_cells = cells.COLLECTED_SUMS // cells.sums_per_cell(layout)
        aggregates = cells.CellAggregates.collect(cells_df.limit(max_cells + 1), layout)
        if len(aggregates.sums) > max_cells or not np.isfinite(aggregates.sums).all():
            return None
        return cls(
            aggregates,
            cells.origins(layout, [medians[name] for name in layout.numbers]),
        )

    def of_set(self, subset_id: int) -> SharedCells:
        """Return the cells that belong to the given subset."""
        is_member = np.array(
            [subset_id in subset_ids for subset_ids in self.summed.keys["_sets"]],
            dtype=bool,
        )
        return SharedCells(self.summed.where(is_member), self.origins)

    def moved_to(self, origins: np.ndarray) -> cells.CellAggregates:
        """Re-centre the aggregates as if their rows had been imputed with, and centred on, `origins`."""
        has_value = (
            self.summed.keys["_values"].to_numpy()[:, None] >> np.arange(len(origins))
        ) & 1
        # The first factor of the cross-products is the constant 1, which is not shifted.
        shifts = np.pad(has_value * (origins - self.origins), [(0, 0), (1, 0)])
        first_order = self.summed.sums[:, : len(origins) + 1]
        shifted_first_order = first_order - shifts * first_order[:, :1]
        left, right = np.triu_indices(len(origins) + 1)
        correction = (
            shifts[:, left] * first_order[:, right]
            + shifted_first_order[:, left] * shifts[:, right]
        )
        return cells.CellAggregates(self.summed.keys, self.summed.sums - correction)

    def keeps_precision(self, recentred: cells.CellAggregates) -> bool:
        """Return whether re-centred sums give accurate scales. Near-constant columns far from the origin do not."""
        before, after = (
            np.diag(unpack(aggregates.sums.sum(axis=0)))
            for aggregates in (self.summed, recentred)
        )
        return bool(np.all(before <= MAX_CANCELLATION * after))
