"""The last step of fitting one model per group: from each group's cell sums to its weights, inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricewright.layout import Layout
from pricewright.models.cells import origins, sums_per_cell
from pricewright.models.gram import Gram, Scaling


@dataclass(frozen=True)
class GroupSolver:
    """Fits ridge with penalty `alpha` to every group that has at least `min_rows` rows."""

    layout: Layout
    alpha: float
    min_rows: int

    def status(self, rows: int, has_medians: bool) -> str:
        """'ok' if a group can be fitted, otherwise why not."""
        if rows < max(self.min_rows, 1):
            return "too_few_rows"
        return "ok" if has_medians else "empty_column"

    def solve_batches(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Turn rows of group, medians and cells, each cell a struct of levels and sums, into model rows."""
        for batch in batches:
            groups, medians, cell_lists = batch.columns
            levels, sums = cell_lists.flatten().flatten()
            levels = levels.to_pylist()
            sums = (
                sums.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, sums_per_cell(self.layout))
            )
            ends = np.cumsum(cell_lists.value_lengths())
            records = [
                {"group": group}
                | self._solve(levels[start:end], sums[start:end], own_medians)
                for group, own_medians, start, end in zip(
                    groups.to_pylist(), medians.to_pylist(), [0, *ends], ends
                )
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    def _solve(
        self, cells: list[list[str]], sums: np.ndarray, medians: list[float | None]
    ) -> dict:
        numeric = self.layout.numeric
        categorical = self.layout.categorical
        rows = int(sums[:, 0].sum())
        record = {
            "training_rows": rows,
            "status": self.status(rows, None not in medians),
        }
        if record["status"] != "ok":
            return record

        entries = sorted({entry for cell in cells for entry in enumerate(cell)})
        position = {entry: place for place, entry in enumerate(entries)}
        positions = np.array(
            [[position[entry] for entry in enumerate(cell)] for cell in cells],
            dtype=int,
        )
        scaling = Scaling.fit(sums.sum(axis=0), origins(self.layout, medians))
        gram = Gram.of_cells(sums, positions, max(len(entries) - 1, 0), scaling)
        coefficients = gram.ridge(self.alpha)
        _, mse, r2_score = gram.quality(gram.squared_error(coefficients))

        intercept, *weights = coefficients.tolist()
        level_weights = {name: {} for name in categorical}
        for (column, level), weight in zip(entries, [*weights[len(numeric) :], 0.0]):
            level_weights[categorical[column]][level] = weight
        return record | {
            "features": len(weights),
            "intercept": intercept,
            "medians": dict(zip(self.layout.numbers, medians)),
            "means": dict(zip(numeric, scaling.means)),
            "scales": dict(zip(numeric, scaling.scales)),
            "weights": dict(zip(numeric, weights)),
            "level_weights": level_weights,
            "mse": mse,
            "r2_score": r2_score,
        }
