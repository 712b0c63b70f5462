"""Ridge regression for feature sets that fit in one small dense matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricewright.models.cells import CellAggregates, origins
from pricewright.models.gram import Gram, Scaling
from pricewright.models.model import Fit, LinearModel
from pricewright.models.preparation import Preparation


def get_scaling(preparation: Preparation) -> Scaling:
    """Return a preparation's origins, means and scales as arrays."""
    layout = preparation.layout
    return Scaling(
        origins(layout, [preparation.medians[name] for name in layout.numbers]),
        np.array([preparation.means[name] for name in layout.numeric]),
        np.array([preparation.scales[name] for name in layout.numeric]),
    )


@dataclass(frozen=True)
class DenseDesign:
    """Training rows reduced to their Gram matrix. Refitting does not trigger a Spark job."""

    preparation: Preparation
    gram: Gram

    @classmethod
    def of_cells(cls, cells: CellAggregates, preparation: Preparation) -> DenseDesign:
        """Build a design from collected cells, whose levels must all be in the preparation's vocabulary."""
        vocabulary = preparation.vocabulary
        categorical = preparation.layout.categorical
        positions = np.empty((len(cells.sums), len(categorical)), dtype=int)
        for index, name in enumerate(categorical):
            positions[:, index] = cells.keys[name].map(vocabulary.positions(name).get)
        return cls(
            preparation,
            Gram.of_cells(
                cells.sums, positions, vocabulary.width, get_scaling(preparation)
            ),
        )

    def ridge(
        self,
        alpha: float,
        fit_intercept: bool = True,
        without: str | None = None,
        tolerance: float = 0.0,
        max_iterations: int = 1,
    ) -> Fit:
        """Fit ridge, optionally excluding the input column `without`. The solver is direct, so any tolerance is met."""
        columns = [
            *self.preparation.layout.numeric,
            *(name for name, _ in self.preparation.vocabulary.entries),
        ]
        excluded = [
            index
            for index, name in enumerate(columns[: self.preparation.width], 1)
            if name == without
        ]
        coefficients = self.gram.ridge(alpha, fit_intercept, excluded)
        squared_error = self.gram.squared_error(coefficients)
        objective = squared_error + alpha * float(coefficients[1:] @ coefficients[1:])
        return Fit(
            LinearModel.of(self.preparation, coefficients),
            *self.gram.quality(squared_error),
            objective,
        )
