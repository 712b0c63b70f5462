"""Fits on high-cardinality features converge in few iterations and keep per-task output small."""

import random

import numpy as np
import pytest

from pricewright import CARS, Gamma, training_set
from pricewright.models.blocks import FeatureBlock
from pricewright.operators import vocabulary
from pricewright.regressors import tail
from pricewright.regressors.losses import SquaredLoss
from tests.made_up import make_listing, frame


def test_two_crossed_categoricals_with_well_populated_levels_converge_quickly(
    spark, monkeypatch
):
    rng, rows = random.Random(1), []
    for i in range(1200):
        fuel, owner = rng.randrange(12), rng.randrange(12)
        price = int(100_000 * 1.1**fuel * 1.05**owner * rng.uniform(0.8, 1.2))
        rows.append(
            make_listing(
                row_id=i,
                km_driven=i,
                fuel=f"F{fuel}",
                owner=f"O{owner}",
                selling_price=price,
            )
        )

    def fit_gamma():
        with training_set(frame(spark, rows), CARS) as data:
            return Gamma(max_iterations=15).fit(data)

    dense_fit = fit_gamma()
    monkeypatch.setattr(vocabulary, "INLINE_LEVELS", 5)
    monkeypatch.setattr("pricewright.models.training_set.FREQUENT_LEVELS", 2)
    wide_fit = fit_gamma()
    assert dense_fit.converged and wide_fit.converged
    assert wide_fit.objective == pytest.approx(dense_fit.objective, rel=1e-6)


@pytest.mark.parametrize("room, records", [(10_000, 20), (1, 60)])
def test_task_aggregates_records_across_batches_until_buffer_is_full(
    monkeypatch, room, records
):
    monkeypatch.setattr(tail, "BUFFERED_VALUES", room)

    def read_block(batch_index: int) -> FeatureBlock:
        return FeatureBlock(
            np.ones((10, 1)),
            np.ones(10),
            np.arange(10)[:, None] + 10 * (batch_index % 2),
            {},
        )

    batches = tail._compute_partition_records(
        read_block, ["level"], [(SquaredLoss(), np.zeros(1))], range(6)
    )
    level_rows = [
        row for batch in batches for row in batch.to_pylist() if row["position"] >= 0
    ]
    assert len(level_rows) == records
    for position in range(20):
        totals = np.sum(
            [row["record"] for row in level_rows if row["position"] == position], axis=0
        )
        assert totals.tolist() == [0, -6, 6, 6]
