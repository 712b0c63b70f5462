"""Distributed damped Newton minimisation of a convex loss, with any number of categorical levels.

Scanning the data costs far more than the arithmetic, so each pass aggregates the loss, gradient and Hessian at several
trial points for several problems at once. About ten passes replace the hundreds that a gradient method would need.
Every pass is a full scan. Only the head has a dense Hessian; see `pricewright.regressors.tail` for the tail levels.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.models.blocks import FeatureBlock, BlockDataset
from pricewright.regressors import lone_levels
from pricewright.regressors.losses import Loss
from pricewright.regressors.steps import (
    Penalty,
    TrialEvaluation,
    NewtonSearch,
    TrialStep,
    compute_head_sums,
)
from pricewright.regressors.tail import TailStatistics
from pricewright.sources.scratch import materialized


def minimise(
    dataset: BlockDataset, searches: Sequence[NewtonSearch], max_passes: int
) -> DataFrame | None:
    """Run all searches over shared data passes until they converge or reach `max_passes`.

    All losses must have the same number of curvatures. If there are tail levels, return each level's `position`
    and its `weights` at the best point of each search.
    """
    if not dataset.wide_categories:
        _run_shared_passes(dataset, None, searches, max_passes)
        return None
    df, collapsed_levels = dataset.frame, None
    if len(dataset.wide_categories) > 1 and all(
        search.penalty == Penalty() for search in searches
    ):
        df, collapsed_levels = lone_levels.collapse_singleton_levels(dataset)
    # Each task emits a large record for every level it reads, so sort to co-locate the rows of each level.
    sort_cols = sorted(
        dataset.wide_categories, key=lambda name: -len(dataset.categories[name])
    )
    with materialized(df.sort(*sort_cols, F.hash(*df.columns))) as sorted_df:
        tail = TailStatistics(
            replace(dataset, frame=sorted_df),
            together=not all(search.penalty.l2 for search in searches),
        )
        _run_shared_passes(dataset, tail, searches, max_passes)
    weights_df = tail.weights([search.best for search in searches])
    return (
        weights_df
        if collapsed_levels is None
        else lone_levels.restore_level_weights(
            weights_df, collapsed_levels, len(searches)
        )
    )


def _run_shared_passes(
    dataset: BlockDataset,
    tail: TailStatistics | None,
    searches: Sequence[NewtonSearch],
    max_passes: int,
) -> None:
    for _ in range(max_passes):
        evaluations = iter(_evaluate_trials(dataset, tail, searches))
        dampings = {
            search: search.choose([next(evaluations) for _ in search.trials])
            for search in searches
        }
        step_requests = [
            (search.best, damping)
            for search in searches
            for damping in dampings[search]
        ]
        steps = iter(
            tail.steps(step_requests)
            if tail and step_requests
            else [[origin.step(damping)] for origin, damping in step_requests]
        )
        for search in filter(dampings.get, searches):
            search.follow(
                _select_best_category_steps([next(steps) for _ in dampings[search]])
            )
        if all(search.is_over for search in searches):
            return


def _select_best_category_steps(
    steps: Sequence[Sequence[TrialStep]],
) -> list[TrialStep]:
    """Given steps indexed by damping and category, return those of the category with the largest expected gain.

    The convergence check uses `gain`, so it is replaced with the total remaining gain across all categories.
    """
    best_category = int(np.argmax([step.gain for step in steps[0]]))
    return [
        candidates[best_category]._replace(gain=sum(step.gain for step in candidates))
        for candidates in steps
    ]


def _evaluate_trials(
    dataset: BlockDataset, tail: TailStatistics | None, searches: Sequence[NewtonSearch]
) -> list[TrialEvaluation]:
    """Evaluate all trials. Previous evaluations are reused only without a tail, as each pass overwrites its table."""
    trials = [(search, trial) for search in searches for trial in search.trials]
    evaluations = [trial.origin for _, trial in trials]
    pending = {
        trial_index: (search, trial)
        for trial_index, (search, trial) in enumerate(trials)
        if tail
        or trial.damping < math.inf
        or trial.origin is None
        or trial.origin.loss != search.loss
    }
    if tail:
        sums = tail.measure([(search.loss, trial) for search, trial in trials])
    else:
        trial_params = [
            (search.loss, trial.coefficients) for search, trial in pending.values()
        ]
        sums = dataset.sum(partial(_compute_block_sums, trial_params)).reshape(
            len(pending), -1
        )
    for trial_index, trial_sums in zip(pending, sums):
        evaluations[trial_index] = TrialEvaluation.of(
            *pending[trial_index], trial_index, trial_sums
        )
    return evaluations


def _compute_block_sums(
    trials: Sequence[tuple[Loss, np.ndarray]], block: FeatureBlock
) -> np.ndarray:
    # A divergent trial may overflow; it is rejected later.
    with np.errstate(over="ignore", invalid="ignore"):
        return np.array(
            [
                compute_head_sums(
                    block.features, loss.terms(block, block.features @ coefficients)
                )
                for loss, coefficients in trials
            ]
        )
