"""Newton updates for any number of tail level weights, stored in a table and never collected to the driver.

Each pass aggregates, per level and trial, the gradient and the Hessian cross terms with the head features.
A step updates the head and the levels of one category. These levels share no rows, so each weight can be eliminated
independently, leaving a head-sized system (the Schur complement). This is an exact Newton step regardless of a level's
row count. Without an L2 penalty, alternating between categories can stall, so all are updated jointly. Each row's
curvature is then multiplied by its number of tail levels, which bounds their interaction from above and ensures descent.

For each trial, a level's `record` holds its weight, its gradient and, for each curvature, its diagonal Hessian entry
and its cross terms with the head.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.models.blocks import FeatureBlock, BlockDataset, sum_over_batches
from pricewright.operators.skew import lookup_join
from pricewright.regressors.losses import Loss
from pricewright.regressors.steps import TrialEvaluation, TrialStep, compute_head_sums
from pricewright.session import limit_partitions
from pricewright.sources.scratch import RollingCheckpoint

# Head sums are stored in the same table, keyed by negative positions.
_SCHEMA = "position bigint, record array<double>"
_ARROW_SCHEMA = pa.schema({"position": pa.int64(), "record": pa.list_(pa.float64())})

# Number of values each task buffers for map-side aggregation before flushing.
BUFFERED_VALUES = 1 << 22


class TailStatistics:
    """Aggregates from the latest pass for every tail level."""

    def __init__(self, rows: BlockDataset, together: bool):
        self._rows = rows
        self._together = together
        self._tables = RollingCheckpoint(rows.frame.sparkSession)
        self._levels: DataFrame | None = None
        self._trials = 0

    def measure(self, trials: Sequence[tuple[Loss, TrialStep]]) -> np.ndarray:
        """Evaluate the trials in one pass and return the `compute_head_sums` totals for each.

        Trial origins must come from the previous pass.
        """
        df = self._rows.frame
        if self._levels is not None:
            update_weights = partial(
                _update_weights, [trial for _, trial in trials], self._trials
            )
            for name, span in self._rows.wide_categories.items():
                category_df = self._levels.where(
                    F.col("position").between(span.start, span.stop - 1)
                )
                weights_df = category_df.mapInArrow(update_weights, _SCHEMA).toDF(
                    name, f"weights_{name}"
                )
                df = lookup_join(
                    df,
                    weights_df,
                    [name],
                    table_bytes=len(span) * (64 + 8 * len(trials)),
                )
        trial_params = [(loss, trial.coefficients) for loss, trial in trials]
        categories = list(self._rows.categories)
        compute_records = partial(
            _compute_partition_records,
            self._rows.reader(),
            categories,
            trial_params,
            together=self._together,
        )
        records_df = limit_partitions(df).mapInArrow(compute_records, _SCHEMA)
        sorted_df = records_df.repartition("position").sortWithinPartitions("position")
        stats_df = self._tables.replace(
            sorted_df.mapInArrow(partial(_sum_records_by_level, len(trials)), _SCHEMA)
        )
        self._levels, self._trials = stats_df.where("position >= 0"), len(trials)

        head_df = stats_df.where("position < 0").select(
            "position", F.posexplode("record")
        )
        head_sums = head_df.groupBy("position", "pos").sum("col").toArrow()
        sorted_sums = head_sums.sort_by(
            [("position", "descending"), ("pos", "ascending")]
        )
        return sorted_sums.column(2).to_numpy().reshape(len(trials), -1)

    def steps(
        self, step_requests: Sequence[tuple[TrialEvaluation, float]]
    ) -> list[list[TrialStep]]:
        """Return one step per candidate category for each (evaluation, damping) pair from the latest pass."""
        num_trials = self._trials
        matrix_size = len(step_requests[0][0].gradient) + 1
        spans = list(self._rows.wide_categories.values())
        if self._together:
            spans = [range(max(span.stop for span in spans))]

        def compute_schur_terms(records: np.ndarray) -> list[np.ndarray]:
            systems = (
                _build_level_equations(records[:, origin.number], origin, damping)
                for origin, damping in step_requests
            )
            return [
                (equations.T * inverse_curvature) @ equations
                for equations, inverse_curvature, _ in systems
            ]

        def compute_batch_schur_terms(batch: pa.RecordBatch) -> np.ndarray:
            records = _records(batch, num_trials)
            return np.array(
                [
                    compute_schur_terms(records[_is_in_span(batch, span)])
                    for span in spans
                ]
            )

        shape, schur_terms = (
            len(spans),
            len(step_requests),
            matrix_size,
            matrix_size,
        ), sum_over_batches(self._levels, compute_batch_schur_terms)
        schur_terms = (
            schur_terms.reshape(shape) if len(schur_terms) else np.zeros(shape)
        )
        return [
            [
                origin.step(damping, span_terms[i])._replace(moving=span)
                for span, span_terms in zip(spans, schur_terms)
            ]
            for i, (origin, damping) in enumerate(step_requests)
        ]

    def weights(self, evaluations: Sequence[TrialEvaluation]) -> DataFrame:
        """Return each level's `position` and its `weights` for the given evaluations from the latest pass."""
        trial_indices = F.lit([evaluation.number for evaluation in evaluations])
        stride = (F.size("record") / self._trials).cast("int")
        weights = F.transform(
            trial_indices, lambda trial_index: F.get("record", trial_index * stride)
        )
        return self._levels.select("position", weights.alias("weights"))


def _records(batch: pa.RecordBatch, trials: int) -> np.ndarray:
    return batch["record"].flatten().to_numpy().reshape(len(batch), trials, -1)


def _is_in_span(batch: pa.RecordBatch, span: range) -> np.ndarray:
    positions = batch["position"].to_numpy()
    return (positions >= span.start) & (positions < span.stop)


def _to_record_batch(positions: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    list_array = pa.FixedSizeListArray.from_arrays(
        records.ravel(), math.prod(records.shape[1:])
    )
    return pa.record_batch({"position": positions, "record": list_array}).cast(
        _ARROW_SCHEMA
    )


def _build_level_equations(
    records: np.ndarray, evaluation: TrialEvaluation, damping: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each level's equation (head cross terms, then gradient), inverse curvature and weight sign.

    A weight held at zero by the L1 penalty gets an inverse curvature of zero, so it is not updated.
    """
    (l2, l1), weight = evaluation.penalty, records[:, 0]
    gradient = records[:, 1] + 2 * l2 * weight
    sign = np.sign(np.where(weight != 0, weight, -gradient))
    curvatures = records[:, 2:].reshape(
        len(records), len(evaluation.hessians), len(evaluation.gradient) + 1
    )
    damped_curvatures = curvatures[:, 0] + damping * curvatures[:, -1]
    diagonal = damped_curvatures[:, 0] + 2 * l2
    inverse_curvature = 1 / np.where(
        (diagonal > 0) & ((weight != 0) | (np.abs(gradient) >= l1)), diagonal, np.inf
    )
    return (
        np.column_stack([damped_curvatures[:, 1:], gradient + l1 * sign]),
        inverse_curvature,
        sign,
    )


def _update_weights(
    trials: Sequence[TrialStep], earlier: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def apply_step(records: np.ndarray, trial: TrialStep) -> np.ndarray:
        if trial.damping == math.inf:
            return records[:, 0]
        equations, inverse_curvature, sign = _build_level_equations(
            records, trial.origin, trial.damping
        )
        weight = records[:, 0] - inverse_curvature * (
            equations @ np.append(trial.coefficients - trial.origin.coefficients, 1)
        )
        return (
            np.where(weight * sign > 0, weight, 0.0)
            if trial.origin.penalty.l1
            else weight
        )

    for batch in batches:
        records = _records(batch, earlier)
        origin_records = [records[:, trial.origin.number] for trial in trials]
        weights = [
            np.where(
                _is_in_span(batch, trial.moving),
                apply_step(previous, trial),
                previous[:, 0],
            )
            for previous, trial in zip(origin_records, trials)
        ]
        yield _to_record_batch(batch["position"], np.column_stack(weights))


class _RecordBuffer:
    """Bounded buffer for map-side aggregation of a task's records by level."""

    def __init__(self):
        self._positions = np.empty(0, int)
        self._records = np.empty(0)

    def add(
        self, positions: np.ndarray, records: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Merge in records with unique positions, yielding the buffered records first if the new ones do not fit."""
        _, input_indices, buffer_indices = np.intersect1d(
            positions, self._positions, assume_unique=True, return_indices=True
        )
        if len(input_indices):
            self._records[buffer_indices, :, 1:] += records[input_indices, :, 1:]
            positions = np.delete(positions, input_indices)
            records = np.delete(records, input_indices, axis=0)
        if len(self._positions) + len(positions) > len(self._records):
            yield from self.flush()
            capacity = max(BUFFERED_VALUES // records[0].size, len(records))
            self._records = np.empty((capacity, *records.shape[1:]))
        if len(positions):
            self._records[len(self._positions) :][: len(positions)] = records
            self._positions = np.append(self._positions, positions)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Yield all buffered records and clear the buffer."""
        if len(self._positions):
            yield _to_record_batch(
                self._positions, self._records[: len(self._positions)]
            )
        self._positions, self._records = np.empty(0, int), np.empty(0)


def _compute_partition_records(
    read: Callable[[pa.RecordBatch], FeatureBlock],
    categories: Sequence[str],
    trials: Sequence[tuple[Loss, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
    together: bool = False,
) -> Iterator[pa.RecordBatch]:
    head_sums, buffer = 0, _RecordBuffer()
    for block in map(read, batches):
        weights = np.zeros((*block.tail.shape, len(trials)))
        for i, name in enumerate(categories):
            if (joined_weights := block.extras.get(f"weights_{name}")) is not None:
                weights[np.array(joined_weights.is_valid()), i] = (
                    joined_weights.flatten().to_numpy().reshape(-1, len(trials))
                )
        row_indices, category_indices = np.nonzero(block.tail >= 0)
        sort_order = np.argsort(block.tail[row_indices, category_indices])
        row_indices, category_indices = (
            row_indices[sort_order],
            category_indices[sort_order],
        )
        positions, level_offsets = np.unique(
            block.tail[row_indices, category_indices], return_index=True
        )
        active_level_counts = (
            (block.tail >= 0).sum(axis=1)[row_indices]
            if together
            else np.ones(len(row_indices))
        )
        curvature_factors = np.vstack(
            [active_level_counts, block.features.T.take(row_indices, axis=1)]
        )

        block_sums, records = [], []
        with np.errstate(over="ignore", invalid="ignore"):
            for (loss, coefficients), trial_weights in zip(
                trials, np.moveaxis(weights, 2, 0)
            ):
                terms = loss.terms(
                    block, block.features @ coefficients + trial_weights.sum(axis=1)
                )
                block_sums.append(compute_head_sums(block.features, terms))
                row_derivatives = [
                    terms.slope[row_indices],
                    *(
                        curvature_factors * curvature[row_indices]
                        for curvature in terms.curvatures
                    ),
                ]
                level_sums = [
                    np.add.reduceat(derivative, level_offsets, axis=-1)
                    for derivative in row_derivatives
                ]
                records.append(
                    np.vstack(
                        [
                            trial_weights[row_indices, category_indices][level_offsets],
                            *level_sums,
                        ]
                    ).T
                )
            head_sums = head_sums + np.array(block_sums)
        yield from buffer.add(positions, np.stack(records, axis=1))
    yield from buffer.flush()
    if np.ndim(head_sums):
        yield _to_record_batch(-1 - np.arange(len(trials)), head_sums)


def _sum_records_by_level(
    trials: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate records sorted by level into one per level, then emit the weight norms needed for the penalty."""
    norms = np.zeros((trials, 2))

    def finalise_levels(positions: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        norms[:] += np.column_stack(
            [
                np.square(records[:, :, 0]).sum(axis=0),
                np.abs(records[:, :, 0]).sum(axis=0),
            ]
        )
        return _to_record_batch(positions, records)

    # Carry over the last level of each batch, as its records may continue in the next batch.
    carryover = None
    for batch in batches:
        tail_start = int(np.searchsorted(batch["position"].to_numpy(), 0))
        yield batch[:tail_start].cast(_ARROW_SCHEMA)
        if tail_start == len(batch):
            continue
        positions, records = batch["position"].to_numpy()[tail_start:], _records(
            batch[tail_start:], trials
        )
        if carryover:
            positions, records = (
                np.concatenate(pair) for pair in zip(carryover, (positions, records))
            )
        positions, level_offsets = np.unique(positions, return_index=True)
        level_sums = np.add.reduceat(records, level_offsets)
        level_sums[:, :, 0] = records[level_offsets, :, 0]
        carryover = positions[-1:], level_sums[-1:]
        yield finalise_levels(positions[:-1], level_sums[:-1])
    if carryover:
        yield finalise_levels(*carryover)
        yield _to_record_batch(-1 - np.arange(trials), norms)
