"""Leave-one-out and bootstrap diagnostics of a ridge model's sensitivity to its training rows."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pricewright.functions.columns import col
from pricewright.models.blocks import FeatureBlock, BlockDataset
from pricewright.models.cells import COLLECTED_SUMS
from pricewright.models.elimination import SchurComplement
from pricewright.models.gram import Gram, solve_ridge, unpack
from pricewright.models.training_set import TrainingSet
from pricewright.models.wide import WideDesign
from pricewright.regressors.linear import compute_noise_floor
from pricewright.regressors.losses import SquaredLoss
from pricewright.regressors.newton import minimise
from pricewright.regressors.steps import Penalty, UndampedNewtonSearch
from pricewright.session import run_concurrently
from pricewright.sources.tables import create_local_table, union_all

# Resamples per pass when the vocabulary is stored in a table. Each level holds sums for every resample in the pass.
RESAMPLES_PER_PASS = 52

# Inverse CDF table that maps a uniform 16-bit integer to a Poisson(1) count.
_POISSON_LOOKUP_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(16)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
# Number of 16-bit draws taken from each 64-bit random number.
_DRAWS_PER_HASH = 4


def leave_one_out(data: TrainingSet, alpha: float) -> DataFrame:
    """Compute each training row's fitted price, `leverage` and leave-one-out prediction.

    Removing a row is a rank-one update to the normal equations, so all n refits need only one small matrix inverse
    and one pass. The levels of a wide vocabulary are first eliminated from the equations and from each row.
    """
    layout = data.layout
    design = data.design
    row_count = data.size
    if isinstance(design, WideDesign):
        schur = SchurComplement(design, alpha)
        gram, head_positions, encoded = (
            schur.gram,
            design.head_positions,
            schur.applied_to(data.encoded()),
        )
        extras = {name: F.col(name) for name in ("_explained", "_tail_leverage")}
    else:
        gram, head_positions, encoded, extras = (
            design.gram,
            data.head.positions,
            data.encoded(),
            {},
        )
    num_coefficients = len(gram.matrix) - 1
    inverse = solve_ridge(
        gram.matrix[:-1, :-1],
        np.eye(num_coefficients),
        alpha,
        np.arange(num_coefficients) > 0,
    )
    coefficients = inverse @ gram.matrix[:-1, -1]

    def compute_diagnostics(block: FeatureBlock) -> dict:
        values = np.column_stack([block.features, block.target - gram.offset])
        leverage = 0.0
        if (explained := block.extras.get("_explained")) is not None:
            column_indices, adjustments = explained.flatten().flatten()
            np.subtract.at(
                values,
                (
                    explained.value_parent_indices().to_numpy(),
                    column_indices.to_numpy(),
                ),
                adjustments.to_numpy(),
            )
            leverage = block.extras["_tail_leverage"].to_numpy()
        features, target = values[:, :-1], values[:, -1]
        residual = target - features @ coefficients
        leverage = leverage + np.einsum("ij,ij->i", features @ inverse, features)
        loo_prediction = (
            block.target - residual / (1 - leverage)
            if row_count > 1
            else pa.nulls(1, pa.float64())
        )
        results = [
            block.extras["id"],
            block.target,
            block.target - residual,
            loo_prediction,
            leverage,
        ]
        return dict(zip(schema.names, results))

    names = (layout.target, "prediction", "loo_prediction", "leverage")
    schema = StructType(
        [
            data.rows.schema[layout.order],
            *[StructField(name, DoubleType()) for name in names],
        ]
    )
    return BlockDataset.of(
        encoded, data.preparation, head_positions, id=col(layout.order), **extras
    ).map(compute_diagnostics, schema)


def bootstrap(data: TrainingSet, alpha: float, resamples: int, seed: int) -> DataFrame:
    """Return each term's `weight` and bootstrap `std_error`, with preprocessing held fixed.

    Uses the Poisson bootstrap: each row gets a random count in each resample, so resamples are never materialized
    and one pass accumulates the normal equations for many of them. The counts come from a hash of the seed and the
    row's order value, so they are deterministic across partitionings and task retries.
    """
    spark = data.rows.sparkSession
    draw = F.xxhash64(col(data.layout.order), F.lit(seed))
    fit_func = (
        _fit_resamples_sparse if isinstance(data.design, WideDesign) else _fit_resamples
    )
    head_coefficients, tail_dfs = fit_func(data, alpha, resamples, draw)

    indicator_offset = len(data.layout.numeric)
    indices = [
        -1,
        *range(indicator_offset),
        *(indicator_offset + position for position in data.head.positions),
    ]
    std_errors = create_local_table(
        spark,
        zip(indices, np.std(head_coefficients, axis=0, ddof=1).tolist()),
        "index bigint, std_error double",
    )
    if tail_dfs:
        tail_weights = union_all(tail_dfs).select(
            (F.col("position") + indicator_offset).alias("index"), F.explode("weights")
        )
        std_errors = std_errors.union(
            tail_weights.groupBy("index").agg(F.stddev_samp("col"))
        )
    terms = (
        data.design.ridge(alpha)
        .model.terms(spark)
        .withColumn("index", F.coalesce("feature_index", F.lit(-1)))
    )
    return terms.join(std_errors, "index").select("term", "weight", "std_error")


def _fit_resamples(
    data: TrainingSet, alpha: float, resamples: int, draw: Column
) -> tuple[list[np.ndarray], list[DataFrame]]:
    """Fit ridge coefficients for each resample from its Gram matrix."""
    gram_size = len(data.design.gram.matrix)
    offset = data.design.gram.offset
    blocks = data.blocks(draw=draw)
    coefficients = []
    batch_size = max(1, COLLECTED_SUMS // gram_size**2)
    for start in range(0, resamples, batch_size):
        resample_ids = range(start, min(start + batch_size, resamples))
        packed_grams = blocks.sum(
            lambda block: _compute_resampled_grams(block, offset, resample_ids)
        ).reshape(len(resample_ids), -1)
        coefficients += [
            Gram(unpack(packed), offset).ridge(alpha)
            for packed in packed_grams
            if packed[0] > 0
        ]
    return coefficients, []


@dataclass(frozen=True)
class _ResampledLoss(SquaredLoss):
    number: int

    def counts(self, block: FeatureBlock) -> np.ndarray:
        return _draw_poisson_counts(
            block, range(self.number - self.number % _DRAWS_PER_HASH, self.number + 1)
        )[:, -1]


def _fit_resamples_sparse(
    data: TrainingSet, alpha: float, resamples: int, draw: Column
) -> tuple[list[np.ndarray], list[DataFrame]]:
    """Fit each resample and return the head coefficients and DataFrames of the tail levels' weights.

    A fit has converged once its distance from the minimum loss is within 1e-6 times one row's squared error.
    """
    blocks = data.blocks(draw=draw)
    initial_coefficients = data.head.gram.ridge(alpha)
    tolerances = 1e-6 / data.size, data.size * compute_noise_floor(data) ** 2
    searches = [
        UndampedNewtonSearch(
            _ResampledLoss(resample_id),
            Penalty(alpha),
            initial_coefficients,
            *tolerances,
        )
        for resample_id in range(resamples)
    ]
    batches = [
        searches[start : start + RESAMPLES_PER_PASS]
        for start in range(0, resamples, RESAMPLES_PER_PASS)
    ]
    tail_dfs = run_concurrently(
        data.rows.sparkSession,
        lambda batch: minimise(blocks, batch, max_passes=100),
        batches,
    )
    return [search.best.coefficients for search in searches], tail_dfs


def _compute_resampled_grams(
    block: FeatureBlock, offset: float, resamples: range
) -> np.ndarray:
    """Compute the upper triangle of each resample's Gram matrix, grouping rows by sparsity pattern."""
    values = np.column_stack([block.features, block.target - offset])
    counts = _draw_poisson_counts(block, resamples)
    patterns = pd.DataFrame(np.packbits(values != 0, axis=1))
    grams = np.zeros((values.shape[1], values.shape[1], len(resamples)))
    for row_indices in patterns.groupby(list(patterns)).indices.values():
        nonzero_cols = np.flatnonzero(values[row_indices[0]])
        submatrix = values[np.ix_(row_indices, nonzero_cols)]
        grams[np.ix_(nonzero_cols, nonzero_cols)] += np.tensordot(
            submatrix[:, :, None] * submatrix[:, None, :],
            counts[row_indices],
            axes=(0, 0),
        )
    return grams[np.triu_indices(len(grams))].T


def _draw_poisson_counts(block: FeatureBlock, resamples: range) -> np.ndarray:
    """Draw one Poisson count per row and resample, using SplitMix64 seeded with the row's hash."""
    hashes = block.extras["draw"].to_numpy().view(np.uint64)
    steps = np.array(resamples[::_DRAWS_PER_HASH], dtype=np.uint64) + np.uint64(1)
    state = hashes[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return _POISSON_LOOKUP_TABLE[
        (state ^ (state >> np.uint64(31))).view(np.uint16)[:, : len(resamples)]
    ]
