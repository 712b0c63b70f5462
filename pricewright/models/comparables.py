"""Predicts prices from the most similar training rows, using an exact nearest-neighbour join.

A k-d tree partitions feature space into cells of about equal size, and large cells are split into blocks. Each query
row first searches one block of its own cell, which gives a search radius, and then the blocks of all cells within it.
Cells are pruned by the bounding box of their rows, so a query next to a dense cluster searches few of its cells.
The tree only routes rows. It is fitted on a bounded sample and the most frequent levels, but neither affects results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricewright.errors import SettingsError
from pricewright.functions.columns import col
from pricewright.models.kd_tree import BoundingBoxes, KdTree
from pricewright.models.preparation import Preparation
from pricewright.models.store import ModelStore
from pricewright.models.training_set import TrainingSet
from pricewright.operators.screening import filter_valid_rows
from pricewright.operators.skew import lookup_join, materialize_with_size
from pricewright.operators.vocabulary import position_of
from pricewright.sources.scratch import materialize
from pricewright.sources.stored import StoredTable

CELL_ROWS = 1024
# The tree is fitted on about this many rows, which bounds its size.
SAMPLE_ROWS = 500_000
# The number of most frequent levels whose indicators are used as tree axes.
ROUTED_LEVELS = 16
# The approximate maximum number of query rows that one task compares with a block.
ROWS_PER_SLICE = 50_000


@dataclass(frozen=True)
class _Router:
    """Routes rows to k-d tree cells. The axes are the z-scores, then the indicators at the positions in `levels`."""

    tree: KdTree
    levels: list[int]

    def to_home(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the `cell` that contains each row."""
        for batch in batches:
            yield batch.append_column(
                "cell", pa.array(self.tree.home(_to_routing_points(batch, self.levels)))
            )

    def to_near_cells(
        self, boxes: BoundingBoxes, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each row for every `cell` within its `radius`."""
        for batch in batches:
            for row_indices, cells in self.tree.within(
                _to_routing_points(batch, self.levels),
                batch["radius"].to_numpy(),
                boxes,
            ):
                yield batch.take(row_indices).append_column("cell", pa.array(cells))

    def boxes(self, candidates: DataFrame, scores: int) -> BoundingBoxes:
        """Compute the candidates' bounding boxes, given the number of z-scores. Tree size bounds the data collected."""
        axes = [F.get("scores", index) for index in range(scores)]
        axes += [
            F.array_contains("levels", level).cast("double") for level in self.levels
        ]
        lower, upper = (
            F.array(*map(agg_fn, axes)).cast("array<double>")
            for agg_fn in (F.min, F.max)
        )
        bounds = (
            candidates.groupBy("cell")
            .agg(lower.alias("lowest"), upper.alias("highest"))
            .toArrow()
        )
        return self.tree.boxes(
            bounds["cell"].to_numpy(),
            _column_to_matrix(bounds, "lowest"),
            _column_to_matrix(bounds, "highest"),
        )


class Comparables:
    """A nearest-neighbour index of training rows, saved in a folder with the preprocessing to apply to query rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._states = ModelStore(spark, f"{folder}/preparation")
        self._candidates = StoredTable(spark, f"{folder}/candidates")
        self._nodes = StoredTable(spark, f"{folder}/tree")

    def train(self, data: TrainingSet) -> Comparables:
        """Index and save all training rows. The preparation is published last, which commits the new index with it."""
        spark = data.rows.sparkSession
        target = col(data.layout.target).alias("price")
        vectors = _to_feature_vectors(data.encoded(), data.preparation, target)
        fraction = min(SAMPLE_ROWS / data.size, 1.0)
        sampled_df = vectors.where(
            F.pmod(F.xxhash64("id"), F.lit(1 << 50)) < fraction * (1 << 50)
        )
        sample = sampled_df.select("scores", "levels").toArrow()
        levels, counts = np.unique(
            _column_to_matrix(sample, "levels"), return_counts=True
        )
        routing_levels = [
            int(level)
            for level in levels[np.argsort(-counts)]
            if level < data.vocabulary.width
        ][:ROUTED_LEVELS]
        router = _Router(
            KdTree.fit(
                _to_routing_points(sample, routing_levels),
                CELL_ROWS * fraction,
                max(int(32 * fraction), 4),
            ),
            routing_levels,
        )

        candidates = vectors.mapInArrow(router.to_home, _schema_with_cell(vectors))
        metadata = {
            "levels": routing_levels,
            "candidates": self._candidates.replace(candidates).version(),
            "tree": self._nodes.replace(
                spark.createDataFrame(_node_table(router.tree))
            ).version(),
        }
        self._states.publish(data.preparation, metadata)
        return self

    def nearest(self, rows: DataFrame, count: int = 5) -> DataFrame:
        """Find the `count` nearest training rows for each valid raw row, or all of them if there are fewer.

        Returns the row's order column, its 1-based rank as `place`, `train_row_id`, `train_price`, the Euclidean
        `distance` over all features, and the mean of the row's `train_price` values as `prediction`.
        """
        if count < 1:
            raise SettingsError("at least one comparable is needed")
        preparation = self._states.load_preparation()
        metadata = self._states.notes()
        nodes = self._nodes.read(version=metadata["tree"]).toArrow().sort_by("node")
        router = _Router(
            KdTree(*[nodes[name].to_numpy() for name in KdTree._fields]),
            metadata["levels"],
        )
        candidates, block_counts = _assign_blocks(
            self._candidates.read(version=metadata["candidates"]), count
        )
        search = partial(
            _search_blocks,
            candidates=candidates,
            count=count,
            unlisted=preparation.vocabulary.width,
        )

        queries = _to_feature_vectors(
            preparation.standardize(filter_valid_rows(preparation.judge(rows))),
            preparation,
        )
        queries = materialize(
            queries.mapInArrow(router.to_home, _schema_with_cell(queries))
        )
        initial_matches = materialize(
            search(
                queries.withColumns(
                    {"block": F.lit(0).cast("long"), "radius": F.lit(np.inf)}
                )
            )
        )
        radii = initial_matches.groupBy("id").agg(
            F.when(F.count("*") == count, F.max("distance")).alias("radius")
        )
        bounded_queries = (
            queries.withColumnRenamed("cell", "home")
            .join(radii, "id", "left")
            .fillna(np.inf, "radius")
        )
        boxes = router.boxes(candidates, len(preparation.layout.numeric))
        probes = (
            bounded_queries.mapInArrow(
                partial(router.to_near_cells, boxes), _schema_with_cell(bounded_queries)
            )
            .join(F.broadcast(block_counts), "cell")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where((F.col("cell") != F.col("home")) | (F.col("block") > 0))
        )
        matches = initial_matches.union(
            search(materialize(probes.drop("home", "blocks")))
        )

        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "train_row_id")
        )
        return (
            matches.withColumn("place", rank)
            .where(F.col("place") <= count)
            .select(
                F.col("id").alias(preparation.layout.order),
                "place",
                "train_row_id",
                "train_price",
                "distance",
                F.avg("train_price").over(Window.partitionBy("id")).alias("prediction"),
            )
        )


def _to_feature_vectors(
    encoded_df: DataFrame, preparation: Preparation, *extra_columns: Column
) -> DataFrame:
    layout = preparation.layout
    scores = F.array(*map(col, layout.numeric)).cast("array<double>").alias("scores")
    levels = (
        F.array(*map(position_of, layout.categorical))
        .cast("array<long>")
        .alias("levels")
    )
    return encoded_df.select(
        col(layout.order).alias("id"), scores, levels, *extra_columns
    )


def _schema_with_cell(rows: DataFrame) -> StructType:
    return StructType([*rows.schema, StructField("cell", LongType())])


def _node_table(tree: KdTree) -> pa.Table:
    return pa.table({"node": np.arange(len(tree.axis)), **tree._asdict()})


def _column_to_matrix(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy().reshape(len(rows), -1)


def _to_routing_points(
    rows: pa.Table | pa.RecordBatch, routing_levels: list[int]
) -> np.ndarray:
    return np.column_stack(
        [
            _column_to_matrix(rows, "scores"),
            (_column_to_matrix(rows, "levels")[:, :, None] == routing_levels).any(
                axis=1
            ),
        ]
    )


def _assign_blocks(candidates: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their `block`, and a table of `blocks` per cell, bounded by the tree's size.

    Only the first `count` rows with identical features are kept, since the rest could never be returned.
    """
    # Identical rows share a cell. Partition by it first so that the sort rarely has to compare arrays.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("cell", "scores", "levels").orderBy("id")
    )
    pruned_df = materialize(
        candidates.withColumn("place", duplicate_rank)
        .where(F.col("place") <= count)
        .drop("place")
    )
    block_counts = materialize(
        pruned_df.groupBy("cell").agg(
            F.ceil(F.count("*") / (4 * CELL_ROWS)).alias("blocks")
        )
    )
    block = F.pmod(F.xxhash64("id"), "blocks")
    return (
        pruned_df.join(F.broadcast(block_counts), "cell")
        .withColumn("block", block)
        .drop("blocks"),
        block_counts,
    )


def _search_blocks(
    visits: DataFrame, candidates: DataFrame, count: int, unlisted: int
) -> DataFrame:
    """Find each query's nearest candidates in the probed block. Hot blocks are replicated and their queries salted."""
    keys = ["cell", "block"]
    slice_counts, _, size_bytes = materialize_with_size(
        visits.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("slices"))
    )

    def group_by_salted_key(rows: DataFrame, salt: Column) -> GroupedData:
        group_keys = {f"task_{name}": name for name in (*keys, "slice")}
        salted_df = lookup_join(
            rows, slice_counts, keys, "inner", size_bytes
        ).withColumn("slice", salt)
        columns = group_keys | {name: name for name in rows.columns}
        return salted_df.select(
            *[F.col(name).alias(alias) for alias, name in columns.items()]
        ).groupBy(*group_keys)

    query_groups = group_by_salted_key(visits, F.pmod(F.xxhash64("id"), "slices"))
    candidate_groups = group_by_salted_key(
        candidates, F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    schema = StructType([visits.schema["id"]]).add(
        "train_row_id", candidates.schema["id"].dataType
    )

    def find_nearest(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _find_nearest_in_block(queries, block, count, unlisted)

    return query_groups.cogroup(candidate_groups).applyInArrow(
        find_nearest, schema.add("train_price", "double").add("distance", "double")
    )


class _CandidateBlock:
    """A block of candidates, laid out for vectorised distance computation.

    Two different levels differ in two indicators, or in one if either is the `unlisted` last level.
    """

    def __init__(self, rows: pa.Table, unlisted: int):
        self._scores = _column_to_matrix(rows, "scores").T.copy()
        self._unlisted = unlisted
        levels = _column_to_matrix(rows, "levels")
        first_indices = [0]
        self._kind = np.zeros(len(rows), int)
        for positions in levels.T:
            _, first_indices, self._kind = np.unique(
                positions * len(rows) + self._kind, True, True
            )
        self._kinds = levels[first_indices]
        self._centre = self._scores.mean(axis=1)
        centred = self._scores - self._centre[:, None]
        self._terms = np.vstack(
            [-2 * centred, np.ones(len(rows)), np.square(centred).sum(axis=0)]
        )

    def nearest(
        self, scores: np.ndarray, levels: np.ndarray, radii: np.ndarray, count: int
    ) -> list[np.ndarray]:
        """Return query index, candidate index and distance for each query's `count` nearest matches within its radius.

        A matrix product estimates all distances. Exact distances are computed only for candidates that the estimate
        cannot rule out, allowing for rounding error.
        """
        query_levels = levels[:, None]
        level_combinations = self._kinds
        unlisted = self._unlisted
        categorical_sq_dists = (
            (query_levels != level_combinations)
            * (2.0 - (query_levels == unlisted) - (level_combinations == unlisted))
        ).sum(axis=2)
        centred = scores - self._centre
        kth = min(count, len(self._kind)) - 1
        sq_norms = np.square(centred).sum(axis=1)
        estimates = (
            np.column_stack([centred, sq_norms, np.ones(len(scores))]) @ self._terms
        )
        estimates += categorical_sq_dists.take(self._kind, axis=1)
        tolerance = 1e-12 * (
            sq_norms + self._terms[-1].max() + categorical_sq_dists.max(axis=1)
        )
        bounds = (
            np.minimum(np.partition(estimates, kth, axis=1)[:, kth], np.square(radii))
            + tolerance
        )
        candidate_mask = ~(estimates > bounds[:, None])

        def compute_squared_distances(
            query_idx: np.ndarray, candidate_idx: np.ndarray
        ) -> np.ndarray:
            total = categorical_sq_dists[query_idx, self._kind[candidate_idx]]
            for query_scores, candidate_scores in zip(scores.T, self._scores):
                total += np.square(
                    query_scores[query_idx] - candidate_scores[candidate_idx]
                )
            return total

        tied_queries = np.flatnonzero(candidate_mask.sum(axis=1) > count)
        if len(tied_queries):
            exact_sq_dists = compute_squared_distances(
                tied_queries[:, None], np.arange(len(self._kind))
            )
            candidate_mask[tied_queries] = False
            candidate_mask[
                tied_queries[:, None],
                np.argpartition(exact_sq_dists, kth, axis=1)[:, :count],
            ] = True
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(candidate_mask), len(self._kind)
        )
        distances = np.sqrt(compute_squared_distances(query_idx, candidate_idx))
        return [
            values[distances <= radii[query_idx]]
            for values in (query_idx, candidate_idx, distances)
        ]


def _find_nearest_in_block(
    queries: pa.Table, block: pa.Table, count: int, unlisted: int
) -> pa.Table:
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(block):
        scores = _column_to_matrix(queries, "scores")
        levels = _column_to_matrix(queries, "levels")
        radii = queries["radius"].to_numpy()
        candidates = _CandidateBlock(block, unlisted)
        for start in range(0, len(queries), 64):
            chunk = slice(start, start + 64)
            query_idx, candidate_idx, distances = candidates.nearest(
                scores[chunk], levels[chunk], radii[chunk], count
            )
            matches.append((start + query_idx, candidate_idx, distances))
    query_idx, candidate_idx, distances = map(np.concatenate, zip(*matches))
    neighbour_columns = block.select(["id", "price"]).take(candidate_idx).columns
    return pa.table(
        [queries["id"].take(query_idx), *neighbour_columns, distances],
        ["id", "train_row_id", "train_price", "distance"],
    )
