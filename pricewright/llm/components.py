"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each round, every task first computes the local components of its own edges. Each node is then assigned the local
root that comes first in that round's hash order, and the edges between the assigned roots form the next, smaller
graph. The number of rounds is logarithmic in the graph size, even for long chains, and no task has to collect a whole
component or all of a node's edges.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm import arrays
from pricewright.llm.tables import Stored, attach, materialise

LINKS_PER_TASK = 1 << 19


def connected_components(edges: DataFrame, count: int) -> Stored:
    """Map each `doc_id` in the `count` edges (`left`, `right`) to `component_id`, the smallest id in its component."""
    if count < LINKS_PER_TASK:
        # All edges fit in one task, so its local components are already the global ones.
        return materialise(
            _find_local_components(edges, count, lambda nodes: nodes).selectExpr(
                "node as doc_id", "label as component_id"
            )
        )
    labels = _contract_graph(edges, count, 1)
    component_ids = materialise(
        labels.table.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    return materialise(
        attach(labels.table, component_ids, ["label"]).select(
            F.col("node").alias("doc_id"), "component_id"
        )
    )


def _find_local_components(
    edges: DataFrame, count: int, sort_key: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each `node` with the id (`label`) and sort key (`turn`) of the first node in its task-local component."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = (
            (batch["left"].to_numpy(), batch["right"].to_numpy()) for batch in batches
        )
        for left, right in arrays.coalesce_batches(endpoints, LINKS_PER_TASK):
            nodes = np.append(left, right)
            keys, first_indices, inverse = np.unique(
                sort_key(nodes), return_index=True, return_inverse=True
            )
            roots = _union_find(len(keys), *np.split(inverse, 2))
            yield pa.record_batch(
                {
                    "node": nodes[first_indices],
                    "label": nodes[first_indices][roots],
                    "turn": keys[roots],
                }
            )

    return edges.coalesce(count // LINKS_PER_TASK + 1).mapInArrow(
        label_partition, "node long, label long, turn long"
    )


def _contract_graph(edges: DataFrame, count: int, depth: int) -> Stored:
    """Contract the graph recursively, giving each `node` a `label` that uniquely identifies its component."""
    local_labels = materialise(
        _find_local_components(
            edges,
            count,
            lambda nodes: arrays.mix64(arrays.mix64(nodes) + np.uint64(depth)).view(
                np.int64
            ),
        )
    )
    if count < LINKS_PER_TASK:
        return local_labels.select("node", "label")

    node_labels = materialise(
        local_labels.table.groupBy("node").agg(F.min_by("label", "turn").alias("label"))
    )
    label_edges = attach(
        local_labels.table,
        node_labels.select("node", F.col("label").alias("left")),
        ["node"],
    )
    label_edges = attach(
        label_edges,
        node_labels.select(F.col("node").alias("label"), F.col("label").alias("right")),
        ["label"],
    )
    contracted_edges = materialise(
        label_edges.where(F.col("left") != F.col("right"))
        .select("left", "right")
        .distinct()
    )
    if contracted_edges.rows == 0:
        return node_labels
    contracted_labels = _contract_graph(
        contracted_edges.table, contracted_edges.rows, depth + 1
    )
    final_labels = contracted_labels.select(
        F.col("node").alias("label"), F.col("label").alias("final")
    )
    relabelled = attach(node_labels.table, final_labels, ["label"], "left")
    return materialise(
        relabelled.select("node", F.coalesce("final", "label").alias("label"))
    )


def _union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: repeatedly attach each root to its smallest neighbour, then compress paths."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent
