"""Exact maximum inner-product search with dual cover trees (Curtin and Ram, 2014), for the blocks of one task."""

from typing import NamedTuple

import numpy as np

from pricewright.llm import arrays

# Nodes up to this size are scored with one matrix product, which is cheaper than descending further.
LEAF_SIZE = 256
# The covering radius shrinks by this factor per level, or by less if that would need too many children.
BASE = 2.0
MAX_CHILDREN = 16

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


class Node(NamedTuple):
    """A tree node whose `members` lie within `radius` of `centre`, its first member and its first child's centre."""

    centre: np.ndarray
    norm: float
    radius: float
    members: np.ndarray
    children: list["Node"]


def build_cover_tree(vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> Node:
    """Build a cover tree, choosing child centres farthest-first so their separation exceeds their covering radius."""
    points = vectors.astype(np.float64)

    def compute_distances(subset: np.ndarray, centre_index: int) -> np.ndarray:
        offsets = subset - subset[centre_index]
        return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))

    def push_node(members: np.ndarray, distances: np.ndarray) -> Node:
        centre = points[members[0]]
        stack.append(
            (
                Node(
                    centre,
                    float(np.linalg.norm(centre)),
                    float(distances.max()),
                    members,
                    [],
                ),
                distances,
            )
        )
        return stack[-1][0]

    stack = []
    root = push_node(np.arange(len(points)), compute_distances(points, 0))
    while stack:
        parent, min_distances = stack.pop()
        if len(parent.members) <= leaf_size:
            continue
        if parent.radius == 0:
            groups = np.array_split(np.arange(len(parent.members)), 2)
        else:
            member_points, assignments, centres = (
                points[parent.members],
                np.zeros(len(min_distances), np.int64),
                [0],
            )
            max_centres = min(MAX_CHILDREN, len(member_points) // leaf_size + 1)
            while (
                len(centres) < max_centres
                and min_distances.max() > parent.radius / BASE
            ):
                centres.append(int(min_distances.argmax()))
                distances = compute_distances(member_points, centres[-1])
                assignments[distances < min_distances] = centres[-1]
                min_distances = np.minimum(min_distances, distances)
            assignments[centres] = -1
            groups = [
                np.append(centre, np.flatnonzero(assignments == centre))
                for centre in centres
            ]
        parent.children.extend(
            push_node(parent.members[group], min_distances[group]) for group in groups
        )
    return root


class TopKSearch:
    """Tracks the top `k` candidates per query by score, breaking ties by smaller id and excluding self-matches."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        leaf_size: int = LEAF_SIZE,
    ):
        self.scores = np.full((len(queries), k), _LOWEST)
        self.ids = np.full((len(queries), k), _HIGHEST)
        self.pairs_scored = 0
        self._query_ids = query_ids
        self._queries = queries
        self._leaf_size = leaf_size
        self._tree = build_cover_tree(queries, leaf_size)

    def add(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Search `candidates` by dual-tree traversal, pruning pairs that cannot beat their queries' worst kth score."""
        stack = [(np.inf, self._tree, build_cover_tree(candidates, self._leaf_size))]
        while stack:
            bound, query_node, candidate_node = stack.pop()
            if bound < self.scores[query_node.members, -1].min():
                continue
            if query_node.children and (
                not candidate_node.children
                or query_node.radius >= candidate_node.radius
            ):
                child_pairs = [(child, candidate_node) for child in query_node.children]
            else:
                child_pairs = [(query_node, child) for child in candidate_node.children]
            if not child_pairs:
                self._score(
                    query_node.members,
                    ids[candidate_node.members],
                    candidates[candidate_node.members],
                )
            stack += sorted(
                ((_score_upper_bound(*pair), *pair) for pair in child_pairs),
                key=lambda pair: pair[0],
            )

    def found(self) -> dict[str, np.ndarray]:
        """Return `query_id`, `vec_id` and `score` for every filled top-k slot."""
        filled = np.nonzero((self.ids != _HIGHEST) | (self.scores != _LOWEST))
        return {
            "query_id": self._query_ids[filled[0]],
            "vec_id": self.ids[filled],
            "score": self.scores[filled],
        }

    def _score(
        self, query_indices: np.ndarray, ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        scores = _inner_products(self._queries[query_indices], candidates)
        self.pairs_scored += scores.size
        row, column = np.nonzero(scores >= self.scores[query_indices, -1:])
        query = query_indices[row]
        score = scores[row, column]
        vec_id = ids[column]
        is_better = (
            (score > self.scores[query, -1]) | (vec_id < self.ids[query, -1])
        ) & (vec_id != self._query_ids[query])
        to_update = np.unique(query[is_better])
        k = self.ids.shape[1]
        query = np.append(np.repeat(to_update, k), query[is_better])
        score = np.append(self.scores[to_update], score[is_better])
        vec_id = np.append(self.ids[to_update], vec_id[is_better])
        order = np.lexsort((vec_id, ~score, query))
        top_k = order[
            np.flatnonzero(arrays.mark_run_starts(query[order]))[:, None] + np.arange(k)
        ]
        self.scores[to_update], self.ids[to_update] = score[top_k], vec_id[top_k]


def _score_upper_bound(query_node: Node, candidate_node: Node) -> float:
    """Return the Cauchy-Schwarz upper bound on the score of any pair of members, with a margin for rounding error."""
    max_norm_product = (query_node.norm + query_node.radius) * (
        candidate_node.norm + candidate_node.radius
    )
    return max(
        float(query_node.centre @ candidate_node.centre)
        + max_norm_product * (1 + 1e-9)
        - query_node.norm * candidate_node.norm,
        _LOWEST,
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 where exact (below 2**53), otherwise in Python integers clipped to int64."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)
