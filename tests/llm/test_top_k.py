"""Tests that dual-tree top-k search matches brute-force scoring of all pairs."""

import math
from itertools import combinations
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import cover_tree, queries, queries_sql
from pricewright.llm.top_k import quantise, top_inner_products
from pricewright.sources.tables import create_local_table
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.best_matching_vectors(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.BEST_MATCHING_VECTORS, sample_dir))


def test_handles_ties_duplicates_and_edge_case_vectors(spark, either_limits):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-2, 3, (200, 4)).tolist()
            + [[2, 2, 2, 2]] * 100,
            -20,
        )
    )
    rows += [
        (500, []),
        (501, [7]),
        (502, [2**30 + 1, 2**30, 0, 1, 9]),
        (503, [2**30 + 1, -3]),
    ]
    df = create_local_table(
        spark, [*rows, rows[0], (600, None), (601, [1, None]), (None, [9, 9])], SCHEMA
    )
    df = df.withColumns({"score": F.lit("theirs"), "query_block": F.lit(9)})
    assert sorted(top_inner_products(df, df, k=5).collect()) == brute_force_top_k(
        rows, rows, 5
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = create_local_table(spark, [(1, [2**62]), (2, [4])], SCHEMA)
    empty_df = create_local_table(spark, [], SCHEMA)
    assert sorted(top_inner_products(df, df, k=5).collect()) == [
        (1, 1, 2, 2**63 - 1),
        (2, 1, 1, 2**63 - 1),
    ]
    assert (
        top_inner_products(df, empty_df, k=5).collect()
        == top_inner_products(empty_df, df, k=5).collect()
        == []
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_local_table(
        spark, [([0.99, -0.01, math.nan, -math.inf, None],)], "vector array<float>"
    )
    assert df.select(quantise(F.col("vector"), 64)).first()[0] == [
        63,
        -1,
        None,
        None,
        None,
    ]


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.integers(-300, 300, (20, 6))[rng.integers(20, size=3000)] + rng.integers(
        -4, 5, (3000, 6)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants(clustered):
    nodes = [cover_tree.build_cover_tree(clustered, leaf_size=8)]
    for node in nodes:
        assert (
            np.linalg.norm(clustered[node.members] - node.centre, axis=1).max()
            <= node.radius + 1e-9
        )
        if node.children:
            assert node.children[0].members[0] == node.members[0]
            assert sorted(
                np.concatenate([child.members for child in node.children])
            ) == sorted(node.members)
            max_radius = max(child.radius for child in node.children)
            assert all(
                np.linalg.norm(a.centre - b.centre) >= max_radius
                for a, b in combinations(node.children, 2)
            )
        nodes += node.children


def test_pruning_skips_most_pairs_and_returns_exact_results(clustered):
    ids = np.arange(len(clustered))
    search = cover_tree.TopKSearch(ids[:150], clustered[:150], k=4, leaf_size=16)
    search.add(ids, clustered)
    rows = list(enumerate(clustered.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:150], rows, 4)
    ]
    assert list(zip(*search.found().values())) == expected
    assert search.pairs_scored < 0.3 * 150 * len(ids)
