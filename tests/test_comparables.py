"""Tests that the nearest-neighbour join matches a brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pricewright import CARS, training_set
from pricewright.models import comparables
from pricewright.models.comparables import Comparables
from pricewright.models.kd_tree import KdTree
from pricewright.plans import regressors, training_sql
from tests import by_hand, made_up
from tests.comparing import run_sql
from tests.made_up import make_listing, frame


def nearest(
    spark, model_dir, train_rows: list[dict], query_rows: list[dict], count: int
) -> dict[int, list]:
    with training_set(frame(spark, train_rows), CARS) as data:
        Comparables(spark, str(model_dir)).train(data)
    neighbours = defaultdict(list)
    for row in sorted(
        Comparables(spark, str(model_dir))
        .nearest(frame(spark, query_rows), count)
        .collect()
    ):
        neighbours[row.row_id].append(row)
    return neighbours


@pytest.mark.parametrize("sample_rows", [10_000, 25])
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, tmp_path, sample_rows
):
    for name, value in {
        "CELL_ROWS": 6,
        "SAMPLE_ROWS": sample_rows,
        "ROWS_PER_SLICE": 40,
        "ROUTED_LEVELS": 4,
    }.items():
        monkeypatch.setattr(comparables, name, value)
    # A third of these rows have identical features.
    rows = [
        row | {"torque": str(row["row_id"])} for row in made_up.generate_listings(500)
    ]
    problem = by_hand.build_problem(rows)
    neighbours = nearest(spark, tmp_path, rows, rows, 7)
    assert sorted(neighbours) == problem.ids
    for row_id, features in zip(problem.ids, problem.features):
        distances = dict(
            zip(problem.ids, np.linalg.norm(problem.features - features, axis=1))
        )
        _, ranks, ids, prices, actual_distances, predictions = zip(*neighbours[row_id])
        assert ranks == tuple(range(1, 8)) and len(set(ids)) == 7
        assert actual_distances == pytest.approx(
            [distances[neighbour_id] for neighbour_id in ids]
        )
        assert actual_distances == pytest.approx(sorted(distances.values())[:7])
        assert prices == tuple(
            problem.target[problem.ids.index(neighbour_id)] for neighbour_id in ids
        )
        assert predictions == pytest.approx([np.mean(prices)] * 7)


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_query_near_dense_cluster_visits_few_cells_regardless_of_tree_size(size):
    points = np.column_stack([np.linspace(0, 1, size), np.zeros(size)])
    tree = KdTree.fit(points, most=200, fewest=4)
    cell_ids = tree.home(points)
    cells = np.unique(cell_ids)
    bounds = [
        np.array([agg_fn(points[cell_ids == cell], axis=0) for cell in cells])
        for agg_fn in (np.min, np.max)
    ]
    query_point = np.array([[0.5, 1.0]])
    distances = np.linalg.norm(points - query_point, axis=1)
    nearest_indices = np.argsort(distances)[:5]
    matches = tree.within(
        query_point, distances[nearest_indices[-1:]], tree.boxes(cells, *bounds)
    )
    visited = {cell for _, matched_cells in matches for cell in matched_cells}
    assert set(cell_ids[nearest_indices]) <= visited and len(visited) <= 2


def test_small_distances_keep_precision_in_block_with_outlier():
    scores = [[1e9], *[[i * 1e-7] for i in range(50)]]
    block = pa.table(
        {
            "id": range(-1, 50),
            "scores": scores,
            "levels": [[0]] * 51,
            "price": [1.0] * 51,
        }
    )
    query = pa.table(
        {"id": [0], "scores": [[20.2e-7]], "levels": [[0]], "radius": [np.inf]}
    )
    neighbours = comparables._find_nearest_in_block(
        query, block, count=3, unlisted=1
    ).sort_by("distance")
    assert neighbours["train_row_id"].to_pylist() == [20, 21, 19]


def test_fewer_training_rows_than_requested_neighbours(spark, tmp_path):
    train_rows = [
        make_listing(row_id=1, selling_price=10),
        make_listing(row_id=2, selling_price=30, owner="Second"),
    ]
    neighbours = nearest(
        spark,
        tmp_path,
        train_rows,
        [make_listing(), make_listing(row_id=9, fuel="Steam")],
        5,
    )
    assert neighbours == {0: [(0, 1, 1, 10, 0, 20), (0, 2, 2, 30, 1, 20)]}


def test_comparables_query_covers_all_scorable_listings(spark, sample_dir):
    scored_rows = run_sql(training_sql.SCORE_LISTINGS, sample_dir).to_pylist()
    neighbour_counts = (
        regressors.price_by_comparables(spark, sample_dir)
        .groupBy("row_id")
        .count()
        .collect()
    )
    assert dict(neighbour_counts) == {
        row["row_id"]: 5 for row in scored_rows if row["prediction"] is not None
    }
