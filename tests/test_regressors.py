"""Test that each regressor minimises its objective or outperforms ridge on held-out data."""

import math
import random

import numpy as np
import pytest

from pricewright import (
    CARS,
    ElasticNet,
    Gamma,
    Huber,
    MLlib,
    Quantile,
    Ridge,
    regressor_from,
    training_set,
)
from pricewright.analysis import influence
from pricewright.cars import BOOT_SPACE, LISTING_SCHEMA
from pricewright.errors import SettingsError
from pricewright.operators import vocabulary
from pricewright.plans import regressors, selection, training_sql
from pricewright.sources.tables import read_table
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_listing, frame


@pytest.fixture(scope="module")
def misspelt_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample listings with synthetic misspellings so the vocabulary exceeds the in-memory limit."""
    rng = random.Random(1)
    rows = by_hand.read_rows(sample_dir, "cars_train")
    for column, count in {"owner": 1200, "fuel": 90}.items():
        for row in rng.sample(rows, count):
            row[column] = f"{row[column]} {rng.randrange(10 * count)}"
    assert len(by_hand.build_problem(rows).terms) > vocabulary.INLINE_LEVELS + 10
    output_dir = tmp_path_factory.mktemp("misspelt")
    made_up.write_table(output_dir / "cars_train.parquet", rows, LISTING_SCHEMA)
    return str(output_dir)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "misspelt_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def problem(data_dir) -> by_hand.RegressionProblem:
    return by_hand.build_problem(by_hand.read_rows(data_dir, "cars_train"))


def fit_weighted_ridge(problem, sample_weights, target, penalty: float) -> np.ndarray:
    """Fit weighted ridge, first eliminating indicators that occur in only one row to keep the matrix small."""
    is_singleton, shared_features, singleton_rows = problem.split
    singleton_counts = np.bincount(singleton_rows, minlength=len(target))
    weighted_counts = sample_weights * singleton_counts
    shrinkage = np.divide(
        penalty,
        penalty + weighted_counts,
        out=np.ones(len(weighted_counts)),
        where=weighted_counts > 0,
    )
    normal_matrix = (
        shared_features.T * sample_weights * shrinkage
    ) @ shared_features + penalty * np.diag([0] + [1] * (shared_features.shape[1] - 1))
    coefficients = np.empty(len(is_singleton))
    coefficients[~is_singleton] = np.linalg.lstsq(
        normal_matrix, shared_features.T @ (sample_weights * shrinkage * target)
    )[0]
    singleton_effects = (target - shared_features @ coefficients[~is_singleton]) * (
        1 - shrinkage
    )
    coefficients[is_singleton] = (
        singleton_effects[singleton_rows] / singleton_counts[singleton_rows]
    )
    return coefficients


def test_elastic_net_satisfies_optimality_conditions(spark, data_dir, problem):
    terms = regressors.fit_elastic_net(spark, data_dir).collect()
    coefficients = problem.coefficients(terms)
    weights = coefficients[1:]
    residual = problem.target - problem.features @ coefficients
    neg_gradient = problem.features[:, 1:].T @ residual / len(residual) - 0.01 * weights
    assert residual.mean() == pytest.approx(0, abs=1e-4)
    assert 0 < np.count_nonzero(weights) < len(weights)
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 2000 * np.sign(weights[weights != 0]), rtol=1e-5
    )
    assert np.all(np.abs(neg_gradient[weights == 0]) <= 2000)
    penalty = 2000 * np.abs(weights).sum() + 0.005 * weights @ weights
    assert terms[0].objective == pytest.approx(np.mean(residual**2) / 2 + penalty)


def test_huber_minimizes_objective(spark, data_dir, problem):
    def objective(coefficients) -> float:
        abs_error = np.abs(problem.features @ coefficients - problem.target)
        return np.where(
            abs_error <= 1e5, abs_error**2, 1e5 * (2 * abs_error - 1e5)
        ).sum() + 506 * np.sum(coefficients[1:] ** 2)

    optimum = problem.ridge(506)
    for _ in range(500):
        abs_error = np.abs(problem.features @ optimum - problem.target)
        optimum = fit_weighted_ridge(
            problem, 1e5 / np.maximum(abs_error, 1e5), problem.target, 506
        )
    terms = regressors.fit_huber(spark, data_dir).collect()
    assert terms[0].objective == pytest.approx(
        objective(problem.coefficients(terms)), rel=1e-10
    )
    assert terms[0].objective == pytest.approx(objective(optimum), rel=1e-6)


def test_gamma_minimizes_objective(spark, data_dir, problem):
    features = problem.features[problem.target > 0]
    target = problem.target[problem.target > 0]
    terms = regressors.fit_gamma_prices(spark, data_dir).collect()
    coefficients = problem.coefficients(terms)
    ratio = target / np.exp(features @ coefficients)
    penalties = np.array([0] + [0.001] * (len(coefficients) - 1))
    gradient = features.T @ (1 - ratio) / len(target) + penalties * coefficients
    hessian = (features.T * ratio) @ features / len(target) + np.diag(penalties)
    assert terms[0].training_rows == len(target)
    assert terms[0].objective == pytest.approx(
        np.mean(ratio - np.log(ratio) - 1) + penalties @ coefficients**2 / 2
    )
    assert gradient @ np.linalg.solve(hessian, gradient) < 1e-5 * terms[0].objective


def test_quantile_regression_approximately_minimizes_objective(
    spark, data_dir, problem
):
    def objective(coefficients, quantile: float) -> float:
        residual = problem.target - problem.features @ coefficients
        return np.mean(np.maximum(quantile * residual, (quantile - 1) * residual))

    all_terms = regressors.fit_price_quantiles(spark, data_dir).collect()
    for percentile in (10, 50, 90):
        terms, quantile = [
            row for row in all_terms if row.percentile == percentile
        ], percentile / 100
        optimum = problem.ridge(1)
        # Use the majorise-minimise algorithm of Hunter and Lange (2000), which is slow but converges reliably.
        for _ in range(1500):
            smoothed_error = np.abs(problem.target - problem.features @ optimum) + 0.1
            optimum = fit_weighted_ridge(
                problem,
                1 / smoothed_error,
                problem.target + (2 * quantile - 1) * smoothed_error,
                0,
            )
        assert terms[0].objective == pytest.approx(
            objective(problem.coefficients(terms), quantile), rel=1e-9
        )
        assert terms[0].objective == pytest.approx(
            objective(optimum, quantile), rel=1e-3
        )


def test_wide_regressors_minimize_objectives(spark, larger_dir):
    layout = CARS.extended([BOOT_SPACE]).resolve(
        read_table(spark, larger_dir, "dealer_stock").schema
    )
    wide_problem = by_hand.build_problem(
        by_hand.read_rows(larger_dir, "dealer_stock"), layout
    )
    assert len(wide_problem.terms) > vocabulary.INLINE_LEVELS + 20
    features = wide_problem.features
    target = wide_problem.target
    is_weight = np.arange(len(wide_problem.terms)) > 0
    all_terms = regressors.train_wide_regressors(spark, larger_dir).collect()

    def assert_optimal(name: str, loss_fn, l2: float, l1: float = 0.0) -> None:
        """Assert that the reported objective is correct and a Newton step on the active set barely improves it."""
        terms = [row for row in all_terms if row.regressor == name]
        coefficients = wide_problem.coefficients(terms)
        weights, (loss, slope, curvature) = coefficients * is_weight, loss_fn(
            features @ coefficients
        )
        assert terms[0].objective == pytest.approx(
            loss.sum() + l2 * weights @ weights + l1 * np.abs(weights).sum()
        )
        gradient = slope @ features + 2 * l2 * weights + l1 * np.sign(weights)
        is_active = (coefficients != 0) | (np.abs(gradient) > l1)
        hessian = ((features.T * curvature) @ features + np.diag(2 * l2 * is_weight))[
            is_active
        ][:, is_active]
        assert (
            gradient[is_active] @ np.linalg.solve(hessian, gradient[is_active])
            < 1e-5 * terms[0].objective
        )

    def squared_loss(predictor):
        return (
            (predictor - target) ** 2 / 2 / len(target),
            (predictor - target) / len(target),
            1 / len(target),
        )

    def huber_loss(predictor):
        clipped = np.clip(predictor - target, -1e5, 1e5)
        return (
            clipped * (2 * (predictor - target) - clipped),
            2 * clipped,
            2.0 * (np.abs(clipped) < 1e5),
        )

    def gamma_loss(predictor):
        ratio = np.where(target > 0, target / np.exp(predictor), 1)
        sample_weights = (target > 0) / np.sum(target > 0)
        return (
            sample_weights * (ratio - np.log(ratio) - 1),
            sample_weights * (1 - ratio),
            sample_weights * ratio,
        )

    assert_optimal("elastic_net", squared_loss, l2=0.005, l1=2000)
    assert_optimal("huber", huber_loss, l2=506)
    assert_optimal("gamma", gamma_loss, l2=0.0005)


def test_leave_one_out_matches_refitting(spark, data_dir, problem):
    rows_by_id = {
        row.row_id: row
        for row in selection.leave_one_out_prices(spark, data_dir).collect()
    }
    assert sorted(rows_by_id) == problem.ids
    for index in range(0, len(problem.ids), 23):
        coefficients = fit_weighted_ridge(
            problem, np.arange(len(problem.ids)) != index, problem.target, 506
        )
        assert rows_by_id[problem.ids[index]].loo_prediction == pytest.approx(
            problem.features[index] @ coefficients
        )


def test_bootstrap_std_errors_match_explicit_resampling(spark, data_dir, problem):
    rng = np.random.default_rng(0)
    row_count = len(problem.ids)
    resamples = (
        np.bincount(rng.integers(row_count, size=row_count), minlength=row_count)
        for _ in range(1500)
    )
    expected = np.std(
        [
            fit_weighted_ridge(problem, counts, problem.target, 506)
            for counts in resamples
        ],
        axis=0,
    )
    std_errors = {
        row.term: row.std_error
        for row in selection.bootstrap_weights(spark, data_dir).collect()
    }
    # With 200 resamples and hundreds of single-row levels, a few estimates exceed the tolerance by chance.
    is_close = np.isclose(
        [std_errors[term] for term in problem.terms], expected, rtol=0.25
    )
    assert np.count_nonzero(~is_close) <= np.count_nonzero(problem.split[0]) // 100


def test_bootstrap_std_errors_match_for_inline_and_table_vocabularies(
    spark, monkeypatch
):
    def compute_std_errors():
        with training_set(
            frame(spark, made_up.generate_listings(200)), CARS
        ) as dataset:
            return influence.bootstrap(dataset, 506, resamples=9, seed=42).toArrow()

    inline_std_errors = compute_std_errors()
    monkeypatch.setattr(vocabulary, "INLINE_LEVELS", 5)
    monkeypatch.setattr("pricewright.models.training_set.FREQUENT_LEVELS", 7)
    assert_same_rows(compute_std_errors(), inline_std_errors, tolerance=1e-3)


def test_bootstrap_depends_on_seed_but_not_partitioning(spark):
    def compute_std_errors(num_partitions: int, seed: int) -> list[float]:
        with training_set(
            frame(spark, made_up.generate_listings(200)), CARS
        ) as dataset:
            dataset.rows = dataset.rows.repartition(num_partitions)
            return [
                row.std_error
                for row in influence.bootstrap(dataset, 506, 30, seed)
                .sort("term")
                .collect()
            ]

    assert compute_std_errors(1, seed=42) == pytest.approx(
        compute_std_errors(5, seed=42), rel=1e-9
    )
    assert compute_std_errors(1, seed=42) != pytest.approx(
        compute_std_errors(1, seed=43), rel=1e-3
    )


@pytest.mark.parametrize(
    "query", [regressors.fit_random_forest, regressors.fit_boosted_trees]
)
def test_tree_models_outperform_ridge_on_held_out_listings(spark, sample_dir, query):
    ridge_rows = run_sql(training_sql.SCORE_LISTINGS, sample_dir).to_pylist()
    ridge_predictions = {row["row_id"]: row["prediction"] for row in ridge_rows}
    rows = query(spark, sample_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(
        row_id for row_id, price in ridge_predictions.items() if price is not None
    )
    labeled_rows = [row for row in rows if row.selling_price is not None]
    tree_error = sum(abs(row.prediction - row.selling_price) for row in labeled_rows)
    assert tree_error <= 0.9 * sum(
        abs(ridge_predictions[row.row_id] - row.selling_price) for row in labeled_rows
    )

    listings = {
        row["row_id"]: by_hand.normalize_non_finite(row)
        for row in by_hand.read_rows(sample_dir, "cars_test")
    }
    scored_features = {
        (*map(listings[row.row_id].get, CARS.features), row.prediction) for row in rows
    }
    assert (
        len(scored_features)
        == len({values[:-1] for values in scored_features})
        < len(rows)
    )
    if query is regressors.fit_random_forest:
        train_target = by_hand.build_problem(
            by_hand.read_rows(sample_dir, "cars_train")
        ).target
        assert all(
            train_target.min() <= row.prediction <= train_target.max() for row in rows
        )


def test_search_records_all_trials_and_flags_single_best(spark, sample_dir):
    trials = regressors.search_regressors(spark, sample_dir).collect()
    assert len({trial.settings for trial in trials}) == len(trials) == 8
    assert None not in [trial.mean_r2 for trial in trials]
    assert [trial for trial in trials if trial.is_best] == [
        max(trials, key=lambda trial: trial.mean_r2)
    ]


@pytest.mark.parametrize("count", [1, 6])
def test_regressors_fit_constant_target(spark, count):
    df = frame(
        spark,
        [make_listing(row_id=i, year=2000 + i, fuel="AB"[i % 2]) for i in range(count)],
    )
    with training_set(df, CARS) as dataset:
        for regressor in (
            ElasticNet(),
            Huber(),
            Gamma(),
            Quantile(percentile=10),
            MLlib(),
        ):
            result = regressor.fit(dataset)
            assert result.converged
            assert result.model.score(df).first().prediction == pytest.approx(400_000)
        assert (
            influence.leave_one_out(dataset, 506).first().loo_prediction is None
        ) == (count == 1)


def test_fit_reports_non_convergence_at_max_iterations(spark):
    with training_set(frame(spark, made_up.generate_listings(100)), CARS) as dataset:
        result = Huber(max_iterations=1).fit(dataset)
    assert (result.iterations, result.converged) == (1, False)


def test_builds_regressor_from_settings():
    assert regressor_from({"model": "ridge", "alpha": 506}) == Ridge()
    assert Ridge().params().items() >= {"model": "ridge", "alpha": "506"}.items()


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"model": "rigde"},
        *[
            {"model": "ridge", "alpha": alpha}
            for alpha in (-1, math.nan, math.inf, "506", True)
        ],
        {"model": "ridge", "depth": 3},
        {"model": "quantile", "percentile": 100},
        {"model": "random_forest", "trees": 0},
        {"model": "mllib", "estimator": "RandomForestRegressionModel"},
        {"model": "mllib", "settings": {"depth": 3}},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(SettingsError):
        regressor_from(settings)
