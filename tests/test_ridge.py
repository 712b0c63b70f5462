"""Test that ridge regression matches the reference solution for every aggregation strategy and solver."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pricewright import CARS, Layout, Ridge, training_set
from pricewright.cars import BOOT_SPACE, CAR_COLUMNS
from pricewright.errors import ColumnValuesError, SchemaError
from pricewright.models import cells, wide
from pricewright.models import preparation as preparation_module
from pricewright.models.evaluation import evaluate, held_out
from pricewright.models.gram import Gram
from pricewright.models.per_group import GroupModels
from pricewright.models.preparation import FEATURES
from pricewright.operators import vocabulary
from pricewright.plans import training
from pricewright.plans.catalog import QUERIES
from pricewright.sources.tables import read_table, create_local_table
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_listing, frame
from tests.test_queries_match_sql import REFERENCE_SQL

MINIMAL_LAYOUT = Layout(order="id", target="y")


def fit(df, layout=CARS, regressor=Ridge()):
    with training_set(df, layout) as dataset:
        return regressor.fit(dataset)


@pytest.fixture
def table_vocabularies(monkeypatch):
    """Lower the size thresholds so even small vocabularies are stored in tables instead of in memory."""
    monkeypatch.setattr(vocabulary, "INLINE_LEVELS", 10)
    monkeypatch.setattr(wide, "HEAD_LEVELS", 6)
    monkeypatch.setattr(preparation_module, "DENSE_VECTOR_WIDTH", 10)


@pytest.mark.parametrize("collected_sums", [cells.COLLECTED_SUMS, 0])
def test_weights_from_cell_and_level_aggregates_match_reference(
    spark, monkeypatch, collected_sums
):
    monkeypatch.setattr(cells, "COLLECTED_SUMS", collected_sums)
    rows = made_up.generate_listings(400)
    problem = by_hand.build_problem(rows)
    result = fit(frame(spark, rows).repartition(7))
    expected = problem.ridge(506)
    np.testing.assert_allclose(
        problem.coefficients(result.model.terms(spark).collect()), expected, rtol=1e-8
    )
    assert result.mse == pytest.approx(
        np.mean((problem.features @ expected - problem.target) ** 2)
    )


@pytest.mark.parametrize("collected_sums", [cells.COLLECTED_SUMS, 36 * 100])
def test_subset_fits_with_shared_scans_match_separate_fits(
    spark, monkeypatch, collected_sums
):
    monkeypatch.setattr(cells, "COLLECTED_SUMS", collected_sums)
    # In the first subset, mileage is constant and far from the global median.
    rows = [
        row | {"torque": str(row["row_id"])} for row in made_up.generate_listings(900)
    ]
    rows = [
        row | {"mileage": "987.6 kmpl"} if row["row_id"] < 100 else row for row in rows
    ]
    predicates = [
        lambda i: i < 100,
        lambda i: i % 2 == 0,
        lambda i: i % 3 == 0,
        lambda i: True,
    ]
    membership = F.expr(
        "array(if(row_id < 100, 0, null), if(row_id % 2 = 0, 1, null), if(row_id % 3 = 0, 2, null), 3)"
    )
    with training_set(frame(spark, rows), CARS) as dataset:
        *subsets, empty_subset = dataset.subsets(
            F.array_compact(membership), len(predicates) + 1
        )
        models = [Ridge().fit(subset).model for subset in subsets]
    assert empty_subset is None
    assert (models[0].preparation.scales["mileage"], models[0].weights["mileage"]) == (
        1,
        0,
    )
    for model, predicate in zip(models, predicates):
        problem = by_hand.build_problem(
            [row for row in rows if predicate(row["row_id"])]
        )
        weights = problem.coefficients(model.terms(spark).collect())
        np.testing.assert_allclose(weights, problem.ridge(506), rtol=1e-8, atol=1e-6)


def test_metrics_from_cell_aggregates_match_row_level_scoring(spark, monkeypatch):
    models = [
        fit(frame(spark, made_up.generate_listings(count, seed=count))).model
        for count in (30, 300)
    ]
    test_data = held_out(frame(spark, made_up.generate_listings(300, seed=2)), CARS)
    membership = F.expr("if(row_id % 2 = 0, array(0, 1), array(1))")
    cell_metrics = evaluate(test_data, [*models, models[0]], membership)
    monkeypatch.setattr(cells, "COLLECTED_SUMS", 0)
    assert cell_metrics == [
        pytest.approx(metrics)
        for metrics in evaluate(test_data, [*models, models[0]], membership)
    ]
    assert (
        cell_metrics[1].row_count
        > cell_metrics[0].row_count
        > cell_metrics[2].row_count
        == 0
    )


def test_assembled_vectors_preserve_feature_order(spark):
    rows = made_up.generate_listings(200)
    with training_set(frame(spark, rows), CARS) as dataset:
        vectors = (
            dataset.preparation.assemble(dataset.encoded())
            .sort("row_id")
            .select(vector_to_array(FEATURES))
            .collect()
        )
    np.testing.assert_allclose(
        np.squeeze(vectors), by_hand.build_problem(rows).features[:, 1:], atol=1e-12
    )


def test_wide_model_minimizes_objective(spark, sample_dir, table_vocabularies):
    layout = CARS.extended([BOOT_SPACE]).resolve(
        read_table(spark, sample_dir, "dealer_stock").schema
    )
    problem = by_hand.build_problem(
        by_hand.read_rows(sample_dir, "dealer_stock"), layout
    )
    terms = training.train_wide_vocabulary(spark, sample_dir).collect()

    def objective(coefficients: np.ndarray) -> float:
        return np.sum(
            (problem.features @ coefficients - problem.target) ** 2
        ) + 506 * np.sum(coefficients[1:] ** 2)

    assert terms[0].training_rows == len(problem.ids)
    assert terms[0].objective == pytest.approx(
        objective(problem.coefficients(terms)), rel=1e-10
    )
    assert terms[0].objective == pytest.approx(objective(problem.ridge(506)), rel=1e-6)


@pytest.mark.parametrize(
    "settings",
    [
        {"alpha": 2, "fit_intercept": False},
        {"alpha": 50, "without": "fuel"},
        {"alpha": 0},
    ],
)
def test_wide_solver_matches_direct_solver(spark, request, settings):
    def fit_and_score():
        with training_set(df, CARS) as dataset:
            result = dataset.design.ridge(**settings)
        return (
            result,
            result.model.score(df).select("row_id", "prediction", "reason").toArrow(),
        )

    df = frame(spark, made_up.generate_listings(300))
    direct_fit, direct_predictions = fit_and_score()
    request.getfixturevalue("table_vocabularies")
    iterative_fit, iterative_predictions = fit_and_score()
    assert iterative_fit.converged and iterative_fit.iterations > 0
    assert (iterative_fit.mse, iterative_fit.objective) == pytest.approx(
        (direct_fit.mse, direct_fit.objective)
    )
    assert_same_rows(iterative_predictions, direct_predictions, tolerance=1e-6)


@pytest.mark.parametrize(
    "name",
    ["score_listings", "feature_matrix", "stream_refit_model", "retrain_and_promote"],
)
def test_queries_match_sql_with_table_vocabularies(
    spark, awkward_dir, table_vocabularies, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir).toArrow(),
        run_sql(REFERENCE_SQL[name], awkward_dir),
        1e-5,
    )


def test_group_too_wide_for_single_task_produces_same_model(spark, request, tmp_path):
    def train_and_score(subdir: str):
        models = GroupModels(spark, str(tmp_path / subdir)).train(
            df, "dealer", CARS, alpha=506, min_rows=10
        )
        summary_df = models.read().select(
            "group", "status", "training_rows", "features", "intercept", "mse"
        )
        return (
            summary_df.toArrow(),
            models.score(df).toArrow(),
            models.read().where("is_wide").count(),
        )

    df = frame(spark, made_up.generate_dealer_stock(300), None).select(
        "row_id", "dealer", *CAR_COLUMNS
    )
    summary, predictions, _ = train_and_score("narrow")
    request.getfixturevalue("table_vocabularies")
    wide_summary, wide_predictions, wide_group_count = train_and_score("wide")
    assert wide_group_count > 0
    assert set(summary["status"].to_pylist()) == {"ok", "too_few_rows", "empty_column"}
    assert_same_rows(wide_summary, summary, 1e-6)
    assert_same_rows(wide_predictions, predictions, 1e-6)


def test_small_penalty_regularizes_collinear_weights_with_trillions_of_rows(spark):
    with training_set(frame(spark, made_up.generate_listings(400)), CARS) as dataset:
        gram = dataset.design.gram
    baseline_weights, *other_weights = (
        Gram(gram.matrix * (row_count / gram.rows), gram.offset).ridge(1)
        for row_count in (9e11, 2e12, 5e12, 1e16)
    )
    for weights in other_weights:
        np.testing.assert_allclose(weights, baseline_weights, rtol=1e-7)


def test_matches_hand_computed_example(spark):
    train_df = create_local_table(
        spark, [(0, 0, 7, 1), (1, 2, 7, 5)], "id int, a int, constant double, y double"
    )
    result = fit(train_df, MINIMAL_LAYOUT, Ridge(alpha=2))
    assert (result.model.intercept, result.mse, result.r2_score) == pytest.approx(
        (3, 1, 0.75)
    )
    assert result.model.weights == {"a": pytest.approx(1), "constant": 0}
    test_df = create_local_table(spark, [(9.0, None)], "constant double, a int")
    assert result.model.preparation.apply(test_df).select("a", "constant").first() == (
        0,
        2,
    )


def test_fits_with_only_categorical_features(spark):
    rows = [
        {"id": i, "y": float(i), "note": i, "kind": "abc"[i % 3], "same": "x"}
        for i in range(9)
    ]
    df = frame(spark, rows, None)
    layout = Layout(order="id", target="y", dropped=("note",))
    problem = by_hand.build_problem(rows, layout.resolve(df.schema))
    terms = fit(df, layout, Ridge(alpha=1)).model.terms(spark).collect()
    np.testing.assert_allclose(
        problem.coefficients(terms), problem.ridge(1), atol=1e-12
    )


def test_fits_with_many_numeric_columns(spark):
    values = np.random.default_rng(0).normal(size=(90, 60)).tolist()
    rows = [
        {"id": i, "y": sum(row), "kind": "ab"[i % 2]}
        | {f"x{j}": value for j, value in enumerate(row)}
        for i, row in enumerate(values)
    ]
    df = frame(spark, rows, None)
    problem = by_hand.build_problem(rows, MINIMAL_LAYOUT.resolve(df.schema))
    np.testing.assert_allclose(
        problem.coefficients(fit(df, MINIMAL_LAYOUT).model.terms(spark).collect()),
        problem.ridge(506),
    )


def test_overflow_error_includes_column_name(spark):
    with pytest.raises(ColumnValuesError, match="'mileage' has values too large"):
        fit(
            frame(spark, [make_listing(), make_listing(row_id=1, mileage="1e200 kmpl")])
        )


def test_handles_unusual_column_names_and_types(spark):
    rows = [
        {
            "id": i,
            "y": i * i,
            "a.b": Decimal(i) / 2,
            "`c`": i % 2 == 0,
            "count": "xy"[i % 3 > 0],
        }
        for i in range(8)
    ]
    df = frame(spark, rows, None)
    problem = by_hand.build_problem(rows, MINIMAL_LAYOUT.resolve(df.schema))
    predictions = [
        row.prediction
        for row in fit(df, MINIMAL_LAYOUT).model.score(df).sort("id").collect()
    ]
    np.testing.assert_allclose(predictions, problem.features @ problem.ridge(506))


def test_fits_single_row_and_constant_target(spark):
    single_row_fit = fit(frame(spark, [make_listing()]))
    assert (
        single_row_fit.model.intercept,
        single_row_fit.mse,
        single_row_fit.r2_score,
    ) == (400_000, 0, None)
    assert {
        row.weight
        for row in single_row_fit.model.terms(spark)
        .where("term != 'intercept'")
        .collect()
    } == {0}
    constant_fit = fit(
        frame(
            spark,
            [make_listing(row_id=i, year=2000 + i, fuel="AB"[i % 2]) for i in range(5)],
        )
    )
    assert (constant_fit.model.intercept, constant_fit.mse, constant_fit.r2_score) == (
        400_000,
        0,
        1,
    )


def test_median_is_stored_exactly_but_truncated_for_imputation(spark):
    rows = [
        make_listing(row_id=0, engine="1909 CC"),
        make_listing(row_id=1, engine="1910 CC"),
        make_listing(row_id=2, engine=None),
    ]
    preparation = fit(frame(spark, rows)).model.preparation
    assert (
        preparation.medians["engine"],
        preparation.means["engine"],
    ) == pytest.approx((1909.5, 1909 + 1 / 3))


@pytest.mark.parametrize(
    "rows", [[make_listing(seats=None), make_listing(row_id=1, fuel=None)], []]
)
def test_empty_column_error_includes_column_name(spark, rows):
    with pytest.raises(ColumnValuesError, match="'seats'"):
        fit(frame(spark, rows))


@pytest.mark.parametrize(
    ("row", "named"),
    [
        (
            {name: value for name, value in make_listing().items() if name != "torque"},
            "torque",
        ),
        (
            {name: value for name, value in make_listing().items() if name != "owner"},
            "owner",
        ),
        (make_listing(year="2015"), "year"),
        (make_listing(selling_price="dear"), "selling_price"),
        (make_listing(listed=date(2024, 1, 1)), "listed"),
    ],
)
def test_schema_error_names_missing_or_invalid_column(spark, row, named):
    with pytest.raises(SchemaError, match=f"'{named}'"):
        fit(frame(spark, [row], None))
