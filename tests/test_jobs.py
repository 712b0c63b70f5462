"""Tests for the batch jobs: persisted output, input validation and failure recovery."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewright import (
    CARS,
    Gamma,
    Huber,
    MLlib,
    Ridge,
    Run,
    StateFolder,
    score,
    score_exports,
    train,
)
from pricewright.cars import CAR_COLUMNS
from pricewright.errors import (
    ColumnValuesError,
    NotConvergedError,
    RejectedRowError,
    SchemaError,
    StateError,
)
from pricewright.jobs.feature_table import FeatureTable
from pricewright.jobs.promotion import retrain
from pricewright.jobs.search import search
from pricewright.jobs.training import train_configurations, train_from_exports
from pricewright.jobs.training_table import TrainingTable
from pricewright.models.store import ModelStore
from pricewright.operators.screening import IS_MALFORMED_LINE
from pricewright.sources import files
from pricewright.sources.run_log import RunLog
from pricewright.sources.stored import CommitLog
from tests import by_hand, made_up
from tests.made_up import make_listing, frame
from tests.stopping import InjectedFailure, stopping_at


@pytest.fixture(scope="module")
def listings(spark):
    return frame(spark, made_up.generate_listings(200))


@pytest.fixture(scope="module")
def state_dir(listings, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("state"))
    train(listings, path)
    return path


def test_rejected_rows_are_quarantined_and_counted(spark, tmp_path):
    df = frame(
        spark,
        [
            make_listing(),
            make_listing(row_id=1),
            make_listing(row_id=2, engine="big", fuel=None),
            make_listing(row_id=3, owner=None),
        ],
    )
    train(df, str(tmp_path), run=Run("run", "experiment", "commit"))
    state = StateFolder(spark, str(tmp_path))
    assert sorted(
        state.rejected_rows.read()
        .select("row.row_id", "reason", "column_name", "row.engine")
        .collect()
    ) == [
        (2, "malformed_measurement", "engine", "big"),
        (3, "missing_category", "owner", "1197 CC"),
    ]
    count_columns = [
        "input_rows",
        "input_columns",
        "duplicate_rows",
        "rejected_rows",
        "training_rows",
    ]
    runs_df = state.runs.read().select("experiment", "commit_id", *count_columns)
    assert runs_df.collect() == [("experiment", "commit", 4, 12, 1, 2, 1)]


def test_jobs_raise_on_rejected_rows_in_stop_mode(
    spark, state_dir, exports_dir, tmp_path
):
    with pytest.raises(
        RejectedRowError, match="malformed_measurement in column 'mileage'"
    ):
        train(
            frame(spark, [make_listing(), make_listing(row_id=1, mileage="12 mpg")]),
            str(tmp_path),
            on_refusal="stop",
        )
    with pytest.raises(RejectedRowError, match="unseen_level in column 'fuel'"):
        score(
            frame(spark, [make_listing(fuel="Steam")]),
            state_dir,
            str(tmp_path),
            on_refusal="stop",
        )
    with pytest.raises(RejectedRowError, match="malformed_line.*a.csv"):
        train_from_exports(
            spark, exports_dir, str(tmp_path), Run("run"), on_refusal="stop"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["exports"]


@pytest.mark.parametrize(
    "step", [(ModelStore, "save"), (RunLog, "record"), (ModelStore, "promote")]
)
def test_interrupted_run_keeps_previous_model_and_retry_logs_once(
    spark, listings, state_dir, tmp_path, step
):
    state = StateFolder(spark, str(tmp_path))
    previous_model = StateFolder(spark, state_dir).models.load()
    state.models.publish(previous_model)
    with stopping_at(*step), pytest.raises(InjectedFailure):
        train(listings.limit(50), str(tmp_path), run=Run("run"))
    assert state.models.load() == previous_model

    fit = train(listings.limit(50), str(tmp_path), run=Run("run"))
    assert (
        StateFolder(spark.newSession(), str(tmp_path)).models.load()
        == fit.model
        != previous_model
    )
    assert state.runs.read().select("run_id", "model_version").collect() == [
        ("run", state.models.live_version())
    ]


def test_predictions_are_batch_independent_and_rerun_overwrites_output(
    spark, listings, state_dir, tmp_path
):
    report = score(listings, state_dir, str(tmp_path))
    predictions_by_id = {
        row.row_id: row for row in report.output.predictions.read().collect()
    }
    assert (report.input_rows, report.input_columns) == (200, 12)
    assert report.refused_rows == report.output.quarantine.read().count() > 0

    subset_df = listings.where("row_id < 0").select(*reversed(CARS.features), "row_id")
    subset_predictions = (
        score(subset_df, state_dir, str(tmp_path)).output.predictions.read().collect()
    )
    assert sorted(subset_predictions) == sorted(
        row for row_id, row in predictions_by_id.items() if row_id < 0
    )


@pytest.mark.parametrize(
    "regressor", [Ridge(), MLlib("LinearRegression", {"regParam": 0.1})]
)
def test_scoring_reports_first_matching_rejection_reason(
    spark, listings, tmp_path, regressor
):
    train(listings, str(tmp_path), regressor=regressor)
    rows = [
        make_listing(),
        make_listing(fuel="Steam"),
        make_listing(fuel="Steam", owner=None),
        make_listing(owner=None, max_power="1 PS"),
    ]
    scored_df = (
        StateFolder(spark, str(tmp_path)).models.load().score(frame(spark, rows))
    )
    assert scored_df.select(
        F.col("prediction").isNull(), "reason", "faulty_column"
    ).collect() == [
        (False, None, None),
        (True, "unseen_level", "fuel"),
        (True, "missing_category", "owner"),
        (True, "malformed_measurement", "max_power"),
    ]


def test_scoring_requires_complete_state_and_all_features(
    spark, listings, state_dir, tmp_path
):
    with pytest.raises(SchemaError, match="'seats'"):
        score(listings.drop("seats"), state_dir, str(tmp_path))
    with pytest.raises(StateError, match="no live model"):
        score(listings, str(tmp_path), str(tmp_path))
    StateFolder(spark, str(tmp_path)).models.publish(
        StateFolder(spark, state_dir).models.load_preparation()
    )
    with pytest.raises(StateError, match="incomplete"):
        score(listings, str(tmp_path), str(tmp_path))


def test_score_exports_writes_csv_with_header(spark, state_dir, exports_dir, tmp_path):
    output = score_exports(
        spark, exports_dir, state_dir, str(tmp_path / "output")
    ).output
    part_files = [
        path.read_text().splitlines()
        for path in (tmp_path / "output/predictions").glob("*.csv")
    ]
    assert {lines[0] for lines in part_files} == {"row_id,prediction"}
    assert sorted(
        int(line.split(",")[0]) for lines in part_files for line in lines[1:]
    ) == list(range(104))
    malformed_df = (
        output.quarantine.read()
        .where("reason = 'malformed_line'")
        .select("row.file_name", "row.row_no")
    )
    assert sorted(malformed_df.collect()) == [("a.csv", 5), ("a.csv", 7), ("a.csv", 8)]


def test_score_exports_is_idempotent_across_reruns_and_restarts(
    spark, state_dir, exports_dir, tmp_path
):
    def score_and_read_ids() -> list[int]:
        score_exports(spark, exports_dir, state_dir, str(tmp_path / "output"))
        predictions_df = spark.read.csv(f"{tmp_path}/output/predictions", header=True)
        return sorted(int(row.row_id) for row in predictions_df.collect())

    assert score_and_read_ids() == score_and_read_ids() == list(range(104))
    # The first two renames are for the quarantine. The fourth replaces the old predictions with the new ones.
    with stopping_at(files, "rename", call=4), pytest.raises(InjectedFailure):
        score_and_read_ids()
    assert score_and_read_ids() == list(range(104))


def test_scoring_does_not_overwrite_user_created_directory(
    spark, listings, state_dir, tmp_path
):
    (tmp_path / "predictions").mkdir()
    with pytest.raises(StateError, match="not written by this job"):
        score(listings, state_dir, str(tmp_path))


def test_export_jobs_report_input_shape_with_missing_and_excluded_columns(
    spark, tmp_path
):
    listings_pdf = pd.DataFrame([make_listing(year=2000 + i) for i in range(5)]).drop(
        columns=["row_id", "torque"]
    )
    (tmp_path / "train").mkdir()
    listings_pdf.to_csv(tmp_path / "train/a.csv", index=False)
    listings_pdf.drop(columns="name").assign(photos=3).to_csv(
        tmp_path / "train/b.csv", index=False
    )
    train_from_exports(
        spark,
        str(tmp_path / "train"),
        str(tmp_path / "state"),
        Run("run", commit_id="tag"),
    )
    logged_run = StateFolder(spark, str(tmp_path / "state")).runs.read().first()
    assert (logged_run.input_rows, logged_run.input_columns, logged_run.commit_id) == (
        10,
        11,
        "tag",
    )
    assert sorted(logged_run.left_out_columns) == ["name", "photos"]

    listings_pdf.drop(columns=["year", "max_power"]).to_csv(
        tmp_path / "new.csv", index=False
    )
    report = score_exports(
        spark,
        str(tmp_path / "new.csv"),
        str(tmp_path / "state"),
        str(tmp_path / "output"),
        "stop",
    )
    assert (report.input_rows, report.input_columns, report.absent_columns) == (
        5,
        9,
        {"year": 1, "max_power": 1},
    )


def test_unconverged_model_is_promoted_only_when_explicitly_accepted(
    spark, listings, tmp_path
):
    models = StateFolder(spark, str(tmp_path)).models
    with pytest.raises(NotConvergedError, match="version 1"):
        train(listings, str(tmp_path), regressor=Huber(max_iterations=1))
    assert (models.live_version(), models.notes(1)["converged"]) == (None, False)
    train(
        listings,
        str(tmp_path),
        regressor=Huber(max_iterations=1),
        accept_unconverged=True,
    )
    assert models.live_version() == 2


def test_malformed_lines_are_rejected_individually_with_raw_text(
    spark, exports_dir, tmp_path
):
    train_from_exports(spark, exports_dir, str(tmp_path), Run("run"))
    malformed_df = (
        StateFolder(spark, str(tmp_path))
        .rejected_rows.read()
        .where("reason = 'malformed_line'")
    )
    lines = (
        malformed_df.select("column_name", f"row.{IS_MALFORMED_LINE}.*")
        .sort("row_no")
        .collect()
    )
    assert [line[:3] for line in lines] == [
        (None, "a.csv", 5),
        (None, "a.csv", 7),
        (None, "a.csv", 8),
    ]
    assert lines[0].line_text == ",".join(CAR_COLUMNS)


def test_extra_csv_columns_are_used_in_training_and_scoring(spark, tmp_path):
    rows = [
        make_listing(
            row_id=i,
            year=2000 + i,
            selling_price=1000 * i * i,
            seller="AB"[i % 2],
            checked=i % 3 == 0,
        )
        for i in range(12)
    ]
    pd.DataFrame(rows).to_csv(tmp_path / "cars.csv", index=False)
    fit = train_from_exports(
        spark, str(tmp_path / "cars.csv"), str(tmp_path / "state"), Run("run")
    )
    layout = fit.model.preparation.layout
    assert (layout.categorical[-1], layout.flags) == ("seller", ("checked",))

    report = score_exports(
        spark,
        str(tmp_path / "cars.csv"),
        str(tmp_path / "state"),
        str(tmp_path / "output"),
    )
    predictions = [
        row.prediction
        for row in report.output.predictions.read().sort("row_id").collect()
    ]
    problem = by_hand.build_problem(rows, layout)
    assert predictions == pytest.approx(problem.features @ problem.ridge(506))


def test_runs_on_identical_values_share_data_id(spark, listings, tmp_path):
    inputs = {
        "original": listings,
        "renumbered copies": listings.withColumn(
            "row_id", F.explode(F.expr("array(2 * row_id, 2 * row_id + 1)"))
        ),
        "one row less": listings.where("row_id != -100"),
    }
    for name, df in inputs.items():
        train(df, str(tmp_path), run=Run(name), on_refusal="skip")
    data_ids = dict(
        StateFolder(spark, str(tmp_path))
        .runs.read()
        .select("run_id", "data_id")
        .collect()
    )
    assert (
        data_ids["original"]
        == data_ids["renumbered copies"]
        != data_ids["one row less"]
    )


def test_restart_trains_remaining_configurations(spark, listings, tmp_path):
    configurations = [
        (name, {"model": "ridge", "alpha": alpha})
        for name, alpha in zip("abcd", (1, -1, 10, 100))
    ]
    with stopping_at(ModelStore, "save", call=3), pytest.raises(InjectedFailure):
        train_configurations(listings, configurations, str(tmp_path), Run("run"))
    assert list(
        train_configurations(listings, configurations, str(tmp_path), Run("run"))
    ) == ["b"]
    state = StateFolder(spark, str(tmp_path))
    runs_df = state.runs.read().select("run_id", "model_version")
    assert sorted(runs_df.collect()) == [("run-a", 1), ("run-c", 2), ("run-d", 3)]
    assert len(state.models.versions()) == 3


def test_retrain_promotes_only_versions_with_lower_mse(spark, tmp_path):
    def make_priced_df(price: int):
        return frame(
            spark,
            [
                make_listing(row_id=i, year=2000 + i, selling_price=price)
                for i in range(3)
            ],
        )

    models = StateFolder(spark, str(tmp_path)).models
    train(make_priced_df(300), str(tmp_path))
    candidates = retrain(
        [make_priced_df(100), make_priced_df(450), make_priced_df(450)],
        make_priced_df(400),
        str(tmp_path),
    )
    outcomes = [
        (candidate.version, candidate.mse, candidate.promoted)
        for candidate in candidates
    ]
    assert outcomes == [(2, 300**2, False), (3, 50**2, True), (4, 50**2, False)]
    assert (models.load().intercept, models.load(1).intercept) == (450, 300)


def test_rounding_error_does_not_promote_version_trained_on_same_rows(
    spark, listings, tmp_path
):
    candidates = retrain(
        [listings.repartition(num_partitions) for num_partitions in (1, 3, 7)],
        listings,
        str(tmp_path),
    )
    assert [candidate.promoted for candidate in candidates] == [True, False, False]
    assert len({candidate.mse for candidate in candidates}) == 1


def test_search_does_not_select_trial_with_failed_fold(spark, tmp_path):
    # Only the rows of the first fold have a positive price, so gamma cannot be fitted without them.
    df = frame(
        spark,
        [
            make_listing(row_id=i, year=2000 + i, selling_price=(i + 1) * (-1) ** i)
            for i in range(12)
        ],
    )
    trials = search(df, [Gamma(), Huber()], str(tmp_path), folds=2)
    assert [(trial.has_failed, trial.is_best) for trial in trials] == [
        (True, False),
        (False, True),
    ]
    with pytest.raises(ColumnValuesError, match="no regressor"):
        search(df, [Gamma()], str(tmp_path), folds=2)


def test_search_refits_best_regressor_on_all_rows(spark, listings, tmp_path):
    trials = search(
        listings, [Ridge(alpha=1), Ridge(alpha=1e4)], str(tmp_path), folds=3
    )
    (best_regressor,) = (trial.regressor for trial in trials if trial.is_best)
    problem = by_hand.build_problem(made_up.generate_listings(200))
    terms = StateFolder(spark, str(tmp_path)).models.load().terms(spark).collect()
    assert problem.coefficients(terms) == pytest.approx(
        problem.ridge(best_regressor.alpha)
    )


def test_search_continues_when_regressor_is_incompatible_with_data(
    spark, listings, tmp_path
):
    negative_prices_df = listings.withColumn("selling_price", -F.col("selling_price"))
    search(
        negative_prices_df, [Gamma(), Ridge()], str(tmp_path), folds=2, run=Run("run")
    )
    runs_df = (
        StateFolder(spark, str(tmp_path))
        .runs.read()
        .select("run_id", F.isnull("mse"), "model_version")
    )
    assert sorted(runs_df.collect()) == [("run-1", True, None), ("run-2", False, 1)]


def test_interrupted_merge_can_be_retried(spark, tmp_path):
    table = TrainingTable(spark, str(tmp_path))
    table.merge(
        frame(spark, [make_listing(row_id=9, selling_price=None, seats=None)]), "first"
    )
    batch_df = frame(
        spark,
        [
            make_listing(seats=float("nan")),
            make_listing(row_id=5, year=1999),
            make_listing(row_id=4, year=1999, selling_price=7),
        ],
    )
    with stopping_at(CommitLog, "append"), pytest.raises(InjectedFailure):
        table.merge(batch_df, "second")
    assert table.read().count() == 1
    assert [table.merge(batch_df, "second"), table.merge(batch_df, "second")] == [1, 0]
    merged_df = table.read().select("new_row_id", "source", "row_id", "selling_price")
    assert sorted(merged_df.collect()) == [(0, "first", 9, None), (1, "second", 4, 7)]
    with pytest.raises(SchemaError, match="torque"):
        table.merge(batch_df.drop("torque"), "third")


def test_feature_table_lists_feature_names_in_order(spark, listings, tmp_path):
    table = FeatureTable(spark, str(tmp_path))
    table.write(listings)
    names = [row.term for row in table.names().sort("feature_index").collect()]
    assert names == by_hand.build_problem(made_up.generate_listings(200)).terms[1:]
    assert len(table.read().first().features) == table.preparation().width == len(names)
