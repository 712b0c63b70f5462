"""Tests for the CLI and configuration loading."""

import json
from pathlib import Path

import pytest

from pricewright import CARS, Huber, Ridge, cli, commands
from pricewright.config import Config
from pricewright.errors import SettingsError
from pricewright.plans import cleaning_sql, streams_sql
from pricewright.plans.catalog import QUERIES
from tests.comparing import assert_same_rows, run_sql

CONFIG_DIR = Path(__file__).parents[1] / "configs"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> dict:
        assert cli.main(list(map(str, args))) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture(scope="module")
def state_dir(spark, sample_dir, tmp_path_factory) -> str:
    state_path = str(tmp_path_factory.mktemp("state"))
    cli.main(
        [
            "train",
            "--input",
            f"{sample_dir}/cars_train.parquet",
            "--format",
            "parquet",
            "--state",
            state_path,
        ]
    )
    return state_path


def test_overrides_take_precedence_over_config_file():
    config = Config.load(
        CONFIG_DIR / "cars.toml",
        ["regressor.model=huber", "regressor.alpha=1e2", "experiment=a b"],
    )
    assert (config.regressor, config.experiment, config.layout) == (
        Huber(alpha=100),
        "a b",
        CARS,
    )
    assert config.search[:2] == (Ridge(alpha=1), Ridge(alpha=100))
    assert Config.load() == Config()


@pytest.mark.parametrize(
    "override", ["alpha=1", "regressor.alpha", "search.alpha=1", "layout.order=id"]
)
def test_rejects_invalid_override(override):
    with pytest.raises(SettingsError):
        Config.load(CONFIG_DIR / "cars.toml", [override])


def test_train_score_and_rollback(run, exports_dir, sample_dir, tmp_path):
    state_args = ["--state", str(tmp_path / "state")]
    assert (
        run(
            "train",
            "--input",
            exports_dir,
            "--config",
            CONFIG_DIR / "cars.toml",
            *state_args,
        )["params"]["alpha"]
        == "506"
    )
    parts_args = [
        "--input",
        f"{sample_dir}/part.parquet",
        "--format",
        "parquet",
        *state_args,
    ]
    assert (
        run("train", *parts_args, "--config", CONFIG_DIR / "parts.toml")["version"] == 2
    )
    assert (
        run("score", *parts_args, "--output", tmp_path / "parts")["refused_rows"] == 0
    )
    assert run("promote", "--version", 1, *state_args)["params"]["model"] == "ridge"
    assert (
        run(
            "score", "--input", exports_dir, "--output", tmp_path / "cars", *state_args
        )["input_rows"]
        == 104
    )
    assert cli.main(["promote", "--version", "3", *state_args]) == 1
    models = run("models", *state_args)
    assert (models["live"], list(models["versions"])) == (1, ["1", "2"])


def test_hyperparameter_search_on_csv_exports(run, exports_dir, tmp_path):
    search_space = 'search=[{model = "ridge", alpha = [1, 1e9]}]'
    best_model = run(
        "search",
        "--input",
        exports_dir,
        "--state",
        tmp_path / "state",
        "--folds",
        2,
        "--set",
        search_space,
    )
    assert (best_model["version"], best_model["params"]["model"]) == (1, "ridge")


def test_every_query_is_documented():
    query_docs = (CONFIG_DIR.parent / "docs/queries.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []


def test_query_command_writes_parquet(spark, run, sample_dir, tmp_path):
    output_path = run(
        "query", "dedup_exact", "--data", sample_dir, "--output", tmp_path / "result"
    )["output"]
    assert_same_rows(
        spark.read.parquet(output_path).toArrow(),
        run_sql(cleaning_sql.DEDUP_EXACT, sample_dir),
    )


@pytest.mark.parametrize("job", commands.STREAM_JOBS)
def test_stream_processes_backlog_and_writes_snapshot(
    spark, run, sample_dir, exports_dir, state_dir, tmp_path, job
):
    feed_path = f"{sample_dir}/listing_feed.parquet"
    input_path, reference_sql = {
        "prices": (feed_path, streams_sql.STREAM_SCORE_FEED),
        "current-prices": (feed_path, streams_sql.STREAM_CURRENT_PRICES),
        "health": (feed_path, streams_sql.STREAM_INPUT_HEALTH),
        "drift": (feed_path, streams_sql.STREAM_FEATURE_DRIFT),
        "new-levels": (feed_path, streams_sql.STREAM_NEW_LEVELS),
        "adverts": (feed_path, streams_sql.STREAM_DEDUP_KEEP_FIRST),
        "sales": (feed_path, streams_sql.STREAM_MATCH_SALES),
        "refit": (f"{sample_dir}/dealer_stock.parquet", streams_sql.STREAM_REFIT_MODEL),
        "exports": (
            exports_dir,
            "SELECT 'a.csv' AS file_name, range AS row_no FROM range(104)",
        ),
    }[job]
    extra_args = [
        "--sales",
        f"{sample_dir}/sale_reports.parquet",
        "--training",
        f"{sample_dir}/cars_train.parquet",
    ]
    dir_args = [
        "--state",
        state_dir,
        "--output",
        tmp_path / "job",
        "--snapshot",
        tmp_path / "snapshot",
    ]
    snapshot_df = spark.read.parquet(
        run("stream", job, "--input", input_path, *extra_args, *dir_args)["snapshot"]
    )
    expected = run_sql(reference_sql, sample_dir)
    assert_same_rows(snapshot_df.select(*expected.column_names).toArrow(), expected)


def test_stream_reports_missing_required_option(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["stream", "prices", "--input", str(tmp_path), "--output", str(tmp_path)]
        )
        == 1
    )
    assert "needs --state" in capsys.readouterr().err
