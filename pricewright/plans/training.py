"""Queries that train ridge models, log training runs and score data."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis.pricing import compute_price_changes
from pricewright.analysis.runs import get_best_runs
from pricewright.cars import BOOT_SPACE, CAR_COLUMNS, CARS
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.promotion import retrain
from pricewright.jobs.scoring import score
from pricewright.jobs.training import save_fit, train, train_configurations
from pricewright.layout import Layout
from pricewright.models.per_group import GroupModels
from pricewright.models.training_set import persist_training_set
from pricewright.operators.dedup import union_in_order
from pricewright.plans.shared import (
    COMMIT,
    EXPERIMENT,
    literal_count_column,
    train_and_reload_price_model,
)
from pricewright.regressors.linear import DEFAULT_ALPHA, LeastSquares, Ridge
from pricewright.sources.run_log import Run, get_run_parameter
from pricewright.sources.scratch import scratch_path
from pricewright.sources.tables import read_table, create_local_table

# Minimum number of training rows required to fit a per-dealer model.
MIN_DEALER_ROWS = 10


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the standard ridge model on `cars_train`, and return its saved statistics and weights."""
    state_dir = scratch_path(spark, "state")
    train(read_table(spark, data_dir, "cars_train"), state_dir)
    return StateFolder(spark, state_dir).models.load().terms(spark)


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test listing with the saved model, returning a predicted price or a rejection reason."""
    state_dir = scratch_path(spark, "state")
    train(read_table(spark, data_dir, "cars_train"), state_dir, on_refusal="skip")
    report = score(
        read_table(spark, data_dir, "cars_test"),
        state_dir,
        scratch_path(spark, "output"),
    )
    return report.output.predictions.read()


def record_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a new training run to the existing run log and return the updated log."""
    state_dir = scratch_path(spark, "state")
    run_log = StateFolder(spark, state_dir).runs
    run_log.adopt(read_table(spark, data_dir, "training_runs"))
    run = Run(run_id="current", experiment=EXPERIMENT, commit_id=COMMIT)
    train(
        read_table(spark, data_dir, "cars_train"), state_dir, run=run, on_refusal="skip"
    )
    metrics = [F.nanvl(name, F.lit(None)).alias(name) for name in ("r2_score", "mse")]
    return run_log.read().select(
        "run_id",
        "experiment",
        "commit_id",
        get_run_parameter("alpha").alias("alpha"),
        *metrics
    )


def train_configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log a model for each row of `model_configs`, flagging invalid configurations."""
    state_dir = scratch_path(spark, "state")
    run = Run("config", EXPERIMENT)
    configs_df = read_table(spark, data_dir, "model_configs")
    config_settings = (
        (config.config_id, _config_to_settings(config))
        for config in configs_df.toLocalIterator()
    )
    train_configurations(
        read_table(spark, data_dir, "cars_train"), config_settings, state_dir, run
    )

    runs_df = StateFolder(spark, state_dir).runs.read()
    runs_df = runs_df.withColumn(
        "penalty", F.coalesce(get_run_parameter("alpha").cast("double"), F.lit(0.0))
    )
    joined_df = configs_df.join(
        runs_df,
        F.col("run_id") == F.concat_ws("-", F.lit(run.run_id), "config_id"),
        "left",
    )
    status = F.when(F.col("run_id").isNull(), "invalid").otherwise("ok")
    return joined_df.select(
        "config_id", status.alias("status"), "penalty", "mse", "r2_score"
    )


def train_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on dealer stock, inferring the roles of extra columns from their data types, and return the weights."""
    layout = CARS.extended(units=[BOOT_SPACE], dropped=["dealer", "town"])
    return _fit_stock_weights(spark, data_dir, layout, Ridge()).drop("objective")


def train_wide_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on dealer stock with one-hot encoded dealer and town columns, and return the weights."""
    return _fit_stock_weights(
        spark, data_dir, CARS.extended([BOOT_SPACE]), Ridge(tolerance=1e-6)
    )


def train_and_score_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the retail price of every `part`, running the same pipeline on a table without car columns."""
    parts_df = read_table(spark, data_dir, "part")
    state = StateFolder(spark, scratch_path(spark, "state"))
    regressor = Ridge()
    training_set = persist_training_set(
        parts_df, Layout(order="p_partkey", target="p_retailprice", dropped=("p_name",))
    )
    state.models.promote(save_fit(state, regressor, regressor.fit(training_set)))
    training_keys_df = training_set.rows.select(
        "p_partkey", F.lit(True).alias("trained_on")
    )
    scored_df = (
        state.models.load().score(parts_df).join(training_keys_df, "p_partkey", "left")
    )
    return scored_df.fillna(False, "trained_on").select(
        "p_partkey", "trained_on", "prediction"
    )


def model_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a separate model for every dealer, and return a summary of each."""
    return (
        _train_dealer_models(spark, data_dir)
        .read()
        .select(
            F.col("group").alias("dealer"),
            "training_rows",
            "features",
            "intercept",
            F.col("weights")["year"].alias("year_weight"),
            "mse",
            "r2_score",
        )
    )


def score_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing with its dealer's saved model, returning a predicted price or a rejection reason."""
    return _train_dealer_models(spark, data_dir).score(
        read_table(spark, data_dir, "dealer_stock")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on private listings, dealer stock and their union, promoting each version only if it lowers test MSE."""
    columns = [CARS.order, *CAR_COLUMNS]
    state_dir = scratch_path(spark, "state")
    listings_df, stock_df = (
        read_table(spark, data_dir, name).select(*columns)
        for name in ("cars_train", "dealer_stock")
    )
    training_dfs = [
        listings_df,
        stock_df,
        union_in_order([listings_df, stock_df], CARS.order),
    ]
    candidates = retrain(
        training_dfs, read_table(spark, data_dir, "cars_test"), state_dir
    )
    schema = "version int, training_rows bigint, evaluated_rows bigint, mse double, promoted boolean"
    live_version = StateFolder(spark, state_dir).models.live_version()
    return create_local_table(spark, candidates, schema).withColumn(
        "is_live", F.col("version") == live_version
    )


def preview_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test set predictions from the live model and a candidate trained on dealer stock, by fuel type."""
    stock_df = read_table(spark, data_dir, "dealer_stock").select(
        CARS.order, *CAR_COLUMNS
    )
    candidate_model = train(
        stock_df, scratch_path(spark, "state"), on_refusal="skip"
    ).model
    live_model = train_and_reload_price_model(spark, data_dir)
    listings_df = read_table(spark, data_dir, "cars_test")
    return compute_price_changes(
        listings_df, live_model, candidate_model, key="fuel", large_change=0.1
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best logged run of each experiment, with its penalty and commit."""
    return get_best_runs(read_table(spark, data_dir, "training_runs"))


def _config_to_settings(config: Row) -> dict:
    """Convert a config row to regressor settings, omitting nulls so that defaults apply.

    The table has columns for ridge and least squares only.
    """
    settings = {
        "model": (
            config.regressor
            if config.regressor in (Ridge.name, LeastSquares.name)
            else None
        ),
        "alpha": config.alpha if config.regressor == Ridge.name else None,
        "fit_intercept": config.fit_intercept,
    }
    return {name: value for name, value in settings.items() if value is not None}


def _fit_stock_weights(
    spark: SparkSession, data_dir: str, layout: Layout, regressor: Ridge
) -> DataFrame:
    state_dir = scratch_path(spark, "state")
    fit = train(
        read_table(spark, data_dir, "dealer_stock"), state_dir, layout, regressor
    )
    terms_df = StateFolder(spark, state_dir).models.load().terms(spark)
    row_count = literal_count_column("training_rows", fit.rows)
    objective = F.lit(fit.objective).alias("objective")
    return terms_df.select("term", "weight", row_count, objective)


def _train_dealer_models(spark: SparkSession, data_dir: str) -> GroupModels:
    stock_df = read_table(spark, data_dir, "dealer_stock").select(
        CARS.order, "dealer", *CAR_COLUMNS
    )
    models = GroupModels(spark, scratch_path(spark, "dealers"))
    return models.train(stock_df, "dealer", CARS, DEFAULT_ALPHA, MIN_DEALER_ROWS)
