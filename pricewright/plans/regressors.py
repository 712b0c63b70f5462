"""Queries that train alternative regressors on the same features as the ridge model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.cars import BOOT_SPACE, CARS
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.search import search
from pricewright.jobs.training import save_fit, train, train_configurations
from pricewright.models.comparables import Comparables
from pricewright.models.store import ModelStore
from pricewright.models.training_set import training_set
from pricewright.plans.shared import literal_count_column
from pricewright.regressors import Quantile, expand_param_grid, regressor_from
from pricewright.sources.run_log import Run, get_run_parameter
from pricewright.sources.scratch import scratch_path
from pricewright.sources.tables import read_table, union_all

ELASTIC_NET = {"model": "elastic_net", "l1": 2000, "l2": 0.005}
HUBER = {"model": "huber", "threshold": 100_000, "alpha": 506}
GAMMA = {"model": "gamma", "l2": 0.0005}
QUANTILES = {"model": "quantile", "percentile": [10, 50, 90]}
RANDOM_FOREST = {"model": "random_forest", "trees": 30}
BOOSTED_TREES = {"model": "boosted_trees", "trees": 20}
SEARCH_SPACE = [
    {"model": "ridge", "alpha": [1, 506, 10_000]},
    {"model": "elastic_net", "l1": [200, 2000]},
    HUBER,
    GAMMA,
    {"model": "random_forest", "trees": 10, "max_depth": 6},
]


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse elastic net model, which shrinks the weights of weak features to exactly 0."""
    return _weights(_train_model_store(spark, data_dir, ELASTIC_NET)).drop(
        "training_rows"
    )


def fit_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression model, which is robust to outliers such as mistyped or placeholder prices."""
    return _weights(_train_model_store(spark, data_dir, HUBER)).drop("training_rows")


def fit_gamma_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiplicative gamma regression model, whose predictions are always positive."""
    return _weights(_train_model_store(spark, data_dir, GAMMA))


def fit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear quantile regression models for the 10th, 50th and 90th price percentiles."""
    state = StateFolder(spark, scratch_path(spark, "state"))
    regressors = expand_param_grid([QUANTILES])
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        versions = [
            save_fit(state, *pair)
            for pair in zip(regressors, Quantile.fit_together(regressors, train_set))
        ]
    weights_df = union_all(
        _weights(state.models, version).withColumn(
            "percentile", F.lit(regressor.percentile)
        )
        for regressor, version in zip(regressors, versions)
    )
    return weights_df.select("percentile", "term", "weight", "objective")


def train_wide_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train elastic net, Huber and gamma models on `dealer_stock`, one-hot encoding every dealer and town."""
    stock_df = read_table(spark, data_dir, "dealer_stock")
    state_dir = scratch_path(spark, "state")
    configs = [
        (settings["model"], settings) for settings in (ELASTIC_NET, HUBER, GAMMA)
    ]
    train_configurations(
        stock_df,
        configs,
        state_dir,
        Run("wide", "Wide regressors"),
        CARS.extended([BOOT_SPACE]),
    )
    store = StateFolder(spark, state_dir).models
    return union_all(
        _weights(store, version).select(
            F.lit(store.notes(version)["params"]["model"]).alias("regressor"), "*"
        )
        for version in store.versions()
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and score the test listings."""
    return _predict_test_prices(spark, data_dir, RANDOM_FOREST)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score the test listings."""
    return _predict_test_prices(spark, data_dir, BOOSTED_TREES)


def price_by_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test listing's five nearest training neighbours, with their mean price as the prediction."""
    model_dir = scratch_path(spark, "comparables")
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        Comparables(spark, model_dir).train(train_set)
    return Comparables(spark, model_dir).nearest(
        read_table(spark, data_dir, "cars_test"), count=5
    )


def search_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-fold grid search over regressors, save the best as the live model, and return the logged trials."""
    state_dir = scratch_path(spark, "state")
    train_df = read_table(spark, data_dir, "cars_train")
    search(
        train_df,
        expand_param_grid(SEARCH_SPACE),
        state_dir,
        folds=3,
        run=Run("trial", "Regressor search"),
    )
    return (
        StateFolder(spark, state_dir)
        .runs.read()
        .select(
            "run_id",
            get_run_parameter("model").alias("regressor"),
            F.to_json(F.map_from_entries("params")).alias("settings"),
            F.col("r2_score").alias("mean_r2"),
            F.col("mse").alias("mean_mse"),
            F.col("model_version").isNotNull().alias("is_best"),
        )
    )


def _train_model_store(
    spark: SparkSession, data_dir: str, settings: dict, run: Run | None = None
) -> ModelStore:
    state_dir = scratch_path(spark, "state")
    train(
        read_table(spark, data_dir, "cars_train"),
        state_dir,
        CARS,
        regressor_from(settings),
        run,
        on_refusal="skip",
    )
    return StateFolder(spark, state_dir).models


def _weights(store: ModelStore, version: int | None = None) -> DataFrame:
    metadata = store.notes(version)
    row_count = literal_count_column("training_rows", metadata["training_rows"])
    objective = F.lit(metadata["objective"])
    return (
        store.load(version)
        .terms(store.spark)
        .select("term", "weight", row_count, objective.alias("objective"))
    )


def _predict_test_prices(
    spark: SparkSession, data_dir: str, settings: dict
) -> DataFrame:
    model = _train_model_store(
        spark, data_dir, settings, Run(settings["model"], "Tree models")
    ).load()
    return model.priced(read_table(spark, data_dir, "cars_test")).select(
        "row_id", "selling_price", "prediction"
    )
