"""Queries that refit the price model to tune regularisation and evaluate its features and training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis import influence, refits
from pricewright.analysis.sales import build_sales_training_rows
from pricewright.cars import CARS, FEED_SCHEMA, SALE_SCHEMA
from pricewright.jobs.search import search
from pricewright.models.training_set import persist_training_set, training_set
from pricewright.regressors.linear import DEFAULT_ALPHA, Ridge
from pricewright.sources.scratch import materialized, scratch_path
from pricewright.sources.tables import read_table, create_local_table

CANDIDATE_ALPHAS = (1, 10, 100, 506, 1000, 10_000, 100_000)
PATH_ALPHAS = (*CANDIDATE_ALPHAS, 1_000_000, 10_000_000)
TRAINING_PERCENTS = (5, 10, 25, 50, 100)


def cross_validate_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation metrics per alpha and fold. Refit the best model on all rows and save it."""
    candidates = [Ridge(alpha) for alpha in CANDIDATE_ALPHAS]
    trials = search(
        read_table(spark, data_dir, "cars_train"),
        candidates,
        scratch_path(spark, "state"),
        folds=5,
    )
    return create_local_table(
        spark,
        [
            (
                alpha,
                fold,
                metrics.row_count,
                metrics.mse,
                metrics.r2_score,
                trial.mean("r2_score"),
                trial.is_best,
            )
            for alpha, trial in zip(CANDIDATE_ALPHAS, trials)
            for fold, metrics in enumerate(trial.folds)
        ],
        "alpha bigint, fold int, evaluated_rows bigint, mse double, r2_score double, mean_r2 double, is_best boolean",
    )


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge regularisation path: the model weights at each alpha."""
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        return refits.compute_regularisation_path(train_set, PATH_ALPHAS).withColumn(
            "alpha", F.col("alpha").cast("long")
        )


def drop_column_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by refitting the model without each input column and reporting its error metrics."""
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        return refits.run_feature_ablation(
            train_set, read_table(spark, data_dir, "cars_test"), DEFAULT_ALPHA
        )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error at increasing training set sizes."""
    test_df = read_table(spark, data_dir, "cars_test")
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        return refits.compute_learning_curve(
            train_set, test_df, TRAINING_PERCENTS, DEFAULT_ALPHA
        )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: for each month, train on all earlier sales and evaluate on that month."""
    reports_df = read_table(spark, data_dir, "sale_reports", SALE_SCHEMA)
    sales_df = build_sales_training_rows(
        reports_df, read_table(spark, data_dir, "listing_feed", FEED_SCHEMA)
    )
    with materialized(
        sales_df.withColumn("sale_month", F.trunc("sold_at", "month")).drop("sold_at")
    ) as backtest_df:
        return refits.backtest(backtest_df, "sale_month", CARS, DEFAULT_ALPHA)


def leave_one_out_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training listing's fitted price, leverage and leave-one-out prediction."""
    return influence.leave_one_out(
        persist_training_set(read_table(spark, data_dir, "cars_train"), CARS),
        DEFAULT_ALPHA,
    )


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weight with its standard error over 200 bootstrap resamples of the training set."""
    with training_set(read_table(spark, data_dir, "cars_train"), CARS) as train_set:
        return influence.bootstrap(train_set, DEFAULT_ALPHA, resamples=200, seed=42)
