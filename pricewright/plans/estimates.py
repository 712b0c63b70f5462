"""Approximate queries that accept a small, bounded error in exchange for a single inexpensive pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis import sketches
from pricewright.analysis.accuracy import compute_prediction_errors
from pricewright.cars import CARS
from pricewright.functions.columns import finite, row_hash
from pricewright.operators.dedup import get_dedup_keys
from pricewright.operators.screening import parse_numbers
from pricewright.plans.shared import STOCK_CATEGORIES, train_and_reload_price_model
from pricewright.sources.tables import read_table


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric column in the raw training listings."""
    parsed_df = parse_numbers(read_table(spark, data_dir, "cars_train"), CARS)
    return sketches.estimate_medians(
        parsed_df.withColumn(CARS.target, finite(F.col(CARS.target))), CARS.numbers
    )


def approx_training_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column in `dealer_stock`, and its deduplicated row count."""
    stock_df = read_table(spark, data_dir, "dealer_stock")
    listing_hash = row_hash(get_dedup_keys(stock_df, {CARS.order, CARS.target}))
    return sketches.estimate_distinct(
        stock_df,
        {name: F.col(name) for name in STOCK_CATEGORIES} | {"listings": listing_hash},
    )


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, dealers and towns that account for about 1% or more of `dealer_stock`."""
    return sketches.estimate_frequent_items(
        read_table(spark, data_dir, "dealer_stock"), ["name", "dealer", "town"], 0.01
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute holdout error for each fuel type."""
    errors_df = compute_prediction_errors(
        read_table(spark, data_dir, "cars_test"),
        train_and_reload_price_model(spark, data_dir),
    )
    abs_errors_df = errors_df.withColumn("abs_error", F.abs("error"))
    return sketches.estimate_percentiles(
        abs_errors_df, ["fuel"], "abs_error", percentiles=[50, 90, 99]
    )
