"""Queries that evaluate and explain the standard price model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis import accuracy, drift, pricing
from pricewright.analysis.sales import match_sales, compute_price_index, quotes
from pricewright.cars import CARS, FEED_SCHEMA, SALE_SCHEMA
from pricewright.operators.dedup import deduplicate
from pricewright.operators.screening import (
    parse_numbers,
    parse_and_validate,
    filter_valid_rows,
)
from pricewright.plans.shared import train_and_reload_price_model
from pricewright.sources.tables import read_table


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error metrics, overall and split by whether the listing also appears in the training data."""
    test_df = read_table(spark, data_dir, "cars_test")
    train_df = read_table(spark, data_dir, "cars_train")
    return accuracy.compute_errors_by_train_overlap(
        test_df, train_df, train_and_reload_price_model(spark, data_dir)
    )


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for every combination of fuel, transmission and owner, with subtotals."""
    listings_df = read_table(spark, data_dir, "cars_test")
    return accuracy.compute_errors_by_segment(
        listings_df, train_and_reload_price_model(spark, data_dir), CARS.categorical
    )


def errors_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training errors by car name, which is not a model feature."""
    listings_df = read_table(spark, data_dir, "cars_train")
    return accuracy.compute_errors_by_group(
        listings_df, train_and_reload_price_model(spark, data_dir), key="name"
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual test prices in ten equal-frequency bins."""
    bins_df = accuracy.compute_calibration_bins(
        read_table(spark, data_dir, "cars_test"),
        train_and_reload_price_model(spark, data_dir),
        10,
    )
    return bins_df.withColumnRenamed("band", "decile")


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three test listings priced furthest below their prediction for each car name."""
    listings_df = read_table(spark, data_dir, "cars_test")
    return pricing.find_most_underpriced(
        listings_df, train_and_reload_price_model(spark, data_dir), key="name", count=3
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each test listing's predicted price into per-feature contributions."""
    return pricing.explain(
        read_table(spark, data_dir, "cars_test"),
        train_and_reload_price_model(spark, data_dir),
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each unpriced test listing from the holdout errors for its fuel type."""
    listings_df = read_table(spark, data_dir, "cars_test")
    return pricing.predict_price_intervals(
        listings_df,
        train_and_reload_price_model(spark, data_dir),
        key="fuel",
        coverage_percent=90,
    )


def daily_sale_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for quoted prices against actual sale prices."""
    sales_df = _match_sales_to_quotes(spark, data_dir)
    daily_errors_df = accuracy.compute_daily_errors(
        sales_df,
        F.to_date("sold_at"),
        F.col("match.prediction") - F.col("selling_price"),
    )
    return daily_errors_df.withColumnsRenamed(
        {"day": "sale_day", "row_count": "reports"}
    )


def sale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of sale prices relative to the model's predictions."""
    return compute_price_index(_match_sales_to_quotes(spark, data_dir))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between the training rows and the test listings."""
    test_df = parse_numbers(read_table(spark, data_dir, "cars_test"), CARS)
    return drift.compute_numeric_drift(
        _load_unimputed_training_rows(spark, data_dir), test_df, CARS.numeric
    )


def level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in categorical distributions between the training rows and the test listings."""
    test_df = read_table(spark, data_dir, "cars_test")
    return drift.compute_categorical_drift(
        _load_unimputed_training_rows(spark, data_dir), test_df, CARS.categorical
    )


def _match_sales_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes_df = quotes(
        read_table(spark, data_dir, "listing_feed", FEED_SCHEMA),
        train_and_reload_price_model(spark, data_dir),
    )
    return match_sales(
        read_table(spark, data_dir, "sale_reports", SALE_SCHEMA), quotes_df
    )


def _load_unimputed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(
        parse_and_validate(
            deduplicate(
                read_table(spark, data_dir, "cars_train"), CARS.order, [CARS.target]
            ),
            CARS,
        )
    )
