"""Queries that profile, deduplicate and clean raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis import profile, repairs
from pricewright.cars import CAR_COLUMNS, CARS
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.training_table import TrainingTable
from pricewright.models.preparation import cast_numeric_features
from pricewright.models.training_set import persist_training_set
from pricewright.operators.dedup import DUPLICATE_COUNT, deduplicate
from pricewright.operators.ordering import add_row_numbers
from pricewright.operators.screening import (
    list_validation_errors,
    measurement_checks,
    parse_numbers,
    training_checks,
)
from pricewright.operators.vocabulary import level_checks
from pricewright.plans.shared import fit_and_reload_vocabulary
from pricewright.sources.scratch import scratch_path
from pricewright.sources.stored import StoredTable
from pricewright.sources.tables import read_table, union_all


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing table: its row and column counts, and each column's role and missing values."""
    profiles = [
        profile.profile_columns(read_table(spark, data_dir, name), CARS).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("cars_train", "cars_test", "dealer_stock")
    ]
    return union_all(profiles)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate training listings, returning the first of each with its occurrence count."""
    deduplicated_df = deduplicate(read_table(spark, data_dir, "cars_train"), CARS.order)
    return deduplicated_df.select(
        "row_id", "name", "selling_price", F.col(DUPLICATE_COUNT).alias("copies")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate training listings ignoring price, keep the first occurrence and renumber from 0."""
    deduplicated_df = deduplicate(
        read_table(spark, data_dir, "cars_train"), CARS.order, ignore=[CARS.target]
    )
    numbered_df, _ = add_row_numbers(
        deduplicated_df.drop(DUPLICATE_COUNT), [F.col("row_id")], "new_row_id"
    )
    return numbered_df.select("row_id", "new_row_id", *CAR_COLUMNS)


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training listing's mileage, engine and power as numbers, and list any malformed columns."""
    parsed_df = parse_numbers(read_table(spark, data_dir, "cars_train"), CARS)
    malformed_columns = F.concat_ws(
        ",", *[F.when(check.failed, check.column) for check in measurement_checks(CARS)]
    )
    return parsed_df.select(
        "row_id",
        *CARS.measurements,
        F.nullif(malformed_columns, F.lit("")).alias("malformed_columns")
    )


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, parsed and imputed training rows. Rejected rows are quarantined."""
    training_set = persist_training_set(read_table(spark, data_dir, "cars_train"), CARS)
    StateFolder(spark, scratch_path(spark, "state")).rejected_rows.replace(
        training_set.rejected()
    )
    return training_set.filled().select(
        "row_id", *cast_numeric_features(CARS), *CARS.categorical, CARS.target
    )


def trace_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw training listing is used for training, which row it duplicates, or why it is rejected."""
    return profile.trace_row_lineage(read_table(spark, data_dir, "cars_train"), CARS)


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that fails training validation in `cars_train` or scoring validation in `cars_test`."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("cars_train", "cars_test")
    )
    CARS.resolve(train_df.schema)
    CARS.check_features(test_df.schema)
    indexed_df = fit_and_reload_vocabulary(spark, data_dir).locate(
        parse_numbers(test_df, CARS)
    )
    errors_by_table = {
        "cars_train": list_validation_errors(
            parse_numbers(train_df, CARS), CARS, training_checks(CARS)
        ),
        "cars_test": list_validation_errors(
            indexed_df, CARS, [*training_checks(CARS), *level_checks(CARS.categorical)]
        ),
    }
    errors_df = union_all(
        [
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in errors_by_table.items()
        ]
    )
    return StoredTable(spark, scratch_path(spark, "faults")).replace(errors_df).read()


def unit_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and value statistics for each unit spelling in the training listings."""
    return profile.count_units(read_table(spark, data_dir, "cars_train"), CARS)


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate training listings with conflicting prices, and report which one deduplication keeps."""
    return profile.find_price_conflicts(read_table(spark, data_dir, "cars_train"), CARS)


def suggest_level_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspelled categorical values in the raw listings, and suggest a training level for each."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("cars_train", "cars_test")
    )
    return repairs.find_level_variants(train_df, test_df, CARS.categorical)


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training listings priced above five times, or below a fifth of, the median for their name and year."""
    listings_df = read_table(spark, data_dir, "cars_train")
    return repairs.find_target_outliers(
        listings_df, CARS, peers=["name", "year"], factor=5
    )


def merge_training_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `cars_train`, then the priced `cars_test` listings, into a stored training table and return it."""
    table = TrainingTable(spark, scratch_path(spark, "training-table"))
    table.merge(read_table(spark, data_dir, "cars_train"), source="cars_train")
    table.merge(
        read_table(spark, data_dir, "cars_test").where(F.col(CARS.target).isNotNull()),
        source="cars_test",
    )
    return table.read().select("new_row_id", "source", "row_id", "selling_price")
