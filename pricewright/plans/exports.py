"""Queries on the CSV exports archived in `car_csv_lines` and `auction_csv_lines`, one row per line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.analysis.csv_types import infer_types
from pricewright.cars import CAR_COLUMNS, CARS
from pricewright.jobs.checking import check_exports
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.scoring import score_exports
from pricewright.jobs.training import train_from_exports
from pricewright.operators.screening import IS_MALFORMED_LINE
from pricewright.plans.shared import COMMIT, EXPERIMENT, train_and_reload_price_model
from pricewright.session import run_concurrently
from pricewright.sources import csv_exports
from pricewright.sources.run_log import Run
from pricewright.sources.scratch import materialize, scratch_path
from pricewright.sources.stored import StoredTable
from pricewright.sources.tables import read_table
from pricewright.streaming.pricing import ExportPrices

CAR_EXPORTS = "car_csv_lines"
# In these exports, quoted fields may span multiple lines.
AUCTION_EXPORTS = "auction_csv_lines"
ARCHIVE_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("line_no", "long")
    .add("line_text", "string")
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into typed listings, numbered in file order per folder, and flag malformed lines."""
    export_dir = _restore_export_folder(spark, data_dir)
    parsed_path = scratch_path(spark, "listings")
    with csv_exports.open_exports(spark, export_dir, per_subfolder=True) as exports:
        parsed_df = materialize(
            exports.rows(CARS.text_schema()).drop(csv_exports.LINE), parsed_path
        )
    StoredTable(spark, scratch_path(spark, "quarantine")).replace(
        csv_exports.get_malformed_lines(parsed_df)
    )
    return parsed_df.select(
        F.substring_index(csv_exports.FILE_NAME, "/", 1).alias("folder"),
        F.col(csv_exports.ROW_NUMBER).alias("row_id"),
        F.col(IS_MALFORMED_LINE).isNotNull().alias("malformed"),
        *CAR_COLUMNS,
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types. One non-numeric value makes an otherwise numeric column a string."""
    return infer_types(read_table(spark, data_dir, "car_csv_lines"))


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the exports under 'train/', and return its run record."""
    runs_df = StateFolder(spark, _train_to_state_dir(spark, data_dir)).runs.read()
    count_columns = ["input_rows", "duplicate_rows", "rejected_rows", "training_rows"]
    return runs_df.select(*count_columns, "features", "intercept", "mse", "r2_score")


def score_csv_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the exports under 'train/', score those under 'test/', and read back the output CSV."""
    input_dir, state_dir = _prepare_test_exports_and_state(spark, data_dir, CAR_EXPORTS)
    return score_exports(
        spark, input_dir, state_dir, scratch_path(spark, "output")
    ).output.predictions.read()


def train_from_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on auction exports, inferring types for extra columns, then score the test exports with that schema."""
    input_dir, state_dir = _prepare_test_exports_and_state(
        spark, data_dir, AUCTION_EXPORTS
    )
    report = score_exports(
        spark, input_dir, state_dir, scratch_path(spark, "output"), multi_line=True
    )
    return report.output.predictions.read()


def check_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each auction export's shape, missing and unused columns, and values scoring would impute or reject."""
    return check_exports(
        spark,
        *_prepare_test_exports_and_state(spark, data_dir, AUCTION_EXPORTS),
        multi_line=True,
    )


def stream_score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the exports under 'test/' using a streaming file source."""
    input_dir = _restore_export_folder(spark, data_dir, "test/")
    job = ExportPrices(
        spark,
        scratch_path(spark, "stream"),
        train_and_reload_price_model(spark, data_dir),
        input_dir,
    )
    return job.catch_up(job.lines())


def _restore_export_folder(
    spark: SparkSession, data_dir: str, subfolder: str = "", table: str = CAR_EXPORTS
) -> str:
    archive_df = read_table(spark, data_dir, table, ARCHIVE_SCHEMA).where(
        F.col("file_name").startswith(subfolder)
    )
    export_dir = scratch_path(spark, "exports")
    csv_exports.restore_exports(archive_df, export_dir)
    return export_dir


def _train_to_state_dir(
    spark: SparkSession, data_dir: str, table: str = CAR_EXPORTS
) -> str:
    input_dir = _restore_export_folder(spark, data_dir, "train/", table)
    state_dir = scratch_path(spark, "state")
    run = Run("exports", EXPERIMENT, COMMIT)
    train_from_exports(
        spark, input_dir, state_dir, run, multi_line=table == AUCTION_EXPORTS
    )
    return state_dir


def _prepare_test_exports_and_state(
    spark: SparkSession, data_dir: str, table: str
) -> list[str]:
    tasks = [partial(_restore_export_folder, subfolder="test/"), _train_to_state_dir]
    return run_concurrently(
        spark, lambda task: task(spark, data_dir, table=table), tasks
    )
