"""Structure of the state and output directories used by jobs."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import SettingsError
from pricewright.models.store import ModelStore
from pricewright.operators.screening import raise_if_rejected
from pricewright.sources.published import PublishedTable
from pricewright.sources.run_log import RunLog
from pricewright.sources.stored import StoredTable

# How a job handles invalid rows: quarantine them, fail on the first one, or skip them.
RejectPolicy = Literal["quarantine", "stop", "skip"]


class StateFolder:
    """Training artifacts: models, the run log and the rows rejected by the latest run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.models = ModelStore(spark, f"{path}/models")
        self.runs = RunLog(spark, f"{path}/runs")
        self.rejected_rows = StoredTable(spark, f"{path}/rejected_rows")


class OutputFolder:
    """Scoring outputs: predictions and quarantined rows, each published as a plain directory."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.predictions = PublishedTable(spark, path, "predictions", file_format)
        self.quarantine = PublishedTable(spark, path, "quarantine")


def handle_rejected_rows(
    rejected_df: DataFrame,
    quarantine: StoredTable | PublishedTable,
    on_refusal: RejectPolicy,
) -> None:
    """Apply the `on_refusal` policy to rejected rows."""
    if on_refusal == "quarantine":
        quarantine.replace(rejected_df)
    elif on_refusal == "stop":
        raise_if_rejected(rejected_df)
    elif on_refusal != "skip":
        raise SettingsError(
            f"on_refusal must be 'quarantine', 'stop' or 'skip', not {on_refusal!r}"
        )
