"""Persistent log of training runs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.sources.stored import StoredTable
from pricewright.sources.tables import create_local_table

_COLUMNS = {
    "run_id": "string",
    "experiment": "string",
    "commit_id": "string",
    "started_at": "timestamp_ntz",
    "params": "array<struct<name:string,value:string>>",
    "r2_score": "double",
    "mse": "double",
    "data_id": "string",
    "input_rows": "bigint",
    "input_columns": "bigint",
    "left_out_columns": "array<string>",
    "duplicate_rows": "bigint",
    "rejected_rows": "bigint",
    "training_rows": "bigint",
    "features": "bigint",
    "intercept": "double",
    "objective": "double",
    "iterations": "bigint",
    "converged": "boolean",
    "model_version": "bigint",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())


@dataclass(frozen=True)
class Run:
    """Caller-supplied metadata for a run. Retrying with the same `run_id` replaces its record."""

    run_id: str
    experiment: str | None = None
    commit_id: str | None = None
    started_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def record(self, params: Mapping[str, str], **results) -> dict:
        """Build this run's log record from its parameters and any of the log's result columns."""
        return vars(self) | {
            "params": [
                {"name": name, "value": value} for name, value in params.items()
            ],
            **results,
        }


class RunLog:
    """A log with one row per run. Each write appends a small part, so its cost does not grow with the log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = StoredTable(spark, folder, merge=_get_latest_per_run)

    def record(self, records: Iterable[dict]) -> None:
        """Upsert records by `run_id`."""
        rows_by_run_id = {
            record["run_id"]: [record.get(name) for name in _COLUMNS]
            for record in records
        }
        self._add(
            create_local_table(self.spark, rows_by_run_id.values(), _SCHEMA).coalesce(1)
        )

    def adopt(self, runs: DataFrame) -> None:
        """Import externally logged runs. The input may contain duplicates or omit columns."""
        aligned_df = create_local_table(self.spark, [], _SCHEMA).unionByName(
            runs.distinct(), allowMissingColumns=True
        )
        self._add(
            aligned_df.select(
                *[F.col(name).cast(data_type) for name, data_type in _COLUMNS.items()]
            )
        )

    def read(self) -> DataFrame:
        """Return the latest record for each run."""
        return self._table.read().drop("_written")

    def _add(self, runs: DataFrame) -> None:
        self._table.add(runs.withColumn("_written", F.lit(self._table.version())))


def get_run_parameter(name: str) -> Column:
    """Return the value of a run's first parameter with exactly this name, or null if there is none."""
    return F.get(F.filter("params", lambda param: param["name"] == name), 0)["value"]


def _get_latest_per_run(runs: DataFrame) -> DataFrame:
    return (
        runs.groupBy("run_id")
        .agg(F.max_by(F.struct(*runs.columns), "_written").alias("run"))
        .select("run.*")
    )
