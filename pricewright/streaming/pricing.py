"""Streaming jobs that score incoming listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import cols
from pricewright.jobs.scoring import get_rejected_rows, with_rejection_details
from pricewright.models.model import Model
from pricewright.session import cached
from pricewright.sources import csv_exports
from pricewright.sources.stored import StoredTable
from pricewright.streaming.base import EventJob, StreamJob


class EventPrices(EventJob):
    """Appends one row per feed event with its `prediction` or rejection `reason`."""

    columns = ("listing_id",)

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        return self.model.score(batch_df).select(
            "event_id", "listing_id", "prediction", "reason"
        )


class CurrentPrices(StreamJob):
    """Upserts the price from each listing's latest event.

    Older and duplicate events never overwrite it, so no streaming state is needed.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: Model):
        super().__init__(spark, output_dir)
        self.model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "listing_id",
            "event_time",
            "event_id",
            *cols(self.model.preparation.layout.features),
        )

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(self.model.score(batch_df))

    def merge(self, prices: DataFrame) -> DataFrame:
        latest_event = F.max(F.struct("event_time", "event_id", "prediction", "reason"))
        return (
            prices.groupBy("listing_id")
            .agg(latest_event.alias("newest"))
            .select("listing_id", "newest.*")
        )


class ExportPrices(StreamJob):
    """Scores each CSV export once, when the complete file lands in `input_dir`.

    Rejected lines are also written to `quarantine`.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, model: Model, input_dir: str
    ):
        super().__init__(spark, output_dir)
        self.model = model
        self.input_dir = input_dir
        self.quarantine = StoredTable(spark, f"{output_dir}/quarantine")

    def lines(self) -> DataFrame:
        """Return this job's input stream of raw CSV lines."""
        return csv_exports.stream_lines(self.spark, self.input_dir)

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        csv_exports.require_no_hidden_exports(self.spark, self.input_dir)
        layout = self.model.preparation.layout
        df = csv_exports.CsvExports(batch_df, self.input_dir).rows(
            layout.text_schema(), lenient=layout.inferred
        )
        file_name, row_no, line = csv_exports.source_location_columns()
        return with_rejection_details(
            self.model.score(df),
            [file_name, row_no, "prediction"],
            [file_name, row_no, line],
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.contribution(batch_df)) as scored_df:
            self.quarantine.add(get_rejected_rows(scored_df), batch_id)
            self.table.add(scored_df.drop("refusal"), batch_id)
