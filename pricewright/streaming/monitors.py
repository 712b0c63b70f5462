"""Streaming monitors that detect data quality issues and drift that calls for retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, stack
from pricewright.models.preparation import FILLED_VALUES
from pricewright.operators.screening import (
    MALFORMED_MEASUREMENT,
    MISSING_CATEGORY,
    REASON,
    UNSEEN_LEVEL,
    filter_valid_rows,
)
from pricewright.operators.vocabulary import Vocabulary, level_checks
from pricewright.streaming.base import EventJob, StreamJob

WINDOW_DAYS = 7
# Values with an absolute z-score above this threshold count as outliers.
OUTLIER_Z_SCORE = 3


class InputHealthMonitor(EventJob):
    """Counts priced, rejected (by reason), imputed and late (over an hour) events per day of `event_time`."""

    columns = ("event_time", "received_at")

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        preparation = self.model.preparation
        is_priced = F.col(REASON).isNull()
        reasons = (MALFORMED_MEASUREMENT, MISSING_CATEGORY, UNSEEN_LEVEL)
        return (
            preparation.fill(preparation.judge(batch_df))
            .groupBy(F.to_date("event_time").alias("event_day"))
            .agg(
                F.count("*").alias("event_count"),
                F.count_if(is_priced).alias("priced"),
                *[
                    F.count_if(F.col(REASON) == reason).alias(reason)
                    for reason in reasons
                ],
                F.count_if(is_priced & (F.col(FILLED_VALUES) > 0)).alias("imputed"),
                F.count_if(F.expr("received_at > event_time + interval 1 hour")).alias(
                    "late"
                ),
            )
        )

    def merge(self, daily_counts: DataFrame) -> DataFrame:
        return _sum_by_keys(daily_counts, ["event_day"])


class FeatureDriftMonitor(EventJob):
    """Tracks z-scores of priced events over 7-day sliding windows. The training baseline is mean 0 and RMS 1.

    Events are pre-aggregated by day, so only the daily sums are exploded into the seven overlapping windows.
    """

    columns = ("event_time",)

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        preparation = self.model.preparation
        z = F.col("z")
        z_scores = stack({name: col(name) for name in preparation.layout.numeric}, "z")
        return (
            preparation.standardize(filter_valid_rows(preparation.judge(batch_df)))
            .select(F.to_date("event_time").alias("day"), z_scores)
            .groupBy("day", "column_name")
            .agg(
                F.count("*").alias("events"),
                F.sum(z).alias("sum"),
                F.sum(z * z).alias("squares"),
                F.count_if(F.abs(z) > OUTLIER_Z_SCORE).alias("extremes"),
            )
        )

    def merge(self, daily_stats: DataFrame) -> DataFrame:
        return _sum_by_keys(daily_stats, ["day", "column_name"])

    def read(self) -> DataFrame:
        window_starts = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
        windowed_df = self.table.read(merged=False).withColumn(
            "window_start", window_starts
        )
        return windowed_df.groupBy("window_start", "column_name").agg(
            F.sum("events").alias("event_count"),
            (F.sum("sum") / F.sum("events")).alias("mean_z"),
            F.sqrt(F.sum("squares") / F.sum("events")).alias("rms_z"),
            F.sum("extremes").alias("extreme_count"),
        )


class UnseenLevelMonitor(StreamJob):
    """Tracks out-of-vocabulary levels with their exact event and listing counts and first occurrence.

    Only occurrences of unseen levels are stored, so state grows with their number rather than with feed volume.
    """

    def __init__(self, spark: SparkSession, output_dir: str, vocabulary: Vocabulary):
        super().__init__(spark, output_dir)
        self.vocabulary = vocabulary

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "event_id", "listing_id", "event_time", *cols(self.vocabulary.spans)
        )

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        checks = level_checks(self.vocabulary.spans)
        unseen_levels = stack(
            {check.column: F.when(check.failed, col(check.column)) for check in checks},
            "level",
        )
        occurrences = self.vocabulary.locate(batch_df).select(
            "event_id", "listing_id", "event_time", unseen_levels
        )
        return self.merge(occurrences.where(F.col("level").isNotNull()))

    def merge(self, occurrences: DataFrame) -> DataFrame:
        return occurrences.distinct()

    def read(self) -> DataFrame:
        first_event = F.min(F.struct("event_time", "event_id"))
        return (
            self.table.read()
            .groupBy("column_name", "level")
            .agg(
                F.count("*").alias("event_count"),
                F.count_distinct("listing_id").alias("listing_count"),
                first_event["event_id"].alias("first_event_id"),
                F.to_date(first_event["event_time"]).alias("first_day"),
            )
        )


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
