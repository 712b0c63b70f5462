"""Streaming deduplication of an advert feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.cars import ADVERT_COLUMNS
from pricewright.functions.columns import nullify_non_finite
from pricewright.streaming.base import StreamJob, deduplicate_events


class DeduplicatedAdverts(StreamJob):
    """A job that maintains one row per distinct advert, with its car columns, earliest event and `event_count`.

    `dropDuplicates` on the advert columns would keep the first event to arrive. This job keeps the earliest
    by event time, even if it arrives late.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        column_names = [*ADVERT_COLUMNS, "event_time", "event_id", "listing_id"]
        return deduplicate_events(
            stream_df,
            [nullify_non_finite(stream_df.schema[name]) for name in column_names],
        )

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(batch_df.withColumn("event_count", F.lit(1)))

    def merge(self, adverts_df: DataFrame) -> DataFrame:
        earliest_event = F.min(F.struct("event_time", "event_id", "listing_id")).alias(
            "earliest"
        )
        merged_df = adverts_df.groupBy(*ADVERT_COLUMNS).agg(
            earliest_event, F.sum("event_count").alias("event_count")
        )
        return merged_df.select(*ADVERT_COLUMNS, "earliest.*", "event_count")
