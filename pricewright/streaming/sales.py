"""Streaming as-of join of sale reports to listing events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.analysis.sales import QUOTE_TTL, SALE_COLUMNS, match_sales, quotes
from pricewright.functions.columns import cols
from pricewright.models.model import Model
from pricewright.operators.skew import lookup_join
from pricewright.session import cached
from pricewright.sources.stored import StoredTable
from pricewright.streaming.base import StreamJob

# Stored quotes are partitioned by listing hash bucket and by time period of length QUOTE_TTL.
LISTING_BUCKETS = 8


class SaleMatches(StreamJob):
    """Matches each sale report to its listing's latest quote, updating the match if a newer quote arrives late.

    A stream-stream join would emit every event-sale pair for a hot listing and would need a watermark that
    drops late rows. Instead, both sides are stored, and each micro-batch runs an as-of join on its own rows plus
    the stored rows for the same listings and time range.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model: Model):
        super().__init__(spark, output_dir)
        self.model = model
        self.quotes = StoredTable(spark, f"{output_dir}/quotes", partition_by=["shelf"])

    def combine(self, events: DataFrame, reports: DataFrame) -> DataFrame:
        """Union the listing events and sale reports into this job's input stream."""
        features = cols(self.model.preparation.layout.features)
        projected_events = events.select(
            "listing_id", "event_time", "event_id", *features
        )
        return projected_events.unionByName(
            reports.select(*SALE_COLUMNS), allowMissingColumns=True
        )

    def contribution(self, batch_df: DataFrame) -> DataFrame:
        sales = self._sales(batch_df)
        new_quotes = self._quotes(batch_df)
        if self.table.version() == 0:
            return match_sales(sales, new_quotes)
        sold_at = F.col("sold_at")
        event_time = F.col("event_time")
        ttl = F.lit(QUOTE_TTL)
        stored_sales = self.table.read(merged=False).select(*SALE_COLUMNS)
        affected_sales = _get_affected_rows(
            stored_sales, sold_at, new_quotes, event_time, event_time + ttl
        )
        stored_quotes = _get_affected_rows(
            self.quotes_near(sales), event_time, sales, sold_at - ttl, sold_at
        )
        return match_sales(
            sales.unionByName(affected_sales), new_quotes.unionByName(stored_quotes)
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # `contribution` builds the same two DataFrames, so it reads them from the cache.
        with cached(self._sales(batch_df)), cached(
            self._quotes(batch_df)
        ) as new_quotes:
            matches = self.contribution(batch_df)
            self.quotes.add(
                new_quotes.withColumn(
                    "shelf", _time_listing_bucket(F.col("event_time"))
                ),
                batch_id,
            )
            self.table.add(matches, batch_id)

    def quotes_near(self, sales: DataFrame) -> DataFrame:
        """Read stored quotes, pruned to the two partitions that can hold a match for each sale.

        The number of partition keys collected is bounded by the date range.
        """
        sale_partitions = F.array(
            _time_listing_bucket(F.col("sold_at")),
            _time_listing_bucket(F.col("sold_at") - F.lit(QUOTE_TTL)),
        )
        partition_keys = [
            key
            for (key,) in sales.select(F.explode(sale_partitions)).distinct().collect()
        ]
        return (
            self.quotes.read().where(F.col("shelf").isin(partition_keys)).drop("shelf")
        )

    def merge(self, matches: DataFrame) -> DataFrame:
        """Keep the latest quote per sale. Quote structs sort by listing, time and id, so the max is the latest."""
        return matches.groupBy(*SALE_COLUMNS).agg(F.max("match").alias("match"))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "report_id", "match.event_id", "selling_price", "match.prediction"
        )

    def _sales(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.where(F.col("report_id").isNotNull())
            .select(*SALE_COLUMNS)
            .distinct()
        )

    def _quotes(self, batch_df: DataFrame) -> DataFrame:
        return quotes(
            batch_df.where(F.col("event_id").isNotNull()), self.model
        ).distinct()


def _time_listing_bucket(time_col: Column) -> Column:
    period = F.floor(F.unix_date(F.to_date(time_col)) / QUOTE_TTL.days)
    return period * LISTING_BUCKETS + F.pmod(
        F.xxhash64("listing_id"), F.lit(LISTING_BUCKETS)
    )


def _get_affected_rows(
    stored_df: DataFrame,
    time_col: Column,
    new_df: DataFrame,
    start: Column,
    end: Column,
) -> DataFrame:
    """Return stored rows for the listings and time range of `new_df`. The time filter is pushed down to the scan."""
    time_range = new_df.agg(
        F.min(start).cast("string"), F.max(end).cast("string")
    ).first()
    in_range_df = stored_df.where(
        time_col.between(*[F.lit(bound).cast("timestamp_ntz") for bound in time_range])
    )
    return lookup_join(
        in_range_df, new_df.select("listing_id").distinct(), ["listing_id"], "left_semi"
    )
