"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.cars import CARS, FEED_SCHEMA, LISTING_SCHEMA, SALE_SCHEMA
from pricewright.plans.shared import (
    fit_and_reload_vocabulary,
    train_and_reload_price_model,
)
from pricewright.sources.scratch import scratch_path
from pricewright.sources.tables import read_table, stream_table
from pricewright.streaming.adverts import DeduplicatedAdverts
from pricewright.streaming.monitors import (
    FeatureDriftMonitor,
    InputHealthMonitor,
    UnseenLevelMonitor,
)
from pricewright.streaming.pricing import CurrentPrices, EventPrices
from pricewright.streaming.refit import RidgeRefit
from pricewright.streaming.sales import SaleMatches


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event exactly once, returning a predicted price or a rejection reason."""
    job = EventPrices(
        spark,
        scratch_path(spark, "stream"),
        train_and_reload_price_model(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by advert, returning each advert's earliest event and its event count."""
    adverts_df = DeduplicatedAdverts(spark, scratch_path(spark, "stream")).catch_up(
        _read_feed_stream(spark, data_dir)
    )
    return adverts_df.select("event_id", "listing_id", "event_count")


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted price for each listing's latest event."""
    job = CurrentPrices(
        spark,
        scratch_path(spark, "stream"),
        train_and_reload_price_model(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir)).drop("event_time")


def stream_input_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of scored, rejected, imputed and late feed events."""
    job = InputHealthMonitor(
        spark,
        scratch_path(spark, "stream"),
        train_and_reload_price_model(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift from the training mean and standard deviation over sliding 7-day windows."""
    job = FeatureDriftMonitor(
        spark,
        scratch_path(spark, "stream"),
        train_and_reload_price_model(spark, data_dir),
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_new_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category levels in the feed that were not seen during training."""
    job = UnseenLevelMonitor(
        spark, scratch_path(spark, "stream"), fit_and_reload_vocabulary(spark, data_dir)
    )
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_match_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reported sale to its listing's latest predicted price as of the sale."""
    job = SaleMatches(
        spark,
        scratch_path(spark, "stream"),
        train_and_reload_price_model(spark, data_dir),
    )
    return job.catch_up(
        job.combine(
            _read_feed_stream(spark, data_dir),
            stream_table(spark, data_dir, "sale_reports", SALE_SCHEMA),
        )
    )


def stream_refit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the price model on a stream of labelled dealer listings and return its weights."""
    job = RidgeRefit(spark, scratch_path(spark, "stream"))
    job.initialise(read_table(spark, data_dir, "cars_train"), CARS)
    return job.catch_up(stream_table(spark, data_dir, "dealer_stock", LISTING_SCHEMA))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "listing_feed", FEED_SCHEMA)
