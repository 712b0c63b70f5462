"""Streaming results match the batch results despite out-of-order rows, multiple micro-batches and crashes."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricewright import CARS
from pricewright.cars import FEED_SCHEMA, LISTING_SCHEMA, SALE_SCHEMA
from pricewright.plans import exports_sql, streams_sql
from pricewright.plans.shared import train_and_reload_price_model
from pricewright.sources.stored import CommitLog
from pricewright.sources.tables import read_table, stream_table
from pricewright.streaming.adverts import DeduplicatedAdverts
from pricewright.streaming.base import StreamJob
from pricewright.streaming.monitors import (
    FeatureDriftMonitor,
    InputHealthMonitor,
    UnseenLevelMonitor,
)
from pricewright.streaming.pricing import CurrentPrices, EventPrices, ExportPrices
from pricewright.streaming.refit import RidgeRefit
from pricewright.streaming.sales import SaleMatches
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import InjectedFailure, stopping_at

SCHEMAS = {
    "listing_feed": FEED_SCHEMA,
    "sale_reports": SALE_SCHEMA,
    "dealer_stock": LISTING_SCHEMA,
}


class FileStreamSimulator:
    """Simulates file streams by writing each table to a watched directory in three parts."""

    def __init__(self, spark, data_dir: str, input_dir: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = input_dir

    def deliver(self, table_name: str, part: int) -> None:
        rows = by_hand.read_rows(self.data_dir, table_name)[part::3]
        made_up.write_table(
            self.folder / f"{table_name}.parquet" / f"{part}.parquet",
            rows,
            SCHEMAS[table_name],
        )

    def stream(self, table_name: str):
        (self.folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        return stream_table(
            self.spark, str(self.folder), table_name, SCHEMAS[table_name]
        )


@pytest.fixture
def deliveries(spark, awkward_dir, tmp_path) -> FileStreamSimulator:
    return FileStreamSimulator(spark, awkward_dir, tmp_path / "input")


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return train_and_reload_price_model(spark, awkward_dir)


def crash_after_commit(job: StreamJob, stream) -> None:
    """Fail after the batch is committed but before Spark checkpoints it, so the next run replays it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        raise InjectedFailure("stopped after the commit")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped after"):
        job.catch_up(stream)


def crash_between_commits(job: StreamJob, stream) -> None:
    """Inject a failure before the second commit of a job that commits twice per batch."""
    with stopping_at(CommitLog, "append", call=2), pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        job.catch_up(stream)


def assert_matches_sql(result_df, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    "kind",
    [
        EventPrices,
        CurrentPrices,
        DeduplicatedAdverts,
        InputHealthMonitor,
        FeatureDriftMonitor,
        UnseenLevelMonitor,
    ],
)
def test_feed_jobs_match_batch_results(
    spark, model, deliveries, awkward_dir, tmp_path, kind
):
    query, *job_args = {
        EventPrices: (streams_sql.STREAM_SCORE_FEED, model),
        CurrentPrices: (streams_sql.STREAM_CURRENT_PRICES, model),
        DeduplicatedAdverts: (streams_sql.STREAM_DEDUP_KEEP_FIRST,),
        InputHealthMonitor: (streams_sql.STREAM_INPUT_HEALTH, model),
        FeatureDriftMonitor: (streams_sql.STREAM_FEATURE_DRIFT, model),
        UnseenLevelMonitor: (
            streams_sql.STREAM_NEW_LEVELS,
            model.preparation.vocabulary,
        ),
    }[kind]
    for part, run in enumerate(
        [StreamJob.catch_up, crash_after_commit, StreamJob.catch_up]
    ):
        deliveries.deliver("listing_feed", part)
        result_df = run(
            kind(spark, str(tmp_path / "job"), *job_args),
            deliveries.stream("listing_feed"),
        )
    assert_matches_sql(result_df, query, awkward_dir)


def test_sales_are_matched_regardless_of_arrival_order(
    spark, model, deliveries, awkward_dir, tmp_path
):
    steps = [
        ({"sale_reports": 0}, StreamJob.catch_up),
        ({"listing_feed": 0}, crash_after_commit),
        ({"listing_feed": 1, "sale_reports": 1}, crash_between_commits),
        ({"listing_feed": 2}, StreamJob.catch_up),
        ({"sale_reports": 2}, StreamJob.catch_up),
    ]
    for parts_by_table, run in steps:
        for table_name, part in parts_by_table.items():
            deliveries.deliver(table_name, part)
        job = SaleMatches(spark, str(tmp_path / "job"), model)
        result_df = run(
            job,
            job.combine(
                deliveries.stream("listing_feed"), deliveries.stream("sale_reports")
            ),
        )
    assert_matches_sql(result_df, streams_sql.STREAM_MATCH_SALES, awkward_dir)

    single_sale_df = (
        read_table(spark, awkward_dir, "sale_reports").where("listing_id = 1").limit(1)
    )
    num_files_read = (
        job.quotes_near(single_sale_df).select(F.input_file_name()).distinct().count()
    )
    assert 0 < num_files_read < len(job.quotes.read().inputFiles()) / 8


def test_refit_processes_each_batch_exactly_once(
    spark, deliveries, awkward_dir, tmp_path
):
    for part, run in enumerate(
        [crash_after_commit, crash_between_commits, StreamJob.catch_up]
    ):
        deliveries.deliver("dealer_stock", part)
        job = RidgeRefit(spark, str(tmp_path / "job"))
        job.initialise(read_table(spark, awkward_dir, "cars_train"), CARS)
        result_df = run(job, deliveries.stream("dealer_stock"))
    assert_matches_sql(result_df, streams_sql.STREAM_REFIT_MODEL, awkward_dir)
    intercepts = {
        job.models.load(version).intercept for version in job.models.versions()
    }
    assert len(intercepts) == len(job.models.versions()) == 4


def test_each_export_is_priced_exactly_once(
    spark, model, awkward_dir, tmp_path, either_size
):
    csv_lines = sorted(
        by_hand.read_rows(awkward_dir, "car_csv_lines"),
        key=lambda line: line["line_no"],
    )
    watched_dir = tmp_path / "watched"
    runs = {
        "test/Z.csv": crash_after_commit,
        "test/_z.csv": crash_between_commits,
        "test/empty.csv": StreamJob.catch_up,
    }
    for age, (file_name, run) in enumerate(runs.items()):
        path = watched_dir / f"file_name={file_name.replace('/', '%2F')}" / "whole.csv"
        path.parent.mkdir(parents=True)
        path.write_text(
            "".join(
                line["line_text"] + "\n"
                for line in csv_lines
                if line["file_name"] == file_name
            )
        )
        os.utime(path, (0, 1_700_000_000 - age * 50_000_000))
        job = ExportPrices(spark, str(tmp_path / "job"), model, str(watched_dir))
        result_df = run(job, job.lines())
    assert_matches_sql(result_df, exports_sql.STREAM_SCORE_CSV_FILES, awkward_dir)
    assert (
        job.quarantine.read().count()
        == result_df.where("prediction is null").count()
        > 0
    )


def test_job_can_start_with_empty_source(spark, model, deliveries, tmp_path):
    job = InputHealthMonitor(spark, str(tmp_path / "job"), model)
    assert (
        job.catch_up(deliveries.stream("listing_feed")).select("event_day").collect()
        == []
    )
    deliveries.deliver("listing_feed", 0)
    assert job.catch_up(deliveries.stream("listing_feed")).count() > 0
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )


def test_bounded_state_drops_duplicates_within_watermark(spark, model, tmp_path):
    job = EventPrices(
        spark, str(tmp_path / "job"), model, forget_after=timedelta(days=1)
    )
    for part, event_ids in enumerate([(1, 1, 2), (2, 3)]):
        events = [
            made_up.make_listing(
                event_id=i, listing_id=i, received_at=datetime(2024, 1, 1, i)
            )
            for i in event_ids
        ]
        made_up.write_table(
            tmp_path / "feed.parquet" / f"{part}.parquet", events, FEED_SCHEMA
        )
        result_df = job.catch_up(
            stream_table(spark, str(tmp_path), "feed", FEED_SCHEMA)
        )
    assert sorted(row.event_id for row in result_df.collect()) == [1, 2, 3]
