"""CLI command handlers. Each takes a SparkSession and the parsed options, and returns a result dict."""

import uuid
from argparse import Namespace
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from pricewright.cars import CARS, FEED_SCHEMA, LISTING_SCHEMA, SALE_SCHEMA
from pricewright.config import Config
from pricewright.errors import SettingsError
from pricewright.jobs import scoring, training
from pricewright.jobs.checking import check_exports
from pricewright.jobs.folders import StateFolder
from pricewright.jobs.search import search as cross_validate
from pricewright.plans.catalog import QUERIES
from pricewright.sources.run_log import Run
from pricewright.sources.tables import stream_parquet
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

# The streaming jobs that need only the feed and the live model.
_FEED_JOBS = {
    "prices": EventPrices,
    "current-prices": CurrentPrices,
    "health": InputHealthMonitor,
    "drift": FeatureDriftMonitor,
}
STREAM_JOBS = (*_FEED_JOBS, "new-levels", "adverts", "exports", "sales", "refit")


def train(spark: SparkSession, options: Namespace) -> dict:
    """Fit a model, save it, record the run and make the model live."""
    config = Config.load(options.config, options.set)
    train_args = (
        config.regressor,
        _create_run(options, config),
        options.on_refusal,
        options.accept_unconverged,
    )
    with _open_training_input(spark, options, config) as dataset:
        training.train(
            dataset.rows, options.state, dataset.layout, *train_args, dataset.source
        )
    return _describe_live_model(spark, options)


def search(spark: SparkSession, options: Namespace) -> dict:
    """Cross-validate the regressors under [[search]], record every trial and make the best one live."""
    config = Config.load(options.config, options.set)
    with _open_training_input(spark, options, config) as dataset:
        cross_validate(
            dataset.rows,
            config.search,
            options.state,
            options.folds,
            dataset.layout,
            _create_run(options, config),
        )
    return _describe_live_model(spark, options)


def score(spark: SparkSession, options: Namespace) -> dict:
    """Price every input row with the live model."""
    score_args = (options.state, options.output, options.on_refusal)
    if options.format == "csv":
        report = scoring.score_exports(
            spark, options.input, *score_args, options.multi_line
        )
    else:
        report = scoring.score(
            spark.read.load(options.input, options.format), *score_args
        )
    return vars(report) | {"output": report.output.predictions.path}


def check(spark: SparkSession, options: Namespace) -> dict:
    """Report per CSV export and column what pricing with the live model would use, fill or refuse."""
    check_exports(spark, options.input, options.state, options.multi_line).write.csv(
        options.output, header=True
    )
    return {"output": options.output}


def stream(spark: SparkSession, options: Namespace) -> dict:
    """Run a streaming job on the files that land in a folder, resuming where it last stopped."""
    job, source_df = _build_stream_job(spark, options)
    if options.every:
        job.start(source_df, options.every).awaitTermination()
    else:
        job.catch_up(source_df)
    if options.snapshot:
        job.read().write.parquet(options.snapshot)
    return {"commits": job.table.version(), "snapshot": options.snapshot}


def models(spark: SparkSession, options: Namespace) -> dict:
    """List the saved versions with their settings and metrics, and say which is live."""
    store = StateFolder(spark, options.state).models
    return {
        "live": store.live_version(),
        "versions": {version: store.notes(version) for version in store.versions()},
    }


def promote(spark: SparkSession, options: Namespace) -> dict:
    """Make a saved version the live model, for example to roll back."""
    StateFolder(spark, options.state).models.promote(options.version)
    return _describe_live_model(spark, options)


def query(spark: SparkSession, options: Namespace) -> dict:
    """Run a ready-made query over a folder of tables and write its result to a new folder as Parquet."""
    QUERIES[options.name](spark, options.data).write.parquet(options.output)
    return {"output": options.output}


def _open_training_input(
    spark: SparkSession, options: Namespace, config: Config
) -> AbstractContextManager:
    if options.format == "csv":
        read_args = config.layout, config.further_columns, options.multi_line
        return training.training_exports(spark, options.input, *read_args)
    return nullcontext(
        training.TrainingInput(
            spark.read.load(options.input, options.format), config.layout, {}
        )
    )


def _create_run(options: Namespace, config: Config) -> Run:
    """Create a run. The default ID is derived from the input path, config and commit, so a retry is logged once."""
    run_id = (
        options.run_id
        or uuid.uuid5(
            uuid.NAMESPACE_OID, repr((options.input, config, options.commit))
        ).hex
    )
    return Run(run_id, config.experiment, options.commit)


def _describe_live_model(spark: SparkSession, options: Namespace) -> dict:
    store = StateFolder(spark, options.state).models
    return {"version": store.live_version()} | store.notes()


def _build_stream_job(
    spark: SparkSession, options: Namespace
) -> tuple[StreamJob, DataFrame]:
    """Return the selected streaming job and its source stream."""
    if options.job == "refit":
        refit_job = RidgeRefit(spark, options.output)
        refit_job.initialise(
            spark.read.parquet(_get_required_option(options, "training")), CARS
        )
        return refit_job, stream_parquet(spark, options.input, LISTING_SCHEMA)
    if options.job == "adverts":
        return DeduplicatedAdverts(spark, options.output), stream_parquet(
            spark, options.input, FEED_SCHEMA
        )

    model = StateFolder(spark, _get_required_option(options, "state")).models.load()
    if options.job == "exports":
        exports_job = ExportPrices(spark, options.output, model, options.input)
        return exports_job, exports_job.lines()

    feed_df = stream_parquet(spark, options.input, FEED_SCHEMA)
    if options.job == "new-levels":
        return (
            UnseenLevelMonitor(spark, options.output, model.preparation.vocabulary),
            feed_df,
        )
    if options.job == "sales":
        sales_job = SaleMatches(spark, options.output, model)
        return sales_job, sales_job.combine(
            feed_df,
            stream_parquet(spark, _get_required_option(options, "sales"), SALE_SCHEMA),
        )
    return _FEED_JOBS[options.job](spark, options.output, model), feed_df


def _get_required_option(options: Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise SettingsError(f"the job '{options.job}' needs --{name}")
    return getattr(options, name)
