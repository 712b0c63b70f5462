"""Batch scoring: one prediction per input row from the saved model, with no fitting or deduplication."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.jobs.folders import (
    RejectPolicy,
    OutputFolder,
    StateFolder,
    handle_rejected_rows,
)
from pricewright.layout import require_columns
from pricewright.operators.screening import build_quarantine_record
from pricewright.session import cached
from pricewright.sources import csv_exports

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Summary of a scoring run: input shape, rejected row count and output location.

    `absent_columns` maps each missing feature to the number of exports that lack it.
    """

    input_rows: int
    input_columns: int
    refused_rows: int
    output: OutputFolder
    absent_columns: dict[str, int] = field(default_factory=dict)


def score(
    df: DataFrame,
    state_dir: str,
    output_dir: str,
    on_refusal: RejectPolicy = "quarantine",
) -> ScoringReport:
    """Write each row's ordering column, `prediction` and `reason` as Parquet. A rerun overwrites the output."""
    spark = df.sparkSession
    model = StateFolder(spark, state_dir).models.load()
    order_col = model.preparation.layout.order
    require_columns(df.schema, [order_col])
    results_df = with_rejection_details(
        model.score(df), [col(order_col), "prediction", "reason"], cols(df.columns)
    )
    return _write_results(
        results_df, len(df.columns) - 1, OutputFolder(spark, output_dir), on_refusal
    )


def score_exports(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    output_dir: str,
    on_refusal: RejectPolicy = "quarantine",
    multi_line: bool = False,
) -> ScoringReport:
    """Score a directory of CSV exports, writing each record's `row_id` (in file order) and `prediction`.

    The output is plain CSV in `<output_dir>/predictions` and is overwritten on rerun. Files are read with the
    model's training schema. A feature missing from a file is treated as null in all its rows and is reported.
    """
    model = StateFolder(spark, state_dir).models.load()
    layout = model.preparation.layout
    row_id = F.col(csv_exports.ROW_NUMBER).alias("row_id")
    with csv_exports.open_exports(spark, input_dir, multi_line=multi_line) as exports:
        log.info("scoring input: %s", exports.shape)
        if missing_features := exports.lacking(layout.features):
            log.warning(
                "features that exports lack, with the number of those exports: %s",
                missing_features,
            )
        scored_df = model.score(
            exports.rows(layout.text_schema(), lenient=layout.inferred)
        )
        results_df = with_rejection_details(
            scored_df,
            [row_id, "prediction"],
            [row_id, *csv_exports.source_location_columns()],
        )
        report = _write_results(
            results_df,
            exports.shape.columns,
            OutputFolder(spark, output_dir, "csv"),
            on_refusal,
        )
    return replace(report, absent_columns=missing_features)


def with_rejection_details(
    scored_df: DataFrame,
    result_cols: Sequence[Column | str],
    detail_cols: Sequence[Column],
) -> DataFrame:
    """Select `result_cols` and a `refusal` struct, set only on rejected rows so the result is small enough to cache."""
    return scored_df.select(
        *result_cols,
        build_quarantine_record(
            detail_cols, F.col("reason"), F.col("faulty_column")
        ).alias("refusal"),
    )


def get_rejected_rows(results_df: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of `with_rejection_details`, flattened to the quarantine schema."""
    return results_df.where(F.col("refusal").isNotNull()).select("refusal.*")


def _write_results(
    results_df: DataFrame,
    column_count: int,
    output: OutputFolder,
    on_refusal: RejectPolicy,
) -> ScoringReport:
    observation = Observation()
    with cached(results_df):
        handle_rejected_rows(
            get_rejected_rows(results_df), output.quarantine, on_refusal
        )
        observed_df = results_df.observe(
            observation,
            F.count("*").alias("input_rows"),
            F.count("refusal").alias("refused_rows"),
        )
        output.predictions.replace(observed_df.drop("refusal"))
    row_count = observation.get["input_rows"]
    rejected_count = observation.get["refused_rows"]
    log.info(
        "scored %d rows of %d columns and refused %d",
        row_count,
        column_count,
        rejected_count,
    )
    return ScoringReport(row_count, column_count, rejected_count, output)
