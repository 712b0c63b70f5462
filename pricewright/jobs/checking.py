"""Validate CSV exports against the saved model before scoring, without schema inference or fitting."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col, collection_literal
from pricewright.jobs.folders import StateFolder
from pricewright.models.preparation import Preparation
from pricewright.operators.screening import IS_MALFORMED_LINE
from pricewright.sources.csv_exports import FILE_NAME, CsvExports, open_exports
from pricewright.sources.scratch import materialize, scratch_path


def check_exports(
    spark: SparkSession, input_dir: str, state_dir: str, multi_line: bool = False
) -> DataFrame:
    """Return a validation report with one row per file and column, covering its header and the live model's features.

    `status` is 'used', 'absent' from the header or 'ignored' by the model. `file_columns`, `file_rows` and
    `malformed_rows` are file-level counts. Among well-formed records, `filled_rows` would be imputed with the column
    median, and `refused_rows` would be rejected because of this column. Each column is validated independently.
    """
    preparation = StateFolder(spark, state_dir).models.load_preparation()
    report_path = scratch_path(spark, "check")
    with open_exports(spark, input_dir, multi_line=multi_line) as exports:
        return materialize(_build_validation_report(exports, preparation), report_path)


def _build_validation_report(
    exports: CsvExports, preparation: Preparation
) -> DataFrame:
    layout = preparation.layout
    df = preparation.judge(exports.rows(layout.text_schema(), lenient=layout.inferred))
    checks = preparation.checks(df)
    is_well_formed = col(IS_MALFORMED_LINE).isNull()

    def build_counts(feature: str) -> Column:
        is_rejected = reduce(
            or_,
            (check.failed for check in checks if check.column == feature),
            F.lit(False),
        )
        is_imputed = col(feature).isNull() & ~is_rejected
        return F.struct(
            F.count_if(is_well_formed & is_imputed).alias("filled"),
            F.count_if(is_well_formed & is_rejected).alias("refused"),
        )

    features = collection_literal(layout.features, "array<string>")
    counts_by_feature = F.map_from_arrays(
        features, F.array(*map(build_counts, layout.features))
    )
    file_stats_df = df.groupBy(FILE_NAME).agg(
        F.count(IS_MALFORMED_LINE).alias("malformed"), counts_by_feature.alias("counts")
    )
    name = F.col("column_name")
    column_counts = F.try_element_at("counts", name)
    status = F.when(~F.array_contains("header", name), "absent").when(
        F.array_contains(features, name), "used"
    )
    return (
        exports.files()
        .join(file_stats_df, FILE_NAME, "left")
        .withColumn("column_name", F.explode(F.array_union("header", features)))
        .select(
            col(FILE_NAME).alias("file_name"),
            "column_name",
            status.otherwise("ignored").alias("status"),
            F.size("header").alias("file_columns"),
            "file_rows",
            F.zeroifnull("malformed").alias("malformed_rows"),
            F.zeroifnull(column_counts["filled"]).alias("filled_rows"),
            F.zeroifnull(column_counts["refused"]).alias("refused_rows"),
        )
    )
