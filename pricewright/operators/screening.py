"""Numeric parsing and row validation for raw feature columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.errors import RejectedRowError
from pricewright.functions.columns import col, collection_literal, finite
from pricewright.functions.measurements import parse_decimal
from pricewright.layout import Layout

MALFORMED_LINE = "malformed_line"
MALFORMED_MEASUREMENT = "malformed_measurement"
UNREADABLE_VALUE = "unreadable_value"
MISSING_CATEGORY = "missing_category"
UNSEEN_LEVEL = "unseen_level"

# The rejection reason and the column that failed validation. Both are null for valid rows.
REASON = "_reason"
ERROR_COLUMN = "_faulty_column"
# Added by text readers. Describes the input line if it could not be parsed, and is null otherwise.
IS_MALFORMED_LINE = "_broken_line"
# Optionally added by text readers. Lists the row's columns whose text cannot be cast to their saved type.
UNREADABLE = "_unreadable"


class ValidationCheck(NamedTuple):
    """A failure condition for a parsed row or one of its columns."""

    reason: str
    column: str | None
    failed: Column


def parse_numbers(df: DataFrame, layout: Layout) -> DataFrame:
    """Parse each numeric feature to a finite double or null. Originals remain available via `get_raw_column`."""
    raw_columns = {_raw_column_name(name): col(name) for name in layout.numeric}
    # Each step references the previous result twice, so separate projections ensure each is evaluated only once.
    return (
        df.withColumns(
            raw_columns
            | {
                rule.column: rule.without_unit(col(rule.column))
                for rule in layout.units
            }
        )
        .withColumns({name: parse_decimal(col(name)) for name in layout.measurements})
        .withColumns({name: finite(col(name)) for name in layout.numeric})
    )


def get_raw_column(layout: Layout, name: str) -> Column:
    """Return the original, unparsed value of a column in a parsed DataFrame."""
    return (
        col(_raw_column_name(name)).alias(name) if name in layout.numeric else col(name)
    )


def measurement_checks(layout: Layout) -> list[ValidationCheck]:
    """Build checks that flag measurements whose text cannot be parsed as a number."""
    return [
        ValidationCheck(
            MALFORMED_MEASUREMENT,
            rule.column,
            rule.is_malformed(get_raw_column(layout, rule.column), col(rule.column)),
        )
        for rule in layout.units
    ]


def type_checks(layout: Layout) -> list[ValidationCheck]:
    """Build checks for rows read from text that flag values not matching their column's inferred type."""
    return [
        ValidationCheck(UNREADABLE_VALUE, name, F.array_contains(UNREADABLE, name))
        for name in layout.inferred
    ]


def category_checks(layout: Layout) -> list[ValidationCheck]:
    """Build checks that flag null categorical values, which cannot be median-imputed like numeric ones."""
    return [
        ValidationCheck(MISSING_CATEGORY, name, col(name).isNull())
        for name in layout.categorical
    ]


def training_checks(layout: Layout) -> list[ValidationCheck]:
    """Return all checks applied to training rows, in order of precedence."""
    return [*measurement_checks(layout), *category_checks(layout)]


def with_validation_result(
    df: DataFrame, checks: Sequence[ValidationCheck]
) -> DataFrame:
    """Add `REASON` and `ERROR_COLUMN` from each row's first failed check. A malformed line takes precedence."""
    if IS_MALFORMED_LINE in df.columns:
        checks = [
            ValidationCheck(MALFORMED_LINE, None, col(IS_MALFORMED_LINE).isNotNull()),
            *checks,
        ]
    first_failed_index = F.coalesce(
        *[F.when(check.failed, index) for index, check in enumerate(checks)], F.lit(-1)
    )
    result_columns = {
        REASON: F.get(
            collection_literal([check.reason for check in checks], "array<string>"),
            "_failed",
        ),
        ERROR_COLUMN: F.get(
            collection_literal([check.column for check in checks], "array<string>"),
            "_failed",
        ),
    }
    return (
        df.withColumn("_failed", first_failed_index)
        .withColumns(result_columns)
        .drop("_failed")
    )


def parse_and_validate(df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the numeric features and apply the training checks."""
    return with_validation_result(parse_numbers(df, layout), training_checks(layout))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns while preventing predicate pushdown.

    Catalyst pushes a regular filter below the projections and repeats the parsing for every reference to a
    parsed value. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return filter_without_pushdown(validated_df, F.col(REASON).isNull())


def build_quarantine_record(
    row_columns: Sequence[Column], reason: Column, error_column: Column
) -> Column:
    """Build a quarantine struct of `reason`, `column_name` and `row` (from `row_columns`), or null for valid rows."""
    record = F.struct(
        reason.alias("reason"),
        error_column.alias("column_name"),
        F.struct(*row_columns).alias("row"),
    )
    return F.when(reason.isNotNull(), record)


def quarantine_record_from_validation(row_columns: Sequence[Column]) -> Column:
    """Build a quarantine record from the columns added by `with_validation_result`."""
    return build_quarantine_record(row_columns, F.col(REASON), F.col(ERROR_COLUMN))


def refused_rows(validated_df: DataFrame, row_columns: Sequence[Column]) -> DataFrame:
    """Return the rows that failed validation, in the quarantine schema."""
    rejected_df = filter_without_pushdown(validated_df, F.col(REASON).isNotNull())
    return rejected_df.select(
        quarantine_record_from_validation(row_columns).alias("refusal")
    ).select("refusal.*")


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise `RejectedRowError` if there are any quarantine records. The reported row is chosen deterministically."""
    example = rejected_df.orderBy("reason", col("row").cast("string")).first()
    if example is not None:
        location = f" in column '{example.column_name}'" if example.column_name else ""
        raise RejectedRowError(f"{example.reason}{location}: {example.row.asDict()}")


def list_validation_errors(
    parsed_df: DataFrame, layout: Layout, checks: Sequence[ValidationCheck]
) -> DataFrame:
    """Return one row per failed check, with the ordering column, `column_name`, `fault` and `raw_value`."""
    error_structs = [
        F.when(
            check.failed,
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.lit(check.reason).alias("fault"),
                get_raw_column(layout, check.column).alias("raw_value"),
            ),
        )
        for check in checks
    ]
    exploded_df = parsed_df.select(
        col(layout.order), F.explode(F.array(*error_structs)).alias("_fault")
    )
    return exploded_df.where(F.col("_fault").isNotNull()).select(
        col(layout.order), "_fault.*"
    )


def _raw_column_name(name: str) -> str:
    return f"_raw_{name}"
