"""Parallel reader for CSV exports that supports per-file headers and numbers rows in file order.

An export is a file under the input folder, identified by its relative path. A very large export may instead be a
`file_name=<name>` folder of consecutive part files, as written by Spark, with the header in the first part. Lines
are terminated by a line feed. Each record is a single line unless the caller enables multiline quoted fields.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pricewright.errors import InputError
from pricewright.functions import csv_fields
from pricewright.functions.columns import col, collection_literal, min_by_string
from pricewright.operators.screening import (
    IS_MALFORMED_LINE,
    UNREADABLE,
    filter_without_pushdown,
)
from pricewright.operators.skew import lookup_join, materialize_with_size
from pricewright.session import session_defaults
from pricewright.sources import files
from pricewright.sources.csv_records import SPLIT_KEYS, assemble_records
from pricewright.sources.scratch import short_lived_scratch
from pricewright.sources.tables import NO_FILE_AGE_LIMIT

# Metadata columns that the reader adds to the schema, in addition to `IS_MALFORMED_LINE`.
FILE_NAME = "_file_name"
ROW_IN_FILE = "_row_in_file"
ROW_NUMBER = "_row_number"
LINE = "_line"

# Maximum number of column names collected for a report. Columns present in every header take priority.
REPORTED_COLUMNS = 100_000

# Marker and metadata paths that file writers create alongside their data.
_MARKER_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|_schema\.json|_(committed|started)_[^/]*)(/|$)"
)


class ExportShape(NamedTuple):
    """The number of exports with a header, their total data record count, and the maximum header field count."""

    files: int
    rows: int
    columns: int


@contextmanager
def open_exports(
    spark: SparkSession,
    folder: str,
    per_subfolder: bool = False,
    multi_line: bool = False,
) -> Iterator[CsvExports]:
    """Open the exports under a folder, or a single file, for use within the context. Scratch space is freed on exit.

    `per_subfolder` restarts row numbering in each subfolder. `multi_line` allows quoted fields to span lines, at the
    cost of one shuffle and a temporary copy of the lines.
    """
    require_no_hidden_exports(spark, folder)
    # Pin this setting, or Spark derives the file splits from the cluster size at the time of each pass.
    stable_split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with session_defaults(spark, stable_split_conf), short_lived_scratch(spark):
        text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        yield CsvExports(
            _select_lines_with_location(text_df), folder, per_subfolder, multi_line
        )


class CsvExports:
    """The raw lines of a set of CSV exports, with the metadata needed to number and parse them.

    An initial pass counts the lines in each file split. Later passes assign row numbers on read, which avoids copying
    or sorting the lines.
    """

    def __init__(
        self,
        lines: DataFrame,
        folder: str,
        per_subfolder: bool = False,
        multi_line: bool = False,
    ):
        export_name = _export_name(
            col("_path"), files.get_absolute_path(lines.sparkSession, folder)
        )
        # The IDs are consecutive within a file split.
        position = F.monotonically_increasing_id()
        if multi_line:
            records_df = assemble_records(
                lines.withColumn("_place", position), _file_window(export_name)
            )
        else:
            records_df = lines.where(~csv_fields.is_blank(col(LINE))).withColumn(
                "_place", position
            )
        self._lines = records_df.withColumn(
            LINE, csv_fields.strip_carriage_return(col(LINE))
        )

        observation = Observation()
        splits_df = _describe_splits(self._lines, export_name, per_subfolder).observe(
            observation,
            F.count("file_rows").alias("files"),
            F.zeroifnull(F.sum("file_rows")).alias("rows"),
            F.zeroifnull(F.max(F.size("header"))).alias("columns"),
            F.to_json(F.coalesce(F.min_by("header", FILE_NAME), F.array())).alias(
                "first_header"
            ),
        )
        self._splits = materialize_with_size(splits_df)
        metrics = dict(observation.get)
        self.first_header: list[str] = json.loads(metrics.pop("first_header"))
        self.shape = ExportShape(**metrics)

    def files(self) -> DataFrame:
        """Return one row per export, with `FILE_NAME`, `header` and the data record count `file_rows`."""
        return self._splits.table.where("file_rows is not null").select(
            FILE_NAME, "header", "file_rows"
        )

    @cached_property
    def files_with(self) -> dict[str, int]:
        """The number of headers containing each column. Columns common to all come first, in the first header's order."""
        columns_df = self.files().select(
            FILE_NAME, F.posexplode(F.array_distinct("header")).alias("place", "name")
        )
        counts_df = columns_df.groupBy("name").agg(
            F.count("*").alias("files"), F.min_by("place", FILE_NAME).alias("place")
        )
        return {
            name: count
            for name, count, _ in counts_df.sort(F.desc("files"), "place", "name").take(
                REPORTED_COLUMNS
            )
        }

    def lacking(self, column_names: Collection[str]) -> dict[str, int]:
        """Return the number of exports missing each given column, omitting columns present in every export."""
        missing_counts = {
            name: self.shape.files - self.files_with.get(name, 0)
            for name in column_names
        }
        return {name: count for name, count in missing_counts.items() if count}

    def rows(self, schema: StructType, lenient: Collection[str] = ()) -> DataFrame:
        """Parse each data record into a row with the schema's string, numeric and boolean columns.

        Columns are resolved against each file's header; missing columns and missing-value markers become null. A
        record with extra fields, an unclosed quote or a type mismatch is malformed: all its values are null, and
        `IS_MALFORMED_LINE` holds its `source_location_columns`. A type mismatch in a `lenient` column nulls only that
        value and adds the column to `UNREADABLE`. `ROW_NUMBER` is zero-based, ordered by file name and line.
        """
        column_names = collection_literal(schema.names, "array<string>")
        field_indices = F.transform(
            column_names, lambda name: F.array_position("header", name).cast("int") - 1
        )
        splits_df = self._splits.table.withColumns(
            {"_width": F.size("header"), "_field_of": field_indices}
        )
        size_bytes = self._splits.size_bytes + self._splits.rows * 4 * len(schema)
        row_index_sql = "if(_place between _first and _last, _place + _place_to_row, raise_error('an export has changed'))"
        numbered_df = (
            lookup_join(
                self._lines,
                splits_df.drop("header", "file_rows"),
                SPLIT_KEYS,
                "left",
                size_bytes,
            )
            .withColumn(ROW_IN_FILE, F.expr(row_index_sql))
            .where(f"{ROW_IN_FILE} >= 0")
            .withColumn(ROW_NUMBER, F.expr(f"_rows_before_file + {ROW_IN_FILE}"))
        )
        return _apply_schema(numbered_df, schema, lenient)

    def with_further_columns(
        self, declared_schema: StructType, ignore: Collection[str] = ()
    ) -> StructType:
        """Extend the declared schema with the columns common to all exports, inferring types from well-formed lines.

        Decimal columns are inferred as double, true/false columns as boolean, and all others as string. Names that
        start with an underscore or match an earlier name case-insensitively are skipped.
        """
        names_by_lowercase = dict.fromkeys(
            name.lower() for name in ("", *declared_schema.names, *ignore)
        )
        for name, count in self.files_with.items():
            if count == self.shape.files and not name.startswith("_"):
                names_by_lowercase.setdefault(name.lower(), name)
        extra_columns = list(filter(None, names_by_lowercase.values()))
        if not extra_columns:
            return declared_schema
        raw_df = self.rows(
            StructType(
                [
                    *declared_schema,
                    *[StructField(name, StringType()) for name in extra_columns],
                ]
            )
        )
        type_checks = [
            F.struct(
                F.every(csv_fields.is_decimal(col(name))),
                F.every(csv_fields.is_boolean(col(name))),
            )
            for name in extra_columns
        ]
        schema = StructType(list(declared_schema))
        for name, (all_numbers, all_booleans) in zip(
            extra_columns, raw_df.agg(*type_checks).first()
        ):
            is_string = all_numbers is False and not all_booleans
            schema.add(
                name,
                (
                    StringType()
                    if is_string
                    else BooleanType() if all_booleans else DoubleType()
                ),
            )
        return schema


def require_no_hidden_exports(spark: SparkSession, folder: str) -> None:
    """Raise `InputError` listing exports that Spark would skip because their names start with `_` or `.`."""
    hidden_paths = [
        path
        for path in files.glob_recursive(spark, folder, "{_*,.*.csv}")
        if not _MARKER_PATH_PATTERN.search(path)
    ]
    if hidden_paths:
        raise InputError(
            f"Spark does not read names that begin with '_' or '.'; rename {', '.join(hidden_paths[:20])}"
        )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of exports moved into a folder, as input for `CsvExports`.

    Each micro-batch reads all available files, so the part files of an export are processed together.
    """
    require_no_hidden_exports(spark, folder)
    return _select_lines_with_location(
        spark.readStream.options(**NO_FILE_AGE_LIMIT).text(
            folder, lineSep="\n", recursiveFileLookup=True
        )
    )


def source_location_columns() -> list[Column]:
    """Return the columns needed to locate and fix a source line: `file_name`, `row_no` in the file and `line_text`."""
    return [
        col(FILE_NAME).alias("file_name"),
        col(ROW_IN_FILE).alias("row_no"),
        col(LINE).alias("line_text"),
    ]


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the `source_location_columns` of each malformed line in the parsed exports."""
    return filter_without_pushdown(
        parsed_df, col(IS_MALFORMED_LINE).isNotNull()
    ).select(f"{IS_MALFORMED_LINE}.*")


def restore_exports(archive_df: DataFrame, folder: str) -> None:
    """Write an archive of `file_name`, `line_no` and `line_text` to a new folder as UTF-8 exports.

    Large exports are written in parallel as multiple part files.
    """
    sort_keys = ["file_name", "line_no"]
    sorted_df = archive_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )


def _select_lines_with_location(text_df: DataFrame) -> DataFrame:
    location_exprs = [
        "_metadata.file_path as _path",
        "_metadata.file_block_start as _split",
    ]
    return text_df.selectExpr(*location_exprs, f"value as {LINE}")


def _split_order() -> list[Column]:
    """Return the sort keys for file splits. Shorter paths sort first so that part 99999 precedes part 100000."""
    return [F.length("_path"), *map(col, SPLIT_KEYS)]


def _file_window(export_name: Column) -> WindowSpec:
    return Window.partitionBy(export_name).orderBy(*_split_order())


def _describe_splits(
    lines: DataFrame, export_name: Column, per_subfolder: bool
) -> DataFrame:
    """Return each file split's export name, `header` and the offsets that convert line positions to row numbers.

    The windows process only one row per split, each representing up to a hundred megabytes of lines. `file_rows` is
    set only on the first split of each export.
    """
    position = col("_place")
    file_window = Window.partitionBy("scope", FILE_NAME).orderBy(*_split_order())
    splits_df = (
        lines.groupBy(*SPLIT_KEYS)
        .agg(
            F.min(position).alias("_first"),
            F.max(position).alias("_last"),
            min_by_string(col(LINE), position).alias("top"),
        )
        .withColumns({FILE_NAME: export_name, "lines": F.expr("_last - _first + 1")})
        .withColumn("scope", F.substring_index(FILE_NAME, "/", int(per_subfolder)))
    )
    # The header is row -1 of its file.
    splits_df = splits_df.withColumns(
        {
            "header": F.first("top").over(file_window),
            "first_row": F.sum("lines").over(file_window) - col("lines") - 1,
            "file_rows": F.sum("lines").over(
                file_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).withColumn("rows", F.expr("lines + least(first_row, 0)"))
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("scope").orderBy(FILE_NAME, *_split_order())
    )
    return splits_df.select(
        *SPLIT_KEYS,
        FILE_NAME,
        "_first",
        "_last",
        F.expr("first_row - _first as _place_to_row"),
        (cumulative_rows - F.expr("rows + greatest(first_row, 0)")).alias(
            "_rows_before_file"
        ),
        csv_fields.split_fields(col("header")).alias("header"),
        F.expr("if(first_row < 0, file_rows - 1, null) as file_rows"),
    )


def _export_name(path: Column, root: str) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    absolute_path = percent_decode(F.regexp_replace(path, r"\A[^/]*:(?://[^/]*)?", ""))
    relative_path = F.substr(absolute_path, F.lit(len(root.rstrip("/")) + 2))
    partition_value = F.regexp_extract(relative_path, r"\Afile_name=([^/]+)/[^/]+\z", 1)
    basename = F.substring_index(absolute_path, "/", -1)
    return (
        F.when(partition_value != "", percent_decode(partition_value))
        .when(relative_path != "", relative_path)
        .otherwise(basename)
    )


def _apply_schema(
    numbered_df: DataFrame, schema: StructType, lenient: Collection[str]
) -> DataFrame:
    field_exprs = {
        name: F.expr(f"get(_fields, _field_of[{index}])")
        for index, name in enumerate(schema.names)
    }
    fields_df = (
        numbered_df.withColumn("_fields", csv_fields.split_fields(col(LINE)))
        .withColumns(field_exprs)
        .withColumns({name: csv_fields.nullify_missing(name) for name in schema.names})
    )
    is_malformed = F.expr("size(_fields) > _width") | csv_fields.has_unclosed_quote(
        col(LINE)
    )
    unreadable_columns = []
    typed_columns = {}
    for field in schema:
        should_nullify = col("_is_broken")
        if not isinstance(field.dataType, StringType):
            is_type_mismatch = F.equal_null(
                _matches_type(col(field.name), field.dataType), F.lit(False)
            )
            if field.name in lenient:
                unreadable_columns.append(F.when(is_type_mismatch, field.name))
                should_nullify |= is_type_mismatch
            else:
                is_malformed |= is_type_mismatch
        typed_columns[field.name] = F.when(
            ~should_nullify, col(field.name).cast(field.dataType)
        )
    error_columns = {
        IS_MALFORMED_LINE: F.when(
            col("_is_broken"), F.struct(*source_location_columns())
        )
    }
    error_columns |= (
        {UNREADABLE: F.array_compact(F.array(*unreadable_columns))}
        if unreadable_columns
        else {}
    )
    return (
        fields_df.withColumn("_is_broken", is_malformed)
        .withColumns(typed_columns | error_columns)
        .select(
            FILE_NAME,
            ROW_IN_FILE,
            ROW_NUMBER,
            LINE,
            *error_columns,
            *map(col, schema.names),
        )
    )


def _matches_type(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return csv_fields.is_boolean(field)
    return (
        csv_fields.is_long(field)
        if isinstance(data_type, LongType)
        else csv_fields.is_decimal(field)
    )
