"""Column type inference for CSV exports, based only on their values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions import csv_fields
from pricewright.functions.columns import col, min_by_string
from pricewright.operators.skew import lookup_join, materialize_with_size

_FIELD_TYPES = ("missing", "long", "double", "boolean")


def infer_types(archive: DataFrame) -> DataFrame:
    """Infer each file's column types from all values in an archive of `file_name`, `line_no` and `line_text`.

    Returns `data_rows`, `missing_rows` and `inferred_type`: 'long' or 'boolean' if every line has a value of that
    type, 'double' if every non-missing value is a decimal number, and 'string' otherwise. Malformed lines are skipped.
    """
    lines = archive.where(F.col("line_text") != "")
    headers, _, header_bytes = materialize_with_size(
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by_string(col("line_text"), col("line_no")).alias("header"),
        )
        .withColumn("header", csv_fields.split_fields(F.col("header")))
    )
    file_metadata = headers.select(
        "file_name", "header_no", F.size("header").alias("width")
    )
    field_type = F.col("kind")
    type_counts = (
        _infer_field_types(
            lookup_join(
                lines, file_metadata, ["file_name"], "inner", header_bytes
            ).where(F.col("line_no") > F.col("header_no"))
        )
        .groupBy("file_name", "column_index")
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(field_type == name).alias(name) for name in _FIELD_TYPES],
        )
    )
    header_fields = headers.select(
        "file_name", F.posexplode("header").alias("column_index", "column_name")
    )
    row_count = F.col("rows")
    inferred_type = (
        F.when((row_count > 0) & (F.col("long") == row_count), "long")
        .when(F.col("missing") + F.col("long") + F.col("double") == row_count, "double")
        .when(F.col("boolean") == row_count, "boolean")
        .otherwise("string")
    )
    column_stats = header_fields.join(
        type_counts, ["file_name", "column_index"], "left"
    ).fillna(0)
    return column_stats.select(
        *header_fields.columns,
        row_count.alias("data_rows"),
        F.col("missing").alias("missing_rows"),
        inferred_type.alias("inferred_type"),
    )


def _infer_field_types(lines: DataFrame) -> DataFrame:
    """Explode each well-formed line into `width` fields, with each field's type in `kind` (null for plain text)."""
    line = F.col("line_text")
    fields = F.col("fields")
    value = F.col("value")
    padded = F.concat(
        fields, F.array_repeat(F.lit(""), F.col("width") - F.size(fields))
    )
    exploded_fields = F.posexplode(F.when(F.size(fields) <= F.col("width"), padded))
    field_type = (
        F.when(csv_fields.nullify_missing("value").isNull(), "missing")
        .when(
            csv_fields.is_decimal(value),
            F.when(csv_fields.is_long(value), "long").otherwise("double"),
        )
        .when(csv_fields.is_boolean(value), "boolean")
    )
    return (
        lines.where(~csv_fields.has_unclosed_quote(line))
        .withColumn("fields", csv_fields.split_fields(line))
        .select("file_name", exploded_fields.alias("column_index", "value"))
        .withColumn("kind", field_type)
    )
