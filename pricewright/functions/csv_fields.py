"""Expressions for parsing CSV lines into fields.

Spark's CSV reader applies one header to all files, supports only one null marker and silently repairs unclosed
quotes. Exports need more control, so they are read as text and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import quoted
from pricewright.functions.measurements import DECIMAL_PATTERN

# Strings treated as null in an export, in addition to the empty string.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A quote is special only at the start of a field. An unclosed quote consumes the rest of the line.
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Lines without quotes, the common case, skip the field regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def is_blank(line: Column) -> Column:
    """Check whether an LF-delimited line is empty or contains only a carriage return."""
    return line.isin("", "\r")


def strip_carriage_return(record: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending. Any others are kept as data."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line contains a quoted field with no closing quote."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )


def nullify_missing(name: str) -> Column:
    """Replace empty strings and exact matches of `MISSING_MARKERS` with null in the named column."""
    return F.expr(
        f"if({quoted(name)} in {('', *MISSING_MARKERS)}, null, {quoted(name)})"
    )


def is_decimal(field: Column) -> Column:
    """Check whether the field is a decimal number, allowing surrounding spaces."""
    return field.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z")


def is_long(field: Column) -> Column:
    """Check whether the field is a 64-bit integer, allowing surrounding spaces."""
    return field.rlike(r"\A *+[+-]?+[0-9]++ *+\z") & field.try_cast("long").isNotNull()


def is_boolean(field: Column) -> Column:
    """Check whether the field is 'true' or 'false', ignoring case."""
    return (F.octet_length(field) <= 5) & field.rlike(r"\A(?i:true|false)\z")


def _unquote(field: Column) -> Column:
    pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"?+'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_replace(field, pattern, ""))
    ).otherwise(field)
