"""Column expression helpers shared by all operators."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name, avoiding the many JVM calls `F.col` makes to capture the call site."""
    return F.expr(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Reference columns by their literal names."""
    return [col(name) for name in names]


def is_numeric_type(data_type: DataType) -> bool:
    """Return whether a column of this type can be a numeric feature. Booleans count as 1 and 0."""
    return isinstance(data_type, (NumericType, BooleanType))


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def nullify_non_finite(field: StructField) -> Column:
    """Normalize a column for row comparison by replacing non-finite numbers with null."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return finite(col(field.name)).cast(field.dataType).alias(field.name)
    return col(field.name)


def truncate(value: Column) -> Column:
    """Truncate a double toward zero. The result stays a double to avoid overflow."""
    return F.when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD, value.cast("long").cast("double")
    ).otherwise(value)


def row_hash(columns: Sequence[Column]) -> Column:
    """Hash multiple columns into one value. Spark's hash skips nulls, so null indicators are hashed as well."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def min_by_string(value: Column, order_by: Column) -> Column:
    """Compute `min_by` on strings without a sort, provided each task has few groups.

    Spark uses sort-based aggregation for string buffers unless another aggregate in the same operator has an
    object buffer. The empty `collect_set` is such an aggregate, so it enables ObjectHashAggregate.
    """
    return F.get(
        F.array(F.min_by(value, order_by)),
        F.size(F.collect_set(F.lit(None).cast("int"))),
    )


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def stack(expressions: dict[str, Column], value_name: str) -> Column:
    """Unpivot named expressions into one row of `column_name` and value per entry."""
    entries = [
        F.struct(F.lit(name).alias("column_name"), value.alias(value_name))
        for name, value in expressions.items()
    ]
    return F.inline(F.array(*entries))
