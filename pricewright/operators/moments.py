"""Means and scales of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pricewright.functions.columns import col, finite, stack


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the `value_count`, `mean`, `scale` and `is_constant` of its finite values.

    The scale is the population standard deviation, or 1 for a constant column. The column minimum is subtracted
    first (exactly, for integers) to avoid losing precision when values have a large offset and a small spread.
    """
    values = {
        name: (
            col(name).cast("long")
            if isinstance(df.schema[name].dataType, IntegralType)
            else finite(col(name))
        )
        for name in columns
    }
    minima = df.agg(*[F.min(value) for value in values.values()]).first()
    moments = {}
    for (name, value), minimum in zip(values.items(), minima):
        offset = F.lit(minimum or 0)
        shifted_value = F.coalesce(
            F.try_subtract(value, offset).cast("double"), value.cast("double") - offset
        )
        is_constant = F.max(shifted_value) == 0
        moments[name] = F.struct(
            F.count(shifted_value).alias("value_count"),
            (offset + F.avg(shifted_value)).alias("mean"),
            F.when(is_constant, 1.0)
            .otherwise(F.stddev_pop(shifted_value))
            .alias("scale"),
            is_constant.alias("is_constant"),
        )
    return df.select(stack(moments, "moments")).select("column_name", "moments.*")
