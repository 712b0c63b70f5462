"""Intermediate tables in the shared checkpoint directory, and join strategies based on their measured size."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from pricewright.operators import skew
from pricewright.session import session_defaults
from pricewright.sources.scratch import scratch_path, short_lived_scratch

# Maximum size of a broadcast table. Kept low because tasks need most of their memory for text.
BROADCAST_BYTES = 16 << 20

# Spark's default limit suits narrow rows. Each batch of texts is held in several copies outside the executor heap.
ARROW_BATCH_BYTES = 4 << 20

_WHILE_STORING = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class Stored(NamedTuple):
    """A table materialised on shared storage, with statistics collected during the write."""

    table: DataFrame
    rows: int
    size_bytes: int
    totals: dict[str, float]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if it is small enough."""
        return F.broadcast(self.table) if self.fits_broadcast else self.table

    def select(self, *columns: Column | str) -> "Stored":
        """Select and optionally rename columns. The measured size remains an upper bound."""
        return self._replace(table=self.table.select(*columns))

    def where(self, condition: Column, rows: int) -> "Stored":
        """Filter the table and scale its size to the given number of matching `rows`, assuming a uniform row size."""
        return Stored(
            self.table.where(condition),
            rows,
            self.size_bytes * rows // max(self.rows, 1),
            {},
        )


def materialise(rows: DataFrame, path: str | None = None, **totals: Column) -> Stored:
    """Write the rows to Parquet so that executor loss cannot change them, summing each of `totals` during the write."""
    spark = rows.sparkSession
    path = path or scratch_path(spark, "table")
    sums = totals | {
        "rows": F.lit(1),
        "bytes": 32 + _estimate_memory_bytes(rows, rows.schema),
    }
    observation = Observation()
    with session_defaults(spark, _WHILE_STORING):
        rows.observe(
            observation, *[F.sum(value).alias(name) for name, value in sums.items()]
        ).write.parquet(path)
    metrics = {name: value or 0 for name, value in observation.get.items()}
    # The literal filter tells the optimiser when the table is empty, so it can eliminate joins with it.
    table = (
        spark.read.schema(rows.schema).parquet(path).where(F.lit(metrics["rows"] > 0))
    )
    return Stored(table, metrics.pop("rows"), metrics.pop("bytes"), metrics)


def materialise_result(spark: SparkSession, build: Callable[[], DataFrame]) -> Stored:
    """Materialise the result of `build` and clean up the intermediate tables it created."""
    path = scratch_path(spark, "result")
    with short_lived_scratch(spark):
        return materialise(build(), path)


def attach(
    rows: DataFrame,
    entries: Stored,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_key: float = math.inf,
) -> DataFrame:
    """Join `rows` many-to-one to the lookup table `entries`, broadcasting it if it is small enough.

    Otherwise, skewed keys are detected and salted, unless the upper bound `rows_per_key` rules out skew.
    """
    if entries.fits_broadcast or rows_per_key <= skew.HEAVY_ROWS:
        return rows.join(entries.join_side, list(keys), how)
    return skew.salted_join(rows, entries.table, keys, how)


def bucket_count(spark: SparkSession, total: float, per_bucket: int) -> int:
    """Return enough buckets to keep their average size within `per_bucket`, and at least one per shuffle partition."""
    return max(
        int(total // per_bucket) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless already configured. Rows are never truncated or dropped.

    The setting is left on the session because Spark reads it only when the caller executes the plan.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(ARROW_BATCH_BYTES))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with the empty string."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once. Columns with the same names are overwritten."""
    temp_col = temp_column_name(rows)
    df = rows.withColumn(temp_col, struct)
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def temp_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that is longer than any existing one, so it cannot collide."""
    return "_helper".ljust(max(map(len, rows.columns), default=0) + 1, "_")


def _estimate_memory_bytes(value: Column | DataFrame, kind: DataType) -> Column:
    """Estimate the in-memory size of a value or a whole row, erring on the high side."""
    base_size = F.lit(16).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    if isinstance(kind, (StringType, BinaryType)):
        return base_size + F.zeroifnull(F.octet_length(value))
    if not isinstance(kind, ArrayType):
        return base_size
    if isinstance(kind.elementType, NumericType):
        return base_size + 8 * F.zeroifnull(F.array_size(value)).cast("long")
    return F.coalesce(
        F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_memory_bytes(x, kind.elementType),
        ),
        base_size,
    )
