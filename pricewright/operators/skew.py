"""Skew handling for joins and groupings in which a hot key holds a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from pricewright.functions.columns import col, cols
from pricewright.sources.scratch import materialize

# Maximum size of a table that is broadcast.
BROADCAST_BYTES = 64 << 20
# A key with more rows than this is a hot key, and its rows are distributed across multiple tasks.
HEAVY_ROWS = 100_000
# A join salts at most this many of the hottest keys. Any key beyond the limit holds under 1/10,000 of the rows.
SALTED_KEYS = 10_000
MAX_SALTS = 20_000


class MaterializedTable(NamedTuple):
    """A materialized DataFrame with its row count and estimated size."""

    table: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's memory footprint in a broadcast hash table, erring on the high side."""
    size = F.lit(32 + 16 * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(col(field.name)), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += 4 * F.coalesce(
                F.octet_length(col(field.name).cast("string")), F.lit(0)
            )
    return size


def materialize_with_size(table: DataFrame) -> MaterializedTable:
    """Materialize the table to scratch storage, collecting its row count and estimated size in the same pass."""
    observation = Observation()
    observed_df = table.observe(
        observation,
        F.count("*").alias("rows"),
        F.sum(estimate_row_bytes(table.schema)).alias("bytes"),
    )
    return MaterializedTable(
        materialize(observed_df), observation.get["rows"], observation.get["bytes"] or 0
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to the lookup `table`, which must be unique on `join_keys`.

    The table is materialized and measured unless `table_bytes` is given, and is broadcast only if it is small.
    Otherwise a shuffle join is used, with hot keys salted.
    """
    if table_bytes is None:
        table, _, table_bytes = materialize_with_size(table)
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(join_keys), how)
    return salted_join(rows, table, join_keys, how)


def split_by_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups. The latter is None if there are no hot keys."""
    hot_keys = materialize_with_size(
        _find_hot_keys(rows, keys).select("_fingerprint", F.lit(True).alias("_heavy"))
    )
    if hot_keys.rows == 0:
        return rows, None
    flagged_df = lookup_join(
        _with_key_hash(rows, keys),
        hot_keys.table,
        ["_fingerprint"],
        table_bytes=hot_keys.size_bytes,
    )
    is_hot_key = F.col("_heavy").isNotNull()
    return flagged_df.where(~is_hot_key).select(*cols(rows.columns)), flagged_df.where(
        is_hot_key
    ).select(*cols(rows.columns))


def materialize_and_split_by_skew(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize an expensive input before `split_by_skew`, so that it is not recomputed for each output."""
    observation = Observation()
    rows = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return (
        split_by_skew(rows, keys)
        if observation.get["rows"] > HEAVY_ROWS
        else (rows, None)
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of the keys. It is only used to route rows, so collisions affect performance but not results."""
    return rows.withColumn("_fingerprint", F.xxhash64(*cols(keys)))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _with_key_hash(rows, keys)
        .groupBy("_fingerprint")
        .count()
        .where(F.col("count") > HEAVY_ROWS)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join to a table with unique keys, salting hot keys to distribute their rows across tasks."""
    salt_counts_df = materialize(
        _find_hot_keys(rows, join_keys)
        .orderBy(F.desc("count"))
        .limit(SALTED_KEYS)
        .select(
            F.col("_fingerprint").alias("_salted_key"),
            F.least(F.ceil(F.col("count") / HEAVY_ROWS), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        key_hash = F.xxhash64(
            *[col(name).cast(rows.schema[name].dataType) for name in join_keys]
        )
        joined_df = df.join(
            F.broadcast(salt_counts_df), key_hash == F.col("_salted_key"), "left"
        )
        return joined_df.select(*cols(df.columns), salt.alias("_salt"))

    # Derive the salt from a row hash, never a random number, so partitioning is deterministic across task retries.
    content_hash = F.xxhash64(
        *[
            col(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
    )
    salt_count = F.coalesce(F.col("_salts"), F.lit(1))
    salted_df = with_salt(rows, F.pmod(content_hash, salt_count))
    replicated_df = with_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
