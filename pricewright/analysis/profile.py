"""Data profiling reports on raw input before training."""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, nullify_non_finite, stack
from pricewright.functions.measurements import unit_of
from pricewright.functions.metrics import product_sums
from pricewright.layout import Layout
from pricewright.models.gram import unpack
from pricewright.models.training_set import TrainingSet
from pricewright.operators.dedup import get_dedup_keys
from pricewright.operators.medians import compute_group_order_statistic
from pricewright.operators.ordering import add_running_sums
from pricewright.operators.screening import (
    ERROR_COLUMN,
    REASON,
    measurement_checks,
    parse_numbers,
    get_raw_column,
    parse_and_validate,
)
from pricewright.operators.skew import lookup_join, estimate_row_bytes
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import create_local_table


def profile_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Report the table's shape and each column's role and count of null or non-finite values, in a single pass."""
    layout = layout.resolve(df.schema)
    fields = [field for field in df.schema if field.name != layout.order]
    profiles = {
        field.name: F.struct(
            F.lit(layout.role_of(field.name)).alias("role"),
            F.count("*").alias("table_rows"),
            F.lit(len(fields)).alias("table_columns"),
            (F.count("*") - F.count(nullify_non_finite(field))).alias("missing_rows"),
        )
        for field in fields
    }
    profile_df = df.select(stack(profiles, "profile")).select(
        "column_name", "profile.*"
    )
    return profile_df.withColumn("has_missing", F.col("missing_rows") > 0)


def count_units(df: DataFrame, layout: Layout) -> DataFrame:
    """Report row counts, malformed counts and value statistics for each unit spelling in each measurement column.

    Cleaning strips units without converting them, so units with different value ranges should be reviewed.
    """
    measurements = {
        check.column: F.struct(
            unit_of(get_raw_column(layout, check.column)).alias("unit"),
            col(check.column).alias("value"),
            check.failed.alias("malformed"),
        )
        for check in measurement_checks(layout)
    }
    return (
        parse_numbers(df, layout)
        .select(stack(measurements, "reading"))
        .select("column_name", "reading.*")
        .where(F.col("unit").isNotNull())
        .groupBy("column_name", "unit")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("malformed").alias("malformed_rows"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def find_price_conflicts(df: DataFrame, layout: Layout) -> DataFrame:
    """Find duplicate listings with conflicting prices, reporting the price deduplication keeps and the price range.

    The first pass shuffles only a hash and the min and max price per listing. Only the candidate conflicts it
    finds are then compared on the full key.
    """
    order = col(layout.order)
    price = col(layout.target)
    keys = [name for name in df.columns if name not in (layout.order, layout.target)]
    listings = df.select(
        order, price, *get_dedup_keys(df, {layout.order, layout.target})
    )
    listings = listings.withColumn("_listing", F.xxhash64(*cols(keys)))
    candidates = (
        listings.groupBy("_listing")
        .agg((F.min(price) < F.max(price)).alias("_differs"))
        .where("_differs")
    )
    price_counts = (
        lookup_join(listings, candidates.select("_listing"), ["_listing"], "inner")
        .groupBy("_listing", *cols(keys), price)
        .agg(F.count("*").alias("count"), F.min(order).alias("_first"))
    )
    aggregates = [
        F.min("_first").alias("kept_row_id"),
        F.min_by(price, "_first").alias("kept_price"),
        F.sum("count").alias("copies"),
        F.count(price).alias("distinct_prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ]
    listing_stats = compute_group_order_statistic(
        price_counts, ["_listing", *keys], layout.target, aggregates=aggregates
    )
    conflicts = listing_stats.where(F.col("distinct_prices") > 1)
    return conflicts.withColumn("median_price", F.col("statistic")).drop(
        "_listing", "statistic", "value_count", *keys
    )


def trace_row_lineage(df: DataFrame, layout: Layout) -> DataFrame:
    """Report each raw row's training outcome, to explain why a row was excluded from a model.

    `outcome` is 'trained', 'repeat' (a duplicate, with the first occurrence in `repeat_of`) or the rejection
    reason (with the failing column in `column_name`).
    """
    layout, order = layout.resolve(df.schema), col(layout.order)
    keys = get_dedup_keys(df, {layout.order, layout.target})
    keyed = df.withColumns({"_hash": F.xxhash64(*keys), "_listing": F.struct(*keys)})
    # Only listings with duplicates need an entry, which keeps the lookup table small.
    first_order = F.when(F.count("*") > 1, F.min(order))
    duplicates = (
        keyed.groupBy("_hash", "_listing")
        .agg(first_order.alias("_first"))
        .dropna(subset="_first")
    )
    validated = parse_and_validate(keyed, layout).select(
        order, "_hash", "_listing", REASON, ERROR_COLUMN
    )
    is_duplicate = F.coalesce(F.col("_first") < order, F.lit(False))
    return lookup_join(validated, duplicates, ["_hash", "_listing"]).select(
        order,
        F.when(is_duplicate, "repeat")
        .otherwise(F.coalesce(REASON, F.lit("trained")))
        .alias("outcome"),
        F.when(is_duplicate, F.col("_first")).alias("repeat_of"),
        F.when(~is_duplicate, F.col(ERROR_COLUMN)).alias("column_name"),
    )


def compute_correlations(data: TrainingSet) -> DataFrame:
    """Compute covariance and Pearson and Spearman correlation for each pair of numeric columns after imputation."""
    names = sorted(data.layout.numbers)
    aliases = [f"value{index}" for index in range(len(names))]
    centred = [
        (col(name) - data.origins[name]).alias(alias)
        for name, alias in zip(names, aliases)
    ]
    ranked = _with_centred_ranks(
        data.filled().select(col(data.layout.order), *centred), aliases
    )
    packed_grams = ranked.agg(
        product_sums(aliases), product_sums([f"{alias}_rank" for alias in aliases])
    ).first()
    value_cov, rank_cov = (_compute_covariances(packed) for packed in packed_grams)

    def correlation(covariance, a: int, b: int) -> float | None:
        variance_product = covariance[a][a] * covariance[b][b]
        return (
            covariance[a][b] / math.sqrt(variance_product)
            if variance_product > 0
            else None
        )

    pairs = [
        (
            names[a],
            names[b],
            value_cov[a][b],
            correlation(value_cov, a, b),
            correlation(rank_cov, a, b),
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    schema = "column_a string, column_b string, covariance double, pearson double, spearman double"
    return create_local_table(data.rows.sparkSession, pairs, schema)


def _with_centred_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add `<column>_rank`, the mean-centred average rank. Sorts only the distinct values rather than all rows."""
    values = df.select(stack({name: F.col(name) for name in columns}, "value"))
    cumulative_counts = add_running_sums(
        values.groupBy("column_name", "value").count(),
        ["column_name"],
        ["value"],
        ["count"],
    )
    rank = F.col("count_before") + (F.col("count") - F.col("count_total")) / 2
    ranks = materialize(
        cumulative_counts.select("column_name", "value", rank.alias("rank"))
    )
    bytes_by_column = dict(
        ranks.groupBy("column_name")
        .agg(F.sum(estimate_row_bytes(ranks.schema)))
        .collect()
    )
    for name in columns:
        column_ranks = (
            ranks.where(F.col("column_name") == name)
            .select("value", "rank")
            .toDF(name, f"{name}_rank")
        )
        df = lookup_join(df, column_ranks, [name], table_bytes=bytes_by_column[name])
    return df


def _compute_covariances(packed_gram: list[float]) -> list[list[float]]:
    moments = unpack(packed_gram) / packed_gram[0]
    return (moments[1:, 1:] - moments[1:, :1] * moments[:1, 1:]).tolist()
