"""Test that sketch estimates stay within their error bounds, even on inputs far larger than the sketches."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.analysis import sketches
from pricewright.functions.columns import row_hash
from pricewright.plans import estimates, shared_sql
from pricewright.sources.tables import create_local_table
from tests import by_hand
from tests.comparing import run_sql


def assert_is_quantile(
    estimate: float, values, quantile: float, rank_tolerance: float
) -> None:
    values = np.asarray(values)
    assert (
        np.mean(values < estimate - 1e-6 * abs(estimate)) <= quantile + rank_tolerance
    )
    assert (
        np.mean(values <= estimate + 1e-6 * abs(estimate)) >= quantile - rank_tolerance
    )


def test_approx_medians_of_raw_listings(spark, awkward_dir):
    parsed = run_sql(
        f"SELECT * FROM {shared_sql.parse_rows_sql('cars_train')}", awkward_dir
    )
    rows = estimates.approx_medians(spark, awkward_dir).collect()
    assert len(rows) == 7
    for column, count, median in rows:
        assert count == len(parsed[column].drop_null())
        assert_is_quantile(median, parsed[column].drop_null(), 0.5, 0.001)


def test_approx_medians_with_high_cardinality(spark):
    df = spark.range(0, 500_000, numPartitions=50).selectExpr(
        "double(id) as id", "double(null) as none"
    )
    assert sorted(sketches.estimate_medians(df, df.columns).collect()) == [
        ("id", 500_000, pytest.approx(250_000, abs=500)),
        ("none", 0, None),
    ]


def test_approx_error_quantiles_per_fuel(spark, sample_dir):
    query = (
        f"{shared_sql.SCORED_TEST_ROWS} SELECT fuel, abs(error) AS size FROM evaluated"
    )
    errors_pdf = run_sql(query, sample_dir).to_pandas()
    rows = estimates.approx_error_quantiles(spark, sample_dir).collect()
    assert len(rows) == 3 * errors_pdf["fuel"].nunique()
    for fuel, percentile, count, estimate in rows:
        abs_errors = errors_pdf["size"][errors_pdf["fuel"] == fuel]
        assert count == len(abs_errors)
        assert_is_quantile(estimate, abs_errors, percentile / 100, 0.002)


def test_approx_training_size(spark, awkward_dir):
    stock = by_hand.read_rows(awkward_dir, "dealer_stock")
    for row in stock:
        row["listings"] = tuple(
            by_hand.normalize_non_finite(
                row | {"row_id": None, "selling_price": None}
            ).values()
        )
    rows = estimates.approx_training_size(spark, awkward_dir).collect()
    assert len(rows) == 7
    for column, count, distinct_count in rows:
        values = [row[column] for row in stock if row[column] is not None]
        assert (count, distinct_count) == (len(values), len(set(values)))


def test_distinct_counts_ignore_order_and_duplicates(spark):
    def estimate_distinct_ids(df) -> int:
        return (
            sketches.estimate_distinct(df, {"id": F.col("id")}).first().approx_distinct
        )

    df = spark.range(0, 300_000, numPartitions=1)
    assert (
        estimate_distinct_ids(df)
        == estimate_distinct_ids(df.union(df).repartition(7))
        == pytest.approx(300_000, rel=0.03)
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_table(
        spark, [("a", None), (None, "a"), (None, None)], "left string, right string"
    )
    assert df.select(row_hash([F.col("left"), F.col("right")])).distinct().count() == 3


def test_approx_frequent_levels(spark, awkward_dir):
    stock = by_hand.read_rows(awkward_dir, "dealer_stock")
    rows = estimates.approx_frequent_levels(spark, awkward_dir).collect()
    for column in ("name", "dealer", "town"):
        counts = Counter(row[column] for row in stock if row[column] is not None)
        approx_counts = {
            row.level: row.approx_rows for row in rows if row.column_name == column
        }
        assert {
            level for level, count in counts.items() if count >= 0.01 * counts.total()
        } <= approx_counts.keys()
        assert all(
            estimate == counts[level] >= 0.005 * counts.total()
            for level, estimate in approx_counts.items()
        )


def test_approx_frequent_levels_with_high_cardinality(spark):
    level = F.expr(
        "case when id % 100 = 0 then '' when id % 201 = 1 then 'too rare' else string(id) end"
    )
    df = spark.range(0, 400_000, numPartitions=20).select(level.alias("town"))
    assert sketches.estimate_frequent_items(df, ["town"], 0.01).collect() == [
        ("town", "", pytest.approx(4000, abs=400))
    ]
