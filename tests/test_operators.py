"""Tests for deduplication, ordering, medians, moments, skew joins and vocabularies."""

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pricewright.analysis.sales import match_sales
from pricewright.cars import FEED_SCHEMA, SALE_SCHEMA
from pricewright.operators import vocabulary
from pricewright.operators.dedup import DUPLICATE_COUNT, deduplicate, union_in_order
from pricewright.operators.medians import (
    compute_column_medians,
    compute_group_order_statistic,
)
from pricewright.operators.moments import compute_column_moments
from pricewright.operators.ordering import (
    forward_fill,
    add_row_numbers,
    add_running_sums,
)
from pricewright.operators.skew import lookup_join, split_by_skew
from pricewright.sources.tables import create_local_table
from tests import made_up
from tests.conftest import as_if_huge


def generate_skewed_rows(count: int = 400) -> list[tuple]:
    """Generate (key, id, value) rows where about half share one hot key and some have a null key."""
    rng = random.Random(1)
    keys = [
        rng.choice(["hot", "hot", "hot", None, "a", f"key {rng.randrange(30)}"])
        for _ in range(count)
    ]
    return [(key, index, rng.randrange(50)) for index, key in enumerate(keys)]


def create_skewed_table(spark, rows=None):
    rows = generate_skewed_rows() if rows is None else rows
    return create_local_table(
        spark, rows, "key string, id bigint, value bigint"
    ).repartition(5)


def test_deduplicate_keeps_price_of_first_row(spark):
    df = create_local_table(
        spark,
        [
            (4, None, math.inf, 60),
            (2, "1248 CC", 5.0, 90),
            (5, "1248CC", 5.0, 100),
            (0, "1248 CC", 5.0, 100),
            (3, None, math.nan, None),
            (1, "1248 CC", 5.0, 100),
        ],
        "id bigint, `engine.size` string, seats double, price bigint",
    )
    deduped_df = deduplicate(df, "id", ignore=["price"])
    assert sorted(deduped_df.collect()) == [
        (0, "1248 CC", 5, 100, 3),
        (3, None, None, None, 2),
        (5, "1248CC", 5, 100, 1),
    ]
    assert sorted(row.id for row in deduplicate(df, "id").collect()) == [0, 2, 3, 4, 5]
    assert (
        deduplicate(deduped_df.drop(DUPLICATE_COUNT), "id", ignore=["price"]).count()
        == 3
    )


def test_union_preserves_order_with_extreme_ids(spark):
    dfs = [
        create_local_table(
            spark,
            [(2**63 - 1, f"{prefix}2"), (-(2**63), f"{prefix}1")],
            "id long, name string",
        )
        for prefix in "ab"
    ]
    assert [row.name for row in union_in_order(dfs, "id").sort("id").collect()] == [
        "a1",
        "a2",
        "b1",
        "b2",
    ]


def test_rows_are_numbered_without_gaps(spark, either_size):
    numbered_df, count = add_row_numbers(
        create_skewed_table(spark), [F.col("value"), F.col("id")], "number", start=7
    )
    sorted_rows = sorted(generate_skewed_rows(), key=lambda row: (row[2], row[1]))
    assert count == len(sorted_rows)
    assert numbered_df.sort("number").collect() == [
        (*row, number) for number, row in enumerate(sorted_rows, 7)
    ]
    assert (
        add_row_numbers(create_skewed_table(spark, []), [F.col("id")], "number")[1] == 0
    )


def test_running_sums_span_partitions(spark, either_size):
    rows = generate_skewed_rows()
    for key, row_id, _, preceding_sum, total in add_running_sums(
        create_skewed_table(spark), ["key"], ["id"], ["value"]
    ).collect():
        assert preceding_sum == sum(
            value
            for other_key, other_id, value in rows
            if other_key == key and other_id < row_id
        )
        assert total == sum(value for other_key, _, value in rows if other_key == key)


def test_forward_fill_spans_all_null_partitions(spark, either_size):
    rows = [
        (key, index, value if index % 130 == 9 else None)
        for key, index, value in generate_skewed_rows()
    ]
    latest_by_key, expected = {}, []
    for key, index, value in rows:
        latest_by_key[key] = latest_by_key.get(key) if value is None else value
        expected.append((key, index, latest_by_key[key]))
    assert (
        forward_fill(create_skewed_table(spark, rows), ["key"], ["id"], "value")
        .sort("id")
        .collect()
        == expected
    )


def test_medians_are_exact_for_any_distribution(spark, either_size):
    rng = random.Random(2)
    columns = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "single": [-7.5],
        "zeros": [-0.0, 0.0, -1.0, 1.0],
        "two_clusters": [-1e308] * 50 + [1.5e308] * 50,
        "neighbouring_doubles": [1e15 + step / 8 for step in range(999)],
        "every_magnitude": [2.0**power for power in range(-1074, 1024, 3)],
        "tiny": [5e-324 * step for step in range(101)],
        "negative": [-rng.lognormvariate(0, 1) for _ in range(1000)],
        "mostly_one_value": [4.0] * 499 + [rng.uniform(4, 4.001) for _ in range(501)],
        "empty": [],
    }
    df = create_local_table(
        spark,
        itertools.zip_longest(*columns.values()),
        ", ".join(f"{name} double" for name in columns),
    )
    expected = {
        name: (statistics.median(values) if values else None, len(values))
        for name, values in columns.items()
    }
    assert compute_column_medians(df.repartition(4), list(columns)) == expected


def test_group_medians_and_ranks(spark, either_size):
    rows = [*generate_skewed_rows(), ("no values", -1, None), ("hot", -2, None)]
    non_null = sorted((value, key or "") for key, _, value in rows if value is not None)
    groups = {
        key: [value for value, other_key in non_null if other_key == (key or "")]
        for key, _, _ in rows
    }
    counts_df = create_skewed_table(spark, rows).groupBy("key", "value").count()

    medians_df = compute_group_order_statistic(counts_df, ["key"], "value").select(
        "key", "statistic"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) if values else None
        for key, values in groups.items()
    }
    third_smallest_df = compute_group_order_statistic(
        counts_df, ["key"], "value", lambda count: [F.lit(3)]
    ).select("key", "statistic")
    assert dict(third_smallest_df.collect()) == {
        key: values[2] if len(values) > 2 else None for key, values in groups.items()
    }


def test_moments_are_numerically_stable_with_large_offset(spark):
    rows = [(value, 2**62 + value, 1e15 + value, 0.1, None) for value in (1, 2, 3, 10)]
    rows.append((None, None, math.nan, None, None))
    df = create_local_table(
        spark,
        rows,
        "plain int, huge bigint, shifted double, constant double, empty double",
    )
    moments = {
        name: tuple(stats)
        for name, *stats in compute_column_moments(df, df.columns).collect()
    }
    assert moments["plain"] == (4, 4, pytest.approx(math.sqrt(12.5)), False)
    assert moments["huge"][2] == moments["shifted"][2] == moments["plain"][2]
    assert moments["constant"] == (4, 0.1, 1, True)
    assert moments["empty"] == (0, None, None, None)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = create_skewed_table(spark)
    lookup_df = create_local_table(
        spark, [("hot", 1), ("key 3", 2), ("unused", 3)], "key string, entry int"
    )
    assert Counter(lookup_join(df, lookup_df, ["key"], how).collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    df = create_skewed_table(spark, [("hot", index, 0) for index in range(2000)])
    with as_if_huge(spark):
        joined_df = lookup_join(
            df,
            create_local_table(spark, [("hot", 1)], "key string, entry int"),
            ["key"],
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 2000
    assert max(partition_sizes.values()) < 600


def test_split_by_skew_isolates_hot_keys(spark):
    assert split_by_skew(create_skewed_table(spark), ["key"])[1] is None
    with as_if_huge(spark):
        regular_rows, skewed_rows = (
            df.collect() for df in split_by_skew(create_skewed_table(spark), ["key"])
        )
    assert {row.key for row in skewed_rows} == {"hot", "a", None}
    assert Counter(regular_rows + skewed_rows) == Counter(generate_skewed_rows())


def test_sales_match_latest_event_within_thirty_days(spark, either_size):
    events = made_up.generate_feed_events(200)
    reports = made_up.generate_sale_reports(150)

    def find_latest_event_id(report: dict) -> int | None:
        candidates = [
            (event["event_time"], event["event_id"])
            for event in events
            if event["listing_id"] == report["listing_id"]
            and timedelta(0)
            <= report["sold_at"] - event["event_time"]
            <= timedelta(days=30)
        ]
        return max(candidates)[1] if candidates else None

    matched_df = match_sales(
        made_up.frame(spark, reports, SALE_SCHEMA),
        made_up.frame(spark, events, FEED_SCHEMA),
    )
    assert sorted(matched_df.select("report_id", "match.event_id").collect()) == sorted(
        {(report["report_id"], find_latest_event_id(report)) for report in reports}
    )


@pytest.mark.parametrize("searched_levels", [vocabulary.SEARCHED_LEVELS, 2])
@pytest.mark.parametrize(
    "fit", [vocabulary.fit_vocabulary, vocabulary.fit_table_vocabulary]
)
def test_one_hot_encoding_drops_only_last_level_of_last_column(
    spark, monkeypatch, fit, searched_levels
):
    monkeypatch.setattr(vocabulary, "SEARCHED_LEVELS", searched_levels)
    train_df = create_local_table(
        spark,
        [("b", "y"), ("\U00020b9f", "x"), ("", "y"), ("Ａ", None)],
        "p string, q string",
    )
    vocab = fit(train_df, ["p", "q"])
    df = create_local_table(
        spark,
        [(0, "Ａ", "x"), (1, "", "y"), (2, "B", None)],
        "id int, p string, q string",
    )
    indexes = [
        vocabulary.indicator_index(vocabulary.position_of(name), vocab) for name in "pq"
    ]
    assert vocab.width == 5
    assert vocab.locate(df).sort("id").select(*indexes).collect() == [
        (2, 4),
        (0, None),
        (None, None),
    ]
    assert sorted(
        row.id for row in vocabulary.filter_known_levels(df, vocab).collect()
    ) == [0, 1]
