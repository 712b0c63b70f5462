"""Tests for exact deduplication and its Bloom filters."""

import hashlib
import random

from pyspark.sql import functions as F

from pricewright.llm import queries, queries_sql
from pricewright.llm.bloom import BloomFilter
from pricewright.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import create_documents, generate_text

LONG_TEXT = "word " * 300_000
ROWS = [
    *[(1, "a b"), (2, "a\t b\n"), (3, "a \x0b\rb"), (4, "A b"), (5, "a\u00a0b")],
    *[(6, None), (7, ""), (8, " ")],
    *[
        (9, LONG_TEXT + "x"),
        (10, LONG_TEXT + "y"),
        (11, "twice"),
        (11, "twice"),
        (None, "twice"),
        (None, "alone"),
    ],
]


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_copy_groups(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.EXACT_COPY_GROUPS, sample_dir))


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark):
    groups = find_duplicate_groups(
        create_documents(spark, ROWS, ["digest", "keep_id", "length"])
    ).collect()
    assert sorted((row[:4] for row in groups), key=str) == sorted(
        [
            *[
                (1, 2, 3, False),
                (2, 2, 3, True),
                (3, 2, 3, False),
                (4, 4, 1, True),
                (5, 5, 1, True),
            ],
            *[
                (6, 8, 3, False),
                (7, 8, 3, False),
                (8, 8, 3, True),
                (9, 9, 1, True),
                (10, 10, 1, True),
            ],
            *[
                (11, 11, 3, True),
                (11, 11, 3, True),
                (None, 11, 3, False),
                (None, None, 1, True),
            ],
        ],
        key=str,
    )
    assert {row.text_sha256 for row in groups if row.keep_id == 2} == {
        hashlib.sha256(b"ab").hexdigest()
    }


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_documents(spark, ROWS, ["digest", "_helper", "a.b"])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id or 0, *row[2:]) for row in deduped_df.collect()) == [
        (doc_id, *["theirs"] * 3) for doc_id in (0, 2, 4, 5, 8, 9, 10, 11)
    ]


def test_handles_minimal_bloom_filter_and_skewed_group(spark, tiny_limits):
    rng = random.Random(1)
    rows = [
        (i, "the same" if i % 3 == 0 else generate_text(rng, 9)) for i in range(300)
    ]
    groups = find_duplicate_groups(
        create_documents(spark, rows), max_filter_bytes=8
    ).collect()
    assert sorted(row[:3] for row in groups) == [
        (i, 0, 100) if i % 3 == 0 else (i, i, 1) for i in range(300)
    ]


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(40_000, numPartitions=3).union(spark.range(2000))
    key = F.xxhash64("id")
    candidates = keys_df.where(
        BloomFilter(keys_df, key, 42_000, repeated=True).may_hold(key)
    )
    true_positives, false_positives = candidates.agg(
        F.count_if(F.col("id") < 2000), F.count_if(F.col("id") >= 2000)
    ).first()
    assert true_positives == 4000
    assert false_positives < 400


def test_handles_empty_input(spark):
    assert (
        find_duplicate_groups(create_documents(spark, [])).collect()
        == drop_exact_duplicates(create_documents(spark, [])).collect()
        == []
    )
