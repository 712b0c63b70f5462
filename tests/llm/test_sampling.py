"""Tests that balanced sampling selects the lowest-hash passages per label, regardless of duplicates."""

import pytest
from pyspark.sql import functions as F

from pricewright.llm.sampling import sample_balanced_passages
from pricewright.sources.tables import create_local_table

SCHEMA = "topic string, text string"


def collect_sample(spark, rows, max_passages):
    labelled_df = create_local_table(spark, rows, SCHEMA)
    sample = sample_balanced_passages(
        labelled_df, "topic", F.split("text", " "), F.xxhash64("text"), max_passages
    )
    return [(row["topic"], row["text"]) for row in sample.to_pylist()]


def test_sample_matches_full_sort_by_hash(spark):
    rows = [("varied", f"a{i} b{i}") for i in range(500)]
    rows += [("copied", "same")] * 3000 + [("copied", f"c{i}") for i in range(30)]
    rows += [("only copies", "one two")] * 400 + [
        ("rare", "x y"),
        ("rare", None),
        (None, "unlabelled"),
    ]
    words_df = create_local_table(spark, rows, SCHEMA).select(
        "topic", F.explode(F.split("text", " ")).alias("text")
    )
    sorted_passages = [
        tuple(row) for row in words_df.distinct().orderBy(F.xxhash64("text")).collect()
    ]

    sample = collect_sample(spark, rows, 40)
    assert len(sample) == 10 + 10 + 2 + 2
    for topic in ("varied", "copied", "only copies", "rare"):
        assert [row for row in sample if row[0] == topic] == [
            row for row in sorted_passages if row[0] == topic
        ][:10]


def test_samples_most_frequent_labels_when_label_count_exceeds_limit(spark):
    rows = [(f"topic {i}", "word") for i in range(9) for _ in range(i)]
    assert collect_sample(spark, rows, 2) == [("topic 7", "word"), ("topic 8", "word")]


@pytest.mark.parametrize("rows", [[], [(None, "word")], [("silent", None)] * 50])
def test_sample_is_empty_without_labelled_passages(spark, rows):
    assert collect_sample(spark, rows, 10) == []
