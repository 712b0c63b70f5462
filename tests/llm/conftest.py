"""Shared fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest

from pricewright.llm import (
    bloom,
    components,
    jaccard_join,
    packing,
    shingles,
    substring_dedup,
    tables,
    top_k,
)
from pricewright.operators import skew
from pricewright.session import session_defaults


@pytest.fixture
def tiny_limits(spark, monkeypatch) -> Iterator[None]:
    """Lower the size thresholds so that small tables are salted, split and merged like very large ones."""
    overrides = [
        (tables, "BROADCAST_BYTES", -1),
        (skew, "HEAVY_ROWS", 25),
        (bloom, "KEYS_PER_FLUSH", 7),
        (components, "LINKS_PER_TASK", 60),
        (shingles, "SHINGLES_PER_FLUSH", 500),
        (jaccard_join, "CROWDED_PAIRS", 0),
        (jaccard_join, "CROWD", 8),
        (jaccard_join, "ENTRIES_PER_BLOCK", 4),
        (top_k, "BLOCK_VALUES", 400),
        (packing, "TOKENS_PER_ROUND", 50),
        (packing, "BINS_PER_NODE", 16),
        (packing, "FAN_IN", 4),
        (substring_dedup, "RUNS_PER_FLUSH", 50),
        (substring_dedup, "RUNS_PER_ANCHOR", 3),
    ]
    for override in overrides:
        monkeypatch.setattr(*override)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_defaults(spark, spark_conf):
        yield


@pytest.fixture(params=["usual limits", "tiny limits"])
def either_limits(request) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
