"""Tests that postings with truncated hashes still detect every shared shingle."""

import numpy as np

from pricewright.llm import shingles
from tests.llm.corpus import create_documents


def test_four_byte_postings_detect_all_shared_shingles(spark):
    hashes = np.arange(100, dtype=np.uint64)
    assert len(
        shingles._POSTINGS.pack(hashes, 1, shingle=hashes)["shingle"][0].as_py()
    ) == 4 * len(hashes)

    rows = [
        (i, " ".join(["all", *map(str, range(90 * i, 90 * i + 100))]))
        for i in range(30)
    ]
    actual = shingles.estimate_shared_shingles(
        create_documents(spark, rows), words=1, text_bytes=15_000
    ).collect()
    assert sorted(actual) == [(i, 101, 11 if i in (0, 29) else 21) for i in range(30)]
