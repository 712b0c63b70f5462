"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from pricewright.llm import queries, substring_dedup
from pricewright.llm.substring_dedup import remove_duplicate_substrings
from pricewright.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.by_hand import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    generate_text,
)


def brute_force_substring_dedup(rows, length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated
    return results


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in brute_force_substring_dedup(
            texts.items(), 100
        ).items()
    ]
    assert (
        sorted(queries.repeated_passage_removal(spark, sample_dir).collect())
        == expected
    )


@pytest.mark.parametrize("length", [11, 100])
def test_handles_duplicates_boilerplate_periodic_text_and_edge_cases(
    spark, either_limits, length
):
    rng = random.Random(length)
    base_text = generate_text(rng, 150, "ru")
    footer = generate_text(rng, 22)
    long_text = generate_text(rng, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(30)],
        long_text + long_text[131_000:131_200],
    ]
    texts += [
        f"{generate_text(rng, 3)} {footer} {generate_text(rng, 3)}" for _ in range(60)
    ]
    texts += [
        "a" * 500,
        "a" * 101,
        "\x00" * 300,
        "abc" * 200,
        "bca" * 40,
        long_text[7:107],
        long_text[300:399],
        long_text[399:460],
    ]
    texts += ["".join(rng.choices(["x" * 40, "xy" * 9, "y"], k=40)) for _ in range(10)]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    rows += rows[::5]
    docs = create_documents(
        spark, [*rows, (None, base_text)], ["kept", "runs", "anchor"]
    )
    actual = remove_duplicate_substrings(docs, length).collect()
    expected = brute_force_substring_dedup(rows, length) | {
        None: ([], base_text.encode())
    }
    assert len(actual) == len(rows) + 1
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept, row.runs) == (
            *expected[row.doc_id],
            "theirs",
        )


def test_sorts_only_windows_near_shared_passage_boundaries(spark, monkeypatch):
    rng = random.Random(7)
    window_counts = []
    original_sorted_repeats = substring_dedup._sorted_repeats

    def spy_sorted_repeats(texts, runs, *args):
        window_counts.extend(run.windows for run in runs.collect())
        return original_sorted_repeats(texts, runs, *args)

    monkeypatch.setattr(substring_dedup, "_sorted_repeats", spy_sorted_repeats)
    passages = [generate_text(rng, 50) for _ in range(10)]
    rows = [
        (i, f"{generate_text(rng, 30)} {passages[i % 10]} {generate_text(rng, 30)}")
        for i in range(400)
    ]
    actual = remove_duplicate_substrings(create_documents(spark, rows)).collect()
    assert {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in actual
    } == brute_force_substring_dedup(rows, 100)
    assert 0 < sum(window_counts) < 25 * len(rows)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(30))
def test_concatenated_blocks_match_suffix_array(seed):
    rng = random.Random(seed)
    fragments = [
        bytes(rng.choices(b"\x00a\xff", k=rng.choice([1, 3, 64, 90])))
        for _ in range(rng.randint(1, 3))
    ]
    text = b"".join(rng.choices(fragments, k=400))[: rng.randint(1, 1200)]
    blocks = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_blocks(
        np.arange(len(text)), block_size=100
    )
    assert np.concatenate(list(blocks)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents(spark, [])).collect() == []
