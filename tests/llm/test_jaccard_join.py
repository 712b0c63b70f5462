"""Tests that the Jaccard join produces the same clusters as a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from pricewright.llm import jaccard_join, queries, tables
from pricewright.llm.components import connected_components
from pricewright.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from pricewright.sources.tables import create_local_table
from tests.by_hand import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    apply_random_edits,
    generate_text,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_jaccard_clusters(
    rows, shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    shingles.pop(None, None)
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(shingles.items(), 2)
        if (overlap := len(left_set & right_set))
        and overlap >= Fraction(threshold) * (len(left_set) + len(right_set) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), cluster_id)
        for doc_id, cluster_id in reference_connected_components(
            shingles, edges
        ).items()
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert sorted(
        queries.near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_jaccard_clusters(rows, 4, "0.85")


def test_handles_near_threshold_clusters_chains_and_edge_cases(spark, either_limits):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords ",
        "É",
        "é",
        "la " * 9,
        "la " * 20,
    ]
    footer = generate_text(rng, 25)
    long_text = generate_text(rng, 30_000)
    for num_variants in (2, 5, 12, 70):
        base_text = f"{generate_text(rng, rng.randint(30, 60))} {footer}"
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 4))
            for _ in range(num_variants)
        ]
    chain_words = generate_text(rng, 100).split()
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[" ".join(chain_words[i : i + 40]) for i in range(0, 60, 4)],
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[-1], rows[3], (None, texts[-1])]
    actual = cluster_near_duplicates(
        create_documents(spark, rows, ["size", "digest", "component_id"])
    ).collect()
    assert sorted(actual) == brute_force_jaccard_clusters(rows, 5, "0.8")


def test_clusters_dense_sets_from_small_vocabulary(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(26), rng.randint(1, 16)))))
        for doc_id in range(250)
    ]
    expected = brute_force_jaccard_clusters(rows, 1, "0.6")
    assert (
        sorted(
            cluster_near_duplicates(
                create_documents(spark, rows), words=1, threshold=0.6
            ).collect()
        )
        == expected
    )
    assert 20 < len({row[2] for row in expected}) < 230


def test_deduplicates_large_cluster_with_few_verifications(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_link = jaccard_join._PrefixJoin._link
    monkeypatch.setattr(
        jaccard_join._PrefixJoin,
        "_link",
        lambda join, pairs: (
            pair_counts.append(pairs.count()),
            original_link(join, pairs),
        ),
    )
    base_text = generate_text(rng, 200)
    docs = create_documents(
        spark,
        [
            (None, base_text),
            *[(i, apply_random_edits(rng, base_text, 1)) for i in range(600)],
        ],
        ["component_id"],
    )
    deduped_df = drop_near_duplicates(docs).drop("text").sort("doc_id")
    assert deduped_df.collect() == [(None, "theirs"), (0, "theirs")]
    assert sum(pair_counts) < 2 * 600


def test_verification_shuffles_only_candidate_shingle_sets(spark, monkeypatch):
    rng = random.Random(6)
    lookup_stats = []
    original_attach = jaccard_join.attach

    def attach_spy(df, lookup, keys, *args, **kwargs):
        if keys in (["left"], ["right"]):
            lookup_stats.append((lookup.fits_broadcast, lookup.table.count()))
        return original_attach(df, lookup, keys, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "attach", attach_spy)
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 10_000)
    base_texts = [generate_text(rng, 200) for _ in range(20)]
    rows = list(enumerate([*base_texts, *[f"{text} more" for text in base_texts]]))
    assert sorted(
        cluster_near_duplicates(create_documents(spark, rows)).collect()
    ) == brute_force_jaccard_clusters(rows, 5, "0.8")
    assert lookup_stats == [(False, 20), (False, 20)]


def test_connected_components_contracts_chains_and_stars_across_tasks(
    spark, tiny_limits
):
    edges = [
        *[(i, i + 1) for i in range(150)],
        *[(1000, i) for i in range(500, 600)],
        (2000, 2001),
    ]
    random.Random(5).shuffle(edges)
    actual = connected_components(
        create_local_table(spark, edges, "left long, right long"), len(edges)
    ).table.collect()
    assert dict(actual) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_near_duplicates(create_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cluster_near_duplicates(create_documents(spark, []), threshold=0)
