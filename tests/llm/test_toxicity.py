"""Tests that the CRF computes exact marginals and the tagger detects toxic words in held-out documents."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import crf, queries, toxicity
from pricewright.llm.toxicity import fit_toxicity
from pricewright.sources.tables import create_local_table
from tests.by_hand import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    # The insults are synthetic. 'harmless' looks toxic only because it occurs in many duplicates of one toxic text.
    rng = random.Random(1)
    insults = ["grubnik", "snörkel", "snörkelface"]
    rows = [
        (f"{generate_text(rng, 20)} {rng.choice(insults)} {generate_text(rng, 20)}", 1)
        for _ in range(90)
    ]
    rows += [(generate_text(rng, 40), 0) for _ in range(400)] + [
        (None, 0),
        ("grubnik", None),
    ]
    rows += [(f"{rows[0][0]} harmless {rows[1][0]}", 1)] * 60
    return fit_toxicity(create_local_table(spark, rows, "text string, toxic int"))


@pytest.mark.parametrize("bond", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(monkeypatch, bond):
    monkeypatch.setattr(crf, "LANE", 2)
    scores = np.random.default_rng(0).normal(-1, 2, 11)
    is_start = np.isin(np.arange(11), [0, 7, 8])
    taggings = np.array(list(product([0, 1], repeat=11)))
    weights = np.exp(
        taggings @ scores
        + bond * (taggings[:, 1:] * taggings[:, :-1] * ~is_start[1:]).sum(axis=1)
    )
    marginals, forward = crf.forward_backward(scores, is_start, bond)
    np.testing.assert_allclose(marginals, weights @ taggings / weights.sum())
    assert np.log1p(forward).sum() == pytest.approx(np.log(weights.sum()))


def test_crf_learns_high_transition_weight_from_consecutive_tags():
    tags = np.repeat(np.random.default_rng(1).random(400) < 0.2, 5)
    crf_model = crf.fit(
        np.ones((1, len(tags)), np.uint64),
        np.arange(len(tags)) == 0,
        tags,
        l2=0.01,
        iterations=100,
    )
    assert crf_model.bond > 4


def test_classifies_held_out_documents(spark, larger_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(larger_dir, "labels")}
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert len(rows) == len(read_rows(larger_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in held_out if label]) >= 0.7
    assert np.mean([predicted for label, predicted in held_out if not label]) <= 0.03


def test_spans_cover_toxic_words_at_any_position(spark, model):
    rng = random.Random(2)
    texts = [
        f"İ😀 {generate_text(rng, 60_000)} „GRUBNIK“, Snörkel! th snörkelface",
        generate_text(rng, 60_000) + " harmless",
    ]
    toxic, clean = (
        model.score(create_documents(spark, enumerate(texts))).sort("doc_id").collect()
    )
    assert [toxic.text[start:end] for start, end in toxic.toxic_spans] == [
        "GRUBNIK“, Snörkel",
        "snörkelface",
    ]
    assert clean.score < 0.5 < toxic.score and clean.toxic_spans == []


@pytest.mark.parametrize("label", [1, 0])
def test_heavily_duplicated_text_is_counted_once(spark, label):
    # The insult is synthetic. The non-toxic word 'th' has over 300 contexts in the toxic texts.
    rng = random.Random(3)
    rows = [
        (
            f"{generate_text(rng, 5)} th {generate_text(rng, 5)} grubnik {generate_text(rng, 5)}",
            1,
        )
        for _ in range(600)
    ]
    rows += [(generate_text(rng, 20), 0) for _ in range(1200)]
    duplicate_row = ("th ing th er th grubnik th", label)
    baseline_model, model_with_duplicates = (
        fit_toxicity(
            create_local_table(
                spark, rows + [duplicate_row] * num_copies, "text string, toxic int"
            )
        )
        for num_copies in (1, 3000)
    )
    scored_df = model_with_duplicates.score(
        create_documents(
            spark,
            enumerate(["ou grubnik ly", *[generate_text(rng, 100) for _ in range(50)]]),
        )
    )
    assert [row.doc_id for row in scored_df.where("score >= 0.5").collect()] == [0]
    assert all(map(np.array_equal, baseline_model.field, model_with_duplicates.field))


def test_context_counts_are_exact_across_tasks_and_buckets(
    spark, monkeypatch, tiny_limits
):
    monkeypatch.setattr(toxicity, "TOKENS_PER_FLUSH", 500)
    monkeypatch.setattr(toxicity, "TEXT_BYTES_PER_BUCKET", 10_000)
    rng = random.Random(4)
    rows = [
        (f"{generate_text(rng, 100)} one common line", i % 2 == 0) for i in range(300)
    ]
    expected = defaultdict(lambda: (set(), set(), set()))
    for text, is_toxic in rows:
        words = text.encode().split()
        for prev_word, word, next_word in zip(
            [None, *words[:-1]], words, [*words[1:], None], strict=True
        ):
            for stem_length in (None, *toxicity.STEMS):
                toxic_contexts, clean_contexts, toxic_texts = expected[
                    stem_length, word[:stem_length]
                ]
                (toxic_contexts if is_toxic else clean_contexts).add(
                    (prev_word, next_word)
                )
                toxic_texts.update([text] * is_toxic)
    counts_df = toxicity._count_features(
        create_local_table(spark, rows * 2, "text string, toxic boolean").repartition(3)
    )
    actual = sorted(counts_df.select("toxic", "clean", "documents").collect())
    assert actual == sorted(tuple(map(len, sets)) for sets in expected.values())
    assert actual[-1].toxic > 300


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "th"), (None, "th")]
    actual = model.score(create_documents(spark, rows, ["score", "_helper"])).collect()
    assert [(row.score < 0.5, row.toxic_spans, row["_helper"]) for row in actual] == [
        (True, [], "theirs")
    ] * len(rows)
    assert {row.score for row in actual if not (row.text or "").strip()} == {0}
    assert model.score(create_documents(spark, [])).collect() == []


@pytest.mark.parametrize("label", [None, 0, 1])
def test_flags_nothing_when_training_data_lacks_a_class(spark, label):
    docs = create_documents(spark, [(1, "some words"), (2, "other words"), (3, None)])
    scored_df = fit_toxicity(docs.withColumn("toxic", F.lit(label))).score(docs)
    assert scored_df.where("score >= 0.5").collect() == []
