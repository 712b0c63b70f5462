"""Tests for the GRU's gradients and language identification accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import gru, queries
from pricewright.llm.language_id import fit_language_id_model
from pricewright.sources.tables import create_local_table
from tests.by_hand import read_rows
from tests.llm.corpus import SYLLABLES, create_documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(1, 60), language), language)
        for language in [*SYLLABLES, "en", "en"] * 40
    ]
    return create_local_table(
        spark,
        [*rows, (None, "xx"), ("123", "yy"), ("thing", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_id_model(labelled, steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.init_network(3, 2, rng, np.float64)
    windows = rng.choice(np.array([1, 2, gru.PADDING], np.uint8), (6, 4))
    labels = np.array([0, 1, 1, 0])
    _, gradient = network.gradient(windows, labels)
    for name, param_grad in gradient._asdict().items():
        delta = 1e-6 * rng.normal(size=param_grad.shape)
        net_plus, net_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_diff = (
            net_plus.gradient(windows, labels)[0]
            - net_minus.gradient(windows, labels)[0]
        )
        assert loss_diff == pytest.approx(2 * (param_grad * delta).sum(), rel=1e-5)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_predict_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    rng = random.Random(2)
    mostly_german = f"{generate_text(rng, 20_000)} {generate_text(rng, 60_000, 'de')}"
    expected = [(None, "und"), ("", "und"), ("12 !? 😀", "und"), (mostly_german, "de")]
    expected += [(generate_text(rng, 9, "ru").upper(), "ru")] * 2
    actual = model.predict(
        create_documents(
            spark, [(None, text) for text, _ in expected], ["score", "lang"]
        )
    ).collect()
    assert sorted(((row.text, row.lang_pred) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in actual)
    assert model.languages == ("de", "en", "ru")
    assert model.predict(create_documents(spark, [])).collect() == []


def test_model_is_independent_of_partitioning(labelled):
    baseline, repartitioned = (
        fit_language_id_model(df, max_passages=90, steps=5)
        for df in (labelled, labelled.repartition(5))
    )
    assert all(map(np.array_equal, baseline.network, repartitioned.network))


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_documents(spark, [(1, "words"), (2, "42")]).withColumn(
        "lang", F.lit(None)
    )
    model = fit_language_id_model(docs)
    assert (
        model.predict(docs).select("lang_pred", "score").collect() == [("und", 0)] * 2
    )
    assert [row.doc_id for row in model.keep_recognised(docs, 0.5).collect()] == [1]
