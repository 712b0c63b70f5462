"""Integration tests that run each corpus pipeline stage on the previous stage's output."""

import random
import string

import pytest

import corpus_pipeline
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import create_local_table
from tests.llm.corpus import apply_random_edits, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, spans string, row string"


def test_each_stage_outputs_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: (
            generate_text(rng, 150, ("en", "de")[doc_id % 2]),
            ("en", "de")[doc_id % 2],
        )
        for doc_id in range(60)
    }
    texts |= {
        60: (generate_text(rng, 30_000), "en"),
        61: (generate_text(rng, 80, "de"), None),
    }
    # The email address is synthetic.
    texts |= {
        62: (f"{generate_text(rng, 80)} jo@example.org", "en"),
        None: (generate_text(rng, 80), "en"),
    }
    texts |= {70: (None, "en"), 71: ("", None), 72: ("12 34", "en")}
    texts |= {80: texts[0], 81: (texts[1][0].replace(" ", "", 1), "de")}
    texts |= {90: (apply_random_edits(rng, texts[2][0], 1) + " th", "en")}
    rows = [
        (doc_id, text, lang, None, len(text or "") or None, "a", "b", "c")
        for doc_id, (text, lang) in texts.items()
    ]
    docs = create_local_table(spark, [*rows, rows[5]], SCHEMA)

    dropped_ids_by_stage = []
    remaining_ids = set(texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema, docs = docs.schema, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.schema == schema
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_ids_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert dropped_ids_by_stage == [{70, 71, 72}, {80, 81}, {90}, set()]
    assert docs.count() == len(rows_by_id)
    assert [rows_by_id[doc_id] for doc_id in range(61)] == rows[:61]
    assert rows_by_id[61].lang == "de"
    assert rows_by_id[62].text.endswith(" [EMAIL]") and rows_by_id[62].n_chars == len(
        rows_by_id[62].text
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    } == remaining_ids


@pytest.mark.parametrize("languages", [["en"], ["en", "de"], ["en", "de", "ru"]])
def test_drops_gibberish_and_keeps_mixed_texts_with_few_languages(
    spark, tmp_path, languages
):
    rng = random.Random(2)
    valid_rows = [
        (generate_text(rng, 150, language), language) for language in languages * 30
    ]
    valid_rows += [
        (generate_text(rng, 2, language), None) for language in languages * 5
    ]
    valid_rows += [
        (
            " ".join(
                generate_text(rng, num_words, language) for language in languages * 4
            ),
            None,
        )
        for num_words in (1, 10, 100)
    ]
    valid_rows += [(f"{generate_text(rng, 5)} {'1234567890 ' * 30}", None)]
    # Synthetic gibberish made of random letters and punctuation.
    alphabets = [
        string.ascii_lowercase + " ",
        string.ascii_letters + string.punctuation,
        "αβγδεζηθ ",
    ]
    gibberish_rows = [
        ("".join(rng.choices(alphabet, k=600)), None) for alphabet in alphabets * 20
    ]
    docs = create_local_table(
        spark, valid_rows + gibberish_rows, "text string, lang string"
    )
    actual = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted(row.text for row in actual) == sorted(text for text, _ in valid_rows)


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_local_table(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id")
        .collect()
        == []
    )
