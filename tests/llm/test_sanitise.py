"""Tests for pattern-based PII redaction and corpus-based detection of disclosing terms.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re

from pricewright.llm import queries
from pricewright.llm.sanitise import RedactionPolicy, sanitise
from tests.by_hand import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for row in read_rows(sample_dir, "documents"):
        spans, result = find_reference_spans(row["text"]), actual.pop(row["doc_id"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert result[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span
            for span in result.spans.split(",")
            if span and not span.startswith("term")
        ] == span_strings
    assert not actual


def test_redacts_identifiers_in_random_and_edge_case_texts(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "0255.1.1.256",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    fragments += ["+3782 822463 10005", *"😀é \n.-+@17", "\ufeff", " ", " "]
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *["".join(rng.choices(fragments, k=8)) for _ in range(400)],
            ]
        )
    )
    rows += [(None, "x@y.z"), (None, "see x@y.z"), rows[-1]]
    docs = create_documents(spark, rows, ["spans", "document"]).selectExpr(
        "*", "text as original"
    )
    actual = sanitise(docs, RedactionPolicy(min_documents=1000)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.spans)), row.document) == (
            find_reference_spans(row.original),
            "theirs",
        )
        redacted_offsets = {i for _, start, end in row.spans for i in range(start, end)}
        unredacted_chars = [
            char
            for i, char in enumerate(row.original or "")
            if i not in redacted_offsets
        ]
        assert re.sub(r"\[[A-Z]+]", "", row.text or "") == "".join(unredacted_chars)
        assert (row.text is None) == (row.original is None)


def test_handles_long_character_runs_and_many_identifiers(spark):
    rows = [
        (1, "a" * 400_000 + " @ " + "1 " * 200_000 + "x." + "7" * 200_000 + " me@a.b"),
        (2, "é 10.0.0.1 " * 20_000),
    ]
    actual = {
        row.doc_id: row for row in sanitise(create_documents(spark, rows)).collect()
    }
    assert actual[1].text == rows[0][1].replace("me@a.b", "[EMAIL]")
    assert actual[2].text == "é [IP] " * 20_000


def test_generalises_or_redacts_disclosing_terms(spark, either_limits):
    # 'quenby' and 'xylo' occur only with the email address. The prefix 'que' is common elsewhere, but 'xyl' is absent.
    rows = [(i, f"the queen and item{i}") for i in range(40)]
    rows += [
        (100 + i, f"The Quenby q@x.org Xylo note{i}{' and' * 12} QUENBY")
        for i in range(3)
    ]
    rows += [(200, "Lonely 10.0.0.1 the"), (200, "Lonely 10.0.0.1 the")]
    actual = {
        row.doc_id: row for row in sanitise(create_documents(spark, rows)).collect()
    }
    assert actual[101].text == f"The que* [EMAIL] [REDACTED] note1{' and' * 12} que*"
    assert actual[101].spans == [
        ("term", 4, 10),
        ("email", 11, 18),
        ("term", 19, 23),
        ("term", 78, 84),
    ]
    assert actual[200].text == "Lonely [IP] the"
    assert [actual[i].text for i in range(40)] == [text for _, text in rows[:40]]


def test_redacts_disclosing_terms_for_single_document_identifier(spark, either_limits):
    # 'quenby' occurs in 2 of 2,002 documents and 'xylo' in 1. 'the' and 'queen' occur in almost all of them.
    rows = [(i, f"the queen and item{i}") for i in range(2000)]
    rows += [(3000, "Quenby went home"), (3001, "The Quenby q@x.org Xylo queen")]
    actual = {
        row.doc_id: row.text
        for row in sanitise(create_documents(spark, rows)).collect()
    }
    assert actual == dict(rows) | {3001: "The que* [EMAIL] [REDACTED] queen"}


def test_higher_alpha_redacts_partial_disclosure(spark):
    # 'ida' occurs in 8 of 32 documents, 2 with the email. Its information content is log(4); the email's is log(16).
    rows = [
        (i, f"{i}x " + ("ida i@x.org" if i < 2 else "ida" if i < 8 else ""))
        for i in range(32)
    ]
    texts = [
        sanitise(create_documents(spark, rows), RedactionPolicy(alpha))
        .where("doc_id = 0")
        .first()
        .text
        for alpha in (1.9, 2.1)
    ]
    assert texts == ["0x ida [EMAIL]", "0x [REDACTED] [EMAIL]"]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents(spark, [])).collect() == []
