"""Tests that BPE via prefix dynamic programming matches tiktoken, including after appends and edits."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.llm import bpe, queries
from pricewright.llm.pieces import SPLIT_PATTERN
from pricewright.sources.tables import create_local_table
from tests.by_hand import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents

EDGE_CASE_TEXT_STRATEGY = st.text("aab  ethn's'll\n\x1cé漢😀1-", max_size=30)


def build_reference_encoder(vocabulary: bpe.Vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.read_vocabulary(
        queries.resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)
    )


@pytest.fixture(scope="module")
def expected(vocabulary):
    return build_reference_encoder(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> bpe.TextEncoder:
    return bpe.TextEncoder(*vocabulary)


def test_query_matches_tiktoken_on_sample_documents(spark, sample_dir, expected):
    def compute_count_and_hashes(text: str) -> tuple:
        joined_ids = ",".join(map(str, expected(text)))
        return len(expected(text)), *[
            hashlib.sha256(value.encode()).hexdigest() for value in (joined_ids, text)
        ]

    rows = [
        (row["doc_id"], *compute_count_and_hashes(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(rows)


def test_edge_case_rows_round_trip(spark, vocabulary, expected):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", "ab" * 100_000, " " * 20_001]),
        (None, "same"),
        (None, "same"),
    ]
    actual = bpe.decode(
        bpe.encode(create_documents(spark, rows, ["ids", "decoded"]), vocabulary),
        vocabulary,
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.ids, row.decoded.decode()) == (
            expected(row.text or ""),
            row.text or "",
        )
    assert (
        bpe.decode(
            bpe.encode(create_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    ids_df = create_local_table(
        spark, [([vocabulary.ranks[b"a"], -1, None, 10**6],), (None,)], "ids array<int>"
    )
    assert [
        row.decoded.decode() for row in bpe.decode(ids_df, vocabulary).collect()
    ] == ["a\ufffd\ufffd\ufffd", ""]


def test_reencode_handles_appends_and_edits(spark, vocabulary, expected):
    encoded_df = bpe.encode_incremental(
        create_documents(spark, enumerate([*EDGE_CASE_TEXTS, "the wa", "it'"])),
        vocabulary,
    )
    appended_df = bpe.reencode(
        encoded_df, vocabulary, F.concat("text", F.lit("ll stand"))
    )
    for row in appended_df.union(
        bpe.reencode(appended_df, vocabulary, F.replace("text", F.lit(" ")))
    ).collect():
        assert (row.ids, len(row.last_tokens)) == (
            expected(row.text),
            len(row.text.encode()),
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_incremental_encoding_matches_full_encoding(
    encoder, expected, prefix, old, new, suffix
):
    dp_table, _ = encoder.revise("", [], prefix + old + suffix)
    actual = encoder.revise(prefix + old + suffix, dp_table, prefix + new + suffix)
    assert actual == (
        encoder.revise("", [], prefix + new + suffix)[0],
        expected(prefix + new + suffix),
    )


def test_unicode_pretokenization_matches_tiktoken(encoder, expected):
    # The last three code points became letters or digits only in recent versions of Unicode.
    code_points = [
        *range(0x3000),
        *random.Random(1).sample(range(0xE000, 0x40000), 3000),
        0x323B0,
        0x11DE0,
        0x88F,
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}\n" for code_point in code_points
    )
    assert encoder.ids(pa.array([text])).to_pylist() == [expected(text)]


def test_pretokenization_respects_document_boundaries(encoder, expected):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("'''  \n\u2003sllrevdm1é.", k=rng.randint(0, 9)))
        for _ in range(20_000)
    ]
    assert encoder.ids(pa.array(texts)).to_pylist() == list(map(expected, texts))


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(vocabulary, seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    tokens = [*[bytes([value]) for value in range(256)], *multibyte_tokens]
    vocabulary = vocabulary._replace(
        ranks={token: rank for rank, token in enumerate(tokens)}
    )
    text = "".join(rng.choices("aaabbbccc.", k=600))
    assert bpe.TextEncoder(*vocabulary).revise("", [], text)[
        1
    ] == build_reference_encoder(vocabulary)(text)
