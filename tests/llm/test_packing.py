"""Tests that sequence packing preserves every token, places pieces contiguously and wastes little capacity."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricewright.llm import queries
from pricewright.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from pricewright.llm.tokenizer_file import TokenizerFile
from tests.by_hand import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, generate_text


@pytest.fixture(scope="module")
def path() -> str:
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(rows, path: str, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    return sorted(pieces, key=str)


def get_sequence_lengths(pieces, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_query_matches_reference_on_sample_documents(spark, sample_dir, path):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert sorted((piece[:5] for piece in pieces), key=str) == expected_pieces(
        rows, path, 2048
    )
    lengths = get_sequence_lengths(pieces, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_packs_and_assembles_edge_case_rows(spark, path, either_limits):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randint(1, 9)) for _ in range(300)]
    rows = [*enumerate(texts), (3, "x"), (None, "nobody's")]
    packed_df = pack_documents(
        create_documents(spark, rows, ["piece", "fill", "ids"]), path, capacity=64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(
        ((*piece[:4], zlib.crc32(piece.ids)) for piece in pieces), key=str
    ) == expected_pieces(rows, path, 64)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    assert sum(length <= 32 for length in get_sequence_lengths(pieces, 64)) <= 1


def test_best_fit_decreasing_selects_fullest_bin_that_fits():
    bins, offsets, bin_loads = best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist(), bin_loads.tolist()) == (
        [1, 0, 1, 1, 0],
        [9, 0, 0, 5, 7],
        [10, 10],
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(2)
    path = queries.resolve_tokenizer_path(name)
    texts = [
        "".join(rng.choices("ab s't'll \n\t\x1c\x85\u00a0é漢😀1²-=", k=60))
        for _ in range(500)
    ]
    texts += ["a <|endoftext|> b", "", "a\x00b", " " * 1_100_000 + "x", "ab" * 20_000]
    tokenizer = Tokenizer.from_file(path)
    ids, token_counts = TokenizerFile(spark, path).encode(pa.array(texts), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert token_counts.tolist() == list(map(len, expected))
    assert np.array_equal(ids, np.concatenate(expected))


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(create_documents(spark, []), path).collect() == []
