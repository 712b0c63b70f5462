"""Byte-level BPE using dynamic programming over prefixes, producing the same token ids as tiktoken.

The encoder stores the unique valid last token of each byte prefix; see `pricewright.llm.prefix_encoder`. Appending
bytes only adds entries to that table, and an edit changes only those from its offset to the end of the affected pieces.

Edge cases: a null text or id list is treated as empty. Runtime is linear in text length, even for one very long word.
Rows are processed independently, so duplicates are preserved and empty input gives empty output. Other columns pass
through, except that output columns overwrite existing columns of the same name.
"""

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property
from os.path import commonprefix
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm import arrays, pieces
from pricewright.llm.prefix_encoder import PrefixEncoder
from pricewright.llm.tables import text_or_empty, with_struct_fields


class Vocabulary(NamedTuple):
    """Token ranks, which also serve as token ids, and the character classes used for pre-tokenisation."""

    ranks: dict[bytes, int]
    classes: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tiktoken file with one base64 token and its rank per line. Executors do not need the file."""
    entries = (
        line.rpartition(" ") for line in Path(path).read_text().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return Vocabulary(ranks, pieces.build_character_classes())


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise `text` and add the token ids as `ids`."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("array<int>")
    def bpe_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            TextEncoder(*broadcast_vocab.value).ids,
            arrays.iter_text_chunks(batches, pieces.BYTES_PER_BATCH),
        )

    # Mark the UDF nondeterministic so that Spark does not inline it into every expression that uses the ids.
    return docs_df.withColumn("ids", bpe_ids.asNondeterministic()(text_or_empty()))


def encode_incremental(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `last_tokens`, the per-byte prefix table that `reencode` uses."""
    return _update_encoding(
        docs_df, vocabulary, F.lit(""), F.lit(None), text_or_empty()
    )


def reencode(df: DataFrame, vocabulary: Vocabulary, new_text: Column) -> DataFrame:
    """Update `text`, `last_tokens` and `ids` after an append or edit, recomputing only the entries near the change."""
    return _update_encoding(
        df,
        vocabulary,
        text_or_empty(),
        F.col("last_tokens"),
        F.coalesce(new_text, F.lit("")),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Null or unknown ids become the Unicode replacement character."""
    broadcast_token_bytes = df.sparkSession.sparkContext.broadcast(
        _spellings(vocabulary)
    )

    @F.arrow_udf("binary")
    def bpe_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_ids(id_lists, broadcast_token_bytes.value) for id_lists in batches
        )

    return df.withColumn("decoded", bpe_bytes(F.col("ids").cast("array<int>")))


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `decoded` like `encode` followed by `decode`, with one Python worker per task instead of two."""
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        (*vocabulary, _spellings(vocabulary))
    )

    @F.arrow_udf("ids array<int>, decoded binary")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, char_classes, token_bytes = broadcast_vocab.value
        for ids in map(
            TextEncoder(ranks, char_classes).ids,
            arrays.iter_text_chunks(batches, pieces.BYTES_PER_BATCH),
        ):
            yield pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, token_bytes)], ["ids", "decoded"]
            )

    return with_struct_fields(
        docs_df, bpe_round_trip.asNondeterministic()(text_or_empty())
    )


class TextEncoder:
    """BPE encoder used within a single Spark task."""

    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray):
        self._ranks, self._classes = ranks, char_classes

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        encoder = self._prefixes
        return pieces.encode_distinct(
            texts,
            self._classes,
            lambda batch: encoder.read_back(batch, encoder.tables(batch)),
        )

    def revise(
        self, old_text: str, old_table: Sequence[int], new_text: str
    ) -> tuple[list[int], list[int]]:
        """Return the prefix table and token ids of `new_text`, reusing unchanged entries from `old_table`."""
        all_pieces, (_, boundary, _) = pieces.split(
            pa.array([old_text, new_text]), self._classes
        )
        old = all_pieces[:boundary].to_pylist()
        new = all_pieces[boundary:].to_pylist()
        head = len(commonprefix([old, new]))
        tail = len(commonprefix([old[head:][::-1], new[head:][::-1]]))
        table = list(old_table[: sum(map(len, old[:head]))])
        unchanged_bytes = len(
            commonprefix(
                [b"".join(old[head : head + 1]), b"".join(new[head : head + 1])]
            )
        )
        reusable_entries = old_table[len(table) : len(table) + unchanged_bytes]
        if changed_pieces := new[head : len(new) - tail]:
            table += self._prefixes.continued(changed_pieces[0], reusable_entries)
            table += self._prefixes.tables(
                pa.array(changed_pieces[1:], pa.binary())
            ).tolist()
        table += old_table[len(old_table) - sum(map(len, old[len(old) - tail :])) :]
        return (
            table,
            self._prefixes.read_back(
                all_pieces[boundary:], np.array(table, np.int32)
            ).values.to_pylist(),
        )

    @cached_property
    def _prefixes(self) -> PrefixEncoder:
        return PrefixEncoder(self._ranks)


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Build the lookup table from token id to bytes. The last entry is the fallback for unknown ids."""
    by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [by_id.get(rank, unknown) for rank in range(max(by_id) + 2)], pa.binary()
    )


def _decode_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unk_id = len(token_bytes) - 1
    offsets = arrays.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = np.minimum(
        id_lists.flatten().fill_null(unk_id).to_numpy().view(np.uint32), unk_id
    )
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, token_bytes.take(ids)), b""
    )


def _update_encoding(
    df: DataFrame, vocabulary: Vocabulary, text: Column, table: Column, new_text: Column
) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "last_tokens": pa.list_(pa.int32()),
            "ids": pa.list_(pa.int32()),
        }
    )

    @F.arrow_udf("text string, last_tokens array<int>, ids array<int>")
    def bpe_revision(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = TextEncoder(*broadcast_vocab.value)
        for columns in batches:
            sizes = sum(pc.binary_length(texts).to_numpy() for texts in columns[::2])
            for row_slice in arrays.iter_chunk_slices(sizes, arrays.CHUNK_BYTES):
                changes = zip(
                    *[column[row_slice].to_pylist() for column in columns], strict=True
                )
                yield pa.array(
                    [
                        (new, *encoder.revise(old if cached else "", cached or [], new))
                        for old, cached, new in changes
                    ],
                    result_type,
                )

    return with_struct_fields(
        df, bpe_revision.asNondeterministic()(text, table.cast("array<int>"), new_text)
    )
