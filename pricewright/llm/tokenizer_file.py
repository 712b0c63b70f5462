"""Encode text as token ids using a Hugging Face `tokenizers` JSON file."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricewright.llm import arrays, pieces

# Delimits the pre-tokenized pieces that are BPE-encoded in a single call.
_SEPARATOR = "\x00"


class TokenizerFile:
    """A tokenizer that is loaded on the driver and broadcast, so executors do not need access to the file.

    For plain byte-level BPE, each distinct piece in a batch is encoded only once with tiktoken, which produces the same
    ids several times faster. Other models, and texts that contain an added token, fall back to `tokenizers`.
    """

    def __init__(self, spark: SparkSession, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._special = "|".join(
            map(
                re.escape,
                [_SEPARATOR, *(token["content"] for token in config["added_tokens"])],
            )
        )
        self._definition = spark.sparkContext.broadcast(config_json)
        self._ranks = spark.sparkContext.broadcast(_extract_bpe_ranks(config))
        self._classes = spark.sparkContext.broadcast(pieces.build_character_classes())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids with `end_id` after each text, and per-text counts including `end_id`."""
        needs_fallback = np.array(pc.match_substring_regex(texts, self._special)) | (
            self._ranks.value is None
        )
        encoded_runs = [
            (self._general_ids if needs_fallback[start] else self._plain_ids)(
                texts[start : start + count]
            )
            for start, count in zip(
                *arrays.get_run_extents(arrays.mark_run_starts(needs_fallback)),
                strict=True,
            )
        ]
        sequences = [ids for run in encoded_runs for ids in run]
        eos = np.array([end_id], "<u4")
        return (
            np.concatenate([part for ids in sequences for part in (ids, eos)]),
            np.fromiter(map(len, sequences), np.int64) + 1,
        )

    def _general_ids(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(self._general.encode(text, add_special_tokens=False).ids, "<u4")
            for text in texts.to_pylist()
        ]

    def _plain_ids(self, texts: pa.Array) -> list[np.ndarray]:
        ids = pieces.encode_distinct(texts, self._classes.value, self._merged)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _merged(self, distinct_pieces: pa.Array) -> pa.Array:
        (data, offsets), (encoding, token_lengths) = (
            arrays.flatten_to_bytes(distinct_pieces),
            self._merger,
        )
        delimited_text = np.insert(data, offsets, ord(_SEPARATOR)).tobytes().decode()
        ids = encoding.encode_to_numpy(delimited_text, disallowed_special=())
        id_offsets = np.searchsorted(
            arrays.sizes_to_offsets(token_lengths[ids]), offsets
        )
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The tiktoken encoding for separator-delimited pieces, and the byte length of each token, indexed by id."""
        ranks = self._ranks.value
        encoding = tiktoken.Encoding(
            "pieces",
            pat_str=f"[^{_SEPARATOR}]+",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int32)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the model is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if any(unsupported) or (model.get("type"), pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return None
    # Byte-level BPE maps each visible Latin-1 byte to itself, and the rest to code points starting at U+0100.
    visible = [value for value in range(33, 256) if chr(value).isprintable()]
    remapped = sorted(set(range(256)) - set(visible))
    char_to_byte = {chr(value): value for value in visible} | {
        chr(256 + i): value for i, value in enumerate(remapped)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
