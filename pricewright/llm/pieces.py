"""Pre-tokenisation: split texts into the pieces that byte-level BPE encodes independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken

from pricewright.llm import arrays

# Standard byte-level BPE pre-tokenisation pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Pieces are deduplicated within a batch of this size, so each distinct piece is encoded once per batch.
BYTES_PER_BATCH = 5 << 20

_SIGN, _LETTER, _NUMBER, _BLANK = range(4)


def build_character_classes() -> np.ndarray:
    """Return the character class of every code point, probing tiktoken so that both use the same Unicode version."""
    classes = np.full(0x110000, _SIGN, np.uint8)
    byte_ranks = {bytes([value]): value for value in range(256)}
    assigned_planes = (
        np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    for char_class, pattern in {
        _LETTER: r"\p{L}{1,8}",
        _NUMBER: r"\p{N}",
        _BLANK: r"\s",
    }.items():
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(probe.encode_ordinary(assigned_planes)))] = (
            char_class
        )
    return classes


def split(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return all SPLIT_PATTERN matches in `texts`, and the offsets that delimit each text's matches.

    Whether a match starts at a character depends only on its neighbours, so the search is vectorised over positions.
    """
    data, bounds = arrays.flatten_to_bytes(texts)
    starts = [
        bounds[chunk.start]
        + _find_piece_starts(*arrays.flatten_to_bytes(texts[chunk]), classes)
        for chunk in arrays.iter_chunk_slices(np.diff(bounds), arrays.CHUNK_BYTES // 8)
    ]
    piece_bounds = np.concatenate([*starts, bounds[-1:]])
    return arrays.to_binary_array(data, piece_bounds), np.searchsorted(
        piece_bounds, bounds
    )


def encode_distinct(
    texts: pa.Array, classes: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's token ids, deduplicating the pieces before `encode` maps them to ids."""
    pieces, bounds = split(texts, classes)
    pieces = pieces.dictionary_encode()
    token_ids = encode(pieces.dictionary).take(pieces.indices)
    return pa.ListArray.from_arrays(token_ids.offsets.take(bounds), token_ids.values)


def _decode_code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), "<u4")


def _find_piece_starts(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    code_points = _decode_code_points(data.tobytes())
    offsets = np.flatnonzero(data >> 6 != 2)
    char_classes = classes.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(offsets, bounds)] = True
    is_start = np.append(arrays.mark_run_starts(char_classes), True) | is_text_start

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    pos = offsets[apostrophes]
    lookahead = arrays.sliding_uint64_view(data)[pos]
    max_len = bounds[np.searchsorted(bounds, pos, side="right")] - pos
    for suffix in CONTRACTIONS:
        is_match = lookahead & arrays.PREFIX_BYTE_MASKS[len(suffix)] == int.from_bytes(
            suffix, "little"
        )
        matches = apostrophes[is_match & (max_len >= len(suffix))]
        is_start[matches + 1], is_start[matches + len(suffix)] = False, True
    return offsets[is_start[:-1]]
