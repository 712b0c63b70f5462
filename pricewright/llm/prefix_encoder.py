"""Byte-level BPE encoding of a task's pieces using dynamic programming (DP).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each byte prefix therefore has exactly one valid last token: the one that ends there and is compatible with the last
token of the preceding prefix. The DP table of last tokens is filled from left to right, and backtracking from any entry
gives that prefix's token ids.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm import arrays

# Pieces are processed in vectorised steps of one byte until fewer than this many remain unfinished.
MIN_VECTORISED_BATCH = 32
# Each memoisation cache holds 2 ** MEMO_BITS entries.
MEMO_BITS = 19

_NO_RANK = 1 << 62


class PrefixEncoder:
    """Builds last-token DP tables. The automaton `state` is the longest input suffix that is a prefix of a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._no_token = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = [
            tokens_by_rank.get(rank, b"") for rank in range(self._no_token + 1)
        ]
        self._beginnings = [
            b"",
            *{token[:end]: None for token in ranks for end in range(1, len(token) + 1)},
        ]
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self._spellings = pa.array(self._tokens, pa.binary())
        self._sizes = np.fromiter(map(len, self._tokens), np.int64)
        self._longest = np.array(
            [_longest_suffix_state(prefix, ranks) for prefix in self._beginnings]
        )
        self._next_shorter = np.array(
            [_longest_suffix_state(token[1:], ranks) for token in self._tokens]
        )
        self._next_state = _PairCache(self._state_after)
        self._may_follow = _PairCache(self._is_own_encoding)

    def tables(self, pieces: pa.Array) -> np.ndarray:
        """Return the last token of every non-empty prefix of every piece, concatenated into one array."""
        data, bounds = arrays.flatten_to_bytes(pieces)
        table = np.empty(len(data), np.int32)
        sizes = np.diff(bounds)
        starts = bounds[:-1]
        state = np.zeros(len(sizes), np.int64)
        depth = 0
        while len(starts) >= MIN_VECTORISED_BATCH:
            pos = starts + depth
            state = self._next_state.of_arrays(state, data[pos])
            depth = depth + 1
            token = self._longest[state]
            while len(pos):
                token_size = self._sizes[token]
                prev_token = np.where(
                    token_size < depth, table[pos - token_size], self._no_token
                )
                table[pos] = token
                incompatible = np.flatnonzero(
                    self._may_follow.of_arrays(prev_token, token) == 0
                )
                pos = pos[incompatible]
                token = self._next_shorter[token[incompatible]]
            active = np.flatnonzero(sizes > depth)
            starts = starts[active]
            sizes = sizes[active]
            state = state[active]
        for start, end in zip(starts, starts + sizes, strict=True):
            table[start:end] = self.continued(
                data[start:end].tobytes(), table[start : start + depth].tolist()
            )
        return table

    def continued(self, piece: bytes, prefix_table: Sequence[int]) -> list[int]:
        """Return the DP table for one piece, resuming from the entries already computed in `prefix_table`."""
        table, state = [self._no_token, *prefix_table], 0
        for byte in piece[
            max(len(prefix_table) - self._sizes.max(), 0) : len(prefix_table)
        ]:
            state = self._next_state[state, byte]
        for byte in piece[len(prefix_table) :]:
            state = self._next_state[state, byte]
            token = self._longest.item(state)
            while not self._may_follow[table[-len(self._tokens[token])], token]:
                token = self._next_shorter.item(token)
            table.append(token)
        return table[1:]

    def read_back(self, pieces: pa.Array, table: np.ndarray) -> pa.Array:
        """Backtrack to get each piece's ids. A piece in the vocabulary is one token, even if no merges produce it."""
        _, bounds = arrays.flatten_to_bytes(pieces)
        starts = bounds[:-1]
        pos = bounds[1:] - 1
        is_token_end = np.zeros(len(table), bool)
        table = table.copy()
        table[pos] = pc.index_in(pieces, self._spellings).fill_null(
            pa.array(table[pos])
        )
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._sizes[table[pos]]
            active = np.flatnonzero(pos >= starts)
            starts, pos = starts[active], pos[active]
        token_ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(token_ends, bounds), pa.int32()), table[token_ends]
        )

    def _state_after(self, state: int, byte: int) -> int:
        return _longest_suffix_state(
            self._beginnings[state] + bytes([byte]), self._states
        )

    def _is_own_encoding(self, left: int, right: int) -> bool:
        """Check whether merging the tokens' bytes, lowest rank and leftmost first, reproduces the same two tokens."""
        data = self._tokens[left] + self._tokens[right]
        boundary = len(self._tokens[left])
        get_rank = self._ranks.get
        offsets = list(range(len(data) + 1))
        merge_ranks = [get_rank(data[pos : pos + 2], _NO_RANK) for pos in offsets[:-2]]
        while merge_ranks and (min_rank := min(merge_ranks)) < _NO_RANK:
            pos = merge_ranks.index(min_rank)
            if offsets.pop(pos + 1) == boundary:
                return False
            del merge_ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(merge_ranks))):
                merge_ranks[i] = get_rank(data[offsets[i] : offsets[i + 2]], _NO_RANK)
        return len(offsets) == 2 + (boundary > 0)


def _longest_suffix_state(data: bytes, lookup: dict[bytes, int]) -> int:
    while data and data not in lookup:
        data = data[1:]
    return lookup.get(data, 0)


class _PairCache(dict):
    """Memoises a function of two integers below 2 ** 31, with scalar and vectorised lookups."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._keys = np.full(1 << MEMO_BITS, -1)
        self._values = np.zeros(1 << MEMO_BITS, np.int32)

    def __missing__(self, pair: tuple[int, int]) -> int:
        if len(self) >= len(self._keys):
            self.clear()
        return self.setdefault(pair, self._compute(*pair))

    def of_arrays(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up pairs in a direct-mapped hash cache. Only distinct cache misses cost a Python call."""
        keys = left.astype(np.int64) << 32 | right
        slots = (
            keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        computed = np.array(
            [self[divmod(key, 1 << 32)] for key in new_keys.tolist()], np.int32
        )
        new_slots, idx = np.unique(slots[misses[first_idx]], return_index=True)
        self._keys[new_slots], self._values[new_slots], values[misses] = (
            new_keys[idx],
            computed[idx],
            computed[inverse],
        )
        return values
