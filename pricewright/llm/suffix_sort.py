"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text of one bucket.

Only a sample of the suffixes is fully ranked. The others are sorted one block at a time by their PERIOD-byte prefix.
For any two suffixes, there is an offset below PERIOD at which both reach a sampled position, so ties on the prefix
are broken by looking up two ranks.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricewright.llm import arrays

PERIOD = 64
# A minimum difference cover: every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
SUFFIXES_PER_BLOCK = 1 << 16

_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_IS_SAMPLED_AT_OFFSET = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that puts both in the cover.
_COMMON_SAMPLE_OFFSET = (_IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET).argmax(
    axis=2
)


class SuffixSorter:
    """Sorts any subset of a text's suffixes. A suffix that is a prefix of another sorts first."""

    def __init__(self, text: np.ndarray):
        self._heads = sliding_window_view(
            np.append(text, np.zeros(PERIOD, np.uint8)), PERIOD
        )
        sample = (np.arange(0, len(text), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        self._ranks = self._sample_ranks(sample[sample < len(text)])

    def sorted_blocks(
        self, positions: np.ndarray, block_size: int = SUFFIXES_PER_BLOCK
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in blocks. Suffixes with the same two-byte prefix share a block."""
        prefixes = self._heads[positions, :2].view(">u2").ravel().astype(np.uint16)
        order = np.argsort(prefixes, kind="stable")
        _, sizes = arrays.get_run_extents(arrays.mark_run_starts(prefixes[order]))
        offsets = arrays.sizes_to_offsets(sizes)
        for run_slice in arrays.iter_chunk_slices(sizes, block_size):
            block = positions[order[offsets[run_slice.start] : offsets[run_slice.stop]]]
            prefix_order, is_run_start = self._by_head(block)
            yield self._break_ties(block[prefix_order], is_run_start)

    def _by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by PERIOD-byte prefix, and a mask of where each new prefix starts in that order."""
        prefixes = self._heads[positions].view(f"S{PERIOD}").ravel()
        order = np.argsort(prefixes, kind="stable")
        return order, arrays.mark_run_starts(
            *prefixes[order].view(np.uint64).reshape(-1, PERIOD // 8).T
        )

    def _sample_ranks(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. Positions past the end get negative ranks that decrease with position."""
        order, is_run_start = self._by_head(sample)
        ranks = np.append(
            np.empty(len(sample), np.int64), -1 - np.arange(len(DIFFERENCE_COVER))
        )
        indices = np.arange(len(sample))
        step = len(DIFFERENCE_COVER)
        while len(order):
            run_starts, sizes = arrays.get_run_extents(is_run_start)
            ranks[order] = np.repeat(indices[run_starts], sizes)
            is_tied = arrays.mark_duplicates(is_run_start)
            order, indices = order[is_tied], indices[is_tied]
            next_idx = order + step
            next_ranks = np.where(
                next_idx < len(sample), ranks.take(next_idx, mode="clip"), -1 - next_idx
            )
            refined = np.lexsort((next_ranks, ranks[order]))
            order, step = order[refined], 2 * step
            is_run_start = arrays.mark_run_starts(ranks[order], next_ranks[refined])
        return ranks

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]

    def _break_ties(self, suffixes: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
        """Quicksort all tied runs at once, comparing each suffix with its run's pivot by their sample ranks."""
        indices = np.arange(len(suffixes))
        while (is_tied := arrays.mark_duplicates(is_run_start)).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            run_starts, sizes = arrays.get_run_extents(is_run_start)
            positions = suffixes[indices]
            pivot = np.repeat(positions[run_starts + sizes // 2], sizes)
            offset = _COMMON_SAMPLE_OFFSET[positions % PERIOD, pivot % PERIOD]
            sort_key = 3 * np.cumsum(is_run_start) + np.sign(
                self._rank(positions + offset) - self._rank(pivot + offset)
            )
            order = np.argsort(sort_key, kind="stable")
            suffixes[indices], is_run_start = positions[order], arrays.mark_run_starts(
                sort_key[order]
            )
        return suffixes
