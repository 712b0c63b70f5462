"""Blocked Bloom filters, built in shards on the executors and folded to a bounded size for broadcast.

Each key sets four bits in one 64-bit word. The build tracks both the bits set at least once and those set at least
twice; a key with any bit missing from the latter is guaranteed to have no duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm import arrays
from pricewright.llm.tables import bucket_count

KEYS_PER_WORD = 4
# Larger filters are folded down to this size, which raises the false positive rate but adds no false negatives.
MAX_FILTER_BYTES = 128 << 20
WORDS_PER_SHARD = 1 << 18
KEYS_PER_FLUSH = 1 << 21

_WORDS = arrays.ShuffleBatches(word=np.uint64, once=np.uint64, twice=np.uint64)


class BloomFilter:
    """A Bloom filter over a table's 64-bit keys or, with `repeated`, over only its duplicate keys."""

    def __init__(
        self,
        rows: DataFrame,
        key: Column,
        count: int,
        repeated: bool = False,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        words = 1 << (count // KEYS_PER_WORD).bit_length()
        folded_words = min(words, 1 << (max(max_bytes // 8, 1).bit_length() - 1))
        folded_df = (
            _build_filter_words(rows.select(key.alias("key")), words)
            .select(
                (F.col("word") % folded_words).alias("word"),
                F.col("twice" if repeated else "once").alias("bits"),
            )
            .where(F.col("bits") != 0)
        )
        if folded_words < words:
            folded_df = folded_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        collected = folded_df.toArrow()
        bits = np.zeros(folded_words, np.int64)
        bits[collected["word"].to_numpy()] = collected["bits"].to_numpy()
        self._bits = rows.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def may_hold(self, key: Column) -> Column:
        """Test membership, with occasional false positives but no false negatives. Only the key leaves the JVM."""
        broadcast_bits = self._bits

        @F.arrow_udf("boolean")
        def probe(keys: pa.Array) -> pa.Array:
            word, mask = _word_and_mask(keys.to_numpy(), len(broadcast_bits.value))
            return pa.array(broadcast_bits.value[word] & mask == mask)

        return probe(key)


def _word_and_mask(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix64(keys)
    mask = np.zeros(len(keys), np.uint64)
    for shift in (0, 6, 12, 18):
        mask |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return keys.view(np.uint64) % np.uint64(words), mask


def _merged(
    word: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge each word's entries by pairwise reduction. Bits set in both entries of a pair are added to `twice`."""
    order = np.argsort(word)
    word = word[order]
    once = once[order]
    twice = twice[order]
    while not (is_run_start := arrays.mark_run_starts(word)).all():
        is_right = (
            arrays.positions_within_runs(arrays.get_run_extents(is_run_start)[1]) % 2
            == 1
        )
        is_left = np.roll(is_right, -1)
        twice[is_left] |= twice[is_right] | once[is_left] & once[is_right]
        once[is_left] |= once[is_right]
        word = word[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return {"word": word, "once": once, "twice": twice}


def _build_filter_words(keys_df: DataFrame, words: int) -> DataFrame:
    """Build the filter's non-zero words. Tasks pre-aggregate locally and shuffle partial filters, not input rows."""
    num_shards = bucket_count(keys_df.sparkSession, words, WORDS_PER_SHARD)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (keys,) in arrays.coalesce_batches(
            ([batch["key"].to_numpy()] for batch in batches), KEYS_PER_FLUSH
        ):
            partial_filter = _merged(
                *_word_and_mask(keys, words), np.zeros(len(keys), np.uint64)
            )
            yield _WORDS.pack(partial_filter["word"], num_shards, **partial_filter)

    def merge_partial_filters(packed: pa.Table) -> pa.Table:
        shard = _merged(*[_WORDS.unpack(packed, name) for name in _WORDS.dtypes])
        return pa.table({name: values.view(np.int64) for name, values in shard.items()})

    partial_df = keys_df.mapInArrow(build_partial_filters, _WORDS.schema)
    return partial_df.groupBy("bucket").applyInArrow(
        merge_partial_filters, "word long, once long, twice long"
    )
