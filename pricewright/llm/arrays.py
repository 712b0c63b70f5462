"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Mask n selects the first n bytes of a little-endian 64-bit word.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Texts are processed in chunks of about this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20


def releasing_memory[Batch](
    work: Callable[[Iterator[Batch]], Iterator[Batch]],
) -> Callable:
    """Wrap a task function to release unused memory to the OS when it finishes.

    Python workers are reused, so their allocators would otherwise retain the peak memory of earlier stages.
    """

    @wraps(work)
    def wrapper(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from work(batches)
        # The system pool is the heap that NumPy allocates from.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the raw bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows. Each slice's total size, excluding its last row, is below `limit`."""
    chunk_starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def iter_text_chunks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], limit: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Split text arrays, or batches with a `text` column, at row boundaries into chunks of about `limit` bytes."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for row_slice in iter_chunk_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], limit: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches of arrays, flushing once the first column has at least `limit` entries."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch[0])
        if buffered_rows >= limit:
            combined = [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, buffered_rows = [], 0
            yield combined
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def get_run_extents(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    start_indices = np.flatnonzero(is_run_start)
    return start_indices, np.diff(start_indices, append=len(is_run_start))


def mark_duplicates(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking all rows in runs of more than one row."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of word bytes within a text, and per-text offsets into those runs."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values.view(np.uint64)
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each span."""
    windows = sliding_uint64_view(data)
    hashes = mix64(windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * (positions_within_runs(extra_chunks) + 1)
    chunks = (
        windows[starts[span_ids] + offsets]
        & PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(extra_chunks)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64))


class ShuffleBatches:
    """Packs many small records into one row per bucket, because Spark's shuffle overhead is mostly per row."""

    def __init__(self, **dtypes: np.dtype):
        self.dtypes = dtypes
        self.schema = ", ".join(["bucket long", *[f"{name} binary" for name in dtypes]])

    def pack(
        self, hashes: np.ndarray, num_buckets: int, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition the records into one row per non-empty bucket. Omitted columns are null."""
        bucket_ids = (hashes % np.uint64(num_buckets)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, sizes = get_run_extents(mark_run_starts(bucket_ids[order]))
        packed = {name: pa.nulls(len(starts), pa.binary()) for name in self.dtypes}
        for name, values in columns.items():
            packed[name] = to_binary_array(
                values[order].astype(self.dtypes[name], copy=False),
                sizes_to_offsets(sizes),
            )
        return pa.record_batch(
            {"bucket": bucket_ids[order[starts]].astype(np.int64)} | packed
        )

    def unpack(self, table: pa.Table, name: str) -> np.ndarray:
        """Unpack one column of a packed table into a flat array."""
        return flatten_to_bytes(table[name])[0].view(self.dtypes[name])
