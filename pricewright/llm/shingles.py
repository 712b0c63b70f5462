"""Word shingle sets, represented as 64-bit hashes.

Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer words than the shingle size
produces a single shingle of all its words, and a text with no words produces none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricewright.llm import arrays
from pricewright.llm.tables import limit_arrow_batch_size, bucket_count

SHINGLES_PER_FLUSH = 1 << 20
# Roughly one million shingles per bucket, assuming six bytes per word.
TEXT_BYTES_PER_BUCKET = 6 << 20

_TALLY = np.dtype([("doc_id", np.int64), ("size", np.int64), ("shared", np.int64)])
_POSTINGS = arrays.ShuffleBatches(shingle=np.uint32, doc_id=np.int64, tally=_TALLY)


def build_shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Return the `doc_id` and distinct `shingles` of each text."""
    limit_arrow_batch_size(texts.sparkSession)

    @arrays.releasing_memory
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingles, sizes = _distinct_shingles(chunk["text"], words)
            lists = pa.ListArray.from_arrays(
                pa.array(arrays.sizes_to_offsets(sizes), pa.int32()),
                shingles.view(np.int64),
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": lists})

    return texts.mapInArrow(shingle_partition, "doc_id long, shingles array<long>")


def estimate_shared_shingles(
    texts: DataFrame, words: int, text_bytes: int
) -> DataFrame:
    """Return, per `doc_id`, the shingle set `size` and an upper bound on the shingles `shared` with other rows.

    Each task emits at most two postings per shingle and counts further occurrences as shared locally, so a shingle
    that appears in every document does not skew its bucket. Within a bucket, shingles are compared by a 32-bit hash.
    This halves the shuffle size, with a false positive rate of about 1 in 4,000 and no false negatives.
    """
    num_buckets = bucket_count(texts.sparkSession, text_bytes, TEXT_BYTES_PER_BUCKET)
    limit_arrow_batch_size(texts.sparkSession)

    @arrays.releasing_memory
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (*_distinct_shingles(chunk["text"], words), chunk["doc_id"].to_numpy())
            for chunk in arrays.iter_text_chunks(batches)
        )
        for shingles, sizes, doc_ids in arrays.coalesce_batches(
            parts, SHINGLES_PER_FLUSH
        ):
            row_idx = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            emit_mask = np.ones(len(shingles), bool)
            emit_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            hashes = arrays.mix64(shingles[emit_mask])
            yield _POSTINGS.pack(
                hashes,
                num_buckets,
                shingle=hashes >> np.uint64(32),
                doc_id=doc_ids[row_idx[emit_mask]],
            )
            local_shared = np.bincount(row_idx[~emit_mask], minlength=len(sizes))
            counts = np.rec.fromarrays([doc_ids, sizes, local_shared], dtype=_TALLY)
            yield _POSTINGS.pack(arrays.mix64(doc_ids), num_buckets, tally=counts)

    def count_shared(packed: pa.Table) -> pa.Table:
        shingles = _POSTINGS.unpack(packed, "shingle")
        counts = _POSTINGS.unpack(packed, "tally")
        order = np.argsort(shingles)
        duplicate_idx = order[
            arrays.mark_duplicates(arrays.mark_run_starts(shingles[order]))
        ]
        doc_ids, shared = np.unique(
            _POSTINGS.unpack(packed, "doc_id")[duplicate_idx], return_counts=True
        )
        counts = np.append(
            counts,
            np.rec.fromarrays([doc_ids, np.zeros_like(shared), shared], dtype=_TALLY),
        )
        return pa.table(
            _POSTINGS.pack(arrays.mix64(counts["doc_id"]), num_buckets, tally=counts)
        )

    def merge_counts(packed: pa.Table) -> pa.Table:
        counts = _POSTINGS.unpack(packed, "tally")
        by_document = pa.table({name: counts[name] for name in _TALLY.names}).group_by(
            "doc_id", use_threads=False
        )
        return by_document.aggregate(
            [("size", "max"), ("shared", "sum")]
        ).rename_columns(_TALLY.names)

    partial_counts = (
        texts.mapInArrow(emit_postings, _POSTINGS.schema)
        .groupBy("bucket")
        .applyInArrow(count_shared, _POSTINGS.schema)
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "doc_id long, size long, shared long"
    )


def _distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and the size of each set."""
    data, offsets = arrays.flatten_to_bytes(pc.ascii_lower(texts))
    starts, lengths, word_offsets = arrays.find_word_spans(
        (data != 32) & (data - np.uint8(9) > 4), offsets
    )
    hashes = arrays.hash_spans(data, starts, lengths)
    counts = np.diff(word_offsets)
    words_left = np.repeat(word_offsets[1:], counts) - np.arange(len(hashes))
    chained = hashes.copy()
    for step in range(1, min(words, len(hashes))):
        np.copyto(
            chained[:-step],
            arrays.mix64(chained[:-step]) + hashes[step:],
            where=words_left[:-step] > step,
        )
    shingles = chained[words_left >= np.repeat(np.minimum(counts, words), counts)]

    set_offsets = arrays.sizes_to_offsets(np.maximum(counts - words + 1, counts > 0))
    for doc_shingles in np.split(shingles, set_offsets[1:-1]):
        doc_shingles.sort()
    is_distinct = np.append(arrays.mark_run_starts(shingles), True)
    is_distinct[set_offsets] = True
    return shingles[is_distinct[:-1]], np.diff(
        arrays.sizes_to_offsets(is_distinct)[set_offsets]
    )
