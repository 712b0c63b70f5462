"""Substring deduplication using a bucketed suffix sort of the corpus.

A window is the first `length` bytes of a suffix. Windows are bucketed by their anchor (minimizer), the smallest hash
of any short substring they contain, so identical windows are co-located. Consecutive windows usually share an anchor
and are shuffled as one run. Before any text is shuffled, runs are pre-aggregated by hash: identical runs are
deduplicated to their first occurrence, and an anchor left with a single run needs no sorting. The other runs mostly
cross the boundary of a duplicate passage. They are split using anchors nearly as long as a window and pre-aggregated
again, leaving only the few windows around that boundary. The remaining runs are extracted from their documents, and
each bucket's suffixes are sorted with a difference cover. Identical windows are then adjacent, and all but the
earliest are removed.

Edge cases: null text is treated as empty. Texts of any length are scanned in chunks but deduplicated as a whole. Rows
that share a `doc_id` are treated as copies of one document and are not deduplicated against each other. Rows with a
null `doc_id` cannot be ordered and are returned unchanged. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm import arrays
from pricewright.llm.suffix_sort import SuffixSorter
from pricewright.llm.tables import (
    Stored,
    attach,
    limit_arrow_batch_size,
    bucket_count,
    select_texts_with_id,
    materialise,
    materialise_result,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)

RUNS_PER_FLUSH = 1 << 19
RUNS_PER_BUCKET = 1 << 18
# Number of runs that one task suffix-sorts together; each run is shorter than 2 * `length` bytes.
RUNS_PER_SORT = 1 << 14
# Anchors with more distinct runs than this (e.g. in boilerplate) are salted across several buckets.
RUNS_PER_ANCHOR = 1 << 11

_UNDECIDED, _REPEATED, _TO_SORT = range(3)
_RUN = np.dtype(
    [
        ("anchor", "i8"),
        ("content", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("state", "i1"),
    ]
)
_RUNS = arrays.ShuffleBatches(**{name: _RUN[name] for name in _RUN.names})


def remove_duplicate_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte of UTF-8 `text` covered by a `length`-byte substring that also starts earlier in the input.

    Occurrences are ordered by `doc_id`, then by byte offset. Adds `removed`, the maximal removed byte ranges (`start`,
    exclusive `end`), and `kept`, the remaining bytes; a range may split a multi-byte character. Existing columns with
    these two names are overwritten, and all others pass through.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    limit_arrow_batch_size(docs.sparkSession)
    duplicates = materialise_result(
        docs.sparkSession,
        lambda: _find_duplicate_windows(select_texts_with_id(docs), length),
    )

    @F.arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(columns), ["text", "runs"]) for columns in batches
        )
        return (
            _remove_runs(chunk["text"], chunk["runs"], length)
            for chunk in arrays.iter_text_chunks(record_batches)
        )

    temp_col = temp_column_name(docs)
    runs_by_id = duplicates.select(F.struct("doc_id", "runs").alias(temp_col)).join_side
    joined = docs.join(runs_by_id, F.col("doc_id") == F.col(temp_col)["doc_id"], "left")
    return with_struct_fields(
        joined, remove_spans(text_or_empty(), F.col(temp_col)["runs"])
    ).drop(temp_col)


def _find_duplicate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return, per `doc_id`, the `runs` of windows that also occur earlier in the corpus."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    needs_sort = F.col("state") == _TO_SORT
    coarse = _find_candidate_runs(
        texts, text_bytes, length, _choose_anchor_bytes(length)
    )
    unresolved_texts = _with_runs(
        texts, coarse.table.where(needs_sort).select("doc_id", "start", "windows")
    )
    fine = _find_candidate_runs(
        unresolved_texts, coarse.totals["open_windows"], length, length - length // 10
    )
    sort_results = _sorted_repeats(
        texts, fine.table.where(needs_sort), fine.totals["open_runs"], length
    ).table
    # For a salted anchor, each bucket reports its first occurrence of each window. All but the earliest are duplicates.
    rank = F.dense_rank().over(
        Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    )
    cross_bucket = (
        sort_results.where(F.col("anchor").isNotNull())
        .withColumn("order", rank)
        .where(F.col("order") > 1)
    )
    hash_matches = coarse.table.union(fine.table).where(F.col("state") == _REPEATED)
    dfs = [hash_matches, sort_results.where(F.col("anchor").isNull()), cross_bucket]
    hash_matches, in_bucket, cross_bucket = (
        df.select("doc_id", F.struct("start", "windows").alias("run")) for df in dfs
    )
    return _group_runs_by_document(hash_matches.union(in_bucket).union(cross_bucket))


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect the `runs` of each `doc_id`. They are spread across partitions, so map-side aggregation would not help."""
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("run").alias("runs"))
    )


def _find_candidate_runs(
    texts: DataFrame, windows: int, length: int, anchor_bytes: int
) -> Stored:
    """Find exact duplicate runs, and unresolved runs that share their anchor with a different run.

    The texts are read with `_extract_passages`; `windows` is the approximate total window count of those passages.
    """
    num_buckets = bucket_count(
        texts.sparkSession, 2 * windows / (length - anchor_bytes + 2), RUNS_PER_BUCKET
    )
    output_columns = ["doc_id", "start", "windows", "anchor", "state"]

    @arrays.releasing_memory
    def dedup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            [runs]
            for batch in _extract_passages(batches, length)
            for runs in _iter_window_runs(batch, length, anchor_bytes)
        )
        for (runs,) in arrays.coalesce_batches(parts, RUNS_PER_FLUSH):
            runs, is_representative = _deduplicate_runs(runs)
            # One run per anchor is enough to detect anchors shared across tasks. Shuffle the rest by content hash.
            shuffle_key = np.where(
                is_representative, runs["anchor"], runs["content"].astype(np.int64)
            )
            is_duplicate = runs["state"] == _REPEATED
            duplicates = _merge_adjacent_runs(runs[is_duplicate])
            shuffle_key = np.append(
                shuffle_key[~is_duplicate], duplicates["doc_id"] + duplicates["start"]
            )
            columns = {
                name: np.append(runs[name][~is_duplicate], duplicates[name])
                for name in _RUN.names
            }
            yield _RUNS.pack(arrays.mix64(shuffle_key), num_buckets, **columns)

    def dedup_bucket(packed: pa.Table) -> pa.Table:
        runs, _ = _deduplicate_runs(
            np.rec.fromarrays(
                [_RUNS.unpack(packed, name) for name in _RUN.names], dtype=_RUN
            )
        )
        # Duplicates no longer need their anchor, which would otherwise dominate their size on disk.
        runs["anchor"][runs["state"] == _REPEATED] = 0
        return pa.table(
            {name: runs[name][runs["state"] != _UNDECIDED] for name in output_columns}
        )

    by_bucket = texts.mapInArrow(dedup_partition, _RUNS.schema).groupBy("bucket")
    candidates = by_bucket.applyInArrow(
        dedup_bucket, "doc_id long, start int, windows int, anchor long, state byte"
    )
    needs_sort = (F.col("state") == _TO_SORT).cast("long")
    return materialise(
        candidates, open_runs=needs_sort, open_windows=needs_sort * F.col("windows")
    )


def _merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Merge each sequence of contiguous runs in a document into a single run."""
    is_start = arrays.mark_run_starts(runs["doc_id"])
    is_start[1:] |= runs["start"][1:] != (runs["start"] + runs["windows"])[:-1]
    merged = runs[is_start]
    merged["windows"] = np.add.reduceat(runs["windows"], np.flatnonzero(is_start))
    return merged


def _choose_anchor_bytes(length: int) -> int:
    """Choose the anchor width (8, 16 or 32 bytes) that gives a window the most useful anchor candidates."""
    return 32 if length >= 64 else 16 if length >= 32 else 8


def _iter_window_runs(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield all windows of the passages, grouped into runs that share an anchor position."""
    all_bytes, offsets = arrays.flatten_to_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    doc_offsets = offsets[:-1] - batch["start"].to_numpy()
    step = 1 << 17
    for base in range(0, len(all_bytes) - length + 1, step):
        data = all_bytes[base : base + step + length - 1]
        anchor, is_run_start = _compute_anchors(data, length, anchor_bytes)
        for boundaries in (offsets - base, offsets - base - length + 1):
            is_run_start[
                boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
            ] = True
        starts, windows = arrays.get_run_extents(is_run_start)
        row_idx = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + starts + length <= offsets[row_idx + 1]
        starts = starts[in_bounds]
        windows = windows[in_bounds]
        row_idx = row_idx[in_bounds]
        runs = np.zeros(len(starts), _RUN)
        runs["anchor"], runs["content"] = anchor[starts], arrays.hash_spans(
            data, starts, windows + length - 1
        )
        runs["doc_id"], runs["start"], runs["windows"] = (
            doc_ids[row_idx],
            base + starts - doc_offsets[row_idx],
            windows,
        )
        yield runs


def _compute_anchors(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash, and a mask of where it changes or a new occurrence enters the window."""
    hashes = arrays.sliding_uint64_view(data)[: len(data) - 7] * arrays.GOLDEN_GAMMA
    width = 8
    while width < anchor_bytes:
        shift = min(width, anchor_bytes - width)
        combined = hashes[:-shift] >> np.uint64(29)
        combined ^= hashes[:-shift]
        combined += hashes[shift:]
        combined *= arrays.GOLDEN_GAMMA
        hashes, width = combined, width + shift
    min_hashes = hashes
    covered = 1
    num_candidates = length - width + 1
    while covered < num_candidates:
        shift = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered = covered + shift
    return min_hashes.view(np.int64), arrays.mark_run_starts(min_hashes) | (
        hashes[num_candidates - 1 :] == min_hashes
    )


def _deduplicate_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Update run states in place. Return the runs and a mask selecting one non-duplicate run per anchor."""
    is_representative = runs["state"] != _REPEATED
    active = np.flatnonzero(is_representative)
    active = active[np.argsort(runs["anchor"][active])]
    active = active[
        arrays.mark_duplicates(arrays.mark_run_starts(runs["anchor"][active]))
    ]
    active = active[
        np.lexsort(
            [runs[name][active] for name in ("start", "doc_id", "content", "anchor")]
        )
    ]
    anchor, content, doc_id, start = (
        runs[name][active] for name in ("anchor", "content", "doc_id", "start")
    )

    new_anchor = arrays.mark_run_starts(anchor)
    new_content = arrays.mark_run_starts(anchor, content)
    group_starts, sizes = arrays.get_run_extents(new_anchor)
    needs_sort = np.logical_or.reduceat(
        (new_content & ~new_anchor) | (runs["state"][active] == _TO_SORT), group_starts
    )
    runs["state"][active] = np.where(
        np.repeat(needs_sort, sizes) & new_content, _TO_SORT, _UNDECIDED
    )
    runs["state"][active[_is_later_occurrence(new_content, doc_id, start)]] = _REPEATED
    is_representative[active[~new_anchor]] = False
    return runs, is_representative


def _is_later_occurrence(
    is_group_start: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return a mask of rows whose corpus position differs from that of the first row in their group."""
    first_idx = np.repeat(*arrays.get_run_extents(is_group_start))
    return (doc_id != doc_id[first_idx]) | (start != start[first_idx])


def _sorted_repeats(
    texts: DataFrame, runs: DataFrame, count: int, length: int
) -> Stored:
    """Find duplicate windows by extracting the runs from their texts and sorting each bucket's suffixes."""
    skewed_anchors = materialise(
        runs.groupBy("anchor").count().where(F.col("count") > RUNS_PER_ANCHOR)
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "start"), F.ceil(F.col("count") / RUNS_PER_ANCHOR)
    )
    bucket = F.pmod(
        F.xxhash64("anchor", salt),
        F.lit(bucket_count(texts.sparkSession, count, RUNS_PER_SORT)),
    )
    anchor_if_salted = F.when(F.col("count").isNotNull(), F.col("anchor"))
    bucketed_runs = attach(runs, skewed_anchors, ["anchor"], "left").select(
        "doc_id",
        "start",
        "windows",
        bucket.alias("bucket"),
        anchor_if_salted.alias("anchor"),
    )
    passages = _with_runs(texts, bucketed_runs).mapInArrow(
        partial(_extract_passages, length=length),
        "start int, windows int, bucket long, anchor long, doc_id long, text binary",
    )
    schema = "doc_id long, start int, windows int, anchor long, content long"
    return materialise(
        passages.groupBy("bucket").applyInArrow(
            lambda rows: _find_bucket_duplicates(rows, length), schema
        )
    )


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each text to the list of its `runs`, dropping texts that have none."""
    run = F.struct(*runs.drop("doc_id").columns).alias("run")
    return texts.join(_group_runs_by_document(runs.select("doc_id", run)), "doc_id")


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Explode `runs` into rows with the bytes each covers as `text`. Yield whole texts if there is no `runs` column."""
    for chunk in arrays.iter_text_chunks(batches):
        if "runs" not in chunk.schema.names:
            yield chunk.append_column("start", pa.array(np.zeros(len(chunk), np.int32)))
            continue
        data, offsets = arrays.flatten_to_bytes(chunk["text"])
        row_idx = _list_parent_indices(chunk["runs"])
        runs = pa.RecordBatch.from_struct_array(chunk["runs"].flatten())
        starts = offsets[row_idx] + runs["start"].to_numpy()
        ends = starts + runs["windows"].to_numpy() + length - 1
        buffer = data.tobytes()
        passages = pa.array(
            map(buffer.__getitem__, map(slice, starts.tolist(), ends.tolist())),
            pa.binary(),
        )
        yield runs.append_column("doc_id", chunk["doc_id"].take(row_idx)).append_column(
            "text", passages
        )


def _find_bucket_duplicates(runs: pa.Table, length: int) -> pa.Table:
    """Return runs of duplicate windows, plus the other windows of salted anchors with their `anchor` and `content`."""
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text, offsets = arrays.flatten_to_bytes(runs["text"])
    sizes = runs["windows"].to_numpy()
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    pos_in_run = arrays.positions_within_runs(sizes)
    positions = offsets[run_idx] + pos_in_run
    window_at = sliding_window_view(text, length)
    doc_id = runs["doc_id"].to_numpy()[run_idx]
    start = (runs["start"].to_numpy()[run_idx] + pos_in_run).astype(np.int32)

    window_idx = np.empty(len(text), np.int32)
    window_idx[positions] = np.arange(len(positions))
    earliest = np.empty(len(positions), np.int32)
    for block in SuffixSorter(text).sorted_blocks(positions):
        first_idx, group_sizes = arrays.get_run_extents(
            arrays.mark_run_starts(window_at[block].view(f"V{length}").ravel())
        )
        earliest[window_idx[block]] = np.repeat(
            np.minimum.reduceat(window_idx[block], first_idx), group_sizes
        )
    is_duplicate = (doc_id != doc_id[earliest]) | (start != start[earliest])

    first_idx, windows = arrays.get_run_extents(
        arrays.mark_run_starts(run_idx, is_duplicate)
    )
    first_idx, windows = first_idx[is_duplicate[first_idx]], windows[
        is_duplicate[first_idx]
    ].astype(np.int32)
    unresolved = np.flatnonzero(
        runs["anchor"].is_valid().to_numpy()[run_idx] & ~is_duplicate
    )
    hashes = arrays.hash_spans(
        text, positions[unresolved], np.full(len(unresolved), length)
    )
    duplicates = pa.table(
        {"doc_id": doc_id[first_idx], "start": start[first_idx], "windows": windows}
    )
    cross_bucket_candidates = pa.table(
        {
            "doc_id": doc_id[unresolved],
            "start": start[unresolved],
            "windows": np.ones(len(unresolved), np.int32),
            "anchor": runs["anchor"].take(run_idx[unresolved]),
            "content": hashes.view(np.int64),
        }
    )
    return pa.concat_tables(
        [duplicates, cross_bucket_candidates], promote_options="default"
    )


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _remove_runs(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    data, offsets = arrays.flatten_to_bytes(texts)
    starts = (
        offsets[_list_parent_indices(runs)] + runs.flatten().field("start").to_numpy()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(
        coverage_deltas,
        starts + runs.flatten().field("windows").to_numpy() + length - 1,
        -1,
    )
    is_covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    span_starts, sizes, span_offsets = arrays.find_word_spans(is_covered, offsets)
    span_starts -= np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + sizes], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
    remaining_bytes = arrays.to_binary_array(
        data[~is_covered], offsets - arrays.sizes_to_offsets(sizes)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [removed_spans, remaining_bytes], ["removed", "kept"]
    )
