"""Best-fit packing of documents into training sequences, using hierarchical residual packing.

Each task packs its own pieces with best-fit decreasing and finalises nearly full bins immediately. Each underfull bin
becomes one item at the next level, where groups of items are packed the same way until a single group remains. Only
bin ids and fill levels are propagated up this tree; the tokens are written once and are not shuffled between levels.

Edge cases: a null or empty text yields a document containing only the end id. Texts are never truncated. Every row is
a separate document, even if it is a duplicate or its `doc_id` is null. Pieces of equal length are placed in input
order. Empty input gives empty output. Other columns are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm import arrays
from pricewright.llm.pieces import BYTES_PER_BATCH
from pricewright.llm.tables import (
    Stored,
    limit_arrow_batch_size,
    materialise,
    text_or_empty,
)
from pricewright.llm.tokenizer_file import TokenizerFile

# Approximate number of tokens that a task holds in memory at a time.
TOKENS_PER_ROUND = 4 << 20
# Approximate number of bins packed per tree node. At most 1 / FAN_IN as many are passed to the parent node.
BINS_PER_NODE = 100_000
FAN_IN = 8

_PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, fill long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    min_fill_ratio: float = 0.99,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and pack the pieces into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split; their first piece holds the remainder. Returns one row per piece:
    `doc_id`, `piece`, its `start` in the document, `length`, `ids` as little-endian 32-bit integers, `sequence_id` and
    its `offset` in that sequence. Bins filled to at least `min_fill_ratio` are not merged any further.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)
    min_fill = capacity * min_fill_ratio
    limit_arrow_batch_size(docs.sparkSession)

    @arrays.releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin_id = TaskContext.get().partitionId() << 32
        tokenised = (
            (
                *tokenizer.encode(chunk["text"], end_id),
                np.array(chunk["doc_id"].to_pylist(), object),
            )
            for chunk in arrays.iter_text_chunks(batches, BYTES_PER_BATCH)
        )
        for token_ids, sizes, doc_ids in arrays.coalesce_batches(
            tokenised, TOKENS_PER_ROUND
        ):
            doc_idx, piece_idx, starts, lengths = _split_documents(sizes, capacity)
            bins, offsets, fills = best_fit_decreasing(lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[doc_idx], pa.int64()),
                    "piece": piece_idx.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        token_ids, arrays.sizes_to_offsets(lengths)
                    ),
                    "sequence_id": next_bin_id + bins,
                    "offset": offsets,
                    "fill": fills[bins],
                }
            )
            next_bin_id += len(fills)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    pieces = materialise(texts.mapInArrow(pack_partition, _PIECES)).table
    is_underfull = F.col("fill") < min_fill
    open_bins = pieces.where(is_underfull & (F.col("offset") == 0)).select(
        "sequence_id", "fill"
    )
    bin_mapping = _merge_bins(materialise(open_bins), capacity, min_fill)
    # If the mapping is too large to broadcast, pieces in full bins skip the join to avoid being shuffled.
    should_join = F.lit(True) if bin_mapping.fits_broadcast else is_underfull
    joined = pieces.where(should_join).join(
        bin_mapping.join_side, "sequence_id", "left"
    )
    updates = {
        "sequence_id": F.coalesce("target", "sequence_id"),
        "offset": F.col("offset") + F.zeroifnull("shift"),
    }
    return (
        pieces.where(~should_join)
        .union(joined.withColumns(updates).select(*pieces.columns))
        .drop("fill")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, plus per-piece `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign items, largest first, to the fullest bin that fits. Return item bins, item offsets and bin fill levels."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    fills = []
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    free_space_mask = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_idx = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = bin_idx, fills[bin_idx]
        fills[bin_idx] += size
        bins_by_free_space[free_space - size].append(bin_idx)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets, np.array(fills, np.int64)


def _split_documents(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start and length of each piece."""
    piece_counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = arrays.positions_within_runs(piece_counts)
    ends = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    return doc_idx, piece_idx, starts, ends - starts


def _merge_bins(bins: Stored, capacity: int, min_fill: float) -> Stored:
    """Map each underfull bin to its final `target` bin and the `shift` to add to its pieces' offsets."""
    n_nodes = bins.rows // BINS_PER_NODE + 1
    max_promoted = BINS_PER_NODE // FAN_IN if n_nodes > 1 else 0

    def pack_node(items: pa.Table) -> pa.Table:
        items = items.sort_by("sequence_id")
        sequence_ids = items["sequence_id"].to_numpy()
        bin_idx, shifts, fills = best_fit_decreasing(items["fill"].to_numpy(), capacity)
        target_ids = np.empty(len(fills), np.int64)
        target_ids[bin_idx[shifts == 0]] = sequence_ids[shifts == 0]
        promoted = fills < min_fill
        promoted[np.argsort(fills, kind="stable")[max_promoted:]] = False
        columns = {
            "target": target_ids[bin_idx],
            "shift": shifts,
            "fill": fills[bin_idx],
            "passed": promoted[bin_idx],
        }
        return pa.table({"sequence_id": sequence_ids} | columns)

    bins_by_node = bins.table.withColumn(
        "node", F.pmod(F.xxhash64("sequence_id", F.lit(n_nodes)), F.lit(n_nodes))
    )
    schema = "sequence_id long, target long, shift long, fill long, passed boolean"
    level_mapping = materialise(
        bins_by_node.groupBy("node").applyInArrow(pack_node, schema)
    )
    if n_nodes == 1:
        return level_mapping.select("sequence_id", "target", "shift")
    open_bins = level_mapping.table.where(
        F.col("passed") & (F.col("shift") == 0)
    ).select("sequence_id", "fill")
    parent_mapping = _merge_bins(materialise(open_bins), capacity, min_fill).select(
        F.col("sequence_id").alias("target"),
        F.col("target").alias("final"),
        F.col("shift").alias("further"),
    )
    return materialise(
        level_mapping.table.join(parent_mapping.join_side, "target", "left").select(
            "sequence_id",
            F.coalesce("final", "target").alias("target"),
            (F.col("shift") + F.zeroifnull("further")).alias("shift"),
        )
    )
