"""Tags toxic words with a linear-chain conditional random field (CRF), and scores documents by its marginals.

Labels are given per document, so token labels are derived first. Across all labelled documents, a word or word stem is
selected as a toxic feature if it occurs in toxic documents far more often than expected by chance. Within each label,
identical texts are deduplicated, as are occurrences in the same context (the previous and next word), so duplicates and
boilerplate add no evidence. Tokens in toxic documents that match a toxic feature are labelled toxic and all others
clean, and the CRF is fitted to those labels.

Edge cases: null text is treated as empty, and a text without words scores 0. Texts are never truncated for tagging.
Rows with a null `toxic` are excluded from training; without both toxic and clean examples nothing is ever tagged. A
probability of exactly 0.5 counts as toxic. Rows are scored independently, so duplicates are preserved and empty input
gives empty output. Other columns pass through, except that the output columns overwrite those of the same name.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm import arrays, crf
from pricewright.llm.tables import (
    bucket_count,
    materialise,
    text_or_empty,
    with_struct_fields,
)
from pricewright.sources.scratch import short_lived_scratch

# Prefix lengths, in bytes, of the stems used to match a word's other forms.
STEMS = (4, 5, 6, 8)
# A toxic feature needs at least this fraction of its contexts in toxic texts, and this many distinct toxic texts.
CUE_PRECISION = 0.8
CUE_DOCUMENTS = 2
PASSAGE_CHARACTERS = 1000
TOKENS_PER_FLUSH = 1 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
# Each stem is salted across this fraction of the buckets: enough to split a hot key, but few enough to compress well.
STEM_SPREAD = 1 / 16

# A shuffle batch holds either word occurrences with their contexts, or features with their toxic document counts.
_USES = arrays.ShuffleBatches(
    word=np.uint64,
    leading=np.uint64,
    toxic=np.bool_,
    context=np.uint64,
    feature=np.uint64,
    documents=np.int64,
)


class ToxicityModel(NamedTuple):
    """A fitted toxicity tagger."""

    field: crf.LinearChainCRF

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the maximum toxicity probability over the words of `text`, and `toxic_spans`.

        A span is a run of consecutive words tagged as toxic, from `start` to an exclusive `end` in code points.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(self.field))

        @F.arrow_udf("score double, toxic_spans array<struct<start: long, end: long>>")
        def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _tag_toxic_spans(
                    crf.LinearChainCRF(*broadcast_params.value), _Tokens(texts)
                )
                for texts in arrays.iter_text_chunks(batches)
            )

        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on the result.
        return with_struct_fields(docs, tag.asNondeterministic()(text_or_empty()))


def fit_toxicity(
    docs: DataFrame, max_passages: int = 3000, l2: float = 0.02, iterations: int = 60
) -> ToxicityModel:
    """Fit a toxicity model on the `text` and `toxic` (0 or 1) columns.

    Features are counted over all rows. The CRF is fitted on at most `max_passages` passages of PASSAGE_CHARACTERS, half
    from toxic documents, sampled by hash from anywhere in the texts.
    """
    labelled_df = docs.select(
        text_or_empty().alias("text"), F.col("toxic").cast("boolean")
    ).dropna(subset="toxic")
    sample = _sample_passages(labelled_df, max_passages // 2)
    tokens = _Tokens(sample["text"].combine_chunks())
    in_toxic_doc = sample["toxic"].to_numpy()[tokens.row]
    # Restricting to the sample's features bounds how many toxic features are collected to the driver.
    sample_features = pa.table(
        {"feature": np.unique(tokens.own[:, in_toxic_doc]).view(np.int64)}
    )
    with short_lived_scratch(docs.sparkSession):
        toxic_features = (
            _select_toxic_features(labelled_df)
            .join(
                F.broadcast(docs.sparkSession.createDataFrame(sample_features)),
                "feature",
            )
            .toArrow()
        )
    token_labels = in_toxic_doc & np.isin(
        tokens.own, toxic_features["feature"].to_numpy().view(np.uint64)
    ).any(axis=0)
    return ToxicityModel(
        crf.fit(tokens.features(), tokens.first, token_labels, l2, iterations)
    )


class _Tokens:
    """The lower-cased alphanumeric tokens of a batch of texts. `own` holds the hashes of each word and its stems."""

    def __init__(self, texts: pa.Array):
        # Both steps preserve the number of code points, so offsets in the result also apply to the original.
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
        self.data, self.bounds = arrays.flatten_to_bytes(normalised)
        in_word = (
            (self.data - np.uint8(ord("a")) < 26)
            | (self.data - np.uint8(ord("0")) < 10)
            | (self.data > 127)
        )
        self.starts, self.lengths, self.token_bounds = arrays.find_word_spans(
            in_word, self.bounds
        )
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.token_bounds))
        self.first = arrays.mark_run_starts(self.row)
        self.leading = (
            arrays.sliding_uint64_view(self.data)[self.starts]
            & arrays.PREFIX_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        stems = [_hash_stems(self.leading, size) for size in STEMS]
        self.own = np.array(
            [arrays.hash_spans(self.data, self.starts, self.lengths), *stems]
        )

    def neighbours(self) -> np.ndarray:
        """Return hashes of the previous and next word, offset to differ from the hashes of the words themselves."""
        prev_hashes = np.roll(self.own[0], 1) * ~self.first + np.uint64(1)
        return np.array(
            [prev_hashes, np.roll(self.own[0] * ~self.first, -1) + np.uint64(2)]
        )

    def features(self) -> np.ndarray:
        """Return all CRF input features, with shape (feature type, token)."""
        return np.concatenate([self.own, self.neighbours()])

    def code_points(self, offsets: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code-point offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.bounds[row_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


def _hash_stems(leading: np.ndarray, size: int) -> np.ndarray:
    """Hash the stems of `size` bytes, given the first eight bytes of each word."""
    return arrays.mix64(
        (leading & arrays.PREFIX_BYTE_MASKS[size]) * arrays.GOLDEN_GAMMA
        + np.uint64(size)
    )


def _tag_toxic_spans(model: crf.LinearChainCRF, tokens: _Tokens) -> pa.Array:
    marginals = model.marginals(tokens.features(), tokens.first)
    scores = np.zeros(len(tokens.bounds) - 1)
    np.maximum.at(scores, tokens.row, marginals)
    first_tokens, span_lengths, span_bounds = arrays.find_word_spans(
        marginals >= 0.5, tokens.token_bounds
    )
    last_tokens = first_tokens + span_lengths - 1
    byte_offsets = np.array(
        [
            tokens.starts[first_tokens],
            tokens.starts[last_tokens] + tokens.lengths[last_tokens],
        ]
    )
    spans = pa.StructArray.from_arrays(
        list(tokens.code_points(byte_offsets, tokens.row[first_tokens])),
        ["start", "end"],
    )
    spans_per_text = pa.ListArray.from_arrays(pa.array(span_bounds, pa.int32()), spans)
    return pa.StructArray.from_arrays(
        [pa.array(scores), spans_per_text], ["score", "toxic_spans"]
    )


def _sample_passages(labelled_df: DataFrame, max_per_label: int) -> pa.Table:
    """Sample distinct passages for each label, splitting on whitespace where possible."""
    pattern = rf"(?s).{{1,{PASSAGE_CHARACTERS}}}(?:\s|\z)|.{{{PASSAGE_CHARACTERS}}}"
    passages = labelled_df.select(
        "toxic",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("text"),
    )
    passages = passages.withColumn("draw", F.xxhash64("toxic", "text"))
    hashes = passages.select("toxic", "draw").distinct()
    toxic_keys, clean_keys = (
        hashes.where(F.col("toxic") == label).orderBy("draw").limit(max_per_label)
        for label in (True, False)
    )
    sampled_df = passages.join(
        F.broadcast(toxic_keys.union(clean_keys)), ["toxic", "draw"]
    ).dropDuplicates(["draw"])
    return sampled_df.toArrow().sort_by("draw")


def _select_toxic_features(labelled_df: DataFrame) -> DataFrame:
    """Select the features whose toxic rate is significant after correcting for multiple comparisons."""
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = materialise(_count_features(labelled_df), toxic=toxic, clean=clean)
    base_rate = (counts.totals["toxic"] + 1) / (
        counts.totals["toxic"] + counts.totals["clean"] + 2
    )

    total = toxic + clean
    log_likelihood_ratio = toxic * F.log(toxic / total / base_rate) + F.zeroifnull(
        clean * F.log(clean / total / (1 - base_rate))
    )
    supported_df = counts.table.where(F.col("documents") >= CUE_DOCUMENTS)
    threshold = math.log(supported_df.count() + 1) + 2
    return supported_df.where(
        (toxic >= CUE_PRECISION * total) & (log_likelihood_ratio >= threshold)
    ).select("feature")


def _count_features(labelled_df: DataFrame) -> DataFrame:
    """For each `feature`, count its distinct `toxic` and `clean` contexts, and the toxic `documents` containing it."""
    # Clean texts contribute only distinct contexts, so they are deduplicated without shuffling the texts themselves.
    texts = (
        labelled_df.where(F.col("toxic"))
        .distinct()
        .union(labelled_df.where(~F.col("toxic")))
    )
    text_bytes = labelled_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = bucket_count(
        labelled_df.sparkSession, text_bytes, TEXT_BYTES_PER_BUCKET
    )
    num_salts = np.uint64(math.ceil(num_buckets * STEM_SPREAD))

    @arrays.releasing_memory
    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *occurrences, toxic_doc_features in arrays.coalesce_batches(
            map(_extract_occurrences, arrays.iter_text_chunks(batches)),
            TOKENS_PER_FLUSH,
        ):
            word, leading, toxic, context = _unique_rows(*occurrences)
            # Words that share a feature share their shortest stem, so each (feature, context) is in one bucket only.
            partition_key = (
                _hash_stems(leading, min(STEMS)) + arrays.mix64(context) % num_salts
            )
            yield _USES.pack(
                partition_key,
                num_buckets,
                word=word,
                leading=leading,
                toxic=toxic,
                context=context,
            )
            feature, doc_counts = np.unique(toxic_doc_features, return_counts=True)
            yield _USES.pack(
                feature, num_buckets, feature=feature, documents=doc_counts
            )

    by_bucket = texts.mapInArrow(partition_occurrences, _USES.schema).groupBy("bucket")
    counts = by_bucket.applyInArrow(
        _count_bucket, "feature long, toxic long, clean long, documents long"
    )
    return counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean", "documents")]
    )


def _extract_occurrences(texts: pa.RecordBatch) -> list[np.ndarray]:
    """Return each token's word hash, leading bytes, label and context, then each toxic text's distinct features."""
    tokens = _Tokens(texts["text"])
    toxic = texts["toxic"].to_numpy(zero_copy_only=False)[tokens.row]
    prev_hashes, next_hashes = tokens.neighbours()
    toxic_doc_features = [
        _unique_rows(hashes[toxic], tokens.row[toxic])[0] for hashes in tokens.own
    ]
    return [
        tokens.own[0],
        tokens.leading,
        toxic,
        prev_hashes * arrays.GOLDEN_GAMMA + next_hashes,
        np.concatenate(toxic_doc_features),
    ]


def _count_bucket(parcels: pa.Table) -> pa.Table:
    """Compute partial feature counts from one bucket's shuffle batches."""
    word, leading, toxic, context, feature, doc_counts = (
        _USES.unpack(parcels, name) for name in _USES.dtypes
    )

    def build_count_table(
        name: str, features: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        zero_counts = dict.fromkeys(
            ("toxic", "clean", "documents"), np.zeros_like(counts)
        )
        return pa.table(
            {"feature": features.view(np.int64)} | zero_counts | {name: counts}
        )

    partial_counts = [build_count_table("documents", feature, doc_counts)]
    for hashes in [word, *[_hash_stems(leading, size) for size in STEMS]]:
        for name, mask in (("toxic", toxic), ("clean", ~toxic)):
            features, _ = _unique_rows(hashes[mask], context[mask])
            partial_counts.append(
                build_count_table(name, *np.unique(features, return_counts=True))
            )
    return pa.concat_tables(partial_counts)


def _unique_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct rows of these columns, sorted lexicographically."""
    order = np.lexsort(columns[::-1])
    order = order[arrays.mark_run_starts(*[column[order] for column in columns])]
    return [column[order] for column in columns]
