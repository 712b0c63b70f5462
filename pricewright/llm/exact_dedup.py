"""Two-pass exact deduplication: a Bloom filter finds candidate duplicate hashes, and only those rows are shuffled.

Texts are duplicates if they are identical after removing spaces, tabs and line breaks (U+0020, U+0009 to U+000D).
Each group keeps the text with the most code points, breaking ties by smallest `doc_id`.

Edge cases: null text is treated as empty, so all blank texts are duplicates. Texts are hashed in full, regardless of
length. A null `doc_id` sorts last in ties. Identical rows count as separate members of their group. Empty input gives
an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from pricewright.llm.tables import attach, materialise, text_or_empty, temp_column_name


def find_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each input row.

    `kept` means that `doc_id` equals `keep_id`, so identical rows get the same value. Other columns are ignored.
    """
    fingerprints, maybe_duplicate = _compute_fingerprints(docs, max_filter_bytes)
    candidates = materialise(fingerprints.where(maybe_duplicate)).table
    groups = candidates.groupBy("digest").agg(
        F.min_by("doc_id", _dedup_sort_key(F.col("length"))).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    unique_docs = fingerprints.where(~maybe_duplicate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return unique_docs.unionByName(
        attach(candidates, materialise(groups), ["digest"])
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep one row per duplicate group, even among identical rows, with all its columns unchanged.

    Rows are routed by a Bloom filter of candidate ids, so the other texts are not hashed again. Each task shuffles
    only its top-ranked row per group, however large the group is.
    """
    fingerprints, maybe_duplicate = _compute_fingerprints(docs, max_filter_bytes)
    candidate_ids = materialise(fingerprints.where(maybe_duplicate).select("doc_id"))
    id_key = F.xxhash64("doc_id")
    is_candidate = BloomFilter(
        candidate_ids.table, id_key, candidate_ids.rows, max_bytes=max_filter_bytes
    ).may_hold(id_key)
    temp_column = temp_column_name(docs)
    dedup_window = Window.partitionBy(temp_column).orderBy(
        _dedup_sort_key(F.length(text_or_empty()))
    )
    ranked = (
        docs.where(is_candidate)
        .withColumn(temp_column, _hash_normalised_text())
        .withColumn(temp_column, F.row_number().over(dedup_window))
    )
    return docs.where(~is_candidate).union(
        ranked.where(F.col(temp_column) == 1).drop(temp_column)
    )


def _hash_normalised_text() -> Column:
    # Spaces are by far the most common whitespace, and a literal replace removes them faster than a regex.
    without_spaces = F.replace(text_or_empty(), F.lit(" "))
    return F.unhex(F.sha2(F.regexp_replace(without_spaces, r"[\x09-\x0D]+", ""), 256))


def _dedup_sort_key(length: Column) -> Column:
    return F.struct(-length, F.col("doc_id").isNull(), F.col("doc_id"))


def _compute_fingerprints(
    docs: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, Column]:
    """Run the first pass: return each row's digest and a Bloom filter predicate that matches every duplicate digest."""
    fingerprints = materialise(
        docs.select(
            "doc_id",
            _hash_normalised_text().alias("digest"),
            F.length(text_or_empty()).alias("length"),
        )
    )
    key = F.xxhash64("digest")
    duplicate_filter = BloomFilter(
        fingerprints.table,
        key,
        fingerprints.rows,
        repeated=True,
        max_bytes=max_filter_bytes,
    )
    return fingerprints.table, duplicate_filter.may_hold(key)
