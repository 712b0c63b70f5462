"""Filter documents by id without shuffling the whole corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.bloom import BloomFilter
from pricewright.llm.tables import Stored, temp_column_name


def filter_by_ids(docs: DataFrame, ids: Stored) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids`."""
    candidates, _ = _split_join_candidates(docs, ids)
    return _filter_join(candidates, ids, "left_semi")


def prefilter_by_ids(docs: DataFrame, ids: Stored) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids` without a shuffle. The result may include false positives."""
    return (
        filter_by_ids(docs, ids)
        if ids.fits_broadcast
        else _split_join_candidates(docs, ids)[0]
    )


def exclude_ids(docs: DataFrame, ids: Stored) -> DataFrame:
    """Return the rows whose `doc_id` is null or not in `ids`."""
    candidates, non_candidates = _split_join_candidates(docs, ids)
    return non_candidates.union(_filter_join(candidates, ids, "left_anti"))


def _filter_join(docs: DataFrame, ids: Stored, how: str) -> DataFrame:
    id_col = temp_column_name(docs)
    return docs.join(
        ids.select(F.col("doc_id").alias(id_col)).join_side,
        F.col("doc_id") == F.col(id_col),
        how,
    )


def _split_join_candidates(docs: DataFrame, ids: Stored) -> tuple[DataFrame, DataFrame]:
    """Split rows into join candidates and non-candidates, using a Bloom filter if `ids` is too large to broadcast."""
    if ids.fits_broadcast:
        return docs, docs.where(F.lit(False))
    key = F.xxhash64(F.col("doc_id").cast("long"))
    is_candidate = BloomFilter(ids.table, key, ids.rows).may_hold(key)
    return docs.where(is_candidate), docs.where(~is_candidate)
