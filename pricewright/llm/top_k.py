"""Exact top-k search by integer inner product, using dual cover trees.

Queries and candidates are hash-partitioned by id into blocks of bounded size, so identical vectors cannot cause skew.
Each pair of blocks is indexed and searched together, and emits only the top `k` candidates per query.

Edge cases: rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
zero-padded. Rows are deduplicated by id. Ties are broken by the smaller id. Scores that overflow 64 bits are clamped
to the int64 range. The result is empty if there are no queries or no candidates. Other columns are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.cover_tree import TopKSearch

# Target number of vector components per block; also limits the number of results per block.
BLOCK_VALUES = 2 << 20


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component to floor(scale * x). Non-finite components become null."""
    doubles = vector.cast("array<double>")
    return F.transform(
        doubles,
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * F.lit(float(scale)))),
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates, excluding its own id.

    Both inputs must have the columns `vec_id` and `vector`, an array of integers.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _block_count(queries, k)
    candidate_blocks = _block_count(candidates, 1)

    def search_blocks(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows or not candidate_rows.num_rows:
            return pa.table(
                {
                    name: np.empty(0, np.int64)
                    for name in ("query_id", "vec_id", "score")
                }
            )
        dim = max(
            pc.max(pc.list_value_length(rows["vector"])).as_py()
            for rows in (query_rows, candidate_rows)
        )
        search = TopKSearch(*_to_matrix(query_rows, dim), k)
        search.add(*_to_matrix(candidate_rows, dim))
        return pa.table(search.found())

    def group_by_block_pair(
        rows: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        bucketed = rows.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    block_results = (
        group_by_block_pair(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search_blocks, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "cast(vec_id as long) as vec_id", "cast(vector as array<long>) as vector"
    )
    return typed.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _block_count(rows: DataFrame, min_values_per_row: int) -> int:
    count, dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count * max(dim or 0, min_values_per_row) // BLOCK_VALUES + 1


def _to_matrix(rows: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and their vectors as a zero-padded matrix."""
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    ids, first_idx = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    return ids, matrix[first_idx]
