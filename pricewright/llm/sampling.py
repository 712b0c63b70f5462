"""Hash-based sampling of bounded-size training sets without shuffling the full corpus."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.sources.tables import create_local_table

# If a label yields too few passages, its sampling fraction grows by at least this factor in the next pass.
OVERSAMPLING_FACTOR = 2


def sample_balanced_passages(
    docs: DataFrame,
    label_col: str,
    passages: Column,
    hash_expr: Column,
    max_passages: int,
) -> pa.Table:
    """Sample at most `max_passages` distinct passages with equal quotas per label, as (label, `text`, `draw`, `rank`).

    `passages` is each row's array of candidates, and `hash_expr` is a 64-bit hash of a passage's `text`. Each label
    keeps its lowest-hash passages (bottom-k sampling), so the sample is independent of row order, partitioning and
    duplicates. Only the low end of the hash range is shuffled: enough to fill the label's quota if each row contributed
    one distinct passage. If duplicates leave a label under its quota, it is rescanned with a wider range.

    Rows with a null label are ignored. If there are more than `max_passages` labels, the most frequent get one passage
    each.
    """
    counts = (
        docs.dropna(subset=label_col)
        .groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .limit(max_passages)
    )
    counts_by_label = dict(counts.collect())
    quota = max_passages // max(len(counts_by_label), 1)
    candidates = docs.select(label_col, F.explode(passages).alias("text")).withColumn(
        "draw", hash_expr
    )

    fractions, samples = {
        label: quota / n_rows for label, n_rows in counts_by_label.items()
    }, []
    while fractions or not samples:
        sample = _sample_bottom_k(candidates, label_col, fractions, quota)
        sample_counts = Counter(sample[label_col].to_pylist())
        fractions = {
            label: fraction * OVERSAMPLING_FACTOR * quota / max(sample_counts[label], 1)
            for label, fraction in fractions.items()
            if fraction < 1 and sample_counts[label] < quota
        }
        needs_resampling = pc.is_in(
            sample[label_col], pa.array(list(fractions), sample[label_col].type)
        )
        samples.append(sample.filter(pc.invert(needs_resampling)))
    return pa.concat_tables(samples).sort_by(
        [("rank", "ascending"), (label_col, "ascending")]
    )


def _sample_bottom_k(
    candidates: DataFrame, label_col: str, fractions: dict[object, float], quota: int
) -> pa.Table:
    """Return up to `quota` distinct lowest-hash passages per label, within that label's fraction of the hash range."""
    schema = f"`{label_col}` {candidates.schema[label_col].dataType.simpleString()}, share double"
    lookup = F.broadcast(
        create_local_table(candidates.sparkSession, list(fractions.items()), schema)
    )
    in_range = (
        candidates.join(lookup, label_col)
        .where(F.col("draw") / 2.0**64 + 0.5 <= F.col("share"))
        .drop("share")
    )
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("draw", "text"))
    return (
        in_range.distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= quota)
        .toArrow()
    )
