"""Eliminates the tail from a wide ridge design, for diagnostics that need the inverse of its normal equations."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.errors import SettingsError
from pricewright.models.gram import Gram
from pricewright.models.wide import WideDesign
from pricewright.operators.skew import lookup_join, materialize_with_size
from pricewright.operators.vocabulary import position_of
from pricewright.sources.scratch import materialize
from pricewright.sources.tables import union_all

# Entries of the inverse that are this small relative to their row's diagonal are treated as rounding error.
_ZERO_TOLERANCE = 1e-13


class SchurComplement:
    """`gram` is the head Gram matrix minus B' T^-1 B, where T is the tail block and B couples it to head and target."""

    def __init__(self, design: WideDesign, alpha: float):
        if alpha <= 0:
            raise SettingsError(
                "the equations of a wide vocabulary have no inverse without a positive penalty"
            )
        self._categorical = design.preparation.layout.categorical
        self._inverse = materialize_with_size(_inverse(design, alpha))
        target = F.struct(
            F.lit(len(design.gram.matrix) - 1).alias("slot"),
            F.col("target").alias("value"),
        )
        couplings = design.tail.select(
            "position", F.array_append("couplings", target).alias("couplings")
        )
        tail_solution = (
            lookup_join(
                self._inverse.table,
                couplings.toDF("other", "couplings"),
                ["other"],
                "inner",
            )
            .select("position", "entry", F.inline("couplings"))
            .groupBy("position", "slot")
            .agg(F.sum(F.col("entry") * F.col("value")).alias("value"))
            .groupBy("position")
            .agg(F.collect_list(F.struct("slot", "value")).alias("explained"))
        )
        self._explained = materialize_with_size(tail_solution)
        products = (
            couplings.join(self._explained.table, "position")
            .select("explained", F.inline("couplings").alias("row", "coupling"))
            .select("row", "coupling", F.inline("explained"))
            .groupBy("row", "slot")
            .agg(F.sum(F.col("coupling") * F.col("value")))
        )
        row, column, product = (
            values.to_numpy() for values in products.toArrow().columns
        )
        self.gram = Gram(design.gram.matrix.copy(), design.gram.offset)
        self.gram.matrix[row, column] -= product

    def applied_to(self, encoded_df: DataFrame) -> DataFrame:
        """For each row's tail indicators t, add the head and target projection t' T^-1 B and the leverage t' T^-1 t."""
        inverse = self._inverse
        tail_solution = self._explained
        df = encoded_df
        entry_columns = []
        leverage_terms = []
        for index, name in enumerate(self._categorical):
            entry_columns.append(f"_explained{index}")
            lookup_df = tail_solution.table.toDF("_level", entry_columns[-1])
            df = lookup_join(
                df.withColumn("_level", position_of(name)),
                lookup_df,
                ["_level"],
                "left",
                tail_solution.size_bytes,
            )
        pairs = [
            *((name, name) for name in self._categorical),
            *combinations(self._categorical, 2),
        ]
        for index, (left, right) in enumerate(pairs):
            keyed_df = df.withColumns(
                {"_level": position_of(left), "_other": position_of(right)}
            )
            lookup_df = inverse.table.toDF("_level", "_other", f"_entry{index}")
            df = lookup_join(
                keyed_df, lookup_df, ["_level", "_other"], "left", inverse.size_bytes
            )
            leverage_terms.append(
                F.zeroifnull(f"_entry{index}") * (1 if left == right else 2)
            )
        all_entries = F.flatten(F.array_compact(F.array(*entry_columns)))
        return df.withColumns(
            {"_explained": all_entries, "_tail_leverage": sum(leverage_terms)}
        )


def _inverse(design: WideDesign, alpha: float) -> DataFrame:
    """Compute the non-zero entries of T^-1 using its Neumann series.

    Each term adds one hop in the level co-occurrence graph. Tail levels rarely co-occur, and the penalty shrinks every
    edge weight, so the terms decay quickly. The damping factor is below 1 only if needed for the series to converge.
    """
    diagonal = design.tail.select("position", (F.col("rows") + alpha).alias("diagonal"))
    edges = materialize(lookup_join(design.links, diagonal, ["position"], "inner"))
    max_row_sum = (
        edges.groupBy("position")
        .agg(F.sum(F.col("rows") / F.col("diagonal")).alias("pull"))
        .agg(F.max("pull"))
    )
    damping = 1 / max(max_row_sum.first()[0] or 0, 1)
    iteration_matrix = edges.select(
        F.col("other").alias("via"),
        "position",
        "diagonal",
        -damping * F.col("rows") / F.col("diagonal"),
    )
    if damping < 1:
        iteration_matrix = iteration_matrix.union(
            diagonal.select(
                F.col("position").alias("via"),
                "position",
                "diagonal",
                F.lit(1 - damping),
            )
        )
    iteration_matrix = iteration_matrix.toDF("via", "position", "diagonal", "factor")

    terms = [
        diagonal.select(
            "position",
            F.col("position").alias("other"),
            (damping / F.col("diagonal")).alias("entry"),
        )
    ]
    while True:
        joined_df = iteration_matrix.join(
            terms[-1].withColumnRenamed("position", "via"), "via"
        )
        product_df = joined_df.groupBy("position", "other", "diagonal").agg(
            F.expr("sum(factor * entry) as entry")
        )
        term = materialize_with_size(
            product_df.where(
                F.abs(F.col("entry") * F.col("diagonal")) > _ZERO_TOLERANCE
            ).drop("diagonal")
        )
        if term.rows == 0:
            return (
                union_all(terms)
                .groupBy("position", "other")
                .agg(F.sum("entry").alias("entry"))
            )
        terms.append(term.table)
