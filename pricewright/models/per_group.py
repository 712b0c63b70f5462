"""Train and score a separate ridge model per group, such as per dealer.

Spark aggregates each group into medians and cell sums, regardless of its size. Only those aggregates are sent to
the task that solves the group's normal equations, and the fitted models are stored in a table.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.functions.columns import col, cols, finite, stack
from pricewright.layout import Layout
from pricewright.models import cells
from pricewright.models.group_solver import GroupSolver
from pricewright.models.preparation import filled
from pricewright.models.wide_groups import fit_wide_groups
from pricewright.operators import screening, vocabulary
from pricewright.operators.dedup import deduplicate
from pricewright.operators.medians import compute_group_order_statistic
from pricewright.operators.skew import lookup_join, materialize_with_size, split_by_skew
from pricewright.sources.scratch import materialized
from pricewright.sources.stored import StoredTable
from pricewright.sources.tables import union_all

NO_GROUP_MODEL = "no_group_model"

_NUMERIC_FEATURE_FIELDS = ("medians", "means", "scales", "weights")
_MODEL_SCHEMA = """
    group string, status string, training_rows bigint, features bigint, intercept double,
    medians map<string,double>, means map<string,double>, scales map<string,double>, weights map<string,double>,
    level_weights map<string,map<string,double>>, is_wide boolean, mse double, r2_score double
"""


class GroupModels:
    """Persisted per-group models, one row per group.

    `status` is 'ok', 'too_few_rows' or 'empty_column'. Groups with too many levels for one task are trained together
    in a distributed fit instead. They are flagged `is_wide`, and their level weights are stored in a second table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, f"{folder}/groups")
        self._levels = StoredTable(spark, f"{folder}/levels")

    def train(
        self, df: DataFrame, group_col: str, layout: Layout, alpha: float, min_rows: int
    ) -> GroupModels:
        """Fit one model per non-null group. Deduplication, medians, scales and levels are all per group."""
        layout = layout.extended(dropped=[group_col]).resolve(df.schema)
        solver = GroupSolver(layout, alpha, min_rows)
        with materialized(
            _deduplicate_and_validate(df, group_col, layout)
        ) as deduped_df:
            narrow_df, model_dfs, metadata = (
                deduped_df,
                [],
                {"group": group_col, "layout": asdict(layout)},
            )
            if not cells.can_collect(
                layout, vocabulary.fit_inline_vocabulary(deduped_df, layout.categorical)
            ):
                wide_groups = materialize_with_size(
                    _find_wide_groups(deduped_df, layout)
                )
                if wide_groups.rows:
                    flagged_df = lookup_join(
                        deduped_df,
                        wide_groups.table,
                        ["_group"],
                        table_bytes=wide_groups.size_bytes,
                    )
                    narrow_df = flagged_df.where(F.col("_is_wide").isNull()).drop(
                        "_is_wide"
                    )
                    fitted_df, levels_df = fit_wide_groups(
                        _with_large_group_medians(flagged_df.where("_is_wide"), layout),
                        solver,
                    )
                    model_dfs.append(fitted_df)
                    metadata["levels"] = self._levels.replace(levels_df).version()
            small_groups_df, large_groups_df = split_by_skew(narrow_df, ["_group"])
            model_dfs.append(
                _solve(_with_small_group_medians(small_groups_df, layout), solver)
            )
            if large_groups_df is not None:
                model_dfs.append(
                    _solve(_with_large_group_medians(large_groups_df, layout), solver)
                )
            self._table.replace(union_all(model_dfs), metadata)
        return self

    def read(self) -> DataFrame:
        """Return one row per group with its fitted parameters and training metrics."""
        return self._table.read()

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row with its group's model, returning the order column, `prediction` and rejection `reason`."""
        metadata = self._table.notes()
        layout = Layout.from_settings(metadata["layout"])
        layout.check_features(df.schema)
        models_df = self.read().where(F.col("status") == "ok")
        keyed_df = df.select(
            *cols([layout.order, *layout.features]),
            col(metadata["group"]).cast("string").alias("_group"),
        )
        # Arrays in feature order are smaller than the stored maps and avoid key lookups.
        arrays = [
            F.map_values(name).alias(name)
            for name in (*_NUMERIC_FEATURE_FIELDS, "level_weights")
        ]
        model = F.struct("intercept", *arrays)
        joined_df = lookup_join(
            keyed_df,
            models_df.select(F.col("group").alias("_group"), model.alias("_model")),
            ["_group"],
        )
        for index, name in enumerate(layout.categorical):
            effect = F.try_element_at(F.get("_model.level_weights", index), col(name))
            if "levels" in metadata:
                levels_df = self._levels.read(version=metadata["levels"]).where(
                    F.col("column_name") == name
                )
                joined_df = lookup_join(
                    joined_df,
                    levels_df.drop("column_name").toDF("_group", name, "_weight"),
                    ["_group", name],
                )
                effect = F.coalesce(effect, "_weight")
            joined_df = joined_df.withColumn(f"_effect{index}", effect).drop("_weight")
        return _score_by_row_model(joined_df, layout).select(
            col(layout.order), "prediction", "reason"
        )


def _deduplicate_and_validate(
    df: DataFrame, group_col: str, layout: Layout
) -> DataFrame:
    """Deduplicate, keeping first occurrences. Invalid rows are nulled out so all-invalid groups are still reported."""
    deduped_df = deduplicate(
        df.where(col(group_col).isNotNull()), layout.order, ignore=[layout.target]
    )
    parsed_df = screening.parse_and_validate(deduped_df, layout).withColumn(
        layout.target, finite(col(layout.target))
    )
    is_valid = F.col(screening.REASON).isNull()
    return parsed_df.select(
        col(group_col).cast("string").alias("_group"),
        col(layout.order),
        is_valid.alias("_is_sound"),
        *[
            F.when(is_valid, col(name)).alias(name)
            for name in (*layout.features, layout.target)
        ],
    )


def _find_wide_groups(deduped_df: DataFrame, layout: Layout) -> DataFrame:
    combinations = (
        deduped_df.select("_group", *cols(layout.categorical))
        .distinct()
        .groupBy("_group")
    )
    too_many_levels = (
        sum(map(F.count_distinct, cols(layout.categorical))) > vocabulary.INLINE_LEVELS
    )
    too_many_cells = F.count("*") * cells.sums_per_cell(layout) > cells.COLLECTED_SUMS
    return combinations.agg((too_many_levels | too_many_cells).alias("_is_wide")).where(
        "_is_wide"
    )


def _with_small_group_medians(df: DataFrame, layout: Layout) -> DataFrame:
    """Add medians for groups that fit in one task. Cell aggregation and solving reuse this window's shuffle."""
    group_window = Window.partitionBy("_group")
    return df.withColumn(
        "_medians",
        F.array(*[F.median(col(name)).over(group_window) for name in layout.numbers]),
    )


def _with_large_group_medians(df: DataFrame, layout: Layout) -> DataFrame:
    values_df = df.select(
        "_group", stack({name: col(name) for name in layout.numbers}, "value")
    )
    medians_df = compute_group_order_statistic(
        values_df.groupBy(*values_df.columns).count(),
        ["_group", "column_name"],
        "value",
    )
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col("statistic")))
        for name in layout.numbers
    ]
    return lookup_join(
        df,
        medians_df.groupBy("_group").agg(F.array(*pivot_exprs).alias("_medians")),
        ["_group"],
    )


def _solve(df: DataFrame, solver: GroupSolver) -> DataFrame:
    """Aggregate and fit each group. Cell lists stay small because high-cardinality groups are handled separately."""
    layout = solver.layout
    centred_df = cells.with_centred_values(
        df, layout, lambda name: F.col("_medians")[layout.numbers.index(name)]
    )
    cells_df = cells.aggregate_cells(
        centred_df, layout, ["_group", "_medians", "_is_sound", *layout.categorical]
    )
    cell = F.struct(
        F.array(*cols(layout.categorical)).cast("array<string>").alias("levels"),
        cells.SUMS,
    )
    groups_df = cells_df.groupBy("_group", "_medians").agg(
        F.collect_list(F.when(F.col("_is_sound"), cell))
    )
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    return groups_df.mapInArrow(
        partial(solver.solve_batches, to_arrow_schema(schema)), schema
    )


def _score_by_row_model(df: DataFrame, layout: Layout) -> DataFrame:
    """Score rows using the group parameters in their `_model` struct and their level effect columns."""
    model = F.col("_model")
    level_effects = {
        name: F.col(f"_effect{index}") for index, name in enumerate(layout.categorical)
    }
    checks = [
        *screening.training_checks(layout),
        screening.ValidationCheck(NO_GROUP_MODEL, "_group", model.isNull()),
        *[
            screening.ValidationCheck(screening.UNSEEN_LEVEL, name, effect.isNull())
            for name, effect in level_effects.items()
        ],
    ]
    prediction = sum(level_effects.values(), model["intercept"])
    for index, name in enumerate(layout.numeric):
        median, mean, scale, weight = (
            F.get(model[field], index) for field in _NUMERIC_FEATURE_FIELDS
        )
        prediction += (filled(layout, name, median) - mean) / scale * weight
    reason = F.col(screening.REASON)
    validated_df = screening.with_validation_result(
        screening.parse_numbers(df, layout), checks
    )
    return validated_df.withColumns(
        {"prediction": F.when(reason.isNull(), prediction), "reason": reason}
    )
