"""Batched ridge regression for groups that each have too many levels for a single task.

The normal equations of all groups are stored in one table, keyed by group and term. Each conjugate gradient iteration
updates all groups in the same joins, so the number of Spark jobs does not depend on the number of groups.

A term is a struct of `column`, an index into the layout's features, and `level`, which is empty for numeric features.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricewright.errors import NotConvergedError
from pricewright.functions.columns import col, collection_literal
from pricewright.layout import Layout
from pricewright.models.group_solver import GroupSolver
from pricewright.models.preparation import filled
from pricewright.operators.skew import lookup_join, materialize_with_size
from pricewright.sources.scratch import RollingCheckpoint, materialize

MAX_ITERATIONS = 500
# A group has converged once its preconditioned squared residual falls to this fraction of its initial value.
TOLERANCE = 1e-20

_INTERCEPT, _TARGET = -1, -2
_KEY = ["_group", "term"]


def fit_wide_groups(df: DataFrame, solver: GroupSolver) -> tuple[DataFrame, DataFrame]:
    """Fit validated rows carrying their group's `_medians`. Return per-group models and per-level weights."""
    layout = solver.layout
    imputed_columns = {
        name: filled(layout, name, F.col("_medians")[index])
        for index, name in enumerate(layout.numbers)
    }
    valid_df = df.where("_is_sound").withColumns(imputed_columns)
    group_stats = materialize_with_size(_compute_group_moments(valid_df, solver))
    trainable_df = group_stats.table.where("status = 'ok'").select(
        "_group", "_means", "_scales", "_last_level"
    )
    products_df = materialize(
        _sum_cross_products(
            lookup_join(
                valid_df, trainable_df, ["_group"], "inner", group_stats.size_bytes
            ),
            layout,
        )
    )
    solution_df = _solve(products_df, solver.alpha, group_stats.size_bytes)

    column_index = F.col("term.column")
    num_numeric = len(layout.numeric)
    name = F.get(
        collection_literal(layout.features, "array<string>"), column_index
    ).alias("column_name")
    levels_df = solution_df.where(column_index >= num_numeric).select(
        "_group", name, "term.level", "weight"
    )
    levels_df = levels_df.union(
        trainable_df.select(
            "_group", F.lit(layout.categorical[-1]), "_last_level", F.lit(0.0)
        )
    )

    weight = F.col("weight")
    fits_df = solution_df.groupBy("_group").agg(
        (F.count("*") - 1).alias("features"),
        F.array(
            *[
                F.max(F.when(column_index == index, weight))
                for index in (*range(num_numeric), _INTERCEPT)
            ]
        ).alias("_weights"),
        F.sum(
            weight * (F.col("right") + F.col("residual") + F.col("penalty") * weight)
        ).alias("_explained"),
    )
    return (
        _build_model_rows(group_stats.table.join(fits_df, "_group", "left"), layout),
        levels_df,
    )


def _compute_group_moments(valid_df: DataFrame, solver: GroupSolver) -> DataFrame:
    """Compute per-group statistics of the imputed numeric columns, with the target last."""
    numeric_columns = [col(name) for name in solver.layout.numbers]
    non_constant_flags = [F.min(column) < F.max(column) for column in numeric_columns]
    means = [
        F.when(has_variance, F.avg(column)).otherwise(F.min(column))
        for column, has_variance in zip(numeric_columns, non_constant_flags)
    ]
    scales = [
        F.when(has_variance, F.stddev_pop(column)).otherwise(1.0)
        for column, has_variance in zip(numeric_columns, non_constant_flags)
    ]
    moments_df = valid_df.groupBy("_group", "_medians").agg(
        F.count("*").alias("training_rows"),
        F.array(*means).alias("_means"),
        F.array(*scales).alias("_scales"),
        F.when(non_constant_flags[-1], F.var_pop(numeric_columns[-1]))
        .otherwise(0.0)
        .alias("_variance"),
        F.max(col(solver.layout.categorical[-1])).alias("_last_level"),
    )
    status = (
        F.when(F.col("training_rows") < solver.min_rows, "too_few_rows")
        .when(F.forall("_medians", F.isnotnull), "ok")
        .otherwise("empty_column")
    )
    return moments_df.withColumn("status", status)


def _sum_cross_products(df: DataFrame, layout: Layout) -> DataFrame:
    """Sum, per group, the products of each `term` with each co-occurring `other` term and with the target."""

    def build_entry(
        column_index: int, value: Column, level: Column = F.lit("")
    ) -> Column:
        term = F.struct(F.lit(column_index).alias("column"), level.alias("level"))
        return F.struct(term.alias("term"), value.alias("value"))

    means = F.col("_means")
    scales = F.col("_scales")
    num_numeric = len(layout.numeric)
    z_scores = [
        build_entry(index, (col(name) - means[index]) / scales[index])
        for index, name in enumerate(layout.numeric)
    ]
    *indicators, last_indicator = (
        build_entry(index, F.lit(1.0), col(name))
        for index, name in enumerate(layout.categorical, num_numeric)
    )
    indicators.append(
        F.when(col(layout.categorical[-1]) != F.col("_last_level"), last_indicator)
    )
    features = F.array_compact(
        F.array(build_entry(_INTERCEPT, F.lit(1.0)), *z_scores, *indicators)
    )
    target = build_entry(_TARGET, col(layout.target) - means[num_numeric])
    return (
        df.select("_group", features.alias("features"), target.alias("target"))
        .select(
            "_group",
            F.inline("features"),
            F.array_append("features", F.col("target")).alias("others"),
        )
        .select(*_KEY, "value", F.inline("others").alias("other", "other_value"))
        .groupBy(*_KEY, "other")
        .agg(F.expr("sum(value * other_value) as product"))
    )


def _solve(products_df: DataFrame, alpha: float, group_bytes: int) -> DataFrame:
    """Solve for each term's `weight` using Chronopoulos-Gear conjugate gradients with a Jacobi preconditioner."""
    is_target = F.col("other.column") == _TARGET
    penalty = F.when(F.col("term.column") == _INTERCEPT, 0.0).otherwise(alpha)
    initial_df = products_df.groupBy(*_KEY).agg(
        F.sum(F.when(is_target, F.col("product"))).alias("right"),
        (
            F.sum(F.when(F.col("term") == F.col("other"), F.col("product"))) + penalty
        ).alias("diagonal"),
    )
    zero_columns = dict.fromkeys(["weight", "direction", "image"], F.lit(0.0))
    null_columns = dict.fromkeys(
        ["first_progress", "progress", "length"], F.lit(None).cast("double")
    )
    state, _, state_bytes = materialize_with_size(
        initial_df.withColumns(
            {
                "penalty": penalty,
                "residual": F.col("right"),
                **zero_columns,
                **null_columns,
            }
        )
    )

    checkpoint = RollingCheckpoint(products_df.sparkSession)
    for _ in range(MAX_ITERATIONS):
        preconditioned_df = state.withColumn("step", F.expr("residual / diagonal"))
        steps_df = preconditioned_df.select(
            "_group", F.col("term").alias("other"), "step"
        )
        matvec_df = lookup_join(
            products_df.where(~is_target),
            steps_df,
            ["_group", "other"],
            "inner",
            state_bytes,
        )
        matvec_df = preconditioned_df.join(
            matvec_df.groupBy(*_KEY).agg(F.expr("sum(product * step) as applied")), _KEY
        )
        observation = Observation()
        # The sum over all groups is an upper bound on any single group's relative residual.
        relative_residual = F.expr(
            "sum(if(step = 0, 0, nvl(try_divide(residual * step, first_progress), 1))) as left"
        )
        penalised_df = matvec_df.withColumn(
            "applied", F.expr("applied + penalty * step")
        )
        state = checkpoint.replace(penalised_df.observe(observation, relative_residual))
        if (observation.get["left"] or 0) <= TOLERANCE:
            return state
        state = _conjugate_gradient_step(state, group_bytes)
    raise NotConvergedError(
        f"the groups with many levels were not solved in {MAX_ITERATIONS} iterations"
    )


def _conjugate_gradient_step(state: DataFrame, group_bytes: int) -> DataFrame:
    """Take one conjugate gradient step per group. Groups whose residual is only rounding error keep their weights."""
    step_params_df = (
        state.groupBy("_group", "first_progress", "progress", "length")
        .agg(
            F.expr("sum(residual * step) as now"),
            F.expr("sum(applied * step) as curvature"),
        )
        .withColumn("first_progress", F.coalesce("first_progress", "now"))
        .withColumn("moves", F.expr("now > 1e-32 * first_progress"))
        .withColumn("momentum", F.expr("if(moves, nvl(now / progress, 0), 0)"))
        .withColumn(
            "length",
            F.expr("if(moves, now / (curvature - nvl(momentum * now / length, 0)), 0)"),
        )
        .select(
            "_group",
            "first_progress",
            F.col("now").alias("progress"),
            "length",
            "momentum",
        )
    )
    return (
        lookup_join(
            state.drop("first_progress", "progress", "length"),
            step_params_df,
            ["_group"],
            "inner",
            group_bytes,
        )
        .withColumn("direction", F.expr("step + momentum * direction"))
        .withColumn("image", F.expr("applied + momentum * image"))
        .withColumns(
            {
                "weight": F.expr("weight + length * direction"),
                "residual": F.expr("residual - length * image"),
            }
        )
        .drop("step", "applied", "momentum")
    )


def _build_model_rows(groups_df: DataFrame, layout: Layout) -> DataFrame:
    is_fitted = F.col("status") == "ok"
    num_numeric = len(layout.numeric)

    def build_map_column(name: str, columns: tuple[str, ...]) -> Column:
        values = F.slice(f"_{name}", 1, len(columns))
        return F.when(
            is_fitted,
            F.map_from_arrays(collection_literal(columns, "array<string>"), values),
        ).alias(name)

    mse = F.when(
        is_fitted, F.expr("greatest(_variance - _explained / training_rows, 0)")
    )
    r2_score = F.when(F.col("_variance") > 0, 1 - mse / F.col("_variance")).otherwise(
        (mse == 0).cast("double")
    )
    return groups_df.select(
        F.col("_group").alias("group"),
        "status",
        "training_rows",
        "features",
        (F.col("_weights")[num_numeric] + F.col("_means")[num_numeric]).alias(
            "intercept"
        ),
        build_map_column("medians", layout.numbers),
        *[
            build_map_column(name, layout.numeric)
            for name in ("means", "scales", "weights")
        ],
        F.lit(None).alias("level_weights"),
        F.lit(True).alias("is_wide"),
        mse.alias("mse"),
        F.when(F.col("training_rows") > 1, r2_score).alias("r2_score"),
    )
