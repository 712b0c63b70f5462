"""Reports for buyers and sellers: underpriced listings, feature effects, price changes and prediction intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.analysis.accuracy import compute_prediction_errors
from pricewright.functions.columns import col, cols, collection_literal, finite
from pricewright.models.model import LinearModel, Model
from pricewright.operators.medians import compute_group_order_statistic
from pricewright.operators.screening import filter_without_pushdown, filter_valid_rows
from pricewright.operators.skew import lookup_join


def find_most_underpriced(
    df: DataFrame, model: Model, key: str, count: int
) -> DataFrame:
    """Return the `count` rows priced furthest below their prediction per non-null `key`, with their rank in `place`.

    Spark applies the limit within each task before the shuffle, so even a skewed key shuffles only a few rows.
    """
    layout = model.preparation.layout
    underpriced = filter_without_pushdown(
        compute_prediction_errors(df.where(col(key).isNotNull()), model),
        F.col("error") > 0,
    )
    rank = F.row_number().over(
        Window.partitionBy(col(key)).orderBy(F.desc("error"), col(layout.order))
    )
    ranked = underpriced.select(
        col(key),
        rank.alias("place"),
        *cols([layout.order, layout.target]),
        "prediction",
    )
    return ranked.where(F.col("place") <= count)


def explain(df: DataFrame, model: LinearModel) -> DataFrame:
    """Break each prediction down into a `<column>_effect` per input column.

    `strongest` names the column with the largest absolute effect.
    """
    preparation = model.preparation
    effects = model.effects()
    predictions = model.predict(
        preparation.standardize(filter_valid_rows(preparation.judge(df)))
    )
    effects_df = predictions.select(
        col(preparation.layout.order),
        "prediction",
        *[effect.alias(f"{name}_effect") for name, effect in effects.items()],
    )
    abs_effects = F.array(*[F.abs(col(f"{name}_effect")) for name in effects])
    max_position = F.array_position(abs_effects, F.array_max(abs_effects)).cast("int")
    return effects_df.withColumn(
        "strongest",
        F.element_at(collection_literal(list(effects), "array<string>"), max_position),
    )


def compute_price_changes(
    df: DataFrame,
    live_model: Model,
    candidate_model: Model,
    key: str,
    large_change: float,
) -> DataFrame:
    """Compare the candidate model's predictions with the live model's per `key`. Actual prices are not required.

    A change counts as large if it exceeds the fraction `large_change` of the live prediction.
    """
    scored = candidate_model.score(
        live_model.score(df).withColumnRenamed("prediction", "_live")
    )
    before = F.col("_live")
    after = F.col("prediction")
    return scored.groupBy(col(key)).agg(
        F.count("*").alias("row_count"),
        F.count_if(before.isNull() & after.isNotNull()).alias("newly_priced"),
        F.count_if(before.isNotNull() & after.isNull()).alias("newly_refused"),
        F.avg(after - before).alias("mean_change"),
        F.max(F.abs(after - before)).alias("largest_change"),
        F.count_if(F.abs(after - before) > large_change * F.abs(before)).alias(
            "large_changes"
        ),
    )


def predict_price_intervals(
    df: DataFrame, model: Model, key: str, coverage_percent: int
) -> DataFrame:
    """Compute prediction intervals with the given coverage for rows without a price.

    Uses split conformal prediction within each `key` group: the margin is an exact order statistic of the
    absolute errors on the labelled rows. The bounds are null for groups with too few calibration rows.
    """
    layout = model.preparation.layout

    def conformal_rank(count: Column) -> list[Column]:
        return [F.call_function("div", coverage_percent * (count + 1) + 99, F.lit(100))]

    abs_error_counts = (
        compute_prediction_errors(df, model)
        .groupBy(col(key), F.abs("error").alias("size"))
        .count()
    )
    margins = compute_group_order_statistic(
        abs_error_counts, [key], "size", conformal_rank
    )
    unlabelled = model.priced(df.where(finite(col(layout.target)).isNull()))
    return lookup_join(
        unlabelled.select(*cols([key, layout.order]), "prediction"), margins, [key]
    ).select(
        col(layout.order),
        "prediction",
        (F.col("prediction") - F.col("statistic")).alias("lower_price"),
        (F.col("prediction") + F.col("statistic")).alias("upper_price"),
        F.zeroifnull("value_count").alias("calibration_rows"),
    )
