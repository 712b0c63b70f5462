"""Fitted models that combine feature preprocessing with a regressor."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col
from pricewright.models.preparation import FEATURES, Preparation
from pricewright.operators.screening import (
    ERROR_COLUMN,
    REASON,
    get_raw_column,
    filter_valid_rows,
)
from pricewright.operators.vocabulary import (
    InlineVocabulary,
    position_of,
    get_level_weight,
)
from pricewright.sources.tables import create_local_table


@dataclass(frozen=True)
class Model(ABC):
    """Base price model. With an inline vocabulary, scoring is a single projection with no shuffle or Python UDF."""

    preparation: Preparation

    @property
    def reads_tables(self) -> bool:
        """Whether the model depends on a table, and so is usable only while that table's folder exists."""
        return not isinstance(self.preparation.vocabulary, InlineVocabulary)

    @abstractmethod
    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `prediction` column to encoded rows. It is null for rows with an unseen level."""

    def score(self, df: DataFrame) -> DataFrame:
        """Score all raw rows. Invalid rows get a null `prediction`, a `reason` and a `faulty_column`."""
        return self.predict(self.preparation.apply(df)).select(
            *self._raw_columns(df),
            F.when(F.col(REASON).isNull(), F.col("prediction")).alias("prediction"),
            F.col(REASON).alias("reason"),
            F.col(ERROR_COLUMN).alias("faulty_column"),
        )

    def priced(self, df: DataFrame) -> DataFrame:
        """Return only the raw rows that pass validation, with their `prediction`."""
        encoded_df = self.preparation.standardize(
            filter_valid_rows(self.preparation.judge(df))
        )
        return self.predict(encoded_df).select(*self._raw_columns(df), "prediction")

    def _raw_columns(self, df: DataFrame) -> list[Column]:
        layout = self.preparation.layout
        return [
            get_raw_column(layout, name)
            for name in df.columns
            if name not in ("prediction", "reason", "faulty_column")
        ]


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model with an intercept, a weight per z-score and a weight per level (stored in the vocabulary).

    With `log_link`, the prediction is the exponential of the linear predictor.
    """

    intercept: float
    weights: dict[str, float]
    log_link: bool = False

    @classmethod
    def of(
        cls,
        preparation: Preparation,
        coefficients: np.ndarray,
        head_positions: Sequence[int] = (),
        tail_df: DataFrame | None = None,
        log_link: bool = False,
    ) -> "LinearModel":
        """Build a model from coefficients ordered as intercept, z-scores, indicators.

        For a table-backed vocabulary, the indicator coefficients correspond to `head_positions`, and `tail_df`
        provides the `position` and `weight` of other levels. Any remaining level gets weight 0.
        """
        numeric = preparation.layout.numeric
        vocabulary = preparation.vocabulary
        intercept, *weights = coefficients.tolist()
        if isinstance(vocabulary, InlineVocabulary):
            vocabulary = vocabulary.weighted(weights[len(numeric) :])
        else:
            spark = vocabulary.frame.sparkSession
            schema = "position bigint, weight double"
            weights_df = create_local_table(
                spark, zip(head_positions, weights[len(numeric) :]), schema
            )
            weights_df = (
                weights_df
                if tail_df is None
                else weights_df.union(tail_df.select("position", "weight"))
            )
            vocabulary_df = (
                vocabulary.frame.drop("weight")
                .join(weights_df, "position", "left")
                .fillna(0.0, "weight")
            )
            vocabulary = replace(vocabulary, frame=vocabulary_df)
        return cls(
            replace(preparation, vocabulary=vocabulary),
            intercept,
            dict(zip(numeric, weights)),
            log_link,
        )

    def effects(self) -> dict[str, Column]:
        """Return each input column's contribution to the linear predictor, as expressions over encoded rows."""
        numeric_effects = {
            name: col(name) * weight for name, weight in self.weights.items()
        }
        return numeric_effects | {
            name: get_level_weight(name) for name in self.preparation.layout.categorical
        }

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        linear_predictor = sum(self.effects().values(), F.lit(self.intercept))
        return encoded_df.withColumn(
            "prediction", F.exp(linear_predictor) if self.log_link else linear_predictor
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its statistics and weight, plus an 'intercept' row."""
        intercept_df = create_local_table(
            spark, [("intercept", self.intercept)], "term string, weight double"
        )
        return self.preparation.terms(spark, self.weights).unionByName(
            intercept_df, allowMissingColumns=True
        )


@dataclass(frozen=True)
class MLlibModel(Model):
    """Applies an MLlib regression model, such as a tree ensemble, to the assembled feature vector."""

    fitted: Transformer

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = self.fitted.transform(
            self.preparation.assemble(encoded_df).drop("prediction")
        )
        positions = sum(map(position_of, self.preparation.layout.categorical), F.lit(0))
        return scored_df.withColumn(
            "prediction", F.when(positions.isNotNull(), F.col("prediction"))
        ).drop(FEATURES)


@dataclass(frozen=True)
class Fit:
    """A fitted model with its training metrics and convergence status."""

    model: Model
    rows: int
    mse: float
    r2_score: float | None
    objective: float | None = None
    iterations: int = 1
    converged: bool = True
