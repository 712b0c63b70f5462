"""Feature preprocessing fitted before the regressor: imputation, standardization and categorical encoding."""

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols, truncate
from pricewright.layout import Layout
from pricewright.operators.screening import (
    UNREADABLE,
    ValidationCheck,
    parse_numbers,
    training_checks,
    type_checks,
    with_validation_result,
)
from pricewright.operators.vocabulary import (
    Vocabulary,
    level_checks,
    position_of,
    term_name,
)
from pricewright.sources.tables import create_local_table

# Column holding the number of median-imputed numeric features in each row.
FILLED_VALUES = "_filled_values"
# Column holding the assembled MLlib feature vector.
FEATURES = "_features"
# Feature vectors up to this length are dense.
DENSE_VECTOR_WIDTH = 100


def filled(layout: Layout, name: str, median: Column) -> Column:
    """Impute nulls in a parsed column with the median. Integer columns are truncated after imputation, not before."""
    value = F.coalesce(col(name), median)
    return truncate(value) if name in layout.whole else value


def cast_numeric_features(layout: Layout) -> list[Column]:
    """Return the imputed numeric features for display: integer columns as longs, the rest as doubles."""
    return [
        col(name).try_cast("long") if name in layout.whole else col(name)
        for name in layout.numeric
    ]


@dataclass(frozen=True)
class Imputation:
    """The training medians of the numeric features and of the target."""

    layout: Layout
    medians: dict[str, float]

    def fill(self, parsed_df: DataFrame) -> DataFrame:
        """Impute numeric features with their medians and record the per-row imputed count in `FILLED_VALUES`."""
        names = self.layout.numeric
        null_count = sum((col(name).isNull().cast("int") for name in names), F.lit(0))
        imputed_cols = {
            name: filled(self.layout, name, F.lit(self.medians[name])) for name in names
        }
        return parsed_df.withColumns(imputed_cols | {FILLED_VALUES: null_count})


@dataclass(frozen=True)
class Preparation(Imputation):
    """Fitted medians, means, scales and vocabulary, applied as lazy row-wise transformations."""

    means: dict[str, float]
    scales: dict[str, float]
    vocabulary: Vocabulary

    @property
    def width(self) -> int:
        """The total number of features (z-scores plus indicators)."""
        return len(self.layout.numeric) + self.vocabulary.width

    def judge(self, rows: DataFrame) -> DataFrame:
        """Parse raw rows, look up their level positions and flag invalid rows with a rejection reason."""
        self.layout.check_features(rows.schema)
        indexed_df = self.vocabulary.locate(parse_numbers(rows, self.layout))
        return with_validation_result(indexed_df, self.checks(rows))

    def checks(self, rows: DataFrame) -> list[ValidationCheck]:
        """Return the validation checks that `judge` applies to these rows, in order of precedence."""
        parse_checks = type_checks(self.layout) if UNREADABLE in rows.columns else []
        return [
            *parse_checks,
            *training_checks(self.layout),
            *level_checks(self.layout.categorical),
        ]

    def standardize(self, parsed_df: DataFrame) -> DataFrame:
        """Impute the numeric features and convert them to z-scores."""
        z_scores = {
            name: (col(name) - self.means[name]) / self.scales[name]
            for name in self.layout.numeric
        }
        return self.fill(parsed_df).withColumns(z_scores)

    def encode(self, parsed_df: DataFrame) -> DataFrame:
        """Compute z-scores and level positions for rows that are already parsed."""
        return self.standardize(self.vocabulary.locate(parsed_df))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Compute validation results, z-scores and level positions for raw rows."""
        return self.standardize(self.judge(rows))

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `FEATURES` vector, which is sparse for wide feature sets. It is undefined for invalid rows."""
        if self.width > DENSE_VECTOR_WIDTH:
            return self._assemble_sparse(encoded_df)
        indicators = [
            position_of(name).eqNullSafe(position).cast("double")
            for name, span in self.vocabulary.spans.items()
            for position in span.positions
        ]
        features = [*cols(self.layout.numeric), *indicators[:-1]]
        return encoded_df.withColumn(FEATURES, array_to_vector(F.array(*features)))

    def terms(
        self, spark: SparkSession, numeric_weights: dict[str, float] | None = None
    ) -> DataFrame:
        """Return one row per feature with `term`, `feature_index`, `median`, `mean`, `scale` and `weight`."""
        weights = numeric_weights or {}
        numeric_df = create_local_table(
            spark,
            [
                (
                    name,
                    index,
                    self.medians[name],
                    self.means[name],
                    self.scales[name],
                    weights.get(name),
                )
                for index, name in enumerate(self.layout.numeric)
            ],
            "term string, feature_index bigint, median double, mean double, scale double, weight double",
        )
        levels_df = self.vocabulary.table(spark).where(
            F.col("position") < self.vocabulary.width
        )
        indicators_df = levels_df.select(
            term_name(F.col("column_name"), F.col("level")).alias("term"),
            (F.col("position") + len(self.layout.numeric)).alias("feature_index"),
            "weight",
        )
        return numeric_df.unionByName(indicators_df, allowMissingColumns=True)

    def _assemble_sparse(self, encoded_df: DataFrame) -> DataFrame:
        z_scores = {
            f"_z{index}": col(name) for index, name in enumerate(self.layout.numeric)
        }
        df = encoded_df.withColumns(z_scores)
        input_cols = list(z_scores)
        for index, (name, span) in enumerate(self.vocabulary.spans.items()):
            # OneHotEncoder drops the last level, so declare one extra level for every column except the last.
            num_levels = span.count + (name != self.layout.categorical[-1])
            if num_levels > 1:
                metadata = {"ml_attr": {"type": "nominal", "num_vals": num_levels}}
                df = df.select(
                    "*",
                    F.zeroifnull(position_of(name) - span.first).alias(
                        "_level", metadata=metadata
                    ),
                )
                input_cols.append(f"_indicators{index}")
                df = (
                    OneHotEncoder(inputCol="_level", outputCol=input_cols[-1])
                    .fit(df)
                    .transform(df)
                    .drop("_level")
                )
        return (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
            .transform(df)
            .drop(*input_cols)
        )
