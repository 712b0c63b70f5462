"""Preprocessed training table for use with external regressors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.cars import CARS
from pricewright.functions.columns import col
from pricewright.layout import Layout
from pricewright.models.preparation import FEATURES, Preparation
from pricewright.models.store import ModelStore
from pricewright.models.training_set import training_set
from pricewright.sources.stored import StoredTable


class FeatureTable:
    """Stores the ordering column, `label` and MLlib `features` vector of each training row, plus the feature names."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = StoredTable(spark, f"{path}/rows")
        self._names = StoredTable(spark, f"{path}/names")
        self._preparations = ModelStore(spark, f"{path}/preparation")

    def write(self, df: DataFrame, layout: Layout = CARS) -> None:
        """Preprocess raw rows and overwrite the table. Rows are committed last, with their metadata versions."""
        with training_set(df, layout) as dataset:
            preparation = dataset.preparation
            self._names.replace(
                preparation.terms(df.sparkSession).select("feature_index", "term")
            )
            metadata = {
                "names": self._names.version(),
                "preparation": self._preparations.save(preparation),
            }
            assembled_df = preparation.assemble(dataset.encoded())
            label = col(layout.target).alias("label")
            features = F.col(FEATURES).alias("features")
            self._rows.replace(
                assembled_df.select(col(layout.order), label, features), metadata
            )

    def read(self) -> DataFrame:
        """Read the preprocessed training rows."""
        return self._rows.read()

    def names(self) -> DataFrame:
        """Return the feature name (`term`) for each `feature_index` in the vectors."""
        return self._names.read(version=self._rows.notes()["names"])

    def preparation(self) -> Preparation:
        """Load the fitted preprocessing that transforms new rows into the same features."""
        return self._preparations.load_preparation(self._rows.notes()["preparation"])
