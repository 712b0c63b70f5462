"""MLlib tree ensembles and other regressors, trained on the assembled feature vectors."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from inspect import signature
from threading import Lock

from pyspark.ml import Estimator, regression
from pyspark.sql import DataFrame

from pricewright.errors import SettingsError
from pricewright.functions.columns import col
from pricewright.functions.metrics import error_metrics
from pricewright.models.model import Fit, MLlibModel
from pricewright.models.preparation import FEATURES
from pricewright.models.training_set import TrainingSet
from pricewright.regressors.base import Regressor
from pricewright.sources.scratch import checkpoint_folder

# MLlib caches each partition as one block of objects, using a few hundred bytes per row.
ROWS_PER_TASK = 250_000

# Each fit caches its own copy of the dataset in executor memory, so only one thread may fit at a time.
_fit_lock = Lock()


@dataclass(frozen=True)
class MLlib(Regressor):
    """Wrapper for any `pyspark.ml.regression` regressor, selected by class name and configured with `settings`."""

    name = "mllib"
    estimator: str = "DecisionTreeRegressor"
    settings: Mapping = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__post_init__()
        estimator_cls = vars(regression).get(self.estimator)
        if not (
            isinstance(estimator_cls, type)
            and issubclass(estimator_cls, regression.Regressor)
        ):
            raise SettingsError(
                f"pyspark.ml.regression has no regressor {self.estimator!r}"
            )
        unknown = self.settings.keys() - signature(estimator_cls).parameters.keys()
        if unknown:
            raise SettingsError(
                f"{self.estimator} has no setting {', '.join(sorted(unknown))}"
            )

    def fit(self, data: TrainingSet) -> Fit:
        return _fit(vars(regression)[self.estimator](**self.settings), data)


@dataclass(frozen=True)
class _TreeRegressor(Regressor):
    positive = ("trees", "max_depth", "max_bins", "min_leaf_rows", "learning_rate")
    trees: int = 30
    max_depth: int = 7
    max_bins: int = 32
    min_leaf_rows: int = 8
    seed: int = 42

    def _grow(self, data: TrainingSet, kind: type[Estimator], **settings) -> Fit:
        settings |= {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }
        return replace(
            _fit(kind(minInstancesPerNode=self.min_leaf_rows, **settings), data),
            iterations=self.trees,
        )


@dataclass(frozen=True)
class RandomForest(_TreeRegressor):
    """Random forest: the average of regression trees, each trained on a bootstrap sample."""

    name = "random_forest"

    def fit(self, data: TrainingSet) -> Fit:
        return self._grow(
            data,
            regression.RandomForestRegressor,
            numTrees=self.trees,
            featureSubsetStrategy="0.5",
        )


@dataclass(frozen=True)
class BoostedTrees(_TreeRegressor):
    """Gradient boosting: a sum of shallow regression trees, each fitted to the residuals of the previous ones."""

    name = "boosted_trees"
    trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.4

    def fit(self, data: TrainingSet) -> Fit:
        return self._grow(
            data,
            regression.GBTRegressor,
            maxIter=self.trees,
            stepSize=self.learning_rate,
        )


def _fit(estimator: Estimator, data: TrainingSet) -> Fit:
    # Boosting truncates its lineage only if the SparkContext has a checkpoint directory.
    checkpoint_folder(data.rows.sparkSession)
    label = col(data.layout.target).alias("label")

    def to_labelled_features(encoded_df: DataFrame) -> DataFrame:
        return data.preparation.assemble(encoded_df).select(FEATURES, label)

    train_df = to_labelled_features(_repartition_encoded_rows(data))
    with _fit_lock:
        model = estimator.setFeaturesCol(FEATURES).fit(train_df)
    metric_exprs = error_metrics(
        col("prediction"), col("label"), "row_count", "mse", "r2_score"
    )
    metrics = (
        model.transform(to_labelled_features(data.encoded())).agg(*metric_exprs).first()
    )
    return Fit(MLlibModel(data.preparation, model), *metrics)


def _repartition_encoded_rows(data: TrainingSet) -> DataFrame:
    """Return the encoded rows, repartitioned if needed to at most about `ROWS_PER_TASK` rows per partition.

    Spark sizes partitions by their Parquet size, but a row is about 20 times larger in MLlib's cache.
    """
    encoded_df = data.encoded()
    num_partitions = math.ceil(data.size / ROWS_PER_TASK)
    if num_partitions <= min(
        data.rows.rdd.getNumPartitions(), len(data.rows.inputFiles())
    ):
        return encoded_df
    # Resampling depends on row order, so the order must be deterministic across task retries.
    order_col = col(data.layout.order)
    return encoded_df.repartition(num_partitions, order_col).sortWithinPartitions(
        order_col
    )
