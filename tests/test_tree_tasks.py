"""Tree ensembles train on all rows, with task size independent of table size."""

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from pricewright import CARS, training_set
from pricewright.regressors import mllib
from tests import made_up


def test_boosting_trains_on_all_rows_with_bounded_partition_size(spark, monkeypatch):
    partition_sizes = []
    original_fit = GBTRegressor.fit

    def fit_spy(estimator, df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    monkeypatch.setattr(mllib, "ROWS_PER_TASK", 60)
    with training_set(
        made_up.frame(spark, made_up.generate_listings(500)), CARS
    ) as data:
        assert (
            mllib.BoostedTrees(trees=2).fit(data).rows
            == sum(partition_sizes)
            == data.size
            > 200
        )
    assert max(partition_sizes) < 90


def test_random_forest_fit_across_tasks_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(mllib, "ROWS_PER_TASK", 60)

    def compute_mse(num_partitions: int) -> float:
        with training_set(
            made_up.frame(spark, made_up.generate_listings(500)), CARS
        ) as data:
            data.rows = data.rows.repartition(num_partitions)
            return mllib.RandomForest(trees=3, max_depth=3).fit(data).mse

    assert abs(compute_mse(1) / compute_mse(3) - 1) < 1e-9
