"""Test that hyperparameter search keeps only one copy of one fold in executor memory at a time."""

import time

from pyspark.ml.regression import RandomForestRegressor

from pricewright.jobs.search import search
from pricewright.regressors import RandomForest
from tests import made_up


def test_random_forest_folds_fit_sequentially_without_double_caching(
    spark, monkeypatch, tmp_path
):
    active_estimators = []
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        active_estimators.append(estimator)
        time.sleep(1)
        fit_calls.append((len(active_estimators), df.is_cached))
        model = original_fit(estimator, df)
        active_estimators.remove(estimator)
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    search(
        made_up.frame(spark, made_up.generate_listings(150)),
        [RandomForest(trees=2, max_depth=2)],
        str(tmp_path),
        folds=3,
    )
    assert fit_calls == [(1, False)] * 4
