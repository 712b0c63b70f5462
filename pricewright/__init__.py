"""Pricewright trains regression models on messy listing data and predicts prices with Spark."""

import sys

from pyspark import cloudpickle

from pricewright.cars import CARS
from pricewright.errors import PricewrightError
from pricewright.functions.measurements import UnitRule
from pricewright.jobs.checking import check_exports
from pricewright.jobs.folders import OutputFolder, StateFolder
from pricewright.jobs.scoring import score, score_exports
from pricewright.jobs.training import train, train_from_exports
from pricewright.layout import Layout
from pricewright.models.comparables import Comparables
from pricewright.models.training_set import training_set
from pricewright.regressors import (
    BoostedTrees,
    ElasticNet,
    Gamma,
    Huber,
    LeastSquares,
    MLlib,
    Quantile,
    RandomForest,
    Ridge,
    regressor_from,
)
from pricewright.session import build_session
from pricewright.sources.run_log import Run

__all__ = [
    "CARS",
    "BoostedTrees",
    "Comparables",
    "ElasticNet",
    "Gamma",
    "Huber",
    "Layout",
    "LeastSquares",
    "MLlib",
    "OutputFolder",
    "PricewrightError",
    "Quantile",
    "RandomForest",
    "Ridge",
    "Run",
    "StateFolder",
    "UnitRule",
    "build_session",
    "check_exports",
    "regressor_from",
    "score",
    "score_exports",
    "train",
    "train_from_exports",
    "training_set",
]

# Pickle by value so the few numpy routines used in tasks ship with them and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
