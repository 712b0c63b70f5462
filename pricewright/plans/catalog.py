"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans import (
    cleaning,
    estimates,
    evaluation,
    exports,
    features,
    regressors,
    selection,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        cleaning,
        features,
        exports,
        training,
        regressors,
        evaluation,
        selection,
        estimates,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
