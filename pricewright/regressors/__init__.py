"""Registry of the regressors that a configuration can select by name."""

from collections.abc import Mapping, Sequence
from dataclasses import fields
from itertools import product

from pricewright.errors import SettingsError
from pricewright.regressors.base import Regressor
from pricewright.regressors.linear import (
    ElasticNet,
    Gamma,
    Huber,
    LeastSquares,
    Quantile,
    Ridge,
)
from pricewright.regressors.mllib import BoostedTrees, MLlib, RandomForest

FAMILIES = {
    family.name: family
    for family in (
        Ridge,
        LeastSquares,
        ElasticNet,
        Huber,
        Gamma,
        Quantile,
        RandomForest,
        BoostedTrees,
        MLlib,
    )
}


def regressor_from(settings: Mapping) -> Regressor:
    """Create the regressor named by the 'model' key, passing the remaining entries as hyperparameters."""
    settings = dict(settings)
    name = settings.pop("model", None)
    if name not in FAMILIES:
        raise SettingsError(
            f"unknown model {name!r}; choose one of {', '.join(FAMILIES)}"
        )
    unknown_keys = settings.keys() - {field.name for field in fields(FAMILIES[name])}
    if unknown_keys:
        raise SettingsError(f"{name} has no setting {', '.join(sorted(unknown_keys))}")
    return FAMILIES[name](**settings)


def expand_param_grid(param_grids: Sequence[Mapping]) -> list[Regressor]:
    """Create a regressor for every combination of the list-valued settings in each parameter grid."""
    regressors = []
    for grid in param_grids:
        param_values = [
            value if isinstance(value, list) else [value] for value in grid.values()
        ]
        regressors += [
            regressor_from(dict(zip(grid, combination)))
            for combination in product(*param_values)
        ]
    return regressors
