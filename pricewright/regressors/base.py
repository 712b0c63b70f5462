"""Base class for all regressors."""

import math
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, fields
from typing import ClassVar

from pricewright.errors import SettingsError
from pricewright.models.model import Fit
from pricewright.models.training_set import TrainingSet

_ACCEPTED_TYPES = {float: (float, int), int: (int,), bool: (bool,), str: (str,)}


@dataclass(frozen=True)
class Regressor(ABC):
    """A model family and its hyperparameters, which are validated on construction."""

    name: ClassVar[str]
    # Numeric hyperparameters that must be strictly positive. All others may be 0.
    positive: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        for name, expected_type in (
            (field.name, type(field.default)) for field in fields(self)
        ):
            value = getattr(self, name)
            if (
                expected_type in _ACCEPTED_TYPES
                and type(value) not in _ACCEPTED_TYPES[expected_type]
            ):
                raise SettingsError(
                    f"{self.name}: {name} must be of type {expected_type.__name__}, not {value!r}"
                )
            if expected_type in (int, float) and not (
                0 <= value < math.inf and (value or name not in self.positive)
            ):
                raise SettingsError(f"{self.name}: {name} is out of range: {value}")

    @abstractmethod
    def fit(self, data: TrainingSet) -> Fit:
        """Fit a model to the training set."""

    def params(self) -> dict[str, str]:
        """Return the family name (under 'model') and all hyperparameters as strings for the run log."""
        return {"model": self.name} | {
            name: str(value).removesuffix(".0") for name, value in asdict(self).items()
        }
