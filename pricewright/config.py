"""Training configuration, loaded from a TOML file and command-line overrides."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable
from dataclasses import dataclass, fields
from pathlib import Path

from pricewright.cars import CARS
from pricewright.errors import SettingsError
from pricewright.layout import Layout
from pricewright.regressors import Regressor, Ridge, expand_param_grid, regressor_from


@dataclass(frozen=True)
class Config:
    """Configuration for a training run. The defaults produce the standard price model.

    Attributes:
        experiment: the name under which runs are logged.
        layout: the roles of the input columns.
        further_columns: whether to use CSV columns that are not in the layout as features.
        regressor: the regressor to train.
        search: the candidate regressors for hyperparameter search.
    """

    experiment: str | None = None
    layout: Layout = CARS
    further_columns: bool = True
    regressor: Regressor = Ridge()
    search: tuple[Regressor, ...] = ()

    @classmethod
    def load(cls, path: str | None = None, overrides: Iterable[str] = ()) -> Config:
        """Read a file, if there is one, and apply overrides such as 'regressor.alpha=10'."""
        try:
            settings = (
                tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
        for override in overrides:
            _apply_override(settings, override)
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise SettingsError(f"unknown setting {', '.join(sorted(unknown_keys))}")

        settings["layout"] = (
            Layout.from_settings(settings["layout"]) if "layout" in settings else CARS
        )
        settings["regressor"] = regressor_from(
            {"model": Ridge.name} | settings.get("regressor", {})
        )
        settings["search"] = tuple(expand_param_grid(settings.get("search", [])))
        return cls(**settings)


def _apply_override(settings: dict, override: str) -> None:
    """Set a dotted key. A value that is not valid TOML is treated as a string, so plain strings need no quotes."""
    key, separator, raw_value = override.partition("=")
    *sections, name = key.strip().split(".")
    for section in sections:
        settings = (
            settings.setdefault(section, {}) if isinstance(settings, dict) else None
        )
    if not separator or not isinstance(settings, dict):
        raise SettingsError(
            f"an override must have the form section.name=value, not {override!r}"
        )
    try:
        settings[name] = tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        settings[name] = raw_value
