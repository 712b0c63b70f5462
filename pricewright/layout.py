"""Column roles and schema validation for training and scoring."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from pricewright.errors import SchemaError, SettingsError
from pricewright.functions.columns import is_numeric_type
from pricewright.functions.measurements import UnitRule


@dataclass(frozen=True)
class Layout:
    """The roles of a table's columns. Roles of undeclared columns are inferred from their data types.

    Attributes:
        order: a unique ordering column; among duplicates, the row with the lowest value comes first.
        target: the numeric column to predict.
        numeric: features that are median-imputed and z-scored, in feature order.
        categorical: string features that are one-hot encoded, in feature order.
        dropped: columns that are part of the deduplication key but are not features.
        units: parsing rules for numeric features that arrive as strings.
        whole: numeric features that are truncated to integers after imputation.
        flags: numeric features that arrive as booleans.
        inferred: numeric features whose types were inferred from the training exports.
    """

    order: str
    target: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    units: tuple[UnitRule, ...] = ()
    whole: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    inferred: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, settings: dict) -> Layout:
        """Build a layout from a plain dict, as stored in a configuration file or a saved model."""
        try:
            values = {
                name: value if isinstance(value, str) else tuple(value)
                for name, value in settings.items()
            }
            rules = [
                UnitRule(**rule | {"strip": tuple(rule["strip"])})
                for rule in settings.get("units", ())
            ]
            return cls(**values | {"units": tuple(rules)})
        except (KeyError, TypeError) as error:
            raise SettingsError(f"the layout is invalid: {error}") from error

    @property
    def features(self) -> tuple[str, ...]:
        """The input columns of a model."""
        return (*self.numeric, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns with an assigned role, except `order`."""
        return (*self.features, *self.dropped, self.target)

    @property
    def numbers(self) -> tuple[str, ...]:
        """The columns that are median-imputed during training: the numeric features, then the target."""
        return (*self.numeric, self.target)

    @property
    def measurements(self) -> tuple[str, ...]:
        """The numeric features that are parsed from strings."""
        return tuple(rule.column for rule in self.units)

    def extended(
        self, units: Iterable[UnitRule] = (), dropped: Iterable[str] = ()
    ) -> Layout:
        """Return a copy of this layout with additional unit rules and dropped columns."""
        return replace(
            self, units=(*self.units, *units), dropped=(*self.dropped, *dropped)
        )

    def resolve(self, schema: StructType) -> Layout:
        """Validate a training schema and infer the roles of undeclared columns from their data types."""
        require_columns(
            schema,
            [self.order, self.target, *self.dropped, *self.measurements, *self.whole],
        )
        _require_type(schema[self.target], text=False)
        declared_cols = {self.order, self.target, *self.dropped, *self.features}
        numeric = [name for name in self.numeric if name not in self.dropped]
        categorical = [name for name in self.categorical if name not in self.dropped]
        for field in schema:
            if field.name in declared_cols:
                continue
            if field.name in self.measurements or is_numeric_type(field.dataType):
                numeric.append(field.name)
            elif isinstance(field.dataType, StringType):
                categorical.append(field.name)
            else:
                raise SchemaError(
                    f"column '{field.name}' has type {field.dataType.simpleString()}, which cannot be a "
                    "feature; convert it or list it as dropped"
                )
        units = tuple(rule for rule in self.units if rule.column not in self.dropped)
        resolved = replace(
            self, numeric=tuple(numeric), categorical=tuple(categorical), units=units
        )
        resolved.check_features(schema)
        return replace(
            resolved,
            flags=tuple(
                name for name in numeric if schema[name].dataType == BooleanType()
            ),
        )

    def text_schema(self) -> StructType:
        """Return the schema for reading the declared columns from text. Numbers are doubles, to allow decimals."""
        types = dict.fromkeys([self.target, *self.numeric, *self.whole], DoubleType())
        types |= dict.fromkeys(self.flags, BooleanType())
        types |= dict.fromkeys(
            [*self.measurements, *self.categorical, *self.dropped], StringType()
        )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def check_features(self, schema: StructType) -> None:
        """Raise SchemaError if a feature column is missing or has the wrong type for its role."""
        require_columns(schema, self.features)
        for name in self.features:
            _require_type(
                schema[name], text=name in self.categorical or name in self.measurements
            )

    def role_of(self, name: str) -> str:
        """Return 'target', 'dropped', 'measurement', 'categorical' or 'numeric'. Requires a resolved layout."""
        if name == self.target:
            return "target"
        if name in self.dropped:
            return "dropped"
        if name in self.measurements:
            return "measurement"
        return "categorical" if name in self.categorical else "numeric"


def require_columns(schema: StructType, names: Iterable[str]) -> None:
    """Raise SchemaError listing any required columns that are missing from the schema."""
    missing_cols = [name for name in dict.fromkeys(names) if name not in schema.names]
    if missing_cols:
        raise SchemaError(
            "required column is absent: "
            + ", ".join(f"'{name}'" for name in missing_cols)
        )


def _require_type(field: StructField, text: bool) -> None:
    if not (
        isinstance(field.dataType, StringType)
        if text
        else is_numeric_type(field.dataType)
    ):
        expected = "text" if text else "a number"
        raise SchemaError(
            f"column '{field.name}' must be {expected}, not {field.dataType.simpleString()}"
        )
