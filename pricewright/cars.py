"""Used-car preset: the listing layout and the schemas of the listing, feed and sale tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pricewright.functions.measurements import UnitRule
from pricewright.layout import Layout

CARS = Layout(
    order="row_id",
    target="selling_price",
    numeric=("year", "km_driven", "mileage", "engine", "max_power", "seats"),
    categorical=("fuel", "transmission", "owner"),
    dropped=("name", "torque"),
    # Unit characters to strip from each measurement.
    units=(
        UnitRule("mileage", strip=(" kmpl", " km/kg")),
        UnitRule("engine", strip=(" CC",)),
        UnitRule("max_power", strip=(" bhp",), bare_unit_is_missing=True),
    ),
    whole=("engine", "seats"),
)

# Dealer listings also include boot capacity, in litres.
BOOT_SPACE = UnitRule("boot_space", strip=(" L",))


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_UTC_TIME = TimestampNTZType()

_CAR_TYPES = {
    "name": _TEXT,
    "year": _LONG,
    "selling_price": _LONG,
    "km_driven": _LONG,
    "fuel": _TEXT,
    "transmission": _TEXT,
    "owner": _TEXT,
    "mileage": _TEXT,
    "engine": _TEXT,
    "max_power": _TEXT,
    "torque": _TEXT,
    "seats": _DOUBLE,
}

CAR_COLUMNS = tuple(_CAR_TYPES)

# Adverts contain every car column except the target price.
ADVERT_COLUMNS = tuple(name for name in CAR_COLUMNS if name != CARS.target)

LISTING_SCHEMA = _build_schema(row_id=_LONG, **_CAR_TYPES)

FEED_SCHEMA = _build_schema(
    event_id=_LONG,
    listing_id=_LONG,
    event_time=_UTC_TIME,
    received_at=_UTC_TIME,
    **{name: _CAR_TYPES[name] for name in ADVERT_COLUMNS},
)

SALE_SCHEMA = _build_schema(
    report_id=_LONG,
    listing_id=_LONG,
    sold_at=_UTC_TIME,
    received_at=_UTC_TIME,
    selling_price=_LONG,
)
