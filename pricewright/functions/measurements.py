"""Expressions for parsing numeric strings with optional units."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign, ASCII digits, decimal point and exponent. A plain cast would also accept '12d', '0x1p3' and 'inf'.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


@dataclass(frozen=True)
class UnitRule:
    """Parsing rule for a column of measurements such as '21.3 kmpl'. Units are stripped, not converted.

    Each entry of `strip` is a case-sensitive character set, not a suffix. The sets are applied in order, each
    removing all matching trailing characters. A unit without a number is malformed unless
    `bare_unit_is_missing` is set.
    """

    column: str
    strip: tuple[str, ...]
    bare_unit_is_missing: bool = False

    def without_unit(self, text: Column) -> Column:
        """Strip the trailing unit characters."""
        for characters in self.strip:
            text = F.rtrim(text, F.lit(characters))
        return text

    def is_malformed(self, text: Column, parsed_value: Column) -> Column:
        """Check whether `text`, given its `parsed_value`, is malformed rather than missing."""
        parse_failed = parsed_value.isNull() & text.isNotNull()
        if self.bare_unit_is_missing:
            return parse_failed & self.without_unit(text).rlike(r"\S")
        return parse_failed


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding whitespace. Invalid values become null."""
    return F.when(text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z"), text.cast("double"))


def unit_of(text: Column) -> Column:
    """Extract and trim the text after the last digit, or the whole string if it has no digits."""
    return F.trim(F.regexp_replace(text, r"(?s)\A.*[0-9]", ""))
