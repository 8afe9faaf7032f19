"""Parse packed measurements: comma-separated strings containing a value and its quality code."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

from stationml.functions.text import NUMBER_PATTERN

# The quality codes that flag a value as erroneous. Every other code is accepted.
ERRONEOUS_CODES = ("3", "7")

# Reasons a field can fail validation, in the order they are checked.
FAULTS = ("malformed", "bad_quality", "missing", "not_number")

_ANY_ELEMENT = "[^,]*+"
_ELEMENT_END = "(?![^,])"
_GOOD_QUALITY = f"(?![{''.join(ERRONEOUS_CODES)}]{_ELEMENT_END}){_ANY_ELEMENT}"


def _negative_lookahead(literal: str) -> str:
    """Build a regex lookahead that fails if the next element equals ``literal``."""
    return f"(?!{re.escape(literal)}{_ELEMENT_END})"


@dataclass(frozen=True)
class PackedField:
    """Positions and parsing rules for the value and quality code in a raw column.

    Validation uses anchored regexes on the whole field. Spark inlines an expression into every
    predicate that uses it, so checks built on ``split`` would split each field many times.
    """

    column: str
    reading_name: str
    value_at: int
    quality_at: int
    missing_marker: str
    divisor: float

    def has_good_quality(self) -> Column:
        """Check that the quality code is present and not in `ERRONEOUS_CODES`."""
        return self._matches({self.quality_at: _GOOD_QUALITY})

    def is_reported(self) -> Column:
        """Check that the value is present and is not the missing-value sentinel string."""
        return self._matches(
            {self.value_at: _negative_lookahead(self.missing_marker) + _ANY_ELEMENT}
        )

    def is_usable(self) -> Column:
        """Check that the field has an accepted quality code and a non-missing numeric value."""
        value_pattern = _negative_lookahead(self.missing_marker) + NUMBER_PATTERN
        return self._matches(
            {self.value_at: value_pattern, self.quality_at: _GOOD_QUALITY}
        )

    def fault(self) -> Column:
        """Return the first applicable reason in `FAULTS`, or null if the field is usable."""
        return (
            when(self.is_usable(), None)
            .when(~self._matches({self.quality_at: _ANY_ELEMENT}), "malformed")
            .when(~self.has_good_quality(), "bad_quality")
            .when(~self.is_reported(), "missing")
            .otherwise("not_number")
        )

    def reading(self) -> Column:
        """Return the value scaled to its physical unit, or null if the field is unusable."""
        return when(self.is_usable(), self.unchecked_reading())

    def unchecked_reading(self) -> Column:
        """Like `reading`, for rows already known to pass `is_usable`."""
        raw_value = substring_index(self.column, ",", self.value_at + 1)
        if self.value_at:
            raw_value = substring_index(raw_value, ",", -1)
        return raw_value.try_cast("double") / self.divisor

    def _matches(self, patterns: dict[int, str]) -> Column:
        """Check that the elements at the given positions exist and match. Never returns null."""
        elements = [patterns.get(i, _ANY_ELEMENT) for i in range(max(patterns) + 1)]
        pattern = f"^{','.join(elements)}{_ELEMENT_END}".removesuffix(
            _ANY_ELEMENT + _ELEMENT_END
        )
        field = col(self.column)
        return field.isNotNull() & field.rlike(pattern)


# The six measurements of a surface report: raw column, reading name, value index, quality code
# index, missing-value sentinel and the divisor that converts to Celsius, hPa, m/s or metres.
PACKED_FIELDS = (
    PackedField("tmp", "temperature", 0, 1, "+9999", 10.0),
    PackedField("dew", "dew_point", 0, 1, "+9999", 10.0),
    PackedField("slp", "sea_level_pressure", 0, 1, "99999", 10.0),
    PackedField("wnd", "wind_speed", 3, 4, "9999", 10.0),
    PackedField("vis", "visibility", 0, 1, "999999", 1.0),
    PackedField("cig", "sky_condition_height", 0, 1, "99999", 1.0),
)
LABEL_FIELD = PACKED_FIELDS[0]
