"""Validate and parse numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Stricter than a cast, which would also accept "NaN", "1e3" and "12d".
NUMBER_PATTERN = r" *+[+-]?+\d++(?:\.\d++)?+ *+"


def is_number(text: Column) -> Column:
    """Check that the string is a plain decimal, with optional sign and surrounding spaces."""
    return text.rlike(rf"^{NUMBER_PATTERN}\z")


def to_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null if it is invalid."""
    return when(is_number(text), text.try_cast("double"))
