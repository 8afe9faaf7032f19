"""Helpers for timezone-naive report timestamps, independent of the session time zone.

``date_format`` and ``date_trunc`` are avoided on purpose: both convert through the session time
zone and would shift timestamps in the hour skipped when daylight saving time begins.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofyear,
    hour,
    lit,
    month,
    replace,
    substring,
    timestamp_add,
    when,
    year,
)

_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-mm-dd``, optionally followed by ``T`` or a space and ``hh:mm:ss``.

    Return null for any other format and for invalid dates or times.
    """
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_valid_timestamp(text: Column) -> Column:
    """Check that `parse_timestamp` can parse the string. Never returns null."""
    return text.rlike(_TIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return the four calendar features of a timestamp, keyed by column name."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day_of_year": dayofyear(timestamp),
        "hour": hour(timestamp),
    }


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-mm-ddThh:mm:ss``."""
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-mm``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
