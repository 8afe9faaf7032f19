"""Column names and schema definitions shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LABEL = "temperature"
COORDINATES = ("latitude", "longitude", "elevation")

# Model input columns, in the order used by every feature vector and coefficient report.
FEATURES = (
    "dew_point",
    "sea_level_pressure",
    "wind_speed",
    "visibility",
    "sky_condition_height",
    "latitude",
    "longitude",
    "elevation",
    "year",
    "month",
    "day_of_year",
    "hour",
)
VARIABLES = (LABEL, *FEATURES)

# Natural key of a report. Not unique: reports can be duplicated or resent with different values.
REPORT_KEY = ("station", "observed_at")
CLEAN_COLUMNS = (*REPORT_KEY, *VARIABLES)
RAW_COLUMNS = (
    "station",
    "obs_date",
    *COORDINATES,
    "tmp",
    "dew",
    "slp",
    "wnd",
    "vis",
    "cig",
)

CLEAN_SCHEMA = """
    station string, observed_at timestamp_ntz, temperature double, dew_point double,
    sea_level_pressure double, wind_speed double, visibility double, sky_condition_height double,
    latitude float, longitude float, elevation float, year int, month int, day_of_year int, hour int
"""

OBSERVATIONS_SCHEMA = """
    station string, obs_date string, source_code string,
    latitude double, longitude double, elevation double,
    station_name string, report_type string, call_sign string, quality_control string,
    wnd string, cig string, vis string, tmp string, dew string, slp string, remarks string
"""

FEED_SCHEMA = """
    message_id bigint, received_at timestamp_ntz, station string, obs_date string,
    latitude double, longitude double, elevation double, report_type string,
    wnd string, cig string, vis string, tmp string, dew string, slp string
"""


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Fail fast with an error listing all missing columns. Case-insensitive, like Spark."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in column_names if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(f"missing columns: {', '.join(missing_columns)}")
