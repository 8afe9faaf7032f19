"""Clean raw reports into model-ready rows.

Every step is a filter or a projection, so it needs no shuffle and works on both batch and streaming
DataFrames. A malformed value never raises; its reading becomes null or its row is dropped.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnan, isnotnull, split, when

from stationml.functions.packed import ERRONEOUS_CODES, LABEL_FIELD, PACKED_FIELDS
from stationml.functions.rows import stack_rows
from stationml.functions.times import (
    calendar_features,
    is_valid_timestamp,
    parse_timestamp,
)
from stationml.schema import COORDINATES, FEATURES, LABEL, RAW_COLUMNS, require_columns

# Columns validated during cleaning, in order of precedence for reporting failures.
CHECKED_COLUMNS = (*(field.column for field in PACKED_FIELDS), *COORDINATES, "obs_date")


def column_checks() -> dict[str, Column]:
    """Return a validation predicate for each of `CHECKED_COLUMNS`. They never evaluate to null."""
    return {
        **{field.column: field.is_usable() for field in PACKED_FIELDS},
        **{name: isnotnull(name) & ~isnan(name) for name in COORDINATES},
        "obs_date": is_valid_timestamp(col("obs_date")),
    }


def first_failure(checks: dict[str, Column]) -> Column:
    """Return the name of the first failed check, or null if all pass."""
    return coalesce(*(when(~passed, name) for name, passed in checks.items()))


def failure_count(checks: dict[str, Column]) -> Column:
    """Count the failed checks for each row."""
    return reduce(operator.add, ((~passed).cast("int") for passed in checks.values()))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def with_calendar(reports: DataFrame) -> DataFrame:
    """Add ``observed_at`` and the calendar features, all null if ``obs_date`` is invalid."""
    parsed_df = reports.withColumn("observed_at", parse_timestamp(col("obs_date")))
    return parsed_df.withColumns(calendar_features(col("observed_at")))


def with_readings(reports: DataFrame) -> DataFrame:
    """Add the six readings in physical units. Each is null if its source field is invalid."""
    return reports.withColumns(
        {field.reading_name: field.reading() for field in PACKED_FIELDS}
    )


def drop_erroneous(reports: DataFrame) -> DataFrame:
    """Keep reports where all six quality codes are present and none flags an error."""
    return reports.filter(all_of(field.has_good_quality() for field in PACKED_FIELDS))


def drop_missing_measurements(reports: DataFrame) -> DataFrame:
    """Keep reports where all six values are present and none is a missing-value sentinel."""
    return reports.filter(all_of(field.is_reported() for field in PACKED_FIELDS))


def explode_packed_fields(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode reports to one row per packed field, with its elements, value text and quality code.

    ``is_valid`` is false for an erroneous code or a missing-value sentinel, and otherwise null if
    the field is too short to validate. ``missing_marker`` and ``divisor`` are field metadata.
    """
    fields = stack_rows(
        {
            "field_name": field.column,
            "elements": split(field.column, ","),
            "value_at": field.value_at,
            "quality_at": field.quality_at,
            "missing_marker": field.missing_marker,
            "divisor": field.divisor,
        }
        for field in PACKED_FIELDS
    )
    value = get("elements", "value_at")
    quality = get("elements", "quality_at")
    return reports.select(*keep, fields).select(
        *keep,
        "field_name",
        "elements",
        value.alias("value_text"),
        quality.alias("quality_code"),
        (~quality.isin(*ERRONEOUS_CODES) & (value != col("missing_marker"))).alias(
            "is_valid"
        ),
        "missing_marker",
        "divisor",
    )


def clean(
    reports: DataFrame,
    keep: Sequence[str] = (),
    require_label: bool = True,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Decode valid reports into the clean schema, passing through the ``keep`` columns.

    Reports are not deduplicated or range-checked. With ``require_label=False``, a report with an
    invalid temperature is kept with a null label so that a model can impute it.

    For a model with fewer ``features``, the unused readings and coordinates may be null. A report
    is still dropped if one of those readings is flagged as erroneous.
    """
    require_columns(reports, [*keep, *RAW_COLUMNS])
    checks = column_checks()
    readings = {
        field.reading_name: field.unchecked_reading() for field in PACKED_FIELDS
    }
    for field in PACKED_FIELDS:
        if field.reading_name not in (LABEL, *features):
            checks[field.column] = field.has_good_quality()
            readings[field.reading_name] = field.reading()
    for name in set(COORDINATES) - set(features):
        del checks[name]
    if not require_label:
        del checks[LABEL_FIELD.column]
        readings[LABEL] = LABEL_FIELD.reading()
    decoded_df = reports.filter(all_of(checks.values())).select(
        *keep,
        "station",
        col("obs_date").try_cast("timestamp_ntz").alias("observed_at"),
        *(reading.alias(name) for name, reading in readings.items()),
        *(col(name).cast("float").alias(name) for name in COORDINATES),
    )
    return decoded_df.withColumns(calendar_features(col("observed_at")))


def rejected(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the raw reports that `clean` drops, with the first failed column and the reason.

    ``n_failed`` is the total number of columns that failed validation.
    """
    require_columns(reports, [*keep, *RAW_COLUMNS])
    checks = column_checks()
    failed_column = col("failed_column")
    reason = when(failed_column == "obs_date", "bad_time")
    for field in PACKED_FIELDS:
        reason = reason.when(failed_column == field.column, field.fault())
    invalid_df = reports.filter(~all_of(checks.values())).withColumns(
        {"failed_column": first_failure(checks), "n_failed": failure_count(checks)}
    )
    return invalid_df.select(
        *keep,
        *RAW_COLUMNS,
        failed_column,
        reason.otherwise("missing").alias("reason"),
        "n_failed",
    )


def get_unlabelled_rows(reports: DataFrame) -> DataFrame:
    """Clean the reports where only ``tmp`` is invalid, keeping it and adding the ``reason``."""
    unlabelled_df = reports.filter(~LABEL_FIELD.is_usable()).withColumn(
        "reason", LABEL_FIELD.fault()
    )
    return clean(
        unlabelled_df, keep=[LABEL_FIELD.column, "reason"], require_label=False
    )
