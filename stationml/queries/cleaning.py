"""Queries that decode and clean raw reports and profile their data quality."""

from pyspark.sql import DataFrame, SparkSession

from stationml.functions.packed import PACKED_FIELDS
from stationml.operators import cleaning, quality
from stationml.plans.ingest import write_clean_and_quarantine
from stationml.queries import dataset
from stationml.runtime import create_work_folder
from stationml.schema import RAW_COLUMNS


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, model-ready rows: six readings, coordinates and calendar features."""
    return dataset.clean_rows(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's timestamp and extract its year, month, day of year and hour."""
    reports = dataset.observations(spark, data_dir)
    return cleaning.with_calendar(reports.select("station", "obs_date"))


def packed_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode packed fields into one row each, with elements, value, quality code and validity."""
    reports = dataset.observations(spark, data_dir)
    exploded_df = cleaning.explode_packed_fields(reports, keep=["station", "obs_date"])
    return exploded_df.drop("missing_marker", "divisor")


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports in which no measurement is flagged as erroneous."""
    return cleaning.drop_erroneous(dataset.observations(spark, data_dir)).select(
        *RAW_COLUMNS
    )


def missing_marker_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports in which no measurement equals its missing-value marker."""
    return cleaning.drop_missing_measurements(
        dataset.observations(spark, data_dir)
    ).select(*RAW_COLUMNS)


def decode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each report's six readings into physical units, with nulls for invalid values."""
    decoded_df = cleaning.with_readings(dataset.observations(spark, data_dir))
    return decoded_df.select(
        "station", "obs_date", *(field.reading_name for field in PACKED_FIELDS)
    )


def quarantine_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports into clean and quarantine tables, and return the quarantined rows."""
    folder = create_work_folder(spark, "quarantine")
    _, quarantined_df = write_clean_and_quarantine(
        dataset.observations(spark, data_dir), folder
    )
    return quarantined_df


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports dropped by each cleaning rule, both in sequence and independently."""
    return quality.compute_cleaning_funnel(dataset.observations(spark, data_dir))


def quality_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each measurement by quality code."""
    return quality.profile_quality_codes(dataset.observations(spark, data_dir))


def station_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's cleaning pass rate and most common cause of rejection."""
    return quality.yield_by_station(dataset.observations(spark, data_dir))


def daily_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct station counts per day, before and after cleaning."""
    return quality.coverage_by_day(dataset.observations(spark, data_dir))
