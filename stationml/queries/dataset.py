"""Loaders for the five Parquet tables in a dataset folder, each named ``<table>.parquet``.

- ``observations``: raw reports, loaded but not decoded
- ``report_feed``: messages with new and corrected reports, delivered at least once
- ``station_files``, ``station_archives``: uploaded CSV files and tar.gz archives, one per row
- ``saved_models``: a model table
"""

from pyspark.sql import DataFrame, SparkSession

from stationml.models.records import Model
from stationml.operators.cleaning import clean
from stationml.operators.splitting import get_test_set, get_training_set
from stationml.runtime import create_work_folder
from stationml.schema import FEED_SCHEMA
from stationml.sources.files import restore_files
from stationml.sources.model_store import ModelRegistry, read_models
from stationml.sources.parquet import read_reports
from stationml.streaming.streams import read_parquet_stream

# Default saved models for single-model jobs: the current model and the linear baseline.
MODEL_IN_USE = "boosted_final"
LINEAR_BASELINE = "linear_ridge"


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a dataset table."""
    return f"{data_dir}/{table}.parquet"


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports."""
    return read_reports(spark, table_path(data_dir, "observations"))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw reports."""
    return clean(observations(spark, data_dir))


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split of the clean rows."""
    return get_training_set(clean_rows(spark, data_dir))


def load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test split of the clean rows."""
    return get_test_set(clean_rows(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all feed messages delivered so far as a batch DataFrame."""
    return read_reports(spark, table_path(data_dir, "report_feed"))


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a streaming DataFrame."""
    return read_parquet_stream(spark, table_path(data_dir, "report_feed"), FEED_SCHEMA)


def read_file_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, one per row."""
    return spark.read.parquet(table_path(data_dir, "station_files"))


def create_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded CSV files to a new folder and return its path."""
    folder = create_work_folder(spark, "station-files")
    restore_files(read_file_uploads(spark, data_dir), "file_name", "file_bytes", folder)
    return folder


def read_archive_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded archives, one per row."""
    return spark.read.parquet(table_path(data_dir, "station_archives"))


def create_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded archives to a new folder and return its path."""
    folder = create_work_folder(spark, "station-archives")
    restore_files(
        read_archive_uploads(spark, data_dir), "archive_name", "archive_bytes", folder
    )
    return folder


def saved_models(spark: SparkSession, data_dir: str, *names: str) -> dict[str, Model]:
    """Load the valid saved models, optionally filtered by name."""
    return read_models(spark, table_path(data_dir, "saved_models"), names or None)


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = MODEL_IN_USE
) -> Model | None:
    """Load a saved model, or return None if it is missing or invalid (jobs then return no rows)."""
    return saved_models(spark, data_dir, name).get(name)


def create_model_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Create a registry seeded with the `MODEL_IN_USE` model, if it exists and is valid."""
    registry = ModelRegistry(spark, create_work_folder(spark, "model-in-use"))
    if model := load_saved_model(spark, data_dir):
        registry.publish(model, MODEL_IN_USE)
    return registry
