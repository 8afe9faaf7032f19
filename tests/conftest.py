"""Shared fixtures: a local Spark session and the test datasets."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from stationml.operators.cleaning import clean
from stationml.sources.model_store import read_models
from tests.building import (
    make_message,
    make_edge_case_reports,
    make_raw_table,
    make_weather_reports,
)

TABLES = (
    "observations",
    "report_feed",
    "station_files",
    "station_archives",
    "saved_models",
)


def data_folder(name):
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time to verify that no result depends on the zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A dataset of about 20,000 reports covering every kind of data quality issue."""
    return str(data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small dataset with edge cases and skew: a third of its rows are duplicates of one row."""
    edge_cases, (duplicate_report,) = make_edge_case_reports(), make_weather_reports(
        1, seed=5
    )
    messages = [
        make_message(-i, **report) for i, report in enumerate(edge_cases, start=2)
    ]
    extra_rows = {
        "observations": edge_cases + [duplicate_report] * 1_200,
        "report_feed": messages
        + messages[:50]
        + [make_message(-1, **duplicate_report)] * 350,
    }

    def append_rows(name, table):
        return pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )

    return _create_modified_dataset(tmp_path_factory.mktemp("odd"), append_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table except ``saved_models`` is empty."""
    return _create_modified_dataset(
        tmp_path_factory.mktemp("empty"),
        lambda name, table: table if name == "saved_models" else table.slice(0, 0),
    )


def _create_modified_dataset(output_dir, transform):
    for name in TABLES:
        table = pq.read_table(data_folder("sf0.001") / f"{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def weather_rows(spark):
    """900 cleaned rows on which tree models outperform a linear model."""
    return (
        clean(make_raw_table(spark, make_weather_reports(900)))
        .repartition(3)
        .checkpoint()
    )


@pytest.fixture(scope="session")
def saved_models(spark, sample_dir):
    """The sample dataset's five models, keyed by name."""
    return read_models(spark, f"{sample_dir}/saved_models.parquet")


@pytest.fixture(scope="session")
def saved_records(sample_dir):
    """The sample dataset's models as plain dicts, keyed by name."""
    rows = pq.read_table(f"{sample_dir}/saved_models.parquet").to_pylist()
    return {row["model_name"]: row for row in rows}


@pytest.fixture
def configured(spark):
    """A function that overrides a Spark config value for the duration of the test."""
    original_config = {}

    def configure(key, value):
        original_config.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield configure
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
