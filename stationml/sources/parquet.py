"""Read and write raw reports as Parquet, an efficient source for repeated runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stationml.functions.times import format_year_month, parse_timestamp
from stationml.schema import OBSERVATIONS_SCHEMA, RAW_COLUMNS, require_columns
from stationml.sources import storage
from stationml.sources.outputs import replace_output


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reports from a Parquet file or folder, which must have the columns cleaning needs.

    CSV-style column names are also accepted: upper case, with ``DATE`` for ``obs_date``.
    """
    reports = spark.read.parquet(path)
    column_names = [name.lower() for name in reports.columns]
    if "obs_date" not in column_names:
        column_names = ["obs_date" if name == "date" else name for name in column_names]
    reports = reports.toDF(*column_names)
    require_columns(reports, RAW_COLUMNS)
    return reports


def write_by_month(reports: DataFrame, folder: str) -> None:
    """Write raw reports unchanged, partitioned by ``obs_month``, overwriting the folder.

    Reports without a valid timestamp go to the ``unknown`` partition.
    """
    require_columns(reports, RAW_COLUMNS)
    obs_month = coalesce(
        format_year_month(parse_timestamp(col("obs_date"))), lit("unknown")
    )
    reports_with_month = reports.withColumn("obs_month", obs_month)
    replace_output(
        reports_with_month, folder, "reports by month", partition_by=["obs_month"]
    )


def read_by_month(
    spark: SparkSession, folder: str, schema: str = OBSERVATIONS_SCHEMA
) -> DataFrame:
    """Read the output of `write_by_month`. Filtering on ``obs_month`` prunes partitions."""
    # An explicit schema would fill a missing column with nulls, so validate one partition first.
    partitions = [
        name
        for name in storage.list_names(spark, folder)
        if name.startswith("obs_month=")
    ]
    if partitions:
        require_columns(spark.read.parquet(f"{folder}/{partitions[0]}"), RAW_COLUMNS)
    reports = spark.read.schema(f"{schema}, obs_month string").parquet(folder)
    return reports.select("obs_month", *reports.columns[:-1])
