"""Small human-readable reports: CSV tables and JSON metrics records. Write errors propagate."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, from_json, inline, lit, regexp_replace

from stationml.runtime import create_small_dataframe
from stationml.sources.outputs import replace_output

METRICS_SCHEMA = """
    model string, selection string, best_params map<string, double>,
    rmse_test double, r2_test double, data_split string
"""


def write_report(
    report: DataFrame, folder: str, order_by: str, headers: dict[str, str]
) -> None:
    """Write a small report to a folder as one sorted CSV file, overwriting any previous report.

    ``headers`` maps the columns to write to their CSV header names.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(order_by)
    renamed_df = sorted_df.select(
        *(col(name).alias(header) for name, header in headers.items())
    )
    replace_output(renamed_df, folder, "report", "csv", header=True)


def write_coefficients(report: DataFrame, folder: str) -> None:
    """Write a coefficient report in feature order."""
    headers = {"feature": "Feature", "coefficient": "Coefficient"}
    write_report(report, folder, "feature_index", headers)


def write_importances(report: DataFrame, folder: str) -> None:
    """Write one model's feature importances in descending order."""
    headers = {"feature": "Feature", "importance": "Importance"}
    write_report(report, folder, "importance_rank", headers)


def write_curve(curve: DataFrame, folder: str) -> None:
    """Write one boosted model's training and test RMSE after each iteration."""
    headers = {
        "iteration": "Iteration",
        "rmse_train": "TrainingRMSE",
        "rmse_test": "TestRMSE",
    }
    write_report(curve, folder, "iteration", headers)


def write_metrics(
    spark: SparkSession,
    scores: Iterable[tuple[str, dict[str, float], float | None, float | None]],
    folder: str,
    selection: str = "2-fold CV",
    data_split: str = "70/30",
) -> None:
    """Write one JSON file per (model name, hyperparameters, RMSE, R-squared) tuple.

    Previous metrics are overwritten. Scores are rounded half up to four decimal places.
    """
    schema = "model string, best_params map<string, double>, rmse double, r2 double"
    metrics_df = create_small_dataframe(spark, scores, schema).select(
        "model",
        lit(selection).alias("selection"),
        "best_params",
        F.round("rmse", 4).alias("rmse_test"),
        F.round("r2", 4).alias("r2_test"),
        lit(data_split).alias("data_split"),
    )
    replace_output(
        metrics_df,
        folder,
        "metrics",
        "json",
        maxRecordsPerFile=1,
        ignoreNullFields=False,
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read single-line or multiline JSON metrics records. A file may contain several records."""
    # JSON strings cannot contain raw newlines, so a newline between braces separates records.
    json_array = concat(
        lit("["), regexp_replace("value", r"\}\s*\n\s*\{", "},{"), lit("]")
    )
    parsed = from_json(
        json_array, f"array<struct<{METRICS_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    return spark.read.text(path, wholetext=True).select(inline(parsed))
