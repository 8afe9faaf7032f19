"""Row-by-row reference implementations of the jobs. They share no logic with the package."""

import csv
import gzip
import hashlib
import math
import re
from datetime import datetime

import numpy as np

# Packed field -> (output column, value index, missing-value sentinel, divisor).
FIELDS = {
    "tmp": ("temperature", 0, "+9999", 10),
    "dew": ("dew_point", 0, "+9999", 10),
    "slp": ("sea_level_pressure", 0, "99999", 10),
    "wnd": ("wind_speed", 3, "9999", 10),
    "vis": ("visibility", 0, "999999", 1),
    "cig": ("sky_condition_height", 0, "99999", 1),
}
COORDINATES = ("latitude", "longitude", "elevation")


def number(text):
    return (
        float(text) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text or "") else None
    )


def parse_timestamp(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?", text or "", re.ASCII):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


def clean_row(report):
    """Return the cleaned row for a raw report, or None if the report is invalid."""
    observed_at = parse_timestamp(report["obs_date"])
    if observed_at is None or any(
        report[name] is None or math.isnan(report[name]) for name in COORDINATES
    ):
        return None
    row = {"station": report["station"], "observed_at": observed_at}
    for column, (output_column, position, sentinel, divisor) in FIELDS.items():
        value, quality_code, *_ = [
            *(report[column] or "").split(",")[position:],
            None,
            None,
        ]
        if (
            quality_code in (None, "3", "7")
            or value == sentinel
            or number(value) is None
        ):
            return None
        row[output_column] = number(value) / divisor
    row |= {name: float(np.float32(report[name])) for name in COORDINATES}
    day_of_year = observed_at.timetuple().tm_yday
    return row | {
        "year": observed_at.year,
        "month": observed_at.month,
        "day_of_year": day_of_year,
        "hour": observed_at.hour,
    }


def clean_rows(reports, passthrough_columns=()):
    return [
        {name: report[name] for name in passthrough_columns} | row
        for report in reports
        if (row := clean_row(report))
    ]


def hash_bucket(text, n_buckets=10_000):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % n_buckets


def build_report_key(row):
    return f"{row['station'] or ''}:{row['observed_at'].isoformat()}"


def split(row):
    return "train" if hash_bucket(f"42:{build_report_key(row)}") < 7_000 else "test"


def parse_csv_lines(name, content):
    """Return the uppercased header and data rows; both are empty for non-CSV or bad gzip files."""
    if not name.endswith((".csv", ".csv.gz")):
        return [], []
    try:
        content = gzip.decompress(content) if name.endswith(".gz") else content
    except (OSError, EOFError):
        return [], []
    header_line, *data_lines = re.split(
        r"\r?\n", content.decode("utf-8-sig", "replace")
    )
    header, *rows = (
        next(csv.reader([line])) for line in [header_line, *filter(None, data_lines)]
    )
    return [column.upper() for column in header], rows


def parse_csv_reports(name, content, **metadata):
    """Parse a station file into raw reports."""
    header, rows = parse_csv_lines(name, content)
    reports = []
    for row in rows:
        values = {column: value for column, value in zip(header, row) if value}
        reports.append(
            metadata
            | {"station": values.get("STATION"), "obs_date": values.get("DATE")}
            | {column: number(values.get(column.upper())) for column in COORDINATES}
            | {column: values.get(column.upper()) for column in FIELDS}
            | {"malformed": len(row) != len(header)}
        )
    return reports


def parse_folder_reports(files):
    return [
        row
        for name in files
        for row in parse_csv_reports(name, files[name], file_name=name)
    ]


def predict(record, row):
    """Return a saved model's prediction for a cleaned row."""
    features = [row[name] for name in record["input_cols"]]
    if record["model_family"] == "linear":
        terms = zip(record["coefficients"], features, record["scales"])
        return record["intercept"] + sum(
            weight * x / scale for weight, x, scale in terms if scale
        )
    total = 0.0
    for tree in record["trees"]:
        node = tree["nodes"][0]
        while node["feature"] != -1:
            goes_left = features[node["feature"]] <= node["threshold"]
            node = tree["nodes"][node["left_child" if goes_left else "right_child"]]
        is_forest = record["model_family"] == "forest"
        total += node["prediction"] * (
            1 / len(record["trees"]) if is_forest else tree["weight"]
        )
    return total


def rmse(record, rows):
    return math.sqrt(
        np.mean([(row["temperature"] - predict(record, row)) ** 2 for row in rows])
    )
