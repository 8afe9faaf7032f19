"""Test helpers for unordered row comparison, query plans, CSV reports and DuckDB queries."""

import contextlib
import csv
import io
import math
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir, statement):
    """Run a SQL statement over a dataset's tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_records(table):
    """Return the rows of a Spark DataFrame, an Arrow table or a list of dicts as a list of dicts."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table if isinstance(table, list) else table.to_pylist()


def index_by(table, *key_columns):
    """Index rows by one or more key columns, asserting that the keys are unique."""
    rows = to_records(table)
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_csv_report(report_dir):
    """Read the rows of the single CSV file in a report directory."""
    (path,) = Path(report_dir).glob("*.csv")
    return list(csv.reader(path.read_text().splitlines()))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both tables hold the same multiset of rows, with floats within ``tolerance``."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)


def _sort_key(row):
    """Sort by non-float values first, so that rounding errors do not change the row order."""
    values = []
    for name in sorted(row):
        values += row[name] if isinstance(row[name], list) else [row[name]]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    float_values = [value for value in values if isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else float(f"{value:.8g}")
        for value in float_values
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
