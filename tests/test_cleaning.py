"""Tests for parsing and cleaning raw reports."""

from collections import defaultdict
from datetime import datetime

import pytest

from stationml.operators.cleaning import clean, rejected, with_calendar, with_readings
from stationml.queries import cleaning as queries
from stationml.queries import dataset
from stationml.schema import CLEAN_SCHEMA, RAW_COLUMNS, MissingColumnsError
from tests import brute_force
from tests.building import make_edge_case_reports, make_raw_table, make_report
from tests.comparing import assert_same_rows, index_by, get_physical_plan, to_records


def test_cleaning_matches_brute_force_on_edge_cases(spark):
    reports = make_edge_case_reports(mixed=2_000)
    cleaned_df = clean(make_raw_table(spark, reports))
    assert cleaned_df.dtypes == spark.createDataFrame([], CLEAN_SCHEMA).dtypes
    assert_same_rows(cleaned_df, brute_force.clean_rows(reports), tolerance=0)


def test_rejected_reports_match_rows_dropped_by_cleaning(spark):
    reports = make_edge_case_reports()
    dropped_reports = [
        report for report in reports if brute_force.clean_row(report) is None
    ]
    assert_same_rows(
        rejected(make_raw_table(spark, reports)).select(*RAW_COLUMNS), dropped_reports
    )


def test_parses_readings_from_raw_strings(spark):
    expected = {
        "-0031,1": -3.1,
        "9999,1": 999.9,
        "+0100,": 10.0,
        "+0100,07": 10.0,
        "+0100, 3": 10.0,
        " 12 ,1": 1.2,
        "+0100": None,
        "+0100,3": None,
        "+9999,1": None,
        "NaN,1": None,
        "1e2,1": None,
    }
    parsed_rows = index_by(
        with_readings(
            make_raw_table(spark, [make_report(tmp=text) for text in expected])
        ),
        "tmp",
    )
    assert {text: row["temperature"] for text, row in parsed_rows.items()} == expected
    assert {row["dew_point"] for row in parsed_rows.values()} == {-5.0}


def test_rejection_records_first_failed_column_and_reason(spark):
    reports = [
        make_report(station="a", tmp="+9999,3", obs_date="junk"),
        make_report(station="b", wnd="270,1,N,9999", latitude=None, elevation=None),
        make_report(station="c", cig="////,1"),
        make_report(station="d", longitude=float("nan")),
        make_report(station="e", obs_date=None),
    ]
    rejected_df = rejected(make_raw_table(spark, reports)).orderBy("station")
    assert list(
        map(tuple, rejected_df.select("failed_column", "reason", "n_failed").collect())
    ) == [
        ("tmp", "bad_quality", 2),
        ("wnd", "malformed", 3),
        ("cig", "not_number", 1),
        ("longitude", "missing", 1),
        ("obs_date", "bad_time", 1),
    ]


def test_timestamp_in_dst_gap_is_preserved(spark):
    (row,) = to_records(
        with_calendar(
            make_raw_table(spark, [make_report(obs_date="2024-03-10T02:30:00")])
        )
    )
    assert (row["observed_at"], row["hour"]) == (datetime(2024, 3, 10, 2, 30), 2)


def test_unlabeled_reports_can_be_kept_for_scoring(spark):
    raw_df = make_raw_table(
        spark, [make_report(tmp="+9999,9"), make_report(tmp=None, dew=None)]
    )
    assert [
        row["temperature"] for row in to_records(clean(raw_df, require_label=False))
    ] == [None]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="latitude, slp"):
        clean(make_raw_table(spark, [make_report()]).drop("slp", "latitude"))


def test_cleaning_uses_pruned_scan_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(queries.clean_observations(spark, sample_dir))
    assert "IsNotNull(tmp)" in plan
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "remarks")
    )


def test_daily_station_estimates_are_close_to_exact_counts(spark, odd_dir):
    reports_by_day = defaultdict(list)
    for report in to_records(dataset.observations(spark, odd_dir)):
        if timestamp := brute_force.parse_timestamp(report["obs_date"]):
            reports_by_day[timestamp.date()].append(report)
    coverage = index_by(queries.daily_station_coverage(spark, odd_dir), "obs_day")
    assert coverage.keys() == reports_by_day.keys()
    for day, reports in reports_by_day.items():
        assert coverage[day]["n_reports"] == len(reports)
        rows_by_metric = {
            "stations_reporting": reports,
            "stations_clean": brute_force.clean_rows(reports),
        }
        for metric, rows in rows_by_metric.items():
            exact_count = len({row["station"] for row in rows})
            assert coverage[day][metric] == pytest.approx(exact_count, rel=0.05)
