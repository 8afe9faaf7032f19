"""Tests for merging correction feed messages into a stored clean table."""

import pytest

from stationml import runtime
from stationml.operators import corrections
from stationml.operators.cleaning import clean
from stationml.plans import revising
from stationml.sources import storage
from tests.building import (
    SimulatedCrash,
    make_message,
    make_raw_table,
    make_report,
    stop,
    make_weather_reports,
)
from tests.comparing import get_physical_plan

STORED_REPORTS = [
    make_report(station=name)
    for name in ("kept", "kept", "fixed", "fixed", "withdrawn", "tied")
]
MONDAY = "2025-01-06T00:00:00"
TUESDAY = "2025-01-07T00:00:00"
EARLIER_MESSAGES = [
    make_message(9, MONDAY, station="fixed", tmp="+0010,1"),
    make_message(2, MONDAY, station="withdrawn", tmp="+0020,1"),
    make_message(3, MONDAY, station="tied", tmp="+0030,1"),
    make_message(4, MONDAY, station="kept", obs_date="junk"),
]
LATER_MESSAGES = [
    *[
        make_message(
            5, TUESDAY, station="fixed", obs_date="2024-04-26 00:44:00", tmp="+0050,1"
        )
    ]
    * 2,
    make_message(6, TUESDAY, station="withdrawn", tmp="+9999,9"),
    make_message(7, MONDAY, station="tied", tmp="+0070,1"),
    make_message(8, TUESDAY, station="new", obs_date="2025-01-07", tmp="+0080,1"),
]
EXPECTED_MERGED_ROWS = [
    ("fixed", 5.0, 5),
    ("kept", -3.1, None),
    ("kept", -3.1, None),
    ("new", 8.0, 8),
    ("tied", 7.0, 7),
]


@pytest.fixture
def table(spark, tmp_path):
    revisable_table = revising.RevisableTable(spark, str(tmp_path), keep_last=1)
    revisable_table.load(make_raw_table(spark, STORED_REPORTS))
    return revisable_table


def contents(table):
    current_df = table.read().orderBy("station")
    return list(
        map(tuple, current_df.select("station", "temperature", "message_id").collect())
    )


@pytest.mark.parametrize(
    "merges",
    [
        [EARLIER_MESSAGES + LATER_MESSAGES] * 2,
        [EARLIER_MESSAGES, LATER_MESSAGES],
        [LATER_MESSAGES, EARLIER_MESSAGES],
    ],
)
def test_merge_keeps_latest_message_regardless_of_batching_or_order(
    spark, table, merges
):
    for messages in merges:
        table.merge(make_raw_table(spark, messages))
    assert contents(table) == EXPECTED_MERGED_ROWS


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, table, monkeypatch
):
    original_rows = contents(table)
    messages_df = make_raw_table(spark, EARLIER_MESSAGES + LATER_MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "create_json", stop)
        table.merge(messages_df)
    assert contents(table) == original_rows
    table.merge(messages_df)
    assert contents(table) == EXPECTED_MERGED_ROWS


def test_one_correction_per_month_does_not_rewrite_base_files(spark, tmp_path):
    reports = make_weather_reports(300)
    table = revising.RevisableTable(spark, str(tmp_path))
    table.load(make_raw_table(spark, reports).coalesce(1))
    base_files = set(tmp_path.glob("base/**/*"))
    monthly_updates = {
        report["obs_date"][:7]: report | {"tmp": "+0999,1"} for report in reports
    }.values()
    table.merge(
        make_raw_table(
            spark,
            [make_message(i, **report) for i, report in enumerate(monthly_updates)],
        )
    )
    assert set(tmp_path.glob("base/**/*")) == base_files
    assert (table.read().count(), table.read().filter("temperature > 99").count()) == (
        300,
        12,
    )


def test_compacts_large_or_fragmented_revisions_and_removes_stale_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(revising, "MAX_PIECES", 1)
    for messages in (LATER_MESSAGES, LATER_MESSAGES):
        table.merge(make_raw_table(spark, messages))
    assert set(map(len, table.pending.partitions().values())) == {1}
    monkeypatch.setattr(revising, "COMPACT_BYTES", 0)
    table.merge(make_raw_table(spark, EARLIER_MESSAGES))
    assert contents(table) == EXPECTED_MERGED_ROWS and table.pending.partitions() == {}
    assert len(list(tmp_path.glob("*/write=*"))) == 1


def test_crash_during_compaction_preserves_table_contents(spark, table, monkeypatch):
    table.merge(make_raw_table(spark, LATER_MESSAGES))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table.pending, "drop_partitions", stop)
        table.compact()
    table.merge(make_raw_table(spark, EARLIER_MESSAGES))
    assert contents(table) == EXPECTED_MERGED_ROWS


def test_merge_result_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 0)
    table.merge(make_raw_table(spark, EARLIER_MESSAGES + LATER_MESSAGES))
    assert contents(table) == EXPECTED_MERGED_ROWS


def test_shuffle_join_splits_skewed_partition(spark, configured):
    raw_df = make_raw_table(
        spark, make_weather_reports(2_000) + [make_report(station="hot")] * 20_000
    ).repartition(8)
    base_df = corrections.with_default_revision_columns(clean(raw_df))
    revisions_df = corrections.get_latest_revisions(
        make_raw_table(spark, LATER_MESSAGES)
    ).checkpoint()
    configured("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configured("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.2")
    configured("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    merged_df = corrections.apply_revisions(
        base_df, revisions_df, runtime.MAX_BROADCAST_BYTES + 1
    )
    assert len(merged_df.collect()) == 22_004
    assert "skew=true" in get_physical_plan(
        merged_df
    ) and "Broadcast" not in get_physical_plan(merged_df)
