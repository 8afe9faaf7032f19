"""Tests that streaming jobs match the batch jobs' output after a mid-batch restart."""

import gzip
import json
import random
import threading
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from stationml.models import shipping
from stationml.models.settings import Boosted, Linear
from stationml.operators.cleaning import clean, rejected
from stationml.operators.evaluation import accuracy_by_day
from stationml.operators.fitting import fit
from stationml.operators.quality import faults_by_hour
from stationml.operators.scoring import with_prediction
from stationml.operators.splitting import get_training_set
from stationml.plans import serving
from stationml.queries.streams import stream_file_ingest
from stationml.schema import FEATURES, FEED_SCHEMA, RAW_COLUMNS
from stationml.sources.model_store import ModelRegistry
from stationml.streaming import ingest, learning, monitoring, scoring
from stationml.streaming.streams import read_parquet_stream
from tests import brute_force
from tests.building import (
    csv_bytes,
    make_message,
    make_edge_case_reports,
    make_raw_table,
    make_weather_reports,
    write_files,
)
from tests.comparing import assert_same_rows, index_by, to_records

ENVELOPE_COLS = ["message_id", "received_at"]
MESSAGES = [
    make_message(message_id, f"2025-01-05T{message_id % 5:02d}:00:00", **report)
    for message_id, report in enumerate(
        make_weather_reports(200) + make_edge_case_reports(mixed=0)
    )
]
random.Random(0).shuffle(MESSAGES)
# The second batch redelivers some messages from the first, one of them many times.
MESSAGE_BATCHES = [MESSAGES[:150], MESSAGES[120:] + MESSAGES[:1] * 100]


@pytest.fixture(scope="module")
def deliveries(spark):
    return make_raw_table(spark, MESSAGE_BATCHES[0] + MESSAGE_BATCHES[1]).checkpoint()


@pytest.fixture
def model(saved_models):
    return saved_models["boosted_small"]


@pytest.fixture
def run_in_waves(spark, tmp_path):
    """Run a job once per input batch, restarting with the last micro-batch written but uncommitted."""

    def run(start_job, batches=MESSAGE_BATCHES):
        input_dir = str(tmp_path / "inbox")
        job_dir = str(tmp_path / "job")
        for batch in batches:
            delete_latest_commits(job_dir)
            make_raw_table(spark, batch).coalesce(2).write.parquet(
                input_dir, mode="append"
            )
            jobs = start_job(
                read_parquet_stream(spark, input_dir, FEED_SCHEMA), job_dir
            )
            result_dfs = [
                job.final() for job in (jobs if isinstance(jobs, tuple) else [jobs])
            ]
        return result_dfs

    return run


def delete_latest_commits(job_dir):
    for commits_dir in Path(job_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_each_message_is_cleaned_or_quarantined_exactly_once(run_in_waves, deliveries):
    valid_df, quarantined_df = run_in_waves(ingest.start_feed_cleaning)
    assert_same_rows(valid_df, brute_force.clean_rows(MESSAGES, ENVELOPE_COLS))
    assert_same_rows(
        quarantined_df,
        rejected(deliveries, ENVELOPE_COLS).dropDuplicates(["message_id"]),
    )
    assert valid_df.count() + quarantined_df.count() == len(MESSAGES)


@pytest.mark.parametrize("inline_nodes", [shipping.MAX_INLINE_NODES, 10])
def test_every_valid_delivery_is_scored(
    run_in_waves, deliveries, model, monkeypatch, inline_nodes
):
    monkeypatch.setattr(shipping, "MAX_INLINE_NODES", inline_nodes)
    (result_df,) = run_in_waves(
        lambda stream_df, job_dir: scoring.start_scoring(stream_df, model, job_dir)
    )
    assert_same_rows(result_df, scoring.score_messages(deliveries, model))


def test_hourly_fault_counts_include_late_and_duplicate_deliveries(
    run_in_waves, deliveries
):
    (result_df,) = run_in_waves(monitoring.start_quality_monitor)
    assert_same_rows(result_df, faults_by_hour(deliveries))


def test_daily_error_metrics_deduplicate_messages(spark, run_in_waves, model):
    (result_df,) = run_in_waves(
        lambda stream_df, job_dir: monitoring.start_error_monitor(
            stream_df, model, job_dir
        )
    )
    expected_df = accuracy_by_day(
        with_prediction(clean(make_raw_table(spark, MESSAGES)), model)
    )
    assert_same_rows(result_df, expected_df, tolerance=1e-7)


def test_latest_estimate_is_updated_only_by_newer_report_or_correction(
    run_in_waves, model
):
    first_batch = [
        make_message(message_id, station=station)
        for message_id, station in enumerate("abcd", start=10)
    ]
    second_batch = [
        make_message(1, "2025-02-01T00:00:00", station="a", obs_date="2024-01-01"),
        make_message(2, "2025-02-01T00:00:00", station="b", tmp="+9999,9"),
        make_message(3, "2025-02-01T00:00:00", station="c", dew=None),
        make_message(4, "2025-01-01T00:00:00", station="d", obs_date="2024-12-31"),
        *first_batch,
    ]
    (result_df,) = run_in_waves(
        lambda stream_df, job_dir: scoring.start_latest_estimates(
            stream_df, model, job_dir
        ),
        [first_batch, second_batch],
    )
    assert sorted(
        result_df.select("station", "message_id", "temperature").collect()
    ) == [
        ("a", 10, -3.1),
        ("b", 2, None),
        ("c", 12, -3.1),
        ("d", 4, -3.1),
    ]


def test_streaming_linear_model_matches_batch_fit(run_in_waves, deliveries):
    (result_df,) = run_in_waves(learning.start_linear_refit)
    train_df = get_training_set(clean(deliveries))
    expected = fit(train_df, Linear())
    terms = index_by(result_df, "term")
    assert [terms[name]["coefficient"] for name in FEATURES] == pytest.approx(
        expected.coefficients
    )
    assert terms["intercept"]["coefficient"] == pytest.approx(expected.intercept)
    assert terms["intercept"]["n_train"] == train_df.count()


def test_file_ingest_reads_each_file_once_using_its_own_header(spark, tmp_path):
    first_batch = {
        "a [1] 5%.csv": csv_bytes(make_weather_reports(9)),
        "notes.txt": b"x",
        "empty.csv": b"",
    }
    second_batch = {
        "copy.csv": first_batch["a [1] 5%.csv"],
        "new/b.csv.gz": gzip.compress(
            csv_bytes(make_weather_reports(7, seed=1), ["aa1", *RAW_COLUMNS[::-1]])
        ),
    }
    for files in (first_batch, second_batch):
        delete_latest_commits(tmp_path / "job")
        input_dir = write_files(tmp_path / "in box", files)
        result_df = ingest.start_file_ingest(
            spark, input_dir, str(tmp_path / "job")
        ).final()
    reports = brute_force.parse_folder_reports(first_batch | second_batch)
    assert_same_rows(result_df, brute_force.clean_rows(reports, ["file_name"]))


def test_files_are_ingested_in_multiple_batches_in_upload_order(spark, odd_dir):
    result_df = stream_file_ingest(spark, odd_dir)
    job_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[1]
    uploads = index_by(pq.read_table(f"{odd_dir}/station_files.parquet"), "file_name")
    arrivals = [
        (
            entry["batchId"],
            uploads[unquote(entry["path"].rpartition("/")[2])]["uploaded_at"],
        )
        for log_file in job_dir.glob("checkpoints/clean/sources/0/[0-9]*")
        for entry in map(json.loads, log_file.read_text().splitlines()[1:])
    ]
    batch_ids, upload_times = zip(*sorted(arrivals))
    assert len(set(batch_ids)) > 1 and list(upload_times) == sorted(upload_times)
    reports = brute_force.parse_folder_reports(
        {name: row["file_bytes"] for name, row in uploads.items()}
    )
    assert_same_rows(result_df, brute_force.clean_rows(reports, ["file_name"]))


def test_scoring_continues_during_retraining_then_switches_to_better_model(
    spark, weather_rows, model, tmp_path, monkeypatch
):
    input_dir = write_files(tmp_path / "inbox", {})
    job_dir = str(tmp_path / "job")
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.publish(model, "old")
    stream_df = read_parquet_stream(spark, input_dir, FEED_SCHEMA)
    before_df, during_df, after_df = (
        make_raw_table(
            spark,
            [
                make_message(seed + i, **report)
                for i, report in enumerate(make_weather_reports(60, seed))
            ],
        )
        for seed in (100, 200, 300)
    )
    fit_started = threading.Event()
    resume_fit = threading.Event()

    def blocking_fit(df, settings):
        fit_started.set()
        assert resume_fit.wait(300)
        return fit(df, settings)

    def write_and_process_batch(batch_df):
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
        scoring_job.query.processAllAvailable()

    monkeypatch.setattr(serving, "fit", blocking_fit)
    with scoring.start_scoring_from_registry(
        stream_df, registry, job_dir, "0.1 seconds"
    ) as scoring_job:
        write_and_process_batch(before_df)
        options = {"settings": Boosted(1, 5)}
        with learning.start_retraining(
            stream_df, weather_rows, registry, job_dir, **options
        ) as retraining_job:
            assert fit_started.wait(300)
            write_and_process_batch(during_df)
            assert scoring_job.read().count() == 120 and retraining_job.query.isActive
            resume_fit.set()
            retraining_job.final()
        write_and_process_batch(after_df)
    expected = [
        row | {"model_version": version}
        for version, batch_df in ((1, before_df), (1, during_df), (2, after_df))
        for row in to_records(scoring.score_messages(batch_df, registry.load(version)))
    ]
    assert_same_rows(scoring_job.read(), expected)
