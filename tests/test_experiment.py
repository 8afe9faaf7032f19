"""End-to-end tests for running and resuming experiments, hyperparameter search and retraining."""

import json
from collections import Counter
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from stationml.models.settings import Boosted, Forest, Linear
from stationml.operators.evaluation import evaluate_models
from stationml.operators.fitting import SplitDataset, fit
from stationml.operators.splitting import get_test_set, get_training_set, with_split
from stationml.plans import experiment
from stationml.plans.experiment import (
    run_experiment_on_csv_folder,
    run_experiment_on_reports,
    run_resumable_experiment,
)
from stationml.plans.serving import promote_if_better, evaluate_saved_models
from stationml.queries import scoring, streams, training
from stationml.schema import FEATURES
from stationml.sources import reports
from stationml.sources.model_store import ModelRegistry, load_model
from stationml.sources.outputs import mark_output
from stationml.sources.reports import read_metrics
from tests import brute_force
from tests.building import (
    SimulatedCrash,
    archive_bytes,
    csv_bytes,
    make_raw_table,
    stop,
    make_weather_reports,
    write_files,
)
from tests.comparing import assert_same_rows, index_by, read_csv_report, to_records

REPORTS = make_weather_reports(900)
FILES = {"a.csv": csv_bytes(REPORTS[:500]), "b.csv": csv_bytes(REPORTS[500:])}
ARCHIVES = {
    "all.tar.gz": archive_bytes(FILES.items()),
    "damaged.tar.gz": b"made-up junk",
}
CANDIDATE_SETTINGS = [
    Linear(0.01),
    Linear(5.0),
    Forest(2, 1),
    Forest(2, 3),
    Boosted(1, 4),
    Boosted(3, 4),
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Return the summary and output directory of an uninterrupted experiment."""
    base_dir = tmp_path_factory.mktemp("experiment")
    input_dir = write_files(base_dir / "in", FILES)
    summary = run_experiment_on_csv_folder(
        spark, input_dir, str(base_dir / "out"), CANDIDATE_SETTINGS
    )
    return index_by(summary, "family"), base_dir / "out"


@pytest.fixture
def fitted(monkeypatch):
    """Record the settings of every model fitted during the test."""
    fitted_settings = []
    original_fit_group = SplitDataset.fit_group

    def fit_group_spy(self, group, *parts):
        fitted_settings.extend(group)
        return original_fit_group(self, group, *parts)

    monkeypatch.setattr(SplitDataset, "fit_group", fit_group_spy)
    return fitted_settings


def test_summary_reports_best_params_and_split_sizes(finished):
    summary, _ = finished
    split_counts = Counter(map(brute_force.split, brute_force.clean_rows(REPORTS)))
    columns = ("reg_param", "num_trees", "max_depth", "saved", "n_train", "n_test")
    assert {
        family: tuple(map(row.get, columns)) for family, row in summary.items()
    } == {
        "linear": (
            0.01,
            None,
            None,
            False,
            split_counts["train"],
            split_counts["test"],
        ),
        "forest": (None, 2, 3, False, split_counts["train"], split_counts["test"]),
        "boosted": (None, 3, 4, True, split_counts["train"], split_counts["test"]),
    }


def test_saved_model_reproduces_test_metrics(spark, finished):
    summary, output_dir = finished
    models = {"saved": load_model(spark, str(output_dir / "model"))}
    (metrics,) = evaluate_saved_models(make_raw_table(spark, REPORTS), models).collect()
    expected = [summary["boosted"][name] for name in ("n_test", "rmse_test", "r2_test")]
    assert [metrics.n, metrics.rmse, metrics.r2] == pytest.approx(expected)


def test_writes_all_reports(spark, finished):
    summary, output_dir = finished
    header, *coefficients = read_csv_report(output_dir / "linear_coefficients")
    assert (
        header == ["Feature", "Coefficient"] and tuple(dict(coefficients)) == FEATURES
    )
    for family in ("forest", "boosted"):
        header, *lines = read_csv_report(output_dir / f"{family}_importances")
        importances = [float(value) for _, value in lines]
        assert header == ["Feature", "Importance"] and dict(lines).keys() == set(
            FEATURES
        )
        assert importances == sorted(importances, reverse=True)
        assert sum(importances) == pytest.approx(1)
    _, *curve = read_csv_report(output_dir / "boosted_curve")
    assert [line[0] for line in curve] == ["1", "2", "3"]
    assert float(curve[-1][2]) == pytest.approx(summary["boosted"]["rmse_test"])
    metrics = index_by(read_metrics(spark, str(output_dir / "metrics")), "model")
    assert metrics["forest"]["best_params"] == [("numTrees", 2), ("maxDepth", 3)]
    for family, row in summary.items():
        assert metrics[family]["rmse_test"] == pytest.approx(row["rmse_test"], abs=5e-5)
    sample_count = spark.read.parquet(str(output_dir / "linear_residuals")).count()
    assert sample_count == pytest.approx(summary["linear"]["n_test"] / 10, abs=17)


def test_rerun_reports_actual_split_and_leaves_no_stale_reports(
    spark, weather_rows, tmp_path, monkeypatch
):
    def run(*candidates):
        split_df = with_split(weather_rows, train_buckets=9_000)
        experiment.run_experiment_on_rows(split_df, str(tmp_path), candidates)

    def read_status():
        return json.loads((tmp_path / "status.json").read_text())

    run(Linear())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(reports, "write_curve", stop)
        run(Linear(), Boosted(1, 4))
    assert read_status() == {"complete": False}
    assert load_model(spark, f"{tmp_path}/model").family == "linear"

    run(Linear(), Boosted(1, 4))
    with pytest.raises(FileExistsError, match="boosted_curve, boosted_importances"):
        run(Linear())
    assert read_status() == {"complete": True, "families": ["linear", "boosted"]}
    assert load_model(spark, f"{tmp_path}/model").family == "boosted"
    metrics = to_records(read_metrics(spark, f"{tmp_path}/metrics"))
    assert [record["data_split"] for record in metrics] == ["90/10"] * 2


def test_write_failure_fails_experiment(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Py4JJavaError):
        run_experiment_on_reports(
            make_raw_table(spark, REPORTS), f"{tmp_path}/file/out", [Linear()]
        )


def test_resume_skips_completed_stages_and_matches_uninterrupted_run(
    spark, finished, tmp_path, fitted, monkeypatch
):
    io_dirs = write_files(tmp_path / "in", ARCHIVES), str(tmp_path / "out")
    assert (
        run_resumable_experiment(
            spark, *io_dirs, CANDIDATE_SETTINGS, stop_after="linear"
        )
        is None
    )
    assert {settings.family for settings in fitted} == {"linear"}
    mark_output(spark, f"{tmp_path}/out/stages/forest", "model")
    write_files(tmp_path / "out", {"stages/forest/part-00000.parquet": b"half written"})

    fitted.clear()
    monkeypatch.setattr(experiment, "ingest_archives", stop)
    monkeypatch.setattr(experiment, "clean", stop)
    summary = run_resumable_experiment(spark, *io_dirs, CANDIDATE_SETTINGS)
    assert {settings.family for settings in fitted} == {"forest", "boosted"}
    expected = [
        row | {"reused": family == "linear"} for family, row in finished[0].items()
    ]
    assert_same_rows(summary, expected)
    assert load_model(spark, f"{io_dirs[1]}/model").family == "boosted"

    fitted.clear()
    monkeypatch.setattr(experiment, "export_results", stop)
    assert all(
        row.reused
        for row in run_resumable_experiment(
            spark, *io_dirs, CANDIDATE_SETTINGS
        ).collect()
    )
    assert not fitted


def test_promotes_candidate_only_if_strictly_better(spark, weather_rows, tmp_path):
    is_new = weather_rows.observed_at >= datetime(2024, 10, 1)
    old_df = weather_rows.filter(~is_new)
    new_df = weather_rows.filter(is_new)
    registry = ModelRegistry(spark, str(tmp_path))
    registry.publish(fit(old_df, Linear()), "linear")

    def run_promotion(batch_df, settings):
        results = to_records(promote_if_better(old_df, batch_df, registry, settings))
        (active_row,) = (row for row in results if row["in_use"])
        published_metrics = evaluate_models(
            get_test_set(batch_df), {"model": registry.load()}
        ).first()
        assert len(results) == 2 and active_row["rmse"] == pytest.approx(
            published_metrics.rmse
        )
        return active_row["model_role"], registry.version()

    assert run_promotion(new_df, Linear(50.0)) == ("current", 1)
    assert run_promotion(get_training_set(new_df), Boosted(1, 4)) == ("current", 1)
    assert run_promotion(new_df, Boosted(1, 4)) == ("candidate", 2)
    assert run_promotion(new_df, Boosted(1, 4)) == ("current", 2)


@pytest.mark.parametrize(
    "query",
    [
        scoring.partial_dependence,
        scoring.permutation_importance,
        scoring.rmse_interval,
        scoring.score_csv_folder,
        streams.stream_file_ingest,
        streams.stream_retrain_and_swap,
        training.boosting_early_stop,
        training.elastic_net_path,
        training.forest_importances,
        training.model_save_load,
        training.random_forest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
