"""Tests for training tree ensembles and converting them to and from MLlib."""

import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from stationml.models import growing
from stationml.models.growing import (
    PinnedRows,
    boost_with_early_stopping,
    build_pipeline,
    fit_trees,
)
from stationml.models.mllib import from_pipeline, to_pipeline
from stationml.models.records import UnusableModelError, build_model_table
from stationml.models.settings import Boosted, Forest, Linear
from stationml.operators.cleaning import clean
from stationml.operators.evaluation import evaluate_models
from stationml.operators.explanation import compute_feature_importances
from stationml.operators.fitting import fit
from stationml.operators.scoring import with_prediction
from stationml.operators.splitting import get_test_set, get_training_set
from stationml.operators.validation import compute_early_stopping_curve
from stationml.plans.serving import fit_and_save
from stationml.runtime import get_shared_folder
from stationml.schema import FEATURES, LABEL, VARIABLES
from stationml.sources.model_store import load_model
from tests.building import make_raw_table, make_report, make_weather_reports
from tests.comparing import assert_same_rows, index_by


@pytest.fixture(scope="module")
def pinned(weather_rows):
    return PinnedRows.of(weather_rows.select(*VARIABLES), 900)


@pytest.fixture(scope="module")
def inputs(weather_rows):
    return weather_rows.toPandas()[list(FEATURES)].to_numpy(float).T


def assert_same_predictions(df, model, pipeline):
    assert_same_rows(
        with_prediction(df, model), pipeline.transform(df).drop("features")
    )


@pytest.mark.parametrize("settings", [Forest(5, 6), Boosted(4, 3)])
def test_converted_model_matches_mllib_predictions_and_feature_importances(
    spark, weather_rows, settings
):
    pipeline = build_pipeline(settings).fit(weather_rows)
    model = from_pipeline(spark, pipeline)
    assert model.params == settings.params()
    assert_same_predictions(weather_rows, model, pipeline)
    rows_by_feature = index_by(
        compute_feature_importances(build_model_table(spark, {"model": model})),
        "feature",
    )
    importances = [rows_by_feature[name]["importance"] for name in FEATURES]
    assert importances == pytest.approx(
        pipeline.stages[-1].featureImportances.toArray()
    )
    assert rows_by_feature["year"]["importance"] == 0


@pytest.mark.parametrize("name", ["linear_lasso", "forest_deep", "boosted_small"])
def test_export_to_mllib_preserves_predictions(spark, weather_rows, saved_models, name):
    model = saved_models[name]
    assert_same_predictions(weather_rows, model, to_pipeline(spark, model))


def test_unsupported_pipeline_is_rejected(spark):
    with pytest.raises(UnusableModelError, match="VectorAssembler"):
        from_pipeline(spark, PipelineModel([VectorAssembler()]))


def test_truncated_boosted_model_matches_fit_with_fewer_iterations(pinned, inputs):
    larger_model, smaller_model = (
        fit_trees(pinned, Boosted(num_trees, 2)) for num_trees in (5, 3)
    )
    np.testing.assert_allclose(
        larger_model.first(3).predict(inputs), smaller_model.predict(inputs)
    )


def test_forest_trained_in_batches_has_requested_number_of_distinct_trees(
    pinned, inputs, monkeypatch
):
    monkeypatch.setattr(growing, "MAX_GROWING_NODES", 48)
    forest = fit_trees(pinned, Forest(7, 3))
    assert (
        len({tree.predict(inputs).tobytes() for tree in forest.trees})
        == len(forest.trees)
        == 7
    )


def test_forest_is_independent_of_parallelism_and_partitioning(
    weather_rows, inputs, monkeypatch
):
    monkeypatch.setattr(growing, "_ROWS_OF_ONE_TASK", 100)
    predictions = []
    for num_cores, df in ((1, weather_rows), (64, weather_rows.repartition(7))):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        predictions.append(fit(df, Forest(22, 3)).predict(inputs))
    np.testing.assert_allclose(*predictions, atol=1e-9)


def test_forest_predictions_stay_within_training_label_range(pinned, inputs):
    min_label, max_label = pinned.rows.agg(F.min(LABEL), F.max(LABEL)).first()
    predictions = fit_trees(pinned, Forest(3, 10)).predict(
        np.hstack([inputs * 50, inputs * -50])
    )
    assert min_label <= predictions.min() and predictions.max() <= max_label


def test_pinned_rows_distribute_duplicates_and_clean_up_checkpoints(
    spark, weather_rows
):
    duplicates_df = weather_rows.limit(1).select(
        "*", explode(sequence(lit(1), lit(90_500)))
    )
    skewed_df = weather_rows.select(*VARIABLES).union(duplicates_df.select(*VARIABLES))
    checkpoints_before = set(Path(get_shared_folder(spark)).rglob("rdd-*"))
    with PinnedRows.of(skewed_df, 91_400) as pinned_data:
        partition_sizes = [
            size
            for _, size in pinned_data.rows.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 91_400 and max(partition_sizes) < 45_000
        assert set(Path(get_shared_folder(spark)).rglob("rdd-*")) > checkpoints_before
    assert set(Path(get_shared_folder(spark)).rglob("rdd-*")) == checkpoints_before


@pytest.mark.parametrize("kind", [Forest, Boosted])
def test_tree_model_with_feature_subset_predicts_after_save_and_load(
    spark, tmp_path, kind
):
    settings = kind(2, 5, features=["hour", "dew_point"], max_bins=64, max_memory_mb=32)
    incomplete_reports = [
        report | {"slp": "99999,9", "elevation": None}
        for report in make_weather_reports(400)
    ]
    reports_df = make_raw_table(
        spark, [*incomplete_reports, make_report(slp="10121,3"), make_report(dew=None)]
    )
    fit_and_save(reports_df, settings, str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert (model.features, model.params["maxBins"]) == (("hour", "dew_point"), 64)
    clean_df = clean(reports_df, features=model.features).select(LABEL, *model.features)
    scored_pdf = with_prediction(clean_df, model).toPandas()
    assert (
        len(scored_pdf) == 400 and scored_pdf.prediction.corr(scored_pdf[LABEL]) > 0.85
    )


@pytest.mark.parametrize(
    "features", [[], ["humidity"], ["hour", LABEL], ["hour", "hour"]]
)
def test_invalid_feature_lists_are_rejected(features):
    with pytest.raises(ValueError, match="feature"):
        Forest(features=features)


def test_forest_is_determined_by_seed(pinned, inputs):
    forests = [fit_trees(pinned, Forest(1, 3, seed=seed)) for seed in (1, 1, 2)]
    baseline_preds, same_seed_preds, other_seed_preds = (
        forest.predict(inputs).tolist() for forest in forests
    )
    assert baseline_preds == same_seed_preds != other_seed_preds


def test_tree_models_outperform_linear_model_on_test_set(weather_rows):
    train_df = get_training_set(weather_rows)
    candidates = (Linear(), Forest(10, 8, "all"), Boosted(5, 4))
    models = {settings.family: fit(train_df, settings) for settings in candidates}
    scores = index_by(evaluate_models(get_test_set(weather_rows), models), "model_name")
    assert scores["linear"]["r2"] > 0.5
    assert (
        max(scores["forest"]["rmse"], scores["boosted"]["rmse"])
        < scores["linear"]["rmse"] / 2
    )


def test_cache_eviction_during_boosting_does_not_change_predictions(
    spark, pinned, inputs
):
    expected = fit_trees(pinned, Boosted(12, 1))
    fit_finished = threading.Event()

    def evict_cached_blocks():
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        while not fit_finished.wait(0.05):
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                block_manager_master.removeRdd(rdd_id, True)

    eviction_thread = threading.Thread(target=evict_cached_blocks)
    eviction_thread.start()
    try:
        actual = fit_trees(pinned, Boosted(12, 1))
    finally:
        fit_finished.set()
        eviction_thread.join()
    np.testing.assert_allclose(actual.predict(inputs), expected.predict(inputs))


def test_early_stopping_keeps_only_trees_that_reduce_validation_error(weather_rows):
    curve = (
        compute_early_stopping_curve(weather_rows, Boosted(200, 3, 0.4))
        .orderBy("iteration")
        .toPandas()
    )
    assert 1 < len(curve) < 50 and list(curve.iteration) == list(
        range(1, len(curve) + 1)
    )
    validation_mse = curve.rmse_validation.to_numpy() ** 2
    assert (validation_mse[:-1] - validation_mse[1:] >= 0.01 * validation_mse[1:]).all()
    assert curve.rmse_fit.is_monotonic_decreasing
    assert set(curve.n_fit + curve.n_validation) == {
        get_training_set(weather_rows).count()
    }


def test_early_stopping_triggers_at_first_small_gain_regardless_of_label_scale(
    pinned, inputs
):
    is_validation = col("month") % 4 == 0
    settings = Boosted(200, 2, 0.4)
    stopped_model = boost_with_early_stopping(pinned, is_validation, settings)
    scaled_data = replace(pinned, rows=pinned.rows.withColumn(LABEL, col(LABEL) / 512))
    scaled_model = boost_with_early_stopping(scaled_data, is_validation, settings)
    assert len(scaled_model.trees) == len(stopped_model.trees) > 1
    np.testing.assert_allclose(
        scaled_model.predict(inputs) * 512, stopped_model.predict(inputs)
    )

    fit_data = replace(pinned, rows=pinned.rows.where(~is_validation))
    larger_model = fit_trees(
        fit_data, replace(settings, num_trees=len(stopped_model.trees) + 1)
    )
    np.testing.assert_allclose(
        larger_model.first(len(stopped_model.trees)).predict(inputs),
        stopped_model.predict(inputs),
    )
    models = {"kept": stopped_model, "longer": larger_model}
    scores = index_by(
        evaluate_models(pinned.rows.where(is_validation), models), "model_name"
    )
    assert scores["kept"]["rmse"] ** 2 < 1.01 * scores["longer"]["rmse"] ** 2


def test_model_trained_on_identical_rows_predicts_their_label(weather_rows):
    duplicates_df = (
        weather_rows.limit(1).withColumn("copy", explode(lit([1, 2, 3]))).checkpoint()
    )
    for settings in (Forest(1, 3), Boosted(2, 3)):
        row = with_prediction(duplicates_df, fit(duplicates_df, settings)).first()
        assert row.prediction == pytest.approx(row.temperature)
