"""Tests that multi-pass jobs scan and clean their input only once."""

from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import pytest

from stationml.models import growing
from stationml.models.settings import Boosted, Forest, Linear
from stationml.operators import fitting
from stationml.queries import dataset, streams, training
from stationml.streaming import learning
from tests.building import make_raw_table, make_weather_reports

ROW_COUNT = 400


@pytest.fixture
def read(spark, monkeypatch):
    """Patch all datasets with synthetic observations and return an accumulator of rows read."""
    rows_read = spark.sparkContext.accumulator(0)
    raw_df = make_raw_table(spark, make_weather_reports(ROW_COUNT))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    observations_df = raw_df.coalesce(2).mapInArrow(count_rows, raw_df.schema)
    monkeypatch.setattr(dataset, "observations", lambda *_: observations_df)
    return rows_read


def test_retraining_runs_share_single_scan(spark, odd_dir, read, monkeypatch):
    start_fast_retraining = partial(learning.start_retraining, settings=Linear())
    monkeypatch.setattr(learning, "start_retraining", start_fast_retraining)
    assert streams.stream_retrain_and_swap(spark, odd_dir).count()
    assert read.value == ROW_COUNT


@pytest.fixture
def small_trees(monkeypatch):
    """Force every ensemble to two trees of depth two to keep training fast."""
    original_fit_sizes = growing.fit_sizes

    def fit_small(pinned, candidates):
        return original_fit_sizes(
            pinned,
            [replace(settings, num_trees=2, max_depth=2) for settings in candidates],
        )

    for module in (growing, fitting):
        monkeypatch.setattr(module, "fit_sizes", fit_small)


@pytest.mark.usefixtures("small_trees")
def test_feature_subset_models_share_single_scan_and_binning(spark, read, monkeypatch):
    monkeypatch.setattr(
        growing,
        "find_thresholds",
        thresholds_spy := Mock(wraps=growing.find_thresholds),
    )
    results = training.feature_subset_models(spark, "").collect()
    assert {row.family for row in results} == {"forest", "boosted"}
    assert (read.value, thresholds_spy.call_count) == (ROW_COUNT, 1)


@pytest.mark.usefixtures("small_trees")
def test_saved_model_training_and_evaluation_share_single_scan(spark, read):
    results = training.model_save_load(spark, "").collect()
    assert {row.family for row in results} == {"linear", "forest", "boosted"}
    assert read.value == ROW_COUNT


@pytest.mark.usefixtures("small_trees")
@pytest.mark.parametrize("query", [training.random_forest, training.boosted_trees])
def test_tree_training_and_evaluation_share_single_scan(spark, read, query):
    assert query(spark, "").collect()
    assert read.value == ROW_COUNT
