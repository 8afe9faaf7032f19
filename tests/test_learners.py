"""Tests that trees trained on binned rows match MLlib's while using far less memory."""

import gc
import threading
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import arrow_udf, lit

from stationml.models import binning, growing, histograms, learners
from stationml.models.growing import PinnedRows, build_pipeline, fit_trees
from stationml.models.mllib import from_pipeline
from stationml.models.settings import Boosted, Forest
from stationml.operators.splitting import with_split
from stationml.runtime import get_shared_folder
from stationml.schema import LABEL, VARIABLES

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def inputs():
    """Return synthetic features with zeros, duplicates and enough rows to force sampled binning."""
    values = np.random.default_rng(7).normal(size=(12, ROW_COUNT)).round(1)
    values[8] = 2024
    return values


@pytest.fixture(scope="module")
def rows(spark, inputs):
    labels = (
        3 * inputs[0]
        + inputs[1] * inputs[5]
        + np.random.default_rng(8).normal(size=ROW_COUNT)
    )
    return spark.createDataFrame(
        pa.table([labels, *inputs], names=VARIABLES)
    ).checkpoint()


@pytest.fixture
def pinned(rows, monkeypatch):
    """Yield the rows pinned in four partitions of several chunks each."""
    monkeypatch.setattr(growing, "_ROWS_OF_ONE_TASK", 750)
    monkeypatch.setattr(binning, "CHUNK_ROWS", 700)
    with PinnedRows.of(rows, ROW_COUNT) as pinned_rows:
        yield pinned_rows


def assert_trees_match_mllib(pinned, settings, inputs):
    model = fit_trees(pinned, settings)
    expected = from_pipeline(
        pinned.rows.sparkSession, build_pipeline(settings).fit(pinned.rows)
    )
    assert model.weights == expected.weights
    for tree, expected_tree in zip(model.trees, expected.trees, strict=True):
        for name, values in vars(expected_tree.in_level_order()).items():
            np.testing.assert_allclose(getattr(tree, name), values, atol=1e-9)
    np.testing.assert_allclose(
        model.predict(inputs), expected.predict(inputs), atol=1e-9
    )


@pytest.mark.parametrize(
    "settings",
    [
        Forest(6, 4),
        Forest(2, 11, max_memory_mb=1),
        Forest(2, 0),
        Boosted(2, 3, max_bins=300),
    ],
)
def test_trees_match_mllib(pinned, inputs, settings):
    assert_trees_match_mllib(pinned, settings, inputs)


def test_forest_matches_mllib_when_histograms_merge_via_shuffle(
    pinned, inputs, monkeypatch
):
    monkeypatch.setattr(histograms, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(histograms, "_NODES_PER_MERGE", 3)
    assert_trees_match_mllib(pinned, Forest(3, 4, seed=-(5 << 32)), inputs)


def test_boosting_matches_mllib_with_histogram_subtraction(pinned, inputs, monkeypatch):
    monkeypatch.setattr(growing, "_LEAST_TASK_ROWS", 5_000)
    assert pinned.tasks(Boosted(3, 4)) == 2
    assert_trees_match_mllib(pinned, Boosted(3, 4), inputs)


def test_boosting_uses_one_task_per_core_without_changing_trees(pinned, monkeypatch):
    monkeypatch.setattr(growing, "_LEAST_TASK_ROWS", 1)
    settings, models = Boosted(2, 3), []
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        assert pinned.binned(settings)[0].getNumPartitions() == cores
        models.append(fit_trees(pinned, settings))
    for tree, other_tree in zip(*(model.trees for model in models), strict=True):
        np.testing.assert_equal(vars(tree), vars(other_tree))


@pytest.mark.parametrize(("memory", "passes"), [(256, 1), (0, 12)])
def test_deeper_forest_warm_starts_from_shallower_forest(
    pinned, monkeypatch, memory, passes
):
    shallow, deep = (Forest(2, depth, max_memory_mb=memory) for depth in (2, 3))
    cold_start_model = fit_trees(replace(pinned), deep)
    fit_trees(pinned, shallow)
    monkeypatch.setattr(
        learners, "find_splits", find_splits_spy := Mock(wraps=learners.find_splits)
    )
    for tree, expected_tree in zip(
        fit_trees(pinned, deep).trees, cold_start_model.trees, strict=True
    ):
        np.testing.assert_equal(vars(tree), vars(expected_tree))
    assert find_splits_spy.call_count == passes


@pytest.mark.parametrize("settings", [Forest(20, 4), Boosted(12, 1)])
def test_fit_bounds_cached_bytes_per_row_and_cleans_up(spark, pinned, settings):
    def get_cached_bytes():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return sum(
            info.memSize() + info.diskSize()
            for info in storage_info
            if info.id() > baseline_id
        )

    baseline_id = spark.sparkContext.emptyRDD().id()
    peak_bytes = 0
    checkpoints_before = set(Path(get_shared_folder(spark)).rglob("rdd-*"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_trees, pinned, settings)
        while wait([future], 0.02).not_done:
            peak_bytes = max(peak_bytes, get_cached_bytes())
    assert len(future.result().trees) == settings.num_trees
    assert peak_bytes < 100 * ROW_COUNT
    assert all(
        rdd_id < baseline_id for rdd_id in spark.sparkContext._jsc.getPersistentRDDs()
    )
    assert set(Path(get_shared_folder(spark)).rglob("rdd-*")) == checkpoints_before


@pytest.mark.parametrize("settings", [Forest(0), Forest(1, 31), Boosted(1, 1, 0.0)])
def test_rejects_out_of_range_settings(rows, settings):
    with pytest.raises(ValueError, match="out of range"):
        fit_trees(PinnedRows(rows, ROW_COUNT, 1), settings)


def test_null_label_fails_fit(rows):
    unlabelled_df = rows.limit(5).withColumn(LABEL, lit(None).cast("double"))
    with PinnedRows.of(unlabelled_df, 5) as pinned, pytest.raises(
        Exception, match="must not be null"
    ):
        fit_trees(pinned, Boosted(1, 1))


def test_workers_exclude_loaded_modules_from_gc(spark, pinned):
    settings = Boosted(1, 1)
    gc_frozen_tasks = spark.sparkContext.accumulator(0)
    chunks, thresholds = pinned.binned(settings)

    def record_gc_state(partition):
        yield from partition
        gc_frozen_tasks.add(int(not any(obj is vars(np) for obj in gc.get_objects())))

    mock_rows = Mock(spark=spark, chunks=chunks.mapPartitions(record_gc_state))
    next(learners.boost(mock_rows, pinned.groups(settings), thresholds, settings))
    assert gc_frozen_tasks.value == chunks.getNumPartitions()


def test_pinned_rows_are_compressed_on_disk(spark, rows):
    files_before = set(Path(get_shared_folder(spark)).rglob("part-*"))
    with PinnedRows.of(rows, ROW_COUNT) as pinned:
        new_files = set(Path(get_shared_folder(spark)).rglob("part-*")) - files_before
        assert (
            0
            < sum(file.stat().st_size for file in new_files)
            < 8 * len(VARIABLES) * ROW_COUNT
        )
        assert sorted(pinned.rows.collect()) == sorted(rows.collect())


def test_two_tree_blocks_train_concurrently_when_tasks_exceed_cores(
    pinned, monkeypatch
):
    barrier = threading.Barrier(2, timeout=60)

    def grow_after_barrier(*args):
        barrier.wait()
        return learners.grow_forest(*args)

    monkeypatch.setattr(SparkContext, "defaultParallelism", pinned.partitions - 1)
    monkeypatch.setattr(growing, "grow_forest", grow_after_barrier)
    assert len(fit_trees(pinned, Forest(21, 1)).trees) == 21


def test_boosting_computes_root_histogram_counts_once(pinned, inputs, monkeypatch):
    histograms_spy = Mock(wraps=learners.merged_histograms)
    monkeypatch.setattr(growing, "_LEAST_TASK_ROWS", 5_000)
    monkeypatch.setattr(learners, "merged_histograms", histograms_spy)
    assert_trees_match_mllib(pinned, Boosted(3, 1), inputs)
    assert histograms_spy.call_count == 1


def test_early_stopping_filters_train_and_validation_sets_once_each(spark, pinned):
    rows_evaluated = spark.sparkContext.accumulator(0)
    checkpoints_before = set(Path(get_shared_folder(spark)).rglob("rdd-*"))

    @arrow_udf("boolean")
    def is_validation(hours: pa.Array) -> pa.Array:
        rows_evaluated.add(len(hours))
        return pa.array(hours.to_numpy() > 1)

    growing.boost_with_early_stopping(pinned, is_validation("hour"), Boosted(2, 1))
    assert rows_evaluated.value == 2 * ROW_COUNT
    assert set(Path(get_shared_folder(spark)).rglob("rdd-*")) == checkpoints_before
