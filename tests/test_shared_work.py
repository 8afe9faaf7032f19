"""Tests that models fitted together reuse shared computation and match standalone fits."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from stationml.functions.hashing import report_key, station_key
from stationml.models import binning, growing
from stationml.models.settings import Boosted, Forest, Linear
from stationml.operators.fitting import cached_parts, fit
from stationml.operators.splitting import (
    TEST,
    TRAIN,
    fold_names,
    fold_assignment,
    with_split,
)
from stationml.operators.validation import compare_split_keys


def test_compare_split_keys_scans_input_once(spark, weather_rows):
    rows_read = spark.sparkContext.accumulator(0)
    candidates = [Linear(), Forest(2, 2)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    scores_df = compare_split_keys(
        weather_rows.mapInArrow(count_rows, weather_rows.schema), candidates
    )
    actual = {row[:2]: row[2:] for row in scores_df.collect()}
    assert rows_read.value == weather_rows.count()
    for name, key in {"row": report_key(), "station": station_key()}.items():
        with cached_parts(with_split(weather_rows, key), col("split")) as data:
            station_count = data.rows(TEST).select("station").distinct().count()
            for settings in candidates:
                (score,) = data.score([data.fit(settings, TRAIN)], TEST)
                expected = data.count(TRAIN), data.count(TEST), station_count, *score
                assert actual[name, settings.family] == pytest.approx(
                    expected, rel=1e-9
                )


@pytest.mark.parametrize(("folds", "drawings"), [((2, 1), 1), ((1, 2), 2)])
def test_smaller_training_set_reuses_bootstrap_samples(
    weather_rows, monkeypatch, folds, drawings
):
    monkeypatch.setattr(growing, "_ROWS_OF_ONE_TASK", 100)
    monkeypatch.setattr(binning, "CHUNK_ROWS", 70)
    monkeypatch.setattr(
        binning, "bootstrap", bootstrap_spy := Mock(wraps=binning.bootstrap)
    )
    fold_sets = [fold_names()[:count] for count in folds]
    settings = Forest(3, 2)
    with cached_parts(with_split(weather_rows), fold_assignment()) as data:
        models = [data.fit(settings, *parts) for parts in fold_sets]
        assert bootstrap_spy.call_count == drawings
        assert len({data.pinned(*parts).partitions for parts in fold_sets}) == 2
        standalone_model = fit(data.rows(*fold_sets[-1]), settings)
    for tree, expected_tree in zip(
        models[-1].trees, standalone_model.trees, strict=True
    ):
        np.testing.assert_equal(vars(tree), vars(expected_tree))


def test_forest_and_boosting_share_binning(weather_rows, monkeypatch):
    monkeypatch.setattr(
        growing,
        "find_thresholds",
        thresholds_spy := Mock(wraps=growing.find_thresholds),
    )
    with cached_parts(with_split(weather_rows), col("split")) as data:
        data.fit(Forest(1, 1), TRAIN)
        data.fit(Boosted(1, 1), TRAIN)
    assert thresholds_spy.call_count == 1
