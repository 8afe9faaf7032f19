"""Tests for feature vectors, moments and quantiles."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit, sequence

from stationml.models.moments import Moments
from stationml.operators.features import with_feature_vector
from stationml.operators.moments import (
    collect_partials,
    compute_moments_by_key,
    compute_partial_moments,
)
from stationml.queries import dataset
from stationml.queries.features import feature_quantiles
from stationml.schema import FEATURES, VARIABLES
from tests.comparing import index_by


@pytest.mark.parametrize("value", [None, float("nan")])
def test_null_or_nan_feature_fails_job(weather_rows, value):
    invalid_df = weather_rows.withColumn("visibility", lit(value).cast("double"))
    with pytest.raises(PySparkException, match="feature visibility is null or NaN"):
        with_feature_vector(invalid_df).collect()


def test_cut_points_approximate_exact_quantiles(spark, odd_dir):
    train_table = dataset.load_training_rows(spark, odd_dir).toArrow()
    cuts = index_by(feature_quantiles(spark, odd_dir), "feature", "cut_index")
    assert cuts.keys() == {(name, index) for name in FEATURES for index in range(1, 32)}
    for (name, index), cut in cuts.items():
        values = train_table[name].to_numpy().astype(float)
        cut_value = cut["cut_value"]
        assert cut_value in values and cut["n"] == len(values)
        assert (
            (values < cut_value).mean() - 0.003
            <= index / 32
            <= (values <= cut_value).mean() + 0.003
        )


@settings(deadline=None, database=None)
@given(arrays(np.int16, (len(VARIABLES), 30)), st.integers(1, 29))
def test_merged_partial_moments_match_full_dataset(integers, split_index):
    values = integers / 10 + 1e6
    left = Moments.of(values[:, :split_index])
    right = Moments.of(values[:, split_index:])
    merged = Moments.empty() + left + Moments.from_bytes(right.to_bytes())
    assert merged.n == 30
    np.testing.assert_allclose(merged.mean, values.mean(axis=1))
    np.testing.assert_allclose(
        merged.covariance(), np.cov(values, bias=True), atol=1e-5
    )
    assert not merged.sample_std()[np.ptp(values, axis=1) == 0].any()


def test_grouped_moments_match_numpy(weather_rows):
    pdf = weather_rows.toPandas()
    moments = compute_moments_by_key(weather_rows, "station")
    for station, station_pdf in pdf.groupby("station"):
        values = station_pdf[list(VARIABLES)].to_numpy(float).T
        assert moments[station].n == len(station_pdf)
        expected = np.cov(values, bias=True)
        np.testing.assert_allclose(moments[station].covariance(), expected, atol=1e-6)


def test_flushes_partial_moments_when_group_limit_is_exceeded(spark, weather_rows):
    replicated_df = weather_rows.withColumn(
        "copy", explode(sequence(lit(1), lit(25)))
    ).coalesce(1)
    partials = compute_partial_moments(replicated_df, ["hour"], max_open_groups=5)
    assert partials.count() > 24
    assert sum(moments.n for moments in collect_partials(partials).values()) == 900 * 25
