"""Tests for linear regression fitted from moments."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stationml.models import linear
from stationml.models.growing import build_pipeline
from stationml.models.linear import fit_linear
from stationml.models.mllib import from_pipeline
from stationml.models.moments import Moments
from stationml.models.settings import LINEAR_GRID, Linear
from stationml.operators.evaluation import evaluate_models
from stationml.operators.fitting import fit
from stationml.operators.moments import compute_moments
from stationml.queries import dataset
from stationml.queries.training import elastic_net_path
from stationml.schema import FEATURES, LABEL
from tests.comparing import index_by


@pytest.mark.parametrize("settings", [Linear(), Linear(0.5, 0.5), Linear(0.1, 1.0)])
def test_fit_matches_mllib(spark, weather_rows, settings):
    pipeline = build_pipeline(settings)
    pipeline.getStages()[-1].setParams(tol=1e-13, maxIter=1_000)
    expected = from_pipeline(spark, pipeline.fit(weather_rows))
    actual = fit(weather_rows, settings)
    np.testing.assert_allclose(actual.scales, expected.scales, rtol=1e-9)
    np.testing.assert_allclose(actual.coefficients, expected.coefficients, atol=1e-4)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-2)
    assert actual.params == expected.params


def test_slopes_match_unscaled_mllib_coefficients(spark, weather_rows):
    unscaled = from_pipeline(
        spark, build_pipeline(Linear(), scale=False).fit(weather_rows)
    )
    np.testing.assert_allclose(
        unscaled.coefficients, fit(weather_rows, Linear()).slopes, atol=1e-8
    )


def test_regularization_path_satisfies_optimality_conditions(spark, odd_dir):
    train_pdf = dataset.load_training_rows(spark, odd_dir).toPandas()
    x = train_pdf[list(FEATURES)].to_numpy(float)
    y = train_pdf[LABEL].to_numpy()
    non_constant = np.ptp(x, axis=0) > 0
    x = x[:, non_constant]
    path = index_by(
        elastic_net_path(spark, odd_dir), "reg_param", "elastic_net_param", "feature"
    )
    assert len(path) == 108
    for settings in LINEAR_GRID:
        reg_param, l1_ratio = settings.reg_param, settings.elastic_net_param
        terms = [path[reg_param, l1_ratio, name] for name in FEATURES]
        coefficients = np.array([term["coefficient"] for term in terms])
        assert not coefficients[~non_constant].any()
        slopes = coefficients[non_constant] / x.std(axis=0, ddof=1)
        residuals = y - terms[0]["intercept"] - x @ slopes
        beta = slopes * x.std(axis=0)
        l1_reg = reg_param * l1_ratio
        l2_reg = reg_param * (1 - l1_ratio) / y.std()
        objective = (
            np.mean(residuals**2) / 2
            + l1_reg * np.abs(beta).sum()
            + l2_reg * (beta @ beta) / 2
        )
        assert terms[0]["objective"] == pytest.approx(objective)

        # KKT conditions: at the optimum, the L1 subgradient cancels the smooth loss gradient.
        neg_gradient = (x - x.mean(axis=0)).T @ residuals / len(y) / x.std(
            axis=0
        ) - l2_reg * beta
        assert residuals.mean() == pytest.approx(0, abs=1e-8)
        np.testing.assert_allclose(
            neg_gradient[beta != 0], l1_reg * np.sign(beta[beta != 0]), atol=1e-7
        )
        assert (np.abs(neg_gradient) <= l1_reg + 1e-7).all()


def test_metrics_from_moments_match_metrics_from_predictions(weather_rows):
    model = fit(weather_rows.where("month < 6"), Linear())
    test_df = weather_rows.where("month >= 6")
    metrics = evaluate_models(test_df, {"model": model}).first()
    moments = compute_moments(test_df)
    assert (model.rmse(moments), model.r2(moments)) == pytest.approx(
        (metrics.rmse, metrics.r2)
    )


def test_constant_label_gives_zero_coefficients_and_undefined_r2(weather_rows):
    moments = compute_moments(weather_rows.withColumn(LABEL, lit(0.1)))
    model = fit_linear(moments)
    assert not model.coefficients.any() and model.intercept == pytest.approx(0.1)
    assert model.r2(moments) is None


@pytest.mark.parametrize("settings", [Linear(0.0, 0.0), Linear(0.01, 1.0)])
@pytest.mark.parametrize("count", [1, 2, 5])
def test_underdetermined_fit_has_low_training_rmse(settings, count):
    moments = Moments.of(np.random.default_rng(count).normal(size=(13, count)))
    assert fit_linear(moments, settings).rmse(moments) < 0.05


def test_rejects_out_of_range_elastic_net_param():
    with pytest.raises(ValueError, match="out of range"):
        Linear(elastic_net_param=2.0)


def test_fit_raises_on_non_convergence(weather_rows, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit(weather_rows, Linear(0.1, 1.0))
