"""Tests for scoring and analysing saved models where results cannot be expressed in SQL."""

import math

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from stationml.models import shipping
from stationml.models.settings import Boosted
from stationml.operators.cleaning import clean
from stationml.operators.evaluation import (
    bootstrap_rmse,
    error_percentiles,
    rank_models,
    rmse_by_iteration,
)
from stationml.operators.explanation import (
    compute_partial_dependence,
    compute_permutation_importance,
)
from stationml.operators.fitting import fit
from stationml.operators.scoring import score_with_each_model, with_predictions
from stationml.plans.serving import score_folder
from stationml.queries import scoring as queries
from stationml.schema import LABEL, RAW_COLUMNS
from tests import brute_force
from tests.building import (
    csv_bytes,
    make_raw_table,
    make_report,
    make_weather_reports,
    write_files,
)
from tests.comparing import assert_same_rows, index_by, get_physical_plan, to_records


@pytest.fixture(scope="module")
def skewed_rows(spark):
    """Return 3,000 cleaned rows, a third of which are duplicates of a single row."""
    return clean(
        make_raw_table(spark, make_weather_reports(2_000) + [make_report()] * 1_000)
    ).checkpoint()


def test_predictions_match_brute_force_reference(
    weather_rows, saved_models, saved_records
):
    for row in to_records(
        score_with_each_model(weather_rows.where("month = 1"), saved_models)
    ):
        expected = brute_force.predict(saved_records[row["model_name"]], row)
        assert row["prediction"] == pytest.approx(expected, abs=1e-9)


def test_scoring_without_models_returns_no_rows(weather_rows):
    assert (
        score_with_each_model(weather_rows, {}).collect()
        == rank_models(weather_rows, {}).collect()
        == []
    )


def test_models_above_inline_limit_give_same_results_in_single_pass(
    weather_rows, saved_models, monkeypatch
):
    model = saved_models["boosted_small"]
    df = weather_rows.withColumn("part", lit("all"))

    def build_results():
        return [
            with_predictions(df, list(saved_models.values())),
            rmse_by_iteration(df, {"model": model}, "part", ["all"]),
            compute_permutation_importance(df, model),
            compute_partial_dependence(df, model),
        ]

    expected = build_results()
    monkeypatch.setattr(shipping, "MAX_INLINE_NODES", 10)
    actual = build_results()
    for actual_df, expected_df in zip(actual, expected):
        assert_same_rows(actual_df, expected_df)
    assert get_physical_plan(actual[0]).count(") ArrowEvalPython") == 1
    loader = shipping.distribute_models(df.sparkSession, [saved_models["forest_deep"]])
    assert len(cloudpickle.dumps(loader)) < 100_000


def test_scores_csv_folder_with_or_without_labels(
    spark, saved_models, saved_records, tmp_path
):
    reports = [make_report(), make_report(tmp="+0500,3"), make_report(dew=None)]
    files = {
        "a.csv": csv_bytes(reports),
        "b.csv": csv_bytes(reports, RAW_COLUMNS[::-1]),
    }
    input_dir = write_files(tmp_path / "in", files)
    for _ in range(2):
        result = score_folder(
            spark, saved_models["boosted_final"], input_dir, str(tmp_path / "out")
        )
    expected_prediction = brute_force.predict(
        saved_records["boosted_final"], brute_force.clean_row(make_report())
    )
    assert (result.n_lines, result.n_unusable) == (6, 2)
    assert_same_rows(
        result.predictions.select("file_name", LABEL, "prediction"),
        [
            {"file_name": name, LABEL: temperature, "prediction": expected_prediction}
            for name in files
            for temperature in (-3.1, None)
        ],
    )


def test_ranking_breaks_ties_by_model_name(weather_rows, saved_models):
    tied_models = dict.fromkeys(["b", "B", "a"], saved_models["linear_ridge"])
    ranked_df = rank_models(weather_rows, tied_models).select(
        "model_rank", "model_name", "best_in_family"
    )
    assert sorted(ranked_df.collect()) == [
        (1, "B", True),
        (2, "a", False),
        (3, "b", False),
    ]


def test_residual_sample_is_ten_percent_subset(spark, sample_dir):
    residuals_df = queries.residuals(spark, sample_dir).drop(LABEL)
    sample_df = queries.residual_sample(spark, sample_dir)
    count = residuals_df.count()
    assert sample_df.exceptAll(residuals_df).isEmpty()
    assert sample_df.count() == pytest.approx(count / 10, abs=math.sqrt(count))


def test_error_percentiles_approximate_exact_values(skewed_rows, saved_models):
    scored_df = score_with_each_model(skewed_rows, saved_models)
    pdf = scored_df.toPandas()
    percentiles = index_by(error_percentiles(scored_df), "model_name", "pct")
    assert len(percentiles) == 25
    for (name, percent), row in percentiles.items():
        errors = (pdf[LABEL] - pdf.prediction)[pdf.model_name == name].abs()
        assert row["n"] == 3_000 and (errors == row["abs_error"]).any()
        lower_rank = (errors < row["abs_error"]).mean()
        upper_rank = (errors <= row["abs_error"]).mean()
        assert lower_rank - 0.001 <= percent / 100 <= upper_rank + 0.001


def test_bootstrap_intervals_match_normal_approximation(skewed_rows, saved_models):
    pdf = score_with_each_model(skewed_rows, saved_models).toPandas()
    intervals = to_records(bootstrap_rmse(skewed_rows, saved_models))
    assert len(intervals) == 5
    for row in intervals:
        squared_errors = (pdf[LABEL] - pdf.prediction)[
            pdf.model_name == row["model_name"]
        ] ** 2
        rmse = math.sqrt(squared_errors.mean())
        std_error = squared_errors.std() / (2 * rmse * math.sqrt(3_000))
        assert (row["n"], row["rmse"]) == pytest.approx((3_000, rmse))
        assert row["rmse_low"] == pytest.approx(
            rmse - 1.96 * std_error, abs=0.7 * std_error
        )
        assert row["rmse_high"] == pytest.approx(
            rmse + 1.96 * std_error, abs=0.7 * std_error
        )
    assert_same_rows(
        bootstrap_rmse(skewed_rows.repartition(5), saved_models), intervals
    )


def test_permutation_rmse_approximates_all_pairs_rmse(skewed_rows, saved_models):
    model = saved_models["linear_ridge"]
    pdf = skewed_rows.toPandas()
    inputs = pdf[list(model.features)].to_numpy(float).T
    residuals = pdf[LABEL].to_numpy() - model.predict(inputs)
    importances = index_by(
        compute_permutation_importance(skewed_rows, model), "feature"
    )
    for name, slope, values in zip(model.features, model.slopes, inputs, strict=True):
        pairwise_residuals = np.subtract.outer(
            residuals + slope * values, slope * values
        )
        assert importances[name]["rmse_base"] == pytest.approx(
            np.mean(residuals**2) ** 0.5
        )
        assert importances[name]["rmse_shuffled"] == pytest.approx(
            np.mean(pairwise_residuals**2) ** 0.5, rel=0.04
        )
    assert importances["year"]["rmse_shuffled"] == importances["year"]["rmse_base"]


@pytest.mark.parametrize("name", ["boosted_final", "boosted_small"])
def test_partial_dependence_matches_brute_force_scoring(
    weather_rows, saved_models, name
):
    model = saved_models[name]
    inputs = weather_rows.toPandas()[list(model.features)].to_numpy(float).T
    curves = index_by(
        compute_partial_dependence(weather_rows, model), "feature", "grid_index"
    )
    assert len(curves) == 9 * len(model.features)
    for (feature, grid_index), row in curves.items():
        modified = inputs.copy()
        feature_index = model.features.index(feature)
        modified[feature_index] = value = (
            inputs[feature_index].min() + grid_index * np.ptp(inputs[feature_index]) / 8
        )
        assert row["feature_value"] == value
        assert row["mean_prediction"] == pytest.approx(model.predict(modified).mean())


def test_value_equal_to_threshold_goes_to_left_child(weather_rows):
    model = fit(weather_rows, Boosted(1, 1))
    (stump,) = model.trees
    feature = model.features[stump.feature[0]]
    at_threshold_df = weather_rows.withColumn(feature, lit(float(stump.threshold[0])))
    left_prediction = stump.prediction[stump.left_child[0]]
    assert with_predictions(at_threshold_df, [model]).first().predictions == [
        left_prediction
    ]
