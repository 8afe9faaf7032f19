"""Tests for parameter grids, cross-validation and holdout model selection."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from stationml.models.growing import build_pipeline
from stationml.models.settings import Boosted, Forest, Linear, grid
from stationml.operators.evaluation import evaluate_models
from stationml.operators.fitting import SplitDataset, fit
from stationml.operators.splitting import (
    TEST,
    fold,
    fold_assignment,
    get_test_set,
    get_training_set,
    with_split,
)
from stationml.operators.validation import (
    compare_split_keys,
    compute_fold_scores,
    tune_on_holdout,
)
from stationml.schema import LABEL
from tests.comparing import index_by


def make_cv_folds(df, num_folds=2):
    return SplitDataset(with_split(df).withColumn("part", fold_assignment(num_folds)))


def fit_and_compute_rmse(settings, train_df, eval_df):
    return evaluate_models(eval_df, {"model": fit(train_df, settings)}).first().rmse


def test_grid_varies_last_parameter_fastest():
    candidates = grid(Forest, num_trees=[1, 2], max_depth=[3, 4])
    assert candidates == (Forest(1, 3), Forest(1, 4), Forest(2, 3), Forest(2, 4))


@pytest.mark.parametrize(
    ("folds", "param", "candidates"),
    [
        (3, "regParam", [Linear(0.01), Linear(5.0)]),
        (2, "maxIter", [Boosted(1, 2), Boosted(3, 2)]),
    ],
)
def test_fold_scores_match_mllib_cross_validator(
    weather_rows, folds, param, candidates
):
    pipeline = build_pipeline(candidates[0])
    param_values = [candidate.params()[param] for candidate in candidates]
    grid_builder = ParamGridBuilder().addGrid(
        pipeline.getStages()[-1].getParam(param), param_values
    )
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid_builder.build(),
        evaluator=RegressionEvaluator(labelCol=LABEL),
        numFolds=folds,
        foldCol="fold",
    )
    expected = validator.fit(
        get_training_set(weather_rows).withColumn("fold", fold(folds))
    ).avgMetrics
    scores = compute_fold_scores(
        make_cv_folds(weather_rows, folds), candidates, folds
    ).collect()
    assert [score.cv_rmse for score in scores] == pytest.approx(expected)
    assert [score.is_best for score in scores] == [
        rmse == min(expected) for rmse in expected
    ]


def test_forest_candidate_scores_match_independent_fits(weather_rows):
    candidates = grid(Forest, num_trees=[20, 22], max_depth=[1, 2])
    fold_0_df, fold_1_df = (
        get_training_set(weather_rows).filter(fold() == fold_id) for fold_id in (0, 1)
    )
    scores = compute_fold_scores(make_cv_folds(weather_rows), candidates).collect()
    expected = [
        fit_and_compute_rmse(candidate, fold_1_df, fold_0_df)
        for candidate in candidates
    ]
    assert [score.rmse_fold_0 for score in scores] == pytest.approx(expected)


def test_fitting_on_test_set_is_rejected(weather_rows):
    with pytest.raises(ValueError, match="test rows"):
        make_cv_folds(weather_rows).fit(Linear(), TEST)


def test_holdout_selection_matches_manual_fit(weather_rows):
    candidates = [Linear(50.0), Linear(0.01), Boosted(1, 3), Boosted(2, 3)]
    best_by_family = index_by(tune_on_holdout(weather_rows, candidates), "family")
    train_df = get_training_set(weather_rows)
    test_df = get_test_set(weather_rows)
    fit_df = train_df.filter("bucket < 5250")
    validation_df = train_df.filter("bucket >= 5250")
    assert (
        best_by_family["linear"]["reg_param"],
        best_by_family["linear"]["num_trees"],
    ) == (0.01, None)
    for settings in candidates[1::2]:
        row = best_by_family[settings.family]
        assert row["rmse_validation"] == pytest.approx(
            fit_and_compute_rmse(settings, fit_df, validation_df)
        )
        assert row["rmse_test"] == pytest.approx(
            fit_and_compute_rmse(settings, train_df, test_df)
        )
    split_sizes = [row["n_fit"], row["n_validation"], row["n_test"]]
    assert split_sizes == [fit_df.count(), validation_df.count(), test_df.count()]


def test_compare_split_keys_scores_row_and_station_splits(weather_rows):
    scores = index_by(
        compare_split_keys(weather_rows, [Linear(), Boosted(2, 4)]),
        "split_by",
        "family",
    )
    assert len(scores) == 4
    assert all(row["n_train"] + row["n_test"] == 900 for row in scores.values())
    by_row = scores["row", "linear"]
    by_station = scores["station", "boosted"]
    expected = fit_and_compute_rmse(
        Linear(), get_training_set(weather_rows), get_test_set(weather_rows)
    )
    assert (by_row["n_test_stations"], by_row["rmse_test"]) == pytest.approx(
        (8, expected)
    )
    assert 0 < by_station["n_test_stations"] < 8 and by_station["r2_test"] > 0.7
