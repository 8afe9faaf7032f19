"""Queries that fit individual models on the training set and run linear model experiments."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit

from stationml.functions.rows import stack_rows
from stationml.models.growing import build_pipeline
from stationml.models.records import Model, build_model_table
from stationml.models.settings import (
    DEFAULT_MODELS,
    LINEAR_GRID,
    Boosted,
    Forest,
    Linear,
    Settings,
)
from stationml.operators import studies
from stationml.operators.cleaning import all_of, clean
from stationml.operators.explanation import coefficients, compute_feature_importances
from stationml.operators.fitting import BinnedDataCache, cached_parts, fit
from stationml.operators.scoring import (
    score_with_each_model,
    with_prediction,
    with_predictions,
)
from stationml.operators.splitting import (
    TRAIN,
    cached_splits,
    get_test_set,
    get_training_set,
)
from stationml.operators.validation import compute_early_stopping_curve
from stationml.plans.serving import fit_and_save
from stationml.queries import dataset
from stationml.runtime import cached, checkpoint, run_in_parallel, create_work_folder
from stationml.schema import FEATURES, LABEL, REPORT_KEY, VARIABLES
from stationml.sources.model_store import (
    load_model,
    load_pipeline,
    save_model,
    save_pipeline,
)
from stationml.sources.reports import write_coefficients, write_importances


def _fit_and_predict(df: DataFrame, settings: Settings) -> DataFrame:
    scored_df = with_prediction(get_test_set(df), fit(get_training_set(df), settings))
    return scored_df.select(*REPORT_KEY, LABEL, "prediction")


def _fit_and_predict_cached(df: DataFrame, settings: Forest | Boosted) -> DataFrame:
    with cached_splits(df):
        return checkpoint(_fit_and_predict(df, settings))


def _fit_and_rank_features(
    train_df: DataFrame, settings: Forest | Boosted
) -> DataFrame:
    spark = train_df.sparkSession
    model = fit(train_df, settings)
    importances_df = compute_feature_importances(
        build_model_table(spark, {settings.family: model} if model else {})
    )
    report_df = checkpoint(importances_df.drop("model_name"))
    write_importances(
        report_df, create_work_folder(spark, f"{settings.family}-importances")
    )
    return report_df


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on scaled features and return its test set predictions."""
    return _fit_and_predict(dataset.clean_rows(spark, data_dir), Linear())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 50 trees of depth 10 and return its test set predictions."""
    return _fit_and_predict_cached(dataset.clean_rows(spark, data_dir), Forest())


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 gradient-boosted trees of depth 5 and return their test set predictions."""
    return _fit_and_predict_cached(dataset.clean_rows(spark, data_dir), Boosted())


def coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients, in degrees per standard deviation, and write them as CSV."""
    report_df = coefficients(
        spark, fit(dataset.load_training_rows(spark, data_dir), Linear())
    )
    write_coefficients(report_df, create_work_folder(spark, "linear-coefficients"))
    return report_df


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest, write its feature importances as CSV and return them."""
    return _fit_and_rank_features(dataset.load_training_rows(spark, data_dir), Forest())


def boosting_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees, write their feature importances as CSV and return them."""
    return _fit_and_rank_features(
        dataset.load_training_rows(spark, data_dir), Boosted()
    )


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation RMSE per boosting iteration, up to early stopping."""
    return compute_early_stopping_curve(dataset.clean_rows(spark, data_dir))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with one model per family, before and after a save/load round trip."""
    clean_df = dataset.clean_rows(spark, data_dir)
    folder = create_work_folder(spark, "models")
    with cached_splits(clean_df), cached_parts(
        get_training_set(clean_df), col("split")
    ) as training_data:
        test_df = checkpoint(get_test_set(clean_df))

        def fit_and_reload(settings: Settings) -> tuple[Model, Model]:
            model = training_data.fit(settings, TRAIN)
            save_model(spark, model, f"{folder}/{settings.family}")
            return model, load_model(spark, f"{folder}/{settings.family}")

        model_pairs = (
            run_in_parallel(spark, fit_and_reload, DEFAULT_MODELS)
            if training_data.has(TRAIN)
            else []
        )
    predictions_by_family = stack_rows(
        {
            "family": settings.family,
            "prediction_fitted": get("predictions", 2 * index),
            "prediction_loaded": get("predictions", 2 * index + 1),
        }
        for index, settings in enumerate(DEFAULT_MODELS)
    )
    models = [model for pair in model_pairs for model in pair]
    scored_df = with_predictions(test_df.filter(lit(bool(model_pairs))), models)
    return scored_df.select("*", predictions_by_family).select(
        "family", *REPORT_KEY, LABEL, "prediction_fitted", "prediction_loaded"
    )


def feature_subset_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload tree models without pressure or ceiling height, and score the test set.

    ``recovered`` flags reports that lack an excluded feature, which only these models can score.
    """
    excluded_features = ("sea_level_pressure", "sky_condition_height")
    features = tuple(name for name in FEATURES if name not in excluded_features)
    reports_df = dataset.observations(spark, data_dir)
    folder = create_work_folder(spark, "subset-models")
    clean_df = clean(reports_df, features=features)
    binned_cache = BinnedDataCache()

    def fit_and_reload(settings: Forest | Boosted) -> Model | None:
        model_folder = f"{folder}/{settings.family}"
        return fit_and_save(
            reports_df, settings, model_folder, binned_cache
        ) and load_model(spark, model_folder)

    candidates = (Forest(features=features), Boosted(features=features))
    with cached_splits(clean_df), closing(binned_cache):
        test_df = checkpoint(get_test_set(clean_df))
        loaded_models = run_in_parallel(spark, fit_and_reload, candidates)
    scored_df = score_with_each_model(
        test_df, {model.family: model for model in loaded_models if model}
    )
    is_recovered = ~all_of(map(isnotnull, excluded_features))
    family = col("model_name").alias("family")
    return scored_df.select(
        family, *REPORT_KEY, LABEL, is_recovered.alias("recovered"), "prediction"
    )


def mllib_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload an MLlib pipeline (assembler, scaler, ridge), and score the test set."""
    clean_df = dataset.clean_rows(spark, data_dir)
    folder = create_work_folder(spark, "mllib-model")
    with cached(get_training_set(clean_df).select(*VARIABLES)) as train_df:
        if train_df.isEmpty():
            scored_df = with_prediction(clean_df, None)
        else:
            save_pipeline(spark, build_pipeline(Linear()).fit(train_df), folder)
            scored_df = load_pipeline(spark, folder).transform(get_test_set(clean_df))
    return scored_df.select(*REPORT_KEY, LABEL, "prediction")


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path under ridge, elastic net and lasso penalties."""
    return studies.compute_regularization_path(
        dataset.load_training_rows(spark, data_dir), LINEAR_GRID
    )


def station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-station linear models with the global model on each station's test rows."""
    return studies.compare_station_models(dataset.clean_rows(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, refitting it at the start of every month."""
    return studies.backtest_by_month(dataset.clean_rows(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's test error when it is refitted without each feature in turn."""
    return studies.run_feature_ablation(dataset.clean_rows(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's error when it is fitted on 5% to 100% of the training set."""
    return studies.compute_learning_curve(dataset.clean_rows(spark, data_dir))
