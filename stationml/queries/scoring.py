"""Scoring, evaluation and explanation queries for saved models. No models are trained here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from stationml.models.mllib import to_pipeline
from stationml.models.records import MODEL_SCHEMA
from stationml.models.settings import Boosted
from stationml.operators import evaluation, explanation
from stationml.operators.cleaning import get_unlabelled_rows
from stationml.operators.residuals import (
    count_residual_cells,
    create_residual_view,
    profile_residuals,
    sample_residuals,
)
from stationml.operators.scoring import score_with_each_model, with_prediction
from stationml.operators.splitting import TEST, TRAIN, with_split
from stationml.plans.serving import evaluate_saved_models, score_folder
from stationml.queries import dataset
from stationml.runtime import create_small_dataframe, create_work_folder
from stationml.schema import LABEL, REPORT_KEY
from stationml.sources.model_store import load_pipeline, save_pipeline
from stationml.sources.reports import read_metrics, write_metrics


def _score_test_rows_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_each_model(
        dataset.load_test_rows(spark, data_dir), dataset.saved_models(spark, data_dir)
    )


def _score_test_rows_with_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model = dataset.load_saved_model(spark, data_dir, dataset.LINEAR_BASELINE)
    return with_prediction(dataset.load_test_rows(spark, data_dir), model)


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every clean report with each valid saved model."""
    scored_df = score_with_each_model(
        dataset.clean_rows(spark, data_dir), dataset.saved_models(spark, data_dir)
    )
    return scored_df.select("model_name", *REPORT_KEY, LABEL, "prediction")


def mllib_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active model as an MLlib pipeline and use it to score every clean report."""
    clean_df = dataset.clean_rows(spark, data_dir)
    model = dataset.load_saved_model(spark, data_dir)
    if model is None:
        scored_df = with_prediction(clean_df, None)
    else:
        folder = create_work_folder(spark, "mllib-model")
        save_pipeline(spark, to_pipeline(spark, model), folder)
        scored_df = load_pipeline(spark, folder).transform(clean_df)
    return scored_df.select(*REPORT_KEY, LABEL, "prediction")


def score_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid rows of the uploaded CSV files with the active model and save the results."""
    model = dataset.load_saved_model(spark, data_dir)
    if model is None:
        schema = (
            "file_name string, station string, observed_at timestamp_ntz,"
            " temperature double, prediction double"
        )
        return create_small_dataframe(spark, [], schema)
    csv_folder = dataset.create_csv_folder(spark, data_dir)
    return score_folder(
        spark, model, csv_folder, create_work_folder(spark, "predictions")
    ).predictions


def estimate_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the temperature for reports with valid features but a missing or invalid label."""
    unlabelled_df = get_unlabelled_rows(dataset.observations(spark, data_dir))
    scored_df = with_prediction(
        unlabelled_df, dataset.load_saved_model(spark, data_dir)
    )
    return scored_df.select(*REPORT_KEY, "tmp", "reason", "prediction")


def reevaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's RMSE and R-squared on the test set."""
    models = dataset.saved_models(spark, data_dir, dataset.MODEL_IN_USE)
    return evaluate_saved_models(dataset.observations(spark, data_dir), models)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by RMSE on the same test set."""
    test_df = dataset.load_test_rows(spark, data_dir)
    return evaluation.rank_models(test_df, dataset.saved_models(spark, data_dir))


def metrics_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each saved model's params and test metrics as JSON and read back one row per param."""
    models = dataset.saved_models(spark, data_dir)
    folder = create_work_folder(spark, "metrics")
    metrics = evaluation.evaluate_models(
        dataset.load_test_rows(spark, data_dir), models
    ).collect()
    records = [(name, models[name].params, rmse, r2) for name, _, rmse, r2 in metrics]
    write_metrics(spark, records, folder)
    exploded_params = explode("best_params").alias("param_name", "param_value")
    return read_metrics(spark, folder).select(
        "model", exploded_params, "selection", "rmse_test", "r2_test", "data_split"
    )


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ridge model's test residuals, registered as SQL view ``lr_residuals``."""
    create_residual_view(
        _score_test_rows_with_linear_model(spark, data_dir), "lr_residuals"
    )
    return spark.sql(
        "SELECT station, observed_at, temperature, prediction, residual FROM lr_residuals"
    )


def residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the saved ridge model's test residuals for plotting."""
    return sample_residuals(_score_test_rows_with_linear_model(spark, data_dir))


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved ridge model's residual statistics per one-degree prediction bin."""
    return profile_residuals(_score_test_rows_with_linear_model(spark, data_dir))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows per one-degree (prediction, residual) bin for the saved ridge model."""
    return count_residual_cells(_score_test_rows_with_linear_model(spark, data_dir))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test RMSE per iteration for each saved boosted model."""
    models = dataset.saved_models(spark, data_dir)
    boosted_models = {
        name: model for name, model in models.items() if model.family == Boosted.family
    }
    split_df = with_split(dataset.clean_rows(spark, data_dir))
    return evaluation.rmse_by_iteration(
        split_df, boosted_models, "split", (TRAIN, TEST)
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's test error overall and by month, hour and latitude band."""
    return evaluation.accuracy_by_segment(
        _score_test_rows_with_all_models(spark, data_dir)
    )


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stations where the active model has the highest RMSE.

    High error can indicate a faulty sensor or a climate that the model does not capture.
    """
    clean_df = dataset.clean_rows(spark, data_dir)
    model = dataset.load_saved_model(spark, data_dir)
    return evaluation.rank_stations_by_error(with_prediction(clean_df, model))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each saved model's absolute error on the test set."""
    return evaluation.error_percentiles(
        _score_test_rows_with_all_models(spark, data_dir)
    )


def rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each saved model's test RMSE."""
    test_df = dataset.load_test_rows(spark, data_dir)
    return evaluation.bootstrap_rmse(test_df, dataset.saved_models(spark, data_dir))


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved tree model by gain-based importance."""
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(
        dataset.table_path(data_dir, "saved_models")
    )
    return explanation.compute_feature_importances(
        explanation.filter_valid_models(models_df)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in the active model's test error when each feature is permuted."""
    test_df = dataset.load_test_rows(spark, data_dir)
    return explanation.compute_permutation_importance(
        test_df, dataset.load_saved_model(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active model's mean prediction as a function of each feature."""
    test_df = dataset.load_test_rows(spark, data_dir)
    return explanation.compute_partial_dependence(
        test_df, dataset.load_saved_model(spark, data_dir)
    )
