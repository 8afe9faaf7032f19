"""Model lifecycle jobs: training, batch scoring, re-evaluation and promotion."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stationml.models.records import Model
from stationml.models.settings import Boosted, Forest, Settings
from stationml.operators.cleaning import clean
from stationml.operators.evaluation import evaluate_models
from stationml.operators.fitting import BinnedDataCache, fit
from stationml.operators.scoring import with_prediction
from stationml.operators.splitting import get_test_set, get_training_set
from stationml.runtime import cached, create_small_dataframe
from stationml.schema import FEATURES, LABEL, REPORT_KEY, VARIABLES
from stationml.sources.csv_folder import read_csv_folder
from stationml.sources.model_store import ModelRegistry, save_model
from stationml.sources.outputs import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchScoringResult:
    """The written predictions, with counts of total and unusable input lines."""

    predictions: DataFrame
    n_lines: int
    n_unusable: int


def fit_and_save(
    reports: DataFrame,
    settings: Forest | Boosted,
    folder: str,
    binned_cache: BinnedDataCache | None = None,
) -> Model | None:
    """Fit and save a tree ensemble on the training split of raw reports; return None if empty.

    Only the features in ``settings`` are required during cleaning; the others may be missing.
    """
    model = fit(
        get_training_set(clean(reports, features=settings.features)),
        settings,
        binned_cache,
    )
    if model:
        save_model(reports.sparkSession, model, folder)
    return model


def score_folder(
    spark: SparkSession,
    model: Model,
    input_path: str,
    output_folder: str,
    features: Sequence[str] = FEATURES,
) -> BatchScoringResult:
    """Write a prediction for every valid CSV line, overwriting any existing output table.

    The input is a folder, a glob pattern or a single file. A line needs valid values for
    ``features`` and the model's features, but no temperature label. Pass ``model.features`` to
    score as many lines as possible. Input lines are counted in the same pass.
    """
    input_metrics = Observation()
    reports = read_csv_folder(spark, input_path).observe(
        input_metrics, count("*").alias("n")
    )
    required_features = [*features, *model.features]
    valid_df = clean(
        reports, ["file_name"], require_label=False, features=required_features
    )
    scored_df = with_prediction(valid_df, model)
    predictions_df = scored_df.select("file_name", *REPORT_KEY, LABEL, "prediction")
    written_df = write_table(predictions_df, output_folder, "estimates")
    n_lines = input_metrics.get["n"]
    n_unusable = n_lines - written_df.count()
    if n_unusable:
        logger.warning(
            "%d of %d lines in %s were unusable", n_unusable, n_lines, input_path
        )
    return BatchScoringResult(written_df, n_lines, n_unusable)


def evaluate_saved_models(reports: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Preprocess raw reports as for training and evaluate saved models on the test set."""
    return evaluate_models(get_test_set(clean(reports)), models)


def cached_for_retraining(
    historical_df: DataFrame,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the training data across `promote_if_better` calls."""
    return cached(_select_training_variables(historical_df))


def _select_training_variables(rows: DataFrame) -> DataFrame:
    return get_training_set(rows).select(*VARIABLES)


def promote_if_better(
    historical_df: DataFrame,
    new_df: DataFrame,
    registry: ModelRegistry,
    settings: Settings = Boosted(),
) -> DataFrame:
    """Retrain on historical and new clean rows, and publish the model if it beats the current one.

    Both models are evaluated on the test split of the new rows, which is never used for training.
    The candidate must have a strictly lower RMSE, unless the registry is empty. Returns one row
    per available model (``candidate`` and ``current``).
    """
    train_df = _select_training_variables(historical_df).union(
        _select_training_variables(new_df)
    )
    models_by_role = {
        "current": registry.load() if registry.version() else None,
        "candidate": fit(train_df, settings),
    }
    available_models = {role: model for role, model in models_by_role.items() if model}
    metrics = evaluate_models(get_test_set(new_df), available_models).collect()
    rmse_by_role = {row.model_name: row.rmse for row in metrics}
    # The current model is listed first, so it is retained on a tie or an empty test set.
    best_role = min(
        available_models, key=lambda role: rmse_by_role[role] or 0.0, default=None
    )
    if best_role == "candidate":
        registry.publish(
            available_models[best_role], settings.family, {"rmse": rmse_by_role}
        )
    return create_small_dataframe(
        train_df.sparkSession,
        ((role, n, rmse, role == best_role) for role, n, rmse, _ in metrics),
        "model_role string, n bigint, rmse double, in_use boolean",
    )
