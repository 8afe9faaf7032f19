"""Model selection reports: cross-validation, holdout tuning, unseen stations and early stopping."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from stationml.functions.hashing import report_key, station_key
from stationml.models.growing import PinnedRows, boost_with_early_stopping
from stationml.models.settings import (
    DEFAULT_MODELS,
    SUMMARY_SCHEMA,
    Boosted,
    Settings,
    summary_values,
)
from stationml.operators.evaluation import rmse_by_iteration
from stationml.operators.fitting import SplitDataset, cached_parts
from stationml.operators.splitting import (
    FIT,
    FOLDS,
    TEST,
    TRAIN,
    VALIDATION,
    fold_names,
    holdout_assignment,
    get_training_set,
    with_split,
)
from stationml.operators.tuning import (
    HOLDOUT,
    cross_validation,
    tune_families,
    validate,
    winners,
)
from stationml.runtime import checkpoint, run_in_parallel, create_small_dataframe
from stationml.schema import LABEL


def compute_fold_scores(
    dataset: SplitDataset, candidates: Sequence[Settings], num_folds: int = FOLDS
) -> DataFrame:
    """Return each candidate's per-fold and mean RMSE, flagging the best in each model family.

    ``dataset`` must be split by `fold_assignment`. The result is empty if any fold is empty.
    """
    folds = fold_names(num_folds)
    fold_rmses = (
        validate(dataset, candidates, cross_validation(num_folds))
        if dataset.has(*folds)
        else {}
    )
    best_candidates = winners(fold_rmses).values()
    row_counts = [dataset.count(name) for name in folds]
    columns = [
        SUMMARY_SCHEMA,
        *(f"rmse_{name} double" for name in folds),
        "cv_rmse double",
        *(f"n_{name} bigint" for name in folds),
        "is_best boolean",
    ]
    rows = (
        (
            *summary_values(candidate),
            *rmses,
            fmean(rmses),
            *row_counts,
            candidate in best_candidates,
        )
        for candidate, rmses in fold_rmses.items()
    )
    return create_small_dataframe(dataset.spark, rows, ", ".join(columns))


def tune_on_holdout(df: DataFrame, candidates: Sequence[Settings]) -> DataFrame:
    """Tune each model family on one fit/validation split, then refit and evaluate on the test set.

    The result is empty if any of the three splits is empty.
    """
    parts = (FIT, VALIDATION, TEST)
    with cached_parts(with_split(df), holdout_assignment()) as dataset:
        results = (
            tune_families(dataset, candidates, HOLDOUT) if dataset.has(*parts) else []
        )
    row_counts = [dataset.count(part) for part in parts]
    return create_small_dataframe(
        df.sparkSession,
        (
            (*summary_values(result.settings), *result.scores, *row_counts)
            for result in results
        ),
        f"{SUMMARY_SCHEMA}, rmse_validation double, rmse_test double, r2_test double,"
        " n_fit bigint, n_validation bigint, n_test bigint",
    )


def compare_split_keys(
    df: DataFrame, candidates: Sequence[Settings] = DEFAULT_MODELS
) -> DataFrame:
    """Compare test scores between report-level and station-level splits.

    Splitting by report puts a station's adjacent hours in both the training and test sets. The
    difference in scores shows how much accuracy comes from having seen the station in training.
    """
    spark = df.sparkSession
    row_split_df = with_split(df, report_key()).withColumnRenamed("split", "row_split")
    both_splits_df = with_split(row_split_df, station_key())
    # Both splits share one cache. Where they differ, label a row with the split that trains on it.
    train_split_key = when(col("row_split") == TRAIN, "row").otherwise("station")
    part = when(col("row_split") == col("split"), col("split")).otherwise(
        train_split_key
    )
    opposite_keys = {"row": "station", "station": "row"}

    def evaluate_split(split_by: str) -> list[tuple]:
        train_parts = (TRAIN, split_by)
        test_parts = (TEST, opposite_keys[split_by])
        station_count = dataset.rows(*test_parts).select("station").distinct().count()
        row_counts = (dataset.count(*train_parts), dataset.count(*test_parts))

        def fit_and_score(settings: Settings) -> tuple:
            if not all(row_counts):
                return None, None
            return dataset.score([dataset.fit(settings, *train_parts)], *test_parts)[0]

        scores = zip(candidates, run_in_parallel(spark, fit_and_score, candidates))
        return [
            (split_by, settings.family, *row_counts, station_count, *metrics)
            for settings, metrics in scores
        ]

    with cached_parts(both_splits_df, part) as dataset:
        results = run_in_parallel(spark, evaluate_split, opposite_keys)
    return create_small_dataframe(
        spark,
        (row for scores in results for row in scores),
        "split_by string, family string, n_train bigint, n_test bigint, n_test_stations bigint,"
        " rmse_test double, r2_test double",
    )


def compute_early_stopping_curve(
    df: DataFrame, settings: Boosted = Boosted(num_trees=200)
) -> DataFrame:
    """Train boosted trees until validation error stops improving; return one row per retained tree.

    The result is empty if the fit or validation split is empty.
    """
    parts, models = (FIT, VALIDATION), {}
    with cached_parts(get_training_set(df), holdout_assignment()) as dataset:
        if dataset.has(*parts):
            is_validation = col("part") == VALIDATION
            train_df = dataset.rows(*parts).select(LABEL, *settings.features, "part")
            with PinnedRows.of(train_df, dataset.count(*parts)) as binned_data:
                models[settings.family] = boost_with_early_stopping(
                    binned_data, is_validation, settings
                )
        curve_df = checkpoint(
            rmse_by_iteration(dataset.rows(*parts), models, "part", parts)
        )
    count_cols = {
        f"n_{part}": lit(dataset.count(part)).cast("bigint") for part in parts
    }
    return curve_df.drop("model_name").withColumns(count_cols)
