"""Experiments that each fit many linear models from a single pass over the clean rows."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from stationml.batches import Batches, summarise_partitions
from stationml.functions.times import format_year_month
from stationml.models.linear import fit_linear, objective
from stationml.models.moments import Moments
from stationml.models.settings import Linear
from stationml.operators.moments import (
    collect_partials,
    merge_sorted_partials,
    compute_moments_by_key,
    compute_moments,
    compute_partial_moments,
)
from stationml.operators.splitting import TEST, TRAIN, TRAIN_BUCKETS, with_split
from stationml.runtime import checkpoint, create_small_dataframe
from stationml.schema import FEATURES, VARIABLES


def compute_regularization_path(
    df: DataFrame, candidates: Sequence[Linear]
) -> DataFrame:
    """Return the coefficients, intercept and final objective value per regularization setting."""
    moments = compute_moments(df)
    results = []
    for settings in candidates if moments.n else ():
        model = fit_linear(moments, settings)
        objective_value = objective(model, moments, settings)
        results += [
            (*astuple(settings), feature, coefficient, model.intercept, objective_value)
            for feature, coefficient in zip(model.features, model.coefficients)
        ]
    return create_small_dataframe(
        df.sparkSession,
        results,
        "reg_param double, elastic_net_param double, feature string, coefficient double,"
        " intercept double, objective double",
    )


def run_feature_ablation(df: DataFrame, settings: Linear = Linear()) -> DataFrame:
    """Return test RMSE with all features and with each one dropped; empty if either split is."""
    split_moments = compute_moments_by_key(with_split(df), "split")
    train = split_moments[TRAIN]
    test = split_moments[TEST]
    results = []
    if train.n and test.n:
        rmse_full = fit_linear(train, settings).rmse(test)
        for dropped in FEATURES:
            model = fit_linear(
                train, settings, [name for name in FEATURES if name != dropped]
            )
            results.append((dropped, test.n, rmse_full, model.rmse(test)))
    schema = (
        "dropped_feature string, n_test bigint, rmse_full double, rmse_without double"
    )
    return create_small_dataframe(df.sparkSession, results, schema)


def compute_learning_curve(
    df: DataFrame,
    percents: Sequence[int] = (5, 10, 25, 50, 100),
    settings: Linear = Linear(),
) -> DataFrame:
    """Return training and test RMSE for models fitted on nested samples of the training set."""
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 1 and 100, not {percents}")
    # Label each training row with the smallest sample that contains it.
    sizes = sorted(set(percents))
    bucket = col("bucket")
    slice_labels = [
        when(bucket * 100 < TRAIN_BUCKETS * size, str(size)) for size in sizes
    ]
    sliced_df = with_split(df).withColumn("slice", coalesce(*slice_labels, "split"))
    slice_moments = compute_moments_by_key(sliced_df, "slice")
    sample_moments, results = Moments.empty(), []
    for size in sizes:
        sample_moments += slice_moments[str(size)]
        rmses = (None, None)
        if sample_moments.n:
            model = fit_linear(sample_moments, settings)
            rmses = (model.rmse(sample_moments), model.rmse(slice_moments[TEST]))
        results.append((size, sample_moments.n, *rmses))
    schema = "train_percent int, n_train bigint, rmse_train double, rmse_test double"
    return create_small_dataframe(df.sparkSession, results, schema)


def backtest_by_month(df: DataFrame, settings: Linear = Linear()) -> DataFrame:
    """Evaluate each month with a model fitted on all previous months (expanding window)."""
    monthly_moments = compute_moments_by_key(
        df.withColumn("period", format_year_month(col("observed_at"))), "period"
    )
    train, results = Moments.empty(), []
    for month, test in sorted(monthly_moments.items()):
        if train.n:
            model = fit_linear(train, settings)
            results.append((month, train.n, test.n, model.rmse(test), model.r2(test)))
        train += test
    schema = "test_month string, n_train bigint, n_test bigint, rmse double, r2 double"
    return create_small_dataframe(df.sparkSession, results, schema)


def compare_station_models(
    df: DataFrame, min_rows: int = 50, settings: Linear = Linear()
) -> DataFrame:
    """Compare each station's local model with the global model on that station's test rows.

    Only partial moments are shuffled, about two per station and task, so even a skewed station with
    a third of all rows is aggregated map-side. Stations with fewer than ``min_rows`` training rows
    are skipped.
    """
    key_cols = ["station", "split"]
    sorted_df = (
        with_split(df).select(*key_cols, *VARIABLES).sortWithinPartitions("station")
    )
    partials_df = checkpoint(compute_partial_moments(sorted_df, key_cols))
    global_moments = collect_partials(
        partials_df.filter(col("split") == TRAIN).select("moments")
    )[()]
    global_model = fit_linear(global_moments, settings) if global_moments.n else None

    def evaluate_stations(batches: Batches) -> Iterator[tuple]:
        for station, totals in groupby(
            merge_sorted_partials(batches), lambda total: total[0][0]
        ):
            split_moments = defaultdict(
                Moments.empty, ((split, moments) for (_, split), moments in totals)
            )
            train = split_moments[TRAIN]
            test = split_moments[TEST]
            if train.n >= max(min_rows, 1):
                local_model = fit_linear(train, settings)
                yield station, train.n, test.n, local_model.rmse(
                    test
                ), global_model.rmse(test)

    return summarise_partitions(
        partials_df.repartition("station").sortWithinPartitions(*key_cols),
        evaluate_stations,
        "station string, n_train bigint, n_test bigint, rmse_local double, rmse_global double",
    )
