"""Model error metrics: overall, by segment, by station, by quantile and by iteration.

Rows are scored within their partitions and aggregated with a map-side combine, so even a heavily
skewed station or segment shuffles only one partial aggregate per task.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_multiply,
    when,
)

from stationml.batches import Batches, summarise_partitions, to_matrix
from stationml.functions.metrics import accuracy_metrics, bias, residual, rmse
from stationml.functions.rows import stack_rows
from stationml.models.records import Model
from stationml.models.shipping import distribute_models
from stationml.models.trees import TreeModel
from stationml.operators.sampling import generate_poisson_counts, with_random_draw
from stationml.operators.scoring import with_predictions
from stationml.runtime import SEED, create_small_dataframe
from stationml.schema import LABEL, VARIABLES

# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 5_000


def evaluate_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute each model's ``n``, ``rmse`` and ``r2`` on the same input, even if it is empty."""
    return _aggregate_model_metrics(df, models).select(inline("scores")).drop("family")


def rank_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Rank models by RMSE, breaking ties by name, and flag the best in each family."""
    keyed_by_rmse = transform(
        "scores", lambda score: struct(score["rmse"], score.alias("score"))
    )
    ranked_df = _aggregate_model_metrics(df, models).select(
        sort_array(keyed_by_rmse)["score"].alias("ranked")
    )
    rank = col("pos") + 1
    return ranked_df.select("ranked", posexplode("ranked")).select(
        "col.*",
        rank.alias("model_rank"),
        (array_position("ranked.family", col("col.family")) == rank).alias(
            "best_in_family"
        ),
    )


def _aggregate_model_metrics(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute every model's metrics in one pass, as a single row with a ``scores`` array."""
    scores = (
        struct(
            lit(name), lit(model.family), *accuracy_metrics(col("predictions")[index])
        )
        for index, (name, model) in enumerate(models.items())
    )
    scores_array = array(*scores).cast(
        "array<struct<model_name string, family string, n bigint, rmse double, r2 double>>"
    )
    scored_df = with_predictions(df.select(*VARIABLES), list(models.values()))
    return scored_df.agg(scores_array.alias("scores"))


def accuracy_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute each model's accuracy by month, by hour, by 10-degree latitude band and overall."""
    dimensions = {
        "month": col("month"),
        "hour": col("hour"),
        "latitude": try_multiply(floor(col("latitude") / 10), lit(10)),
        "all": lit(0),
    }
    segments = stack_rows(
        {"dimension": name, "segment": value.cast("bigint")}
        for name, value in dimensions.items()
    )
    return (
        scored_df.select("model_name", segments, LABEL, "prediction")
        .groupBy("model_name", "dimension", "segment")
        .agg(*accuracy_metrics(), bias())
    )


def accuracy_by_day(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy and bias for each observation date."""
    obs_day = col("observed_at").cast("date").alias("obs_day")
    return scored_df.groupBy(obs_day).agg(*accuracy_metrics(), bias())


def rank_stations_by_error(
    scored_df: DataFrame, top_n: int = 20, min_rows: int = 30
) -> DataFrame:
    """Return the ``top_n`` stations by descending RMSE among those with at least ``min_rows``."""
    sort_order = (desc("rmse"), "station")
    metrics_df = scored_df.groupBy("station").agg(
        count("*").alias("n"),
        rmse().alias("rmse"),
        bias(),
        F.max(F.abs(residual())).alias("max_abs_residual"),
    )
    # Each task keeps only its local top N, so the window receives at most ``top_n`` rows.
    worst_df = metrics_df.filter(col("n") >= min_rows).orderBy(*sort_order).limit(top_n)
    rank = row_number().over(Window.orderBy(*sort_order))
    return worst_df.select(
        "station", rank.alias("station_rank"), *metrics_df.columns[1:]
    )


def error_percentiles(
    scored_df: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each model's absolute error using mergeable sketches."""
    quantiles = [percentile / 100 for percentile in percentiles]
    quantiles_df = scored_df.groupBy("model_name").agg(
        percentile_approx(F.abs(residual()), quantiles, _PERCENTILE_ACCURACY).alias(
            "errors"
        ),
        count("*").alias("n"),
    )
    error_by_pct = map_from_arrays(lit(list(percentiles)), "errors")
    return quantiles_df.select(
        "model_name", explode(error_by_pct).alias("pct", "abs_error"), "n"
    )


def rmse_by_iteration(
    df: DataFrame,
    models: Mapping[str, TreeModel],
    split_col: str,
    splits: Sequence[str],
) -> DataFrame:
    """Compute each boosted model's RMSE after every iteration, traversing each tree only once.

    The result has an ``rmse_<split>`` column for each ``split_col`` value listed in ``splits``.
    """
    load_models = distribute_models(df.sparkSession, list(models.values()))
    tree_counts = {name: len(model.trees) for name, model in models.items()}

    def sum_squared_errors(batches: Batches) -> Iterator[tuple]:
        counts = dict.fromkeys(splits, 0)
        sums = {
            key: np.zeros(tree_counts[key[0]]) for key in product(tree_counts, splits)
        }
        loaded_models = dict(zip(tree_counts, load_models()))
        for batch in batches:
            for split in splits:
                split_batch = batch.filter(pc.equal(batch[split_col], split))
                counts[split] += split_batch.num_rows
                for name, model in loaded_models.items():
                    values = to_matrix(split_batch, (LABEL, *model.features))
                    staged_preds = model.predict_by_iteration(values[1:])
                    sums[name, split] += [
                        np.square(values[0] - preds).sum() for preds in staged_preds
                    ]
        for (name, split), totals in sums.items():
            for iteration, sse in enumerate(totals, start=1):
                yield name, iteration, split, counts[split], sse

    # Empty input may run no tasks, so add zero-valued rows to give every iteration an output row.
    schema = "model_name string, iteration int, part string, n bigint, squares double"
    iteration_keys = (
        (name, index + 1)
        for name, num_trees in tree_counts.items()
        for index in range(num_trees)
    )
    zeros_df = create_small_dataframe(
        df.sparkSession, ((*key, splits[0], 0, 0.0) for key in iteration_keys), schema
    )
    partials_df = summarise_partitions(
        df.select(split_col, *VARIABLES), sum_squared_errors, schema
    ).union(zeros_df)
    by_split = partials_df.groupBy("model_name", "iteration").pivot(
        "part", list(splits)
    )
    curves_df = by_split.agg(sqrt(try_divide(F.sum("squares"), F.sum("n"))))
    return curves_df.withColumnsRenamed({split: f"rmse_{split}" for split in splits})


def bootstrap_rmse(
    df: DataFrame,
    models: Mapping[str, Model],
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's RMSE with a percentile bootstrap confidence interval.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, independently of
    other rows. All models share the same resamples, and a single pass aggregates them all.
    """
    model_names = list(models)
    randomised_df = with_random_draw(df.select(*VARIABLES), seed)
    errors_df = with_predictions(randomised_df, list(models.values())).select(
        "draw",
        transform("predictions", lambda prediction: residual(prediction)).alias(
            "errors"
        ),
    )

    def sum_resampled_errors(batches: Batches) -> Iterator[tuple]:
        # Resample 0 is the original, unweighted data.
        counts = np.zeros(num_resamples + 1)
        sums = np.zeros((num_resamples + 1, len(model_names)))
        for batch in batches:
            weights = np.ones((batch.num_rows, num_resamples + 1))
            weights[:, 1:] = generate_poisson_counts(
                batch["draw"].to_numpy(), num_resamples
            )
            squared_errors = (
                batch["errors"]
                .flatten()
                .to_numpy()
                .reshape(len(weights), len(model_names))
                ** 2
            )
            counts += weights.sum(axis=0)
            sums += weights.T @ squared_errors
        for resample in np.flatnonzero(counts):
            for name, sse in zip(model_names, sums[resample]):
                yield name, resample, int(counts[resample]), sse

    partials_df = summarise_partitions(
        errors_df,
        sum_resampled_errors,
        "model_name string, resample bigint, n bigint, squares double",
    )
    resamples_df = partials_df.groupBy("model_name", "resample").agg(
        F.sum("n").alias("n"), sqrt(F.sum("squares") / F.sum("n")).alias("rmse")
    )
    is_original = col("resample") == 0
    tail_prob = (1 - confidence) / 2
    resampled_rmse = when(~is_original, col("rmse"))
    return resamples_df.groupBy("model_name").agg(
        *(F.max(when(is_original, col(name))).alias(name) for name in ("n", "rmse")),
        F.percentile(resampled_rmse, tail_prob).alias("rmse_low"),
        F.percentile(resampled_rmse, 1 - tail_prob).alias("rmse_high"),
    )
