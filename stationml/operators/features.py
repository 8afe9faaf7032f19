"""Feature vector assembly, scaling and summary statistics."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    raise_error,
    stddev_samp,
    struct,
    when,
)

from stationml.functions.rows import stack_rows
from stationml.operators.moments import compute_moments
from stationml.runtime import create_small_dataframe
from stationml.schema import FEATURES, VARIABLES, require_columns

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def checked_feature(name: str) -> Column:
    """Cast a feature to double. Fail the job on null or NaN, which cleaning should have removed."""
    value = col(name).cast("double")
    error = raise_error(f"feature {name} is null or NaN")
    return when(value.isNull() | value.isNaN(), error).otherwise(value)


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add ``features``, an array of the twelve features in model order."""
    require_columns(df, FEATURES)
    return df.withColumn("features", array(*map(checked_feature, FEATURES)))


def describe_features(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each feature.

    The standard deviation is exactly 0 if the feature is constant or there are fewer than two rows.
    """

    def build_summary(index: int, name: str) -> Column:
        value = col(name).cast("double")
        min_value, max_value = F.min(value), F.max(value)
        return struct(
            lit(name).alias("feature"),
            lit(index).alias("feature_index"),
            count("*").alias("n"),
            avg(value).alias("mean_value"),
            when(min_value < max_value, stddev_samp(value))
            .otherwise(0.0)
            .alias("std_value"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )

    summaries = array(
        *(build_summary(index, name) for index, name in enumerate(FEATURES))
    )
    return df.agg(summaries.alias("summaries")).select(inline("summaries"))


def with_scaled_features(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``scaled_features``: each feature divided by its standard deviation in ``train_df``.

    Features are not centred. A feature that is constant in ``train_df`` is scaled to 0.
    """
    stddevs = dict(describe_features(train_df).select("feature", "std_value").collect())
    scaled_cols = (
        col(name).cast("double") / stddevs[name] if stddevs[name] else lit(0.0)
        for name in FEATURES
    )
    return df.withColumn("scaled_features", array(*scaled_cols))


def compute_correlations(df: DataFrame) -> DataFrame:
    """Return pairwise Pearson correlations of the 13 variables; null if either is constant."""
    moments = compute_moments(df)
    covariance = moments.covariance()

    def compute_correlation(a: int, b: int) -> float | None:
        stddev_product = np.sqrt(covariance[a, a] * covariance[b, b])
        return (
            np.clip(covariance[a, b] / stddev_product, -1, 1)
            if stddev_product
            else None
        )

    return create_small_dataframe(
        df.sparkSession,
        (
            (VARIABLES[a], VARIABLES[b], moments.n, compute_correlation(a, b))
            for a, b in combinations(range(len(VARIABLES)), 2)
        ),
        "column_a string, column_b string, n bigint, correlation double",
    )


def compute_bin_edges(df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Return approximate equal-frequency bin edges for each feature."""
    probabilities = lit([index / num_bins for index in range(1, num_bins)])
    edges = (
        percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(name)
        for name in FEATURES
    )
    edges_by_feature = stack_rows(
        {"feature": name, "cuts": col(name).cast("array<double>")} for name in FEATURES
    )
    return (
        df.agg(count("*").alias("n"), *edges)
        .select("n", edges_by_feature)
        .select("feature", posexplode("cuts").alias("position", "cut_value"), "n")
        .select("feature", (col("position") + 1).alias("cut_index"), "cut_value", "n")
    )
