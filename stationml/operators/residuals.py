"""Residual analysis of scored rows: a SQL view, samples for plotting and aggregate statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, stddev_samp

from stationml.functions.metrics import bias, residual
from stationml.operators.sampling import bernoulli_sample
from stationml.runtime import SEED
from stationml.schema import LABEL, REPORT_KEY


def with_residual(scored_df: DataFrame) -> DataFrame:
    """Add ``residual``, the observed minus the predicted temperature."""
    return scored_df.withColumn("residual", residual())


def create_residual_view(scored_df: DataFrame, view_name: str) -> None:
    """Create or replace a temporary SQL view of the residuals."""
    residuals_df = with_residual(scored_df).select(
        *REPORT_KEY, LABEL, "prediction", "residual"
    )
    residuals_df.createOrReplaceTempView(view_name)


def sample_residuals(
    scored_df: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of predictions and residuals for a residual plot."""
    residuals_df = with_residual(scored_df).select(
        *REPORT_KEY, "prediction", "residual"
    )
    return bernoulli_sample(residuals_df, fraction, seed)


def profile_residuals(scored_df: DataFrame, bin_width: int = 1) -> DataFrame:
    """Return the residual mean, standard deviation, min and max per predicted temperature bin."""
    return scored_df.groupBy(
        _bin_start(col("prediction"), bin_width).alias("bin_start")
    ).agg(
        count("*").alias("n"),
        bias(),
        stddev_samp(residual()).alias("stddev_residual"),
        F.min(residual()).alias("min_residual"),
        F.max(residual()).alias("max_residual"),
    )


def count_residual_cells(scored_df: DataFrame, bin_width: int = 1) -> DataFrame:
    """Count rows per prediction bin and residual bin, for plotting as a heat map.

    A 10% sample of billions of points is still too large to plot, and misses rare outliers.
    """
    return scored_df.groupBy(
        _bin_start(col("prediction"), bin_width).alias("prediction_start"),
        _bin_start(residual(), bin_width).alias("residual_start"),
    ).agg(count("*").alias("n"))


def _bin_start(value: Column, bin_width: int) -> Column:
    return floor(value / bin_width) * bin_width
