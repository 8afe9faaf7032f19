"""Regression metrics for a prediction column, usable in batch and streaming aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    sqrt,
    try_divide,
    try_subtract,
    var_pop,
    when,
)

from stationml.schema import LABEL


def residual(prediction: Column | str = "prediction") -> Column:
    """Return observed minus predicted temperature; positive when the model underpredicts."""
    return try_subtract(LABEL, prediction)


def mean_squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the mean squared error, or null for empty input."""
    return avg(residual(prediction) * residual(prediction))


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the root mean squared error, or null for empty input."""
    return sqrt(mean_squared_error(prediction))


def r2(prediction: Column | str = "prediction") -> Column:
    """Return the coefficient of determination, or null if the label is constant."""
    # Floating-point error can give constant values a tiny variance, so compare min and max.
    label_varies = F.min(LABEL) < F.max(LABEL)
    return when(
        label_varies, 1 - try_divide(mean_squared_error(prediction), var_pop(LABEL))
    )


def accuracy_metrics(prediction: Column | str = "prediction") -> list[Column]:
    """Return the ``n``, ``rmse`` and ``r2`` aggregates."""
    return [
        count("*").alias("n"),
        rmse(prediction).alias("rmse"),
        r2(prediction).alias("r2"),
    ]


def bias(prediction: Column | str = "prediction") -> Column:
    """Return the ``mean_residual`` aggregate."""
    return avg(residual(prediction)).alias("mean_residual")
