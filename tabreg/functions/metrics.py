"""Regression metrics as aggregate expressions, so they can all be computed in a single pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("r2", "mse", "rmse", "mae")
REPORTED_DECIMALS = 3


def mean_squared_error(label: Column, prediction: Column) -> Column:
    """Return the mean squared error (MSE)."""
    error = label - prediction
    return F.avg(error * error)


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Return the mean absolute error (MAE)."""
    return F.avg(F.abs(label - prediction))


def r_squared(label: Column, prediction: Column) -> Column:
    """Return the coefficient of determination (R^2), or null if the label is constant.

    Constant labels are detected by comparing min and max, as their computed variance may not be exactly 0.
    """
    unexplained_fraction = F.try_divide(
        mean_squared_error(label, prediction), F.var_pop(label)
    )
    return F.when(F.min(label) < F.max(label), 1 - unexplained_fraction)


def metric_columns(
    label_column: str = "label",
    prediction_column: str = "prediction",
    decimals: int | None = None,
) -> list[Column]:
    """Return ``r2``, ``mse``, ``rmse`` and ``mae`` aggregates, rounding the final values if ``decimals`` is set."""
    inputs = F.col(label_column), F.col(prediction_column)
    mse = mean_squared_error(*inputs)
    metrics = r_squared(*inputs), mse, F.sqrt(mse), mean_absolute_error(*inputs)
    if decimals is not None:
        metrics = [F.round(metric, decimals) for metric in metrics]
    return [metric.alias(name) for name, metric in zip(METRICS, metrics)]
