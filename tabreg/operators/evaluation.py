"""Evaluate regression predictions. A *scored* DataFrame has the double columns ``label`` and ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.columns import as_level, as_number, column, unpivot
from tabreg.functions.metrics import metric_columns
from tabreg.functions.validity import all_valid
from tabreg.operators.cleaning import drop_invalid_rows
from tabreg.operators.levels import LEVEL, look_up
from tabreg.operators.profiling import (
    DISTRIBUTION,
    add_missing_column_stats,
    profile_groups,
)
from tabreg.operators.roles import Roles
from tabreg.operators.splitting import TrainTestSplit
from tabreg.sources.storage import checkpoint_table

NO_PREDICTOR = "(none)"

_EVALUATION_COLUMNS = ("label", "prediction")


def regression_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), decimals: int | None = None
) -> DataFrame:
    """Compute ``r2``, ``mse``, ``rmse`` and ``mae`` per group in a single aggregation.

    ``n_scored`` counts rows with a finite label and prediction. All other rows are counted in
    ``n_skipped`` and excluded from the metrics. Supports streaming DataFrames.
    """
    is_valid = all_valid(scored_df, _EVALUATION_COLUMNS)
    masked_df = scored_df.select(
        *map(column, by),
        *[
            F.when(is_valid, as_number(name)).alias(name)
            for name in _EVALUATION_COLUMNS
        ],
    )
    return masked_df.groupBy(*map(column, by)).agg(
        F.count("label").alias("n_scored"),
        F.count_if(F.col("label").isNull()).alias("n_skipped"),
        *metric_columns(decimals=decimals),
    )


def residual_profile(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the range, mean and exact percentiles of ``label - prediction`` per group, where both are finite."""
    residuals_df = drop_invalid_rows(scored_df, _EVALUATION_COLUMNS).select(
        *map(column, by), F.expr("label - prediction AS _residual")
    )
    profile_df = profile_groups(residuals_df, by, ["_residual"])
    return profile_df.select(
        *map(column, by), F.col("n_values").alias("n_scored"), *DISTRIBUTION
    )


def errors_by_level(scored_df: DataFrame) -> DataFrame:
    """Compute the mean label, mean prediction and error metrics per level of each ``levels`` struct field."""
    fields = {
        name: F.col("levels")[name].cast("string")
        for name in scored_df.schema["levels"].dataType.names
    }
    metrics_df = (
        unpivot(scored_df, fields, "column_value", "string", keep=_EVALUATION_COLUMNS)
        .groupBy(*LEVEL)
        .agg(
            F.count("*").alias("n_test"),
            F.avg("label").alias("label_mean"),
            F.avg("prediction").alias("prediction_mean"),
            *metric_columns(),
        )
    )
    return metrics_df.drop("r2", "mse")


def largest_errors(scored_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows ranked by absolute error, breaking ties by ascending ``id``, then ``label``."""
    sort_keys = F.desc("abs_error"), "id", "label"
    top_errors_df = (
        scored_df.withColumn("abs_error", F.expr("abs(label - prediction)"))
        .orderBy(*sort_keys)
        .limit(n)
    )
    return top_errors_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("error_rank"), "*"
    )


def level_mean_baseline(split: TrainTestSplit, roles: Roles) -> DataFrame:
    """Evaluate a baseline for each categorical column that predicts the mean training label per level.

    Levels unseen in training fall back to the global training mean, and ``n_fallback`` counts
    the affected test rows. The ``(none)`` baseline always predicts the global mean.
    """
    level_exprs = {
        NO_PREDICTOR: F.lit(""),
        **{name: as_level(name) for name in roles.categorical},
    }
    label_cols = [as_number(roles.target).alias("label")]
    train_df, test_df = (
        unpivot(df, level_exprs, "column_value", "string", label_cols)
        for df in (split.train, split.test)
    )

    means_df = checkpoint_table(
        train_df.groupBy(*LEVEL).agg(
            F.count("*").alias("n_rows"), F.avg("label").alias("level_mean")
        )
    )
    is_global = F.col("column_name") == NO_PREDICTOR
    global_mean = means_df.filter(is_global).agg(F.max("level_mean")).first()[0]
    scored_df = look_up(test_df, means_df, LEVEL).withColumn(
        "prediction", F.coalesce("level_mean", F.lit(global_mean))
    )
    metrics_df = scored_df.groupBy("column_name").agg(
        F.count("*").alias("n_test"),
        F.count_if(is_global | F.col("level_mean").isNull()).alias("n_fallback"),
        *metric_columns(),
    )
    return add_missing_column_stats(metrics_df, list(level_exprs)).drop("mse")
