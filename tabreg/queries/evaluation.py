"""Evaluation metrics, error analysis and sensitivity experiments for bill predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.metrics import METRICS, REPORTED_DECIMALS
from tabreg.models.holdout import fit_glm
from tabreg.operators import evaluation
from tabreg.operators.cleaning import drop_invalid_rows
from tabreg.operators.profiling import DISTRIBUTION, PERCENTILES
from tabreg.operators.splitting import split_rows
from tabreg.plans import experiments
from tabreg.queries.sql_parts import (
    METRICS_SQL,
    SORTED_VALUES_SQL,
    IS_TRAIN_SQL,
    VALID_SUBSCRIBERS_SQL,
    percentile_sql,
    unpivot_sql,
)
from tabreg.queries.tables import (
    CATEGORICAL_COLUMNS,
    ID,
    ROLES,
    TARGET,
    deduplicate_messages,
    read,
    build_subscriber_holdout,
    read_valid_subscribers,
)

ESTIMATE_COLUMN_MAPPING = {TARGET: "label", "estimate": "prediction"}

_TEST_METRIC_COLUMNS = ("n_train", "n_test", "r2", "rmse", "mae")

SCORED_ESTIMATES_SQL = """
    SELECT estimator, made_at, if(usable, avgbill, NULL) AS label, if(usable, estimate, NULL) AS prediction
    FROM (SELECT DISTINCT *, isfinite(avgbill) AND isfinite(estimate) AS usable FROM bill_estimates)
"""


def _read_scored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read(spark, data_dir, "bill_estimates")
        .distinct()
        .withColumnsRenamed(ESTIMATE_COLUMN_MAPPING)
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R squared, MSE, RMSE and MAE for each bill estimator."""
    return evaluation.regression_metrics(
        _read_scored_estimates(spark, data_dir), ["estimator"], REPORTED_DECIMALS
    )


REGRESSION_METRICS_SQL = f"""
    SELECT estimator, n_scored, n_skipped, {", ".join(f"round({name}, 3) AS {name}" for name in METRICS)}
    FROM (
        SELECT estimator, count(label) AS n_scored, count(*) - count(label) AS n_skipped, {METRICS_SQL}
        FROM ({SCORED_ESTIMATES_SQL}) GROUP BY estimator
    )
"""


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each estimator's residuals to show the bias and tails that averages hide."""
    return evaluation.residual_profile(
        _read_scored_estimates(spark, data_dir), ["estimator"]
    )


RESIDUAL_PROFILE_SQL = f"""
    WITH sources AS (
        SELECT estimator, count(*) AS n_scored, min(value) AS min, avg(value) AS mean, max(value) AS max,
               {SORTED_VALUES_SQL} AS sorted
        FROM (SELECT estimator, label - prediction AS value FROM ({SCORED_ESTIMATES_SQL}) WHERE label IS NOT NULL)
        GROUP BY estimator
    )
    SELECT estimator, n_scored, {", ".join(DISTRIBUTION)} FROM (
        SELECT *, {", ".join(f"{percentile_sql('sorted', percent)} AS {name}" for name, percent in PERCENTILES.items())}
        FROM sources
    )
"""


def errors_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GLM's test error for each level of each categorical predictor."""
    holdout = build_subscriber_holdout(spark, data_dir)
    return evaluation.errors_by_level(
        holdout.score(
            fit_glm(holdout), [F.struct(*CATEGORICAL_COLUMNS).alias("levels")]
        )
    )


def largest_errors(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the ``limit`` test rows with the largest GLM prediction errors."""
    holdout = build_subscriber_holdout(spark, data_dir)
    return evaluation.largest_errors(holdout.score(fit_glm(holdout)), limit)


def level_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the mean training bill for each categorical level."""
    return evaluation.level_mean_baseline(
        split_rows(read_valid_subscribers(spark, data_dir), ID), ROLES
    )


LEVEL_MEAN_BASELINE_SQL = f"""
    WITH sided AS (SELECT *, avgbill AS label, {IS_TRAIN_SQL} AS trains FROM ({VALID_SUBSCRIBERS_SQL})),
    stacked AS (
        {unpivot_sql("sided", CATEGORICAL_COLUMNS, "level", "TEXT", "label, trains")}
        UNION ALL SELECT label, trains, '(none)', NULL FROM sided
    ),
    means AS (SELECT column_name, level, avg(label) AS level_mean FROM stacked WHERE trains GROUP BY ALL)
    SELECT column_name, n_test, n_fallback, r2, rmse, mae FROM (
        SELECT column_name, count(*) AS n_test, count(*) - count(level_mean) AS n_fallback, {METRICS_SQL}
        FROM (
            SELECT *, coalesce(level_mean, (SELECT avg(label) FROM sided WHERE trains)) AS prediction
            FROM stacked LEFT JOIN means USING (column_name, level) WHERE NOT trains
        ) GROUP BY column_name
    )
"""


def label_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bill amount and frequency rank as labels, using the same rows and model."""
    comparison_df = experiments.compare_label_modes(
        read_valid_subscribers(spark, data_dir), ROLES
    )
    return comparison_df.select("label_mode", "n_test", "r2", "rmse", "mae")


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model across regularization strengths, elastic-net ratios and standardization settings."""
    sweep_df = experiments.penalty_sweep(
        build_subscriber_holdout(spark, data_dir), (0.04, 0.4, 4.0), (0.0, 0.5, 0.8)
    )
    return sweep_df.select("reg_param", "elastic_net", "standardize", "rmse", "mae")


def predictor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's importance by refitting the GLM without it."""
    ablation_df = experiments.predictor_ablation(
        build_subscriber_holdout(spark, data_dir)
    )
    return ablation_df.select("column_name", "n_slots", "rmse", "mae", "full_rmse")


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the GLM with five-fold cross-validation, so each row is in exactly one test fold."""
    return experiments.cross_validate(
        read_valid_subscribers(spark, data_dir), ROLES
    ).select("fold", *_TEST_METRIC_COLUMNS)


def split_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GLM's test metrics across random seeds and training fractions."""
    subscribers_df = read_valid_subscribers(spark, data_dir)
    metrics_df = experiments.split_sensitivity(
        subscribers_df, ROLES, range(1234, 1239), (0.5, 0.8, 0.9)
    )
    return metrics_df.select("seed", "train_split", *_TEST_METRIC_COLUMNS)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the GLM with an expanding window: test on each month after training on all earlier bills."""
    messages_df = deduplicate_messages(
        read(spark, data_dir, "bill_feed"), ["billed_at", *ROLES.predictors, TARGET]
    )
    backtest_df = experiments.monthly_backtest(
        drop_invalid_rows(messages_df), ROLES, "billed_at"
    )
    return backtest_df.selectExpr("month AS bill_month", *_TEST_METRIC_COLUMNS)
