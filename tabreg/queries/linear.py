"""Elastic-net and generalized linear model (GLM) jobs for predicting the average bill."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.config import Settings
from tabreg.errors import EmptySideError
from tabreg.models.comparison import GLM, LINEAR, assess
from tabreg.models.holdout import Holdout, fit_glm, fit_linear
from tabreg.models.linear import LinearModel
from tabreg.models.many_levels import fit_many_levels
from tabreg.models.per_group import fit_glm_per_group
from tabreg.operators.cleaning import drop_invalid_rows
from tabreg.operators.evaluation import regression_metrics
from tabreg.operators.roles import assign_roles
from tabreg.operators.splitting import split_rows
from tabreg.queries.loading import extract_csv_archive
from tabreg.queries.tables import (
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    ROLES,
    TARGET,
    deduplicate_messages,
    read,
    build_subscriber_holdout,
)
from tabreg.sources.files import load_table
from tabreg.sources.storage import stored

log = logging.getLogger(__name__)

DEALER_NUMERIC_COLUMNS = ("usage.gb", "label", "auto_pay")
DEALER_CATEGORICAL_COLUMNS = ("Tariff Name", "features")


def linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net model on the subscribers table and report its test metrics."""
    return assess(LINEAR, build_subscriber_holdout(spark, data_dir)).report(spark)


def glm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the GLM on the subscribers table and report its test metrics."""
    return assess(GLM, build_subscriber_holdout(spark, data_dir)).report(spark)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic-net coefficients by column and level."""
    return fit_linear(build_subscriber_holdout(spark, data_dir)).coefficients(spark)


def glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GLM coefficients by column and level."""
    return fit_glm(build_subscriber_holdout(spark, data_dir)).coefficients(spark)


def linear_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic-net prediction for every test row."""
    holdout = build_subscriber_holdout(spark, data_dir)
    return holdout.score(fit_linear(holdout))


def glm_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GLM prediction for every test row."""
    holdout = build_subscriber_holdout(spark, data_dir)
    return holdout.score(fit_glm(holdout))


def wide_linear_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run elastic-net feature selection on the wide, partly collinear usage panel.

    A table this wide may have no complete training rows. In that case, log a warning and select no features.
    """
    panel_df = read(spark, data_dir, "usage_panel")
    holdout = Holdout.of(panel_df, assign_roles(panel_df.schema, ID, TARGET))
    try:
        model = fit_linear(holdout, Settings(max_iter=10_000))
    except EmptySideError:
        log.warning("there are no training rows, so all weights are 0")
        model = LinearModel.from_slots(holdout.encoding, {}, 0.0)
    return model.coefficients(spark).withColumn("selected", F.col("weight") != 0)


def csv_chosen_predictors_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the GLM on five selected predictors from the dealer CSV files and return its coefficients."""
    dealer_df = load_table(
        spark, extract_csv_archive(spark, data_dir, "dealer_csv"), "csv"
    )
    roles = assign_roles(
        dealer_df.schema,
        ID,
        TARGET,
        DEALER_NUMERIC_COLUMNS + DEALER_CATEGORICAL_COLUMNS,
        categorical=DEALER_CATEGORICAL_COLUMNS,
    )
    return fit_glm(Holdout.of(dealer_df, roles)).coefficients(spark)


def many_level_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the GLM on the bill feed, with a coefficient for each of thousands of cell sites."""
    roles = replace(ROLES, categorical=("cell_site", *CATEGORICAL_COLUMNS))
    messages_df = drop_invalid_rows(
        deduplicate_messages(read(spark, data_dir, "bill_feed"), roles.columns)
    )
    split = split_rows(stored(messages_df.drop("message_id")), ID)
    model = fit_many_levels(split, roles, "cell_site")
    metrics_df = regression_metrics(
        model.score(split.test, [F.col(TARGET).alias("label")])
    )
    return metrics_df.selectExpr(
        f"{model.n_slots} AS n_slots",
        f"{model.n_train}L AS n_train",
        "n_scored AS n_test",
        "rmse",
        "mae",
    )


def account_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate GLM per account. Accounts range in size from single households to large resellers."""
    messages_df = deduplicate_messages(
        read(spark, data_dir, "bill_feed"), ["account_id", *NUMERIC_COLUMNS, TARGET]
    )
    return fit_glm_per_group(
        drop_invalid_rows(messages_df), "account_id", NUMERIC_COLUMNS, TARGET
    )
