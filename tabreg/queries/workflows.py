"""End-to-end workflows that compare the four regression models for the average bill."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabreg.config import RunConfig, Settings
from tabreg.models.comparison import compare_models, leaderboard
from tabreg.models.holdout import Holdout
from tabreg.operators.cleaning import drop_invalid_rows
from tabreg.operators.model_tables import encode_rows
from tabreg.plans.stored_runs import validate_settings, run_configurations
from tabreg.plans.workflow import Workflow, run_workflow
from tabreg.queries.loading import extract_csv_archive
from tabreg.queries.tables import (
    BILLING_IMPORT_SCHEMA,
    ID,
    ROLES,
    TARGET,
    deduplicate_messages,
    read,
    table_path,
    read_valid_subscribers,
)
from tabreg.sources.storage import stored, make_unique_path

QUICK_RUN_SETTINGS = Settings(n_trees=20, max_iter=10, max_depth=5)


def _build_billing_workflow(
    spark: SparkSession, data_dir: str, settings: Settings, label_mode: str
) -> Workflow:
    """Configure and run the workflow on the billing CSV exports.

    Types are inferred, but checked against the expected schema so that a malformed value in one
    export cannot turn a numeric column into a categorical one.
    """
    config = RunConfig(
        source_path=extract_csv_archive(spark, data_dir, "billing_csv"),
        id_column=ID,
        target_column=TARGET,
        settings=settings,
        label_mode=label_mode,
        on_invalid="skip",
        source_schema=BILLING_IMPORT_SCHEMA,
        check_schema=True,
    )
    return run_workflow(spark, config)


def regression_workflow(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the full workflow on the billing CSV files and return the leaderboard of the four models."""
    return _build_billing_workflow(spark, data_dir, settings, "value").leaderboard


def regression_workflow_ranked_label(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the full workflow with models that predict a bill's frequency rank instead of its amount."""
    workflow = _build_billing_workflow(spark, data_dir, settings, "rank")
    leaderboard_df = workflow.leaderboard
    n_labels = F.lit(workflow.label_ranks.count()).cast("bigint").alias("n_labels")
    return leaderboard_df.select(
        *leaderboard_df.columns[:2], n_labels, *leaderboard_df.columns[2:]
    )


def random_split_workflow(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the full workflow with a row-level random split.

    Return each row with its split assignment and the four models' test predictions.
    """
    workflow = _build_billing_workflow(
        spark, data_dir, replace(settings, split_mode="random"), "value"
    )
    prediction_columns = [f"{name}_prediction" for name in workflow.models]
    return workflow.predictions.select(
        *StructType.fromDDL(BILLING_IMPORT_SCHEMA).names, "side", *prediction_columns
    )


def supplied_tables_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Train the four models on encoded subscriber rows and evaluate them on encoded feed messages."""
    messages = deduplicate_messages(
        read(spark, data_dir, "bill_feed"), ROLES.columns
    ).drop("message_id")
    test_df = drop_invalid_rows(messages, [*ROLES.predictors, TARGET]).withColumn(
        "trains", F.lit(False)
    )
    combined_df = stored(
        read_valid_subscribers(spark, data_dir)
        .withColumn("trains", F.lit(True))
        .unionByName(test_df)
    )
    encoded_df = stored(encode_rows(combined_df, ROLES, keep=["trains"]))

    holdout = Holdout.of_encoded(
        encoded_df.filter("trains"), encoded_df.filter("NOT trains")
    )
    leaderboard_df = leaderboard(
        spark, [evaluation.summary for evaluation in compare_models(holdout, settings)]
    )
    return leaderboard_df.select(
        *leaderboard_df.columns[:2],
        F.lit(len(holdout.roles.continuous)).alias("n_slots"),
        *leaderboard_df.columns[2:],
    )


def workflow_resume(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK_RUN_SETTINGS
) -> DataFrame:
    """Stop a workflow after its first model, resume it, and report which run computed each stage."""
    config = RunConfig(
        table_path(data_dir, "subscribers"),
        "parquet",
        ID,
        TARGET,
        settings,
        on_invalid="skip",
    )
    folder = make_unique_path(spark, "workflow")
    run_workflow(spark, config, folder, stop_after="linear")
    return run_workflow(spark, config, folder).progress


def settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored run configurations before any cluster time is spent on them."""
    return validate_settings(read(spark, data_dir, "run_settings")).select(
        "run_id", "is_valid", "faults"
    )


SETTINGS_CHECK_SQL = """
    SELECT run_id, faults = '' AS is_valid, faults FROM (
        SELECT run_id, concat_ws(',',
            if(train_split > 0 AND train_split < 1, NULL, 'train_split'),
            if(random_state IS NOT NULL, NULL, 'random_state'),
            if(max_iter >= 1, NULL, 'max_iter'),
            if(max_depth BETWEEN 0 AND 30, NULL, 'max_depth'),
            if(max_bins >= 2, NULL, 'max_bins'),
            if(n_trees >= 1, NULL, 'n_trees'),
            if(fit_intercept IS NOT NULL, NULL, 'fit_intercept'),
            if(standardize IS NOT NULL, NULL, 'standardize'),
            if(elastic_net BETWEEN 0 AND 1, NULL, 'elastic_net'),
            if(reg_param >= 0 AND isfinite(reg_param), NULL, 'reg_param')
        ) AS faults
        FROM run_settings
    )
"""


def configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four models on the subscribers once per valid stored configuration; log the invalid ones."""
    subscribers = stored(read_valid_subscribers(spark, data_dir))
    return run_configurations(
        subscribers, ROLES, read(spark, data_dir, "run_settings")
    ).summaries.drop("minutes")
