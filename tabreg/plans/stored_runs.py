"""Validation and execution of run configurations stored in a table."""

from __future__ import annotations

import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabreg.config import SETTING_VALIDATORS, Settings
from tabreg.functions.columns import names_where, create_local_dataframe
from tabreg.functions.validity import is_invalid
from tabreg.models.comparison import LEARNERS, SUMMARY_SCHEMA, Summary, compare_models
from tabreg.models.holdout import Holdout
from tabreg.operators.roles import Roles, resolve_column_name
from tabreg.operators.splitting import split_rows
from tabreg.session import run_concurrently

log = logging.getLogger(__name__)

_MAX_CONCURRENT_RUNS = 3


def validate_settings(configs_df: DataFrame) -> DataFrame:
    """Add ``faults`` (the names of missing or out-of-range settings) and ``is_valid`` columns."""
    validators = {
        resolve_column_name(configs_df.schema, name): rule
        for name, rule in SETTING_VALIDATORS.items()
    }
    invalid_conditions = {
        field.name: is_invalid(field)
        | ~F.lit(validators[field.name](F.col(field.name)))
        for field in configs_df.schema
        if field.name in validators
    }
    validated_df = configs_df.withColumn(
        "faults", F.array_join(names_where(invalid_conditions), ",")
    )
    return validated_df.withColumn("is_valid", F.col("faults") == "")


@dataclass(frozen=True)
class RunResults:
    """A summary per ``run_id`` and model, and the validation failures (``faults``) of rejected configurations."""

    summaries: DataFrame
    rejected: DataFrame


def run_configurations(
    df: DataFrame, roles: Roles, configs_df: DataFrame
) -> RunResults:
    """Compare the four models once per valid configuration. ``df`` must contain only valid rows.

    Invalid configurations are skipped, and those with an empty train or test split get null metrics;
    neither stops the other runs. Each configuration launches its own jobs, with limited concurrency.
    """
    spark = df.sparkSession

    def run_config(config: Row) -> list[tuple]:
        if not config.is_valid:
            log.warning(
                "run %s is skipped; its faulty settings are %s",
                config.run_id,
                config.faults,
            )
            return []
        settings = Settings(**{name: config[name] for name in SETTING_VALIDATORS})
        holdout = Holdout(split_rows(df, roles.id, settings), roles)
        if holdout.n_train and holdout.n_test:
            summaries = [
                assessment.summary for assessment in compare_models(holdout, settings)
            ]
        else:
            summaries = [
                Summary(learner.title, holdout.n_train, holdout.n_test)
                for learner in LEARNERS
            ]
        return [(config.run_id, *summary) for summary in summaries]

    validated_df = validate_settings(configs_df).select(
        "run_id", "is_valid", "faults", *SETTING_VALIDATORS
    )
    results = run_concurrently(
        spark, run_config, validated_df.toLocalIterator(), _MAX_CONCURRENT_RUNS
    )
    return RunResults(
        summaries=create_local_dataframe(
            spark, itertools.chain(*results), f"run_id bigint, {SUMMARY_SCHEMA}"
        ),
        rejected=validated_df.filter("NOT is_valid").select("run_id", "faults"),
    )
