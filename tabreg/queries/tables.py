"""Schemas, column definitions and shared readers for the billing tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.models.holdout import Holdout
from tabreg.operators.cleaning import drop_empty_rows, select_modelling_rows
from tabreg.operators.incremental import Load, find_changed_loads
from tabreg.operators.roles import Roles
from tabreg.operators.splitting import split_rows

ID = "id"
TARGET = "avgbill"
CATEGORICAL_COLUMNS = ("tariff", "territory", "contract_term", "pay_method", "device")
NUMERIC_COLUMNS = (
    "tenure_months",
    "line_count",
    "support_calls",
    "voice_minutes",
    "data_gb",
    "roaming_mb",
    "discount_pct",
)
ROLES = Roles(ID, TARGET, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)

_PREDICTOR_SCHEMA = (
    "tariff string, territory string, tenure_months int, contract_term string, line_count int, pay_method string, "
    "device string, support_calls int, voice_minutes double, data_gb double, roaming_mb double, discount_pct double"
)
SUBSCRIBER_SCHEMA = f"id bigint, {_PREDICTOR_SCHEMA}, avgbill double"
BILLING_IMPORT_SCHEMA = f"id bigint, {_PREDICTOR_SCHEMA}, rating string, avgbill double"
BILLING_DECLARED_SCHEMA = f"id bigint, {_PREDICTOR_SCHEMA}, rating int, AvgBill double"
OBSERVATION_SCHEMA = (
    f"billed_at timestamp_ntz, account_id bigint, cell_site string, {SUBSCRIBER_SCHEMA}"
)
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {OBSERVATION_SCHEMA}"
ESTIMATE_SCHEMA = "id bigint, estimator string, made_at timestamp_ntz, estimate double, avgbill double"

# Payload columns of a feed message, excluding delivery metadata.
OBSERVATION_COLUMNS = tuple(
    field.split()[0] for field in OBSERVATION_SCHEMA.split(", ")
)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_valid_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct subscriber rows that contain no null, NaN or infinite values."""
    subscribers = read(spark, data_dir, "subscribers")
    return select_modelling_rows(subscribers, subscribers.columns)


def build_subscriber_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Build an 80/20 train/test holdout from the valid subscribers, split by ID."""
    return Holdout(split_rows(read_valid_subscribers(spark, data_dir), ID), ROLES)


def deduplicate_messages(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``message_id`` and ``columns``, and drop duplicate messages.

    Redeliveries are exact duplicates, so only the columns that a job needs have to be shuffled.
    """
    return feed.select("message_id", *columns).distinct()


def deduplicate_non_empty_messages(
    feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop messages with an empty payload, then apply ``deduplicate_messages``."""
    return deduplicate_messages(drop_empty_rows(feed, OBSERVATION_COLUMNS), columns)


def get_pending_quarterly_loads(
    feed: DataFrame, columns: Sequence[str], merged_fingerprints: Collection[str]
) -> list[Load]:
    """Return one load per ``received_at`` quarter, skipping those already in ``merged_fingerprints``.

    Each load contains ``message_id``, ``received_at`` and ``columns``.
    """
    messages = feed.select("message_id", "received_at", *columns)
    return find_changed_loads(
        messages,
        F.expr("concat(year(received_at), '-Q', quarter(received_at))"),
        merged_fingerprints,
    )
