"""Queries that create and validate train/test splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tabreg.config import Settings
from tabreg.operators import splitting
from tabreg.queries.sql_parts import (
    NON_EMPTY_MESSAGES_SQL,
    IS_TRAIN_SQL,
    VALID_SUBSCRIBERS_SQL,
    unpivot_sql,
)
from tabreg.queries.tables import (
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    ROLES,
    TARGET,
    deduplicate_non_empty_messages,
    read,
    read_valid_subscribers,
)
from tabreg.sources.storage import stored

log = logging.getLogger(__name__)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber to train or test (80/20) by ID hash, so assignments stay stable as the data changes."""
    return splitting.count_by_id_and_split(read_valid_subscribers(spark, data_dir), ID)


KEYED_SPLIT_SQL = f"""
    SELECT id, if({IS_TRAIN_SQL}, 'train', 'test') AS side, count(*) AS n_rows FROM ({VALID_SUBSCRIBERS_SQL}) GROUP BY id
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a seeded, row-level random split to the valid subscribers and log the train and test sizes."""
    split = splitting.split_rows(
        read_valid_subscribers(spark, data_dir), ID, Settings(split_mode="random")
    )
    assignments = stored(split.rows.select(ID, TARGET, split.side.alias("side")))
    log.info(
        "the samples have these numbers of rows: %s",
        splitting.TrainTestSplit(assignments, assignments.side).counts(),
    )
    return assignments


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's messages and subscribers in each subset of the keyed split."""
    return splitting.split_sizes(
        deduplicate_non_empty_messages(read(spark, data_dir, "bill_feed"), [ID]), ID
    )


SPLIT_SIZES_SQL = f"""
    WITH sided AS (
        SELECT *, CASE WHEN id IS NULL THEN 'rejected' WHEN {IS_TRAIN_SQL} THEN 'train' ELSE 'test' END AS side
        FROM ({NON_EMPTY_MESSAGES_SQL})
    )
    SELECT side, count(message_id) AS n_rows, count(DISTINCT id) AS n_ids
    FROM (SELECT unnest(['train', 'test', 'rejected']) AS side) LEFT JOIN sided USING (side) GROUP BY side
"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature across the training and test sets to check that the split is balanced."""
    return splitting.split_balance(
        splitting.split_rows(read_valid_subscribers(spark, data_dir), ID), ROLES
    )


SPLIT_BALANCE_SQL = f"""
    WITH sided AS (SELECT *, {IS_TRAIN_SQL} AS trains FROM ({VALID_SUBSCRIBERS_SQL}))
    SELECT column_name, NULL::TEXT AS column_value,
           avg(value) FILTER (WHERE trains) AS train_mean, avg(value) FILTER (WHERE NOT trains) AS test_mean
    FROM ({unpivot_sql("sided", [*NUMERIC_COLUMNS, TARGET], "value", "DOUBLE", "trains")}) GROUP BY column_name
    UNION ALL
    SELECT column_name, level,
           count(*) FILTER (WHERE trains) / (SELECT nullif(count(*), 0) FROM sided WHERE trains),
           count(*) FILTER (WHERE NOT trains) / (SELECT nullif(count(*), 0) FROM sided WHERE NOT trains)
    FROM ({unpivot_sql("sided", CATEGORICAL_COLUMNS, "level", "TEXT", "trains")}) GROUP BY column_name, level
"""
