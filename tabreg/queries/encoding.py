"""Categorical encoding and model input queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import levels, model_tables
from tabreg.operators.cleaning import drop_invalid_rows, select_modelling_rows
from tabreg.operators.roles import Roles, assign_roles, find_empty_predictors
from tabreg.queries.sql_parts import MESSAGES_SQL, VALID_SUBSCRIBERS_SQL, unpivot_sql
from tabreg.queries.tables import (
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    ROLES,
    TARGET,
    deduplicate_messages,
    read,
    read_valid_subscribers,
)
from tabreg.sources.storage import stored

log = logging.getLogger(__name__)

FEED_CATEGORICAL_COLUMNS = ("cell_site", *CATEGORICAL_COLUMNS)
FEED_CODE_COLUMNS = ("cell_site", "account_id")

# Expects a ``stacked`` table with ``column_name`` and ``column_value`` columns.
_UNPIVOTED_INDEX_SQL = """
    SELECT column_name, column_value, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) - 1)::INT AS level_index,
           (count(*) OVER (PARTITION BY column_name) - 1)::INT AS width
    FROM stacked WHERE column_value IS NOT NULL GROUP BY column_name, column_value
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of each categorical column in the bill feed by descending frequency."""
    messages = deduplicate_messages(
        read(spark, data_dir, "bill_feed"), FEED_CATEGORICAL_COLUMNS
    )
    return levels.index_levels(messages, FEED_CATEGORICAL_COLUMNS).drop("n_levels")


CATEGORY_INDEX_SQL = f"""
    WITH messages AS ({MESSAGES_SQL}), stacked AS ({unpivot_sql("messages", FEED_CATEGORICAL_COLUMNS, "column_value", "TEXT")})
    SELECT * EXCLUDE (width) FROM ({_UNPIVOTED_INDEX_SQL})
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each message's cell site and account ID, whose cardinality is too high for an in-memory vocabulary."""
    return levels.one_hot(
        deduplicate_messages(read(spark, data_dir, "bill_feed"), FEED_CODE_COLUMNS),
        FEED_CODE_COLUMNS,
        ["message_id"],
    )


ONE_HOT_SQL = f"""
    WITH messages AS ({MESSAGES_SQL}),
    stacked AS ({unpivot_sql("messages", FEED_CODE_COLUMNS, "column_value", "TEXT", "message_id")})
    SELECT message_id, column_name, width, nullif(level_index, width) AS hot_slot
    FROM stacked JOIN ({_UNPIVOTED_INDEX_SQL}) USING (column_name, column_value)
"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct bill amount to its frequency rank, used as the label in ``rank`` mode."""
    return levels.rank_labels(
        read_valid_subscribers(spark, data_dir), TARGET
    ).withColumnRenamed("value", TARGET)


# DuckDB and Spark cast amounts in the range [0.001, 10^7) to identical strings.
LABEL_INDEX_SQL = f"""
    SELECT avgbill, count(*) AS n_rows, (row_number() OVER (ORDER BY count(*) DESC, avgbill::TEXT) - 1)::DOUBLE AS label
    FROM (SELECT if(avgbill = 0, 0, avgbill) AS avgbill FROM ({VALID_SUBSCRIBERS_SQL})) GROUP BY avgbill
"""


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``rank`` mode label and original bill amount for each modelling row."""
    subscribers = stored(read_valid_subscribers(spark, data_dir).select(ID, TARGET))
    return levels.with_ranked_target(
        subscribers.withColumn("label", F.col(TARGET)),
        "label",
        levels.rank_labels(subscribers, TARGET),
    )


RANKED_LABELS_SQL = f"""
    SELECT id, avgbill, label FROM ({VALID_SUBSCRIBERS_SQL}) JOIN ({LABEL_INDEX_SQL}) USING (avgbill)
"""


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each slot of the usage panel's feature vector to its source column and level."""
    panel = read(spark, data_dir, "usage_panel")
    roles = assign_roles(panel.schema, ID, TARGET)
    return model_tables.feature_layout(
        select_modelling_rows(panel, roles.columns), roles
    )


def _build_listed_model_table(df: DataFrame, roles: Roles) -> DataFrame:
    encoded_df = model_tables.encode_rows(
        stored(select_modelling_rows(df, roles.columns)), roles
    )
    log.info(
        "the model table is a %s and leaves out %s",
        encoded_df.schema.simpleString(),
        dict(roles.left_out),
    )
    return model_tables.explode_features(encoded_df)


def _model_table_sql(
    source_sql: str, categories: tuple[str, ...], numeric_columns: tuple[str, ...]
) -> str:
    return f"""
        WITH rows AS ({source_sql}),
        stacked AS ({unpivot_sql("rows", categories, "column_value", "TEXT", "id, avgbill")}),
        slots AS (
            SELECT *,
                   row_number() OVER (ORDER BY list_position({list(categories)}, column_name), level_index) - 1 AS slot
            FROM ({_UNPIVOTED_INDEX_SQL}) WHERE level_index < width
        ),
        entries AS (
            SELECT id, avgbill, slot, 1::DOUBLE AS slot_value FROM stacked JOIN slots USING (column_name, column_value)
            UNION ALL
            SELECT id, avgbill, (SELECT count(*) FROM slots) + list_position({list(numeric_columns)}, column_name) - 1, value
            FROM ({unpivot_sql("rows", numeric_columns, "value", "DOUBLE", "id, avgbill")}) WHERE value != 0
        )
        SELECT id, avgbill AS label, (SELECT count(*) + {len(numeric_columns)} FROM slots)::INT AS n_slots,
               slot::INT AS slot, slot_value
        FROM entries
    """


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode subscribers as ID, label and feature vector, exploded to one row per non-zero slot."""
    return _build_listed_model_table(read(spark, data_dir, "subscribers"), ROLES)


MODEL_TABLE_SQL = _model_table_sql(
    VALID_SUBSCRIBERS_SQL, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
)


def model_table_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model input from the CRM profiles, excluding agent notes and unsupported or empty columns."""
    profiles = read(spark, data_dir, "crm_profiles")
    roles = assign_roles(profiles.schema, ID, TARGET, exclude=["agent_note"])
    return _build_listed_model_table(
        profiles, roles.without_empty(find_empty_predictors(profiles, roles))
    )


_CRM_CATEGORICAL_COLUMNS = ("tariff", "brand", "tariff_index")
_CRM_NUMERIC_COLUMNS = (
    "auto_pay",
    "credit_limit",
    "sim_serial",
    "signal_db",
    "household",
    "features",
)
# Assumes the fax minutes column is empty for every profile.
MIXED_MODEL_TABLE_SQL = _model_table_sql(
    f"""
    SELECT DISTINCT * FROM crm_profiles
    WHERE COLUMNS({[ID, *_CRM_CATEGORICAL_COLUMNS, *_CRM_NUMERIC_COLUMNS]}) IS NOT NULL AND isfinite(signal_db) AND isfinite(avgbill)
    """,
    _CRM_CATEGORICAL_COLUMNS,
    _CRM_NUMERIC_COLUMNS,
)


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels in the applicants table and bill feed that an encoder fitted on subscribers would reject."""
    applicant_counts = levels.count_levels(
        read(spark, data_dir, "applicants").distinct(), CATEGORICAL_COLUMNS
    )
    feed_counts = levels.count_levels(
        deduplicate_messages(read(spark, data_dir, "bill_feed"), CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )
    level_counts = applicant_counts.selectExpr(
        "'applicants' AS source_table", "*"
    ).union(feed_counts.selectExpr("'bill_feed'", "*"))
    unseen = levels.find_unseen_levels(
        level_counts,
        drop_invalid_rows(read(spark, data_dir, "subscribers")),
        CATEGORICAL_COLUMNS,
    )
    return unseen.select(level_counts.columns)


UNSEEN_LEVELS_SQL = f"""
    WITH known AS ({VALID_SUBSCRIBERS_SQL}), arrivals AS (
        SELECT DISTINCT 'applicants' AS source_table, * FROM applicants
        UNION ALL BY NAME SELECT DISTINCT 'bill_feed' AS source_table, * FROM bill_feed
    )
    SELECT source_table, column_name, column_value, count(*) AS n_rows
    FROM ({unpivot_sql("arrivals", CATEGORICAL_COLUMNS, "column_value", "TEXT", "source_table")})
    ANTI JOIN ({unpivot_sql("known", CATEGORICAL_COLUMNS, "column_value", "TEXT")}) USING (column_name, column_value)
    WHERE column_value IS NOT NULL GROUP BY ALL
"""
