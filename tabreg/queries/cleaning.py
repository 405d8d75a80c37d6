"""Cleaning jobs and data quality checks for the source extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import cleaning
from tabreg.queries.sql_parts import clean_sql, empty_rows_sql
from tabreg.queries.tables import ID, SUBSCRIBER_SCHEMA, read
from tabreg.sources.snapshots import SnapshotStore
from tabreg.sources.storage import get_stable_path

AUDITED_TABLES = ("subscribers", "bill_feed", "usage_panel", "crm_profiles")

_SUBSCRIBER_TYPES = dict(field.split() for field in SUBSCRIBER_SCHEMA.split(", "))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate applicant rows on all columns."""
    return cleaning.drop_duplicate_rows(read(spark, data_dir, "applicants"))


DISTINCT_APPLICANTS_SQL = "SELECT DISTINCT * FROM applicants"


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applicant rows where every value is null or NaN. Duplicates are kept, so no shuffle is needed."""
    return cleaning.drop_empty_rows(read(spark, data_dir, "applicants"))


NON_EMPTY_APPLICANTS_SQL = (
    f"SELECT * FROM applicants EXCEPT ALL {empty_rows_sql('applicants')}"
)


def clean_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop duplicate and empty subscriber rows and write the result, replacing any previous snapshot."""
    store = SnapshotStore(
        spark, output or get_stable_path(spark, "clean-subscribers", data_dir)
    )
    return store.replace("clean", cleaning.clean(read(spark, data_dir, "subscribers")))


CLEAN_SUBSCRIBERS_SQL = clean_sql("subscribers")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows in each of ``AUDITED_TABLES`` before and after cleaning."""
    audit_dfs = [
        cleaning.audit_duplicates(read(spark, data_dir, name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in AUDITED_TABLES
    ]
    return reduce(DataFrame.unionByName, audit_dfs)


DUPLICATE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS source_table,
           (SELECT count(*) FROM {name}) AS rows_before,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_before,
           count(*) AS rows_after, count(*) AS distinct_after
    FROM ({clean_sql(name)})
    """ for name in AUDITED_TABLES)


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber IDs with conflicting records and list the columns that differ."""
    return cleaning.find_conflicts(read(spark, data_dir, "subscribers"), ID)


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _SUBSCRIBER_TYPES
)
CONFLICTING_IDS_SQL = f"""
    SELECT id, count(*) AS n_rows, count(DISTINCT subscribers) AS n_versions,
           concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns
    FROM subscribers WHERE id IS NOT NULL GROUP BY id HAVING n_versions > 1
"""


def invalid_row_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine cleaned subscriber rows that would break encoding. If ``strict``, raise when any are found."""
    output = output or get_stable_path(spark, "subscriber-quarantine", data_dir)
    result = cleaning.quarantine_invalid(
        cleaning.clean(read(spark, data_dir, "subscribers")), output, strict
    )
    return result.quarantined.select("row.id", "row.avgbill", "n_bad", "bad_columns")


_INVALID_COLUMNS_SQL = ", ".join(
    f"if({f'isfinite({name})' if dtype == 'double' else f'{name} IS NOT NULL'}, NULL, '{name}')"
    for name, dtype in _SUBSCRIBER_TYPES.items()
)
INVALID_SUBSCRIBERS_SQL = f"""
    SELECT id, avgbill, list_count(bad)::INT AS n_bad, array_to_string(bad, ',') AS bad_columns
    FROM (SELECT id, avgbill, [{_INVALID_COLUMNS_SQL}] AS bad FROM ({CLEAN_SUBSCRIBERS_SQL}))
    WHERE list_count(bad) > 0
"""
