"""Ingestion jobs that load source files into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabreg.operators.profiling import content_summary
from tabreg.operators.roles import assign_roles, describe_roles
from tabreg.queries.sql_parts import unpivot_sql
from tabreg.queries.tables import (
    BILLING_DECLARED_SCHEMA,
    BILLING_IMPORT_SCHEMA,
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    TARGET,
    read,
)
from tabreg.session import run_concurrently
from tabreg.sources.csv_lines import load_with_declared_schema, write_csv_files
from tabreg.sources.files import export_table, load_with_expected_schema, load_table
from tabreg.sources.storage import make_unique_path, get_stable_path

FORMATS = ("csv", "json", "orc", "parquet")


def extract_csv_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write the raw lines stored in ``table_name`` as CSV files and return the output directory."""
    return write_csv_files(
        read(spark, data_dir, table_name), make_unique_path(spark, table_name)
    )


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the billing CSV files into one DataFrame with schema inference, one row per data line."""
    expected_schema = StructType.fromDDL(BILLING_IMPORT_SCHEMA)
    return load_with_expected_schema(
        spark, extract_csv_archive(spark, data_dir, "billing_csv"), expected_schema
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and modelling role from all dealer CSV files."""
    dealer_df = load_table(
        spark, extract_csv_archive(spark, data_dir, "dealer_csv"), "csv"
    )
    return describe_roles(
        dealer_df, assign_roles(dealer_df.schema, ID, TARGET, check_target=False)
    )


def csv_declared_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the billing records that match the declared schema, and quarantine and return the rest."""
    output = output or get_stable_path(spark, "declared-load", data_dir)
    declared_schema = StructType.fromDDL(BILLING_DECLARED_SCHEMA)
    return load_with_declared_schema(
        read(spark, data_dir, "billing_csv"), declared_schema, output
    ).rejected


def format_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the subscribers table through each file format and summarise the reloaded data."""
    subscribers_df = read(spark, data_dir, "subscribers")
    export_dir = make_unique_path(spark, "formats")

    def round_trip(source_format: str) -> DataFrame:
        export_table(subscribers_df, f"{export_dir}/{source_format}", source_format)
        summary_df = content_summary(
            load_table(spark, f"{export_dir}/{source_format}", source_format)
        )
        return summary_df.select(F.lit(source_format).alias("source_format"), "*")

    summaries_df = reduce(
        DataFrame.unionByName, run_concurrently(spark, round_trip, FORMATS)
    )
    return summaries_df.withColumn(
        "mean", F.when(F.col("column_name") != ID, F.col("mean"))
    )


CONTENT_BY_FORMAT_SQL = f"""
    WITH figures AS (
        SELECT column_name, count(*) AS n_rows, count(*) - count(nullif(value, '')) AS n_missing,
               count(DISTINCT nullif(value, '')) AS n_distinct, NULL::DOUBLE AS mean
        FROM ({unpivot_sql("subscribers", [ID, *CATEGORICAL_COLUMNS], "value", "VARCHAR")}) GROUP BY ALL
        UNION ALL
        SELECT column_name, count(*), count(*) FILTER (WHERE value IS NULL OR isnan(value)),
               count(DISTINCT value) FILTER (WHERE NOT isnan(value)), avg(value) FILTER (WHERE isfinite(value))
        FROM ({unpivot_sql("subscribers", [*NUMERIC_COLUMNS, TARGET], "value", "DOUBLE")}) GROUP BY ALL
    )
    SELECT unnest({list(FORMATS)}) AS source_format, * FROM figures
"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CRM column as ID, target, predictor or unsupported."""
    profiles_df = read(spark, data_dir, "crm_profiles")
    return describe_roles(profiles_df, assign_roles(profiles_df.schema, ID, TARGET))
