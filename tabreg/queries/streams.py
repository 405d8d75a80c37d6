"""Structured Streaming jobs over the billing tables.

Each job processes all available input and returns its saved result. Given the ``folder`` of a
previous run, it resumes from that checkpoint and reads only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabreg.models.holdout import fit_glm
from tabreg.operators.cleaning import drop_empty_rows, drop_invalid_rows
from tabreg.queries.encoding import FEED_CATEGORICAL_COLUMNS
from tabreg.queries.evaluation import ESTIMATE_COLUMN_MAPPING, SCORED_ESTIMATES_SQL
from tabreg.queries.profiling import UNPIVOTED_SUMMARY_SQL
from tabreg.queries.sql_parts import NON_EMPTY_MESSAGES_SQL, METRICS_SQL, unpivot_sql
from tabreg.queries.tables import (
    BILLING_IMPORT_SCHEMA,
    ESTIMATE_SCHEMA,
    FEED_SCHEMA,
    ID,
    NUMERIC_COLUMNS,
    OBSERVATION_COLUMNS,
    ROLES,
    TARGET,
    read,
    build_subscriber_holdout,
    table_path,
)
from tabreg.sources.csv_lines import land_new_files
from tabreg.sources.storage import make_unique_path
from tabreg.streaming.cleaning import (
    deduplicate_rows,
    start_cleaning_stream,
    deduplicate_by_key,
)
from tabreg.streaming.job import Destination, read_file_stream
from tabreg.streaming.modelling import (
    start_daily_metrics_stream,
    start_model_refit_stream,
    start_scoring_stream,
)
from tabreg.streaming.profiling import (
    start_approx_quantiles_stream,
    start_category_profile_stream,
    start_numeric_summary_stream,
)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, "bill_feed"), FEED_SCHEMA)


def _read_non_empty_messages(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return deduplicate_by_key(
        drop_empty_rows(_read_feed_stream(spark, data_dir), OBSERVATION_COLUMNS),
        "message_id",
        columns,
    )


def _resolve_destination(spark: SparkSession, folder: str | None) -> Destination:
    return Destination(folder or make_unique_path(spark, "stream"))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally ingest the billing system's CSV files into one cleaned table, deduplicated across files."""
    destination = _resolve_destination(spark, folder)
    archive = read(spark, data_dir, "billing_csv")
    landing_folder = land_new_files(
        archive, f"{destination.folder}/landing", f"{destination.folder}/landed"
    )
    return start_cleaning_stream(
        read_file_stream(spark, landing_folder, BILLING_IMPORT_SCHEMA, "csv"),
        destination,
    ).finish()


def stream_clean_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of distinct feed observations, dropping redeliveries and duplicates with a new message ID."""
    return start_cleaning_stream(
        _read_feed_stream(spark, data_dir).select(*OBSERVATION_COLUMNS),
        _resolve_destination(spark, folder),
    ).finish()


CLEAN_OBSERVATIONS_SQL = (
    f"SELECT DISTINCT {', '.join(OBSERVATION_COLUMNS)} FROM ({NON_EMPTY_MESSAGES_SQL})"
)


def stream_numeric_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running counts, range and mean of the feed's numeric predictors."""
    messages = _read_non_empty_messages(spark, data_dir, NUMERIC_COLUMNS)
    return start_numeric_summary_stream(
        messages, NUMERIC_COLUMNS, _resolve_destination(spark, folder)
    ).finish()


FEED_SUMMARY_SQL = f"""
    WITH messages AS ({NON_EMPTY_MESSAGES_SQL}), stacked AS ({unpivot_sql("messages", NUMERIC_COLUMNS, "value", "DOUBLE")})
    {UNPIVOTED_SUMMARY_SQL}
"""


def stream_category_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the mean bill per category level as observations arrive and new levels appear."""
    messages = _read_non_empty_messages(
        spark, data_dir, [*FEED_CATEGORICAL_COLUMNS, TARGET]
    )
    return start_category_profile_stream(
        messages, FEED_CATEGORICAL_COLUMNS, TARGET, _resolve_destination(spark, folder)
    ).finish()


FEED_CATEGORY_PROFILE_SQL = f"""
    WITH messages AS ({NON_EMPTY_MESSAGES_SQL})
    SELECT column_name, column_value, count(*) AS n_rows, avg(avgbill) AS target_mean
    FROM ({unpivot_sql("messages", FEED_CATEGORICAL_COLUMNS, "column_value", "TEXT", TARGET)}) GROUP BY ALL
"""


def stream_approx_quantiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track percentiles of the feed's numeric predictors with at most 1% rank error, without storing raw values."""
    messages = _read_non_empty_messages(spark, data_dir, NUMERIC_COLUMNS)
    return start_approx_quantiles_stream(
        messages, NUMERIC_COLUMNS, _resolve_destination(spark, folder)
    ).finish()


def stream_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the bill for each incoming message with a model pretrained on the subscribers table."""

    def fit_model():
        return fit_glm(build_subscriber_holdout(spark, data_dir))

    return start_scoring_stream(
        _read_feed_stream(spark, data_dir),
        fit_model,
        "message_id",
        [ID],
        _resolve_destination(spark, folder),
    ).finish()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track regression metrics for bill estimates by day and estimator, including late-arriving data."""
    estimates = read_file_stream(
        spark, table_path(data_dir, "bill_estimates"), ESTIMATE_SCHEMA
    )
    scored = deduplicate_rows(estimates).withColumnsRenamed(ESTIMATE_COLUMN_MAPPING)
    metrics = start_daily_metrics_stream(
        scored, "made_at", ["estimator"], _resolve_destination(spark, folder)
    ).finish()
    return metrics.withColumnRenamed("day", "made_on")


DAILY_METRICS_SQL = f"""
    SELECT made_at::DATE AS made_on, estimator, count(*) AS n_scored, {METRICS_SQL}
    FROM ({SCORED_ESTIMATES_SQL}) WHERE made_at IS NOT NULL AND label IS NOT NULL GROUP BY made_on, estimator
"""


def stream_glm_refit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refit the generalized linear model on all labelled observations received so far as new data arrives."""
    columns = [*ROLES.predictors, TARGET]
    messages = deduplicate_by_key(
        drop_invalid_rows(_read_feed_stream(spark, data_dir), columns),
        "message_id",
        columns,
    )
    return start_model_refit_stream(
        messages, ROLES, _resolve_destination(spark, folder)
    ).finish()
