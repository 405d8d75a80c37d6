"""Profiling queries for the source extracts and the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tabreg.operators import profiling, sketches
from tabreg.operators.cleaning import AUDIT_COUNTS, clean, drop_empty_rows
from tabreg.operators.correlations import pairwise_correlations
from tabreg.operators.incremental import IncrementalProfile
from tabreg.operators.profiling import COUNTS, DISTRIBUTION, PERCENTILES
from tabreg.operators.roles import assign_roles
from tabreg.plans.exploration import explore
from tabreg.queries.cleaning import CLEAN_SUBSCRIBERS_SQL, DUPLICATE_AUDIT_SQL
from tabreg.queries.sql_parts import (
    NON_EMPTY_MESSAGES_SQL,
    MESSAGES_SQL,
    SORTED_VALUES_SQL,
    clean_sql,
    is_missing_sql,
    percentile_sql,
    unpivot_sql,
)
from tabreg.queries.tables import (
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    OBSERVATION_COLUMNS,
    TARGET,
    deduplicate_non_empty_messages,
    deduplicate_messages,
    get_pending_quarterly_loads,
    read,
)
from tabreg.sources.storage import make_unique_path

ACCOUNT_MEASURES = ("voice_minutes", "data_gb", "roaming_mb", TARGET)

# Both queries expect an unpivoted table ``stacked`` with columns ``column_name`` and ``value``.
UNPIVOTED_SUMMARY_SQL = """
    SELECT column_name, count(value) AS n_non_null, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_missing,
           min(value) AS min, avg(value) AS mean, max(value) AS max
    FROM stacked GROUP BY column_name
"""
_UNPIVOTED_PROFILE_SQL = f"""
    SELECT column_name, {", ".join(COUNTS + DISTRIBUTION)}
    FROM ({UNPIVOTED_SUMMARY_SQL}) JOIN (
        SELECT *, {", ".join(f"{percentile_sql('sorted', percent)} AS {name}" for name, percent in PERCENTILES.items())}
        FROM (
            SELECT column_name, count(DISTINCT [value]) AS n_distinct, {SORTED_VALUES_SQL} AS sorted
            FROM stacked GROUP BY column_name
        )
    ) USING (column_name)
"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric predictor of the wide usage panel, with exact percentiles."""
    panel = clean(read(spark, data_dir, "usage_panel"))
    return profiling.numeric_profile(
        panel, assign_roles(panel.schema, ID, TARGET).continuous
    )


_PANEL_NUMERIC_COLUMNS = [
    *(
        f"{measure}_m{month:02d}"
        for measure in ("data", "calls", "texts", "topup")
        for month in range(1, 13)
    ),
    *("calls_year", "data_growth", "tax_pct"),
]
NUMERIC_PROFILE_SQL = f"""
    WITH panel AS ({clean_sql("usage_panel")}), stacked AS ({unpivot_sql("panel", _PANEL_NUMERIC_COLUMNS, "value", "DOUBLE")})
    SELECT list_position({_PANEL_NUMERIC_COLUMNS}, column_name) AS ordinal, * FROM ({_UNPIVOTED_PROFILE_SQL})
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range and mean for the numeric columns of the raw applicants table in one scan."""
    return profiling.numeric_summary(
        read(spark, data_dir, "applicants"), NUMERIC_COLUMNS
    )


NUMERIC_SUMMARY_SQL = f"""
    WITH stacked AS ({unpivot_sql("applicants", NUMERIC_COLUMNS, "value", "DOUBLE")}) {UNPIVOTED_SUMMARY_SQL}
"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bill for every level of the CRM string columns, including free text."""
    profiles = clean(read(spark, data_dir, "crm_profiles"))
    return profiling.category_profile(
        profiles, assign_roles(profiles.schema, ID, TARGET).categorical, TARGET
    )


CATEGORY_PROFILE_SQL = f"""
    WITH profiles AS ({clean_sql("crm_profiles")})
    SELECT column_name, column_value, count(*) AS n_rows, avg(avgbill) AS target_mean
    FROM ({unpivot_sql("profiles", ["tariff", "brand", "tariff_index", "agent_note"], "column_value", "TEXT", TARGET)})
    GROUP BY ALL
"""


def column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null, distinct and missing values in each CRM column, regardless of type."""
    return profiling.column_counts(clean(read(spark, data_dir, "crm_profiles")))


COLUMN_COUNTS_SQL = f"""
    WITH counts AS (
        SELECT [count(COLUMNS(*)), count(DISTINCT [COLUMNS(*)]), count_if({is_missing_sql("COLUMNS(*)")})::BIGINT]
        FROM ({clean_sql("crm_profiles")})
    )
    SELECT column_name, n[1] AS n_non_null, n[2] AS n_distinct, n[3] AS n_missing
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n)
"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine exact percentiles of the feed's numeric columns."""
    columns = (*NUMERIC_COLUMNS, TARGET)
    return profiling.exact_quantiles(
        deduplicate_messages(read(spark, data_dir, "bill_feed"), columns), columns
    )


EXACT_QUANTILES_SQL = f"""
    WITH messages AS ({MESSAGES_SQL}), columns AS (
        SELECT column_name, {SORTED_VALUES_SQL} AS sorted
        FROM ({unpivot_sql("messages", [*NUMERIC_COLUMNS, TARGET], "value", "DOUBLE")}) GROUP BY column_name
    )
    SELECT column_name, pct, coalesce(len(sorted), 0) AS n_values, {percentile_sql("sorted", "pct")} AS quantile
    FROM (SELECT *, unnest({list(PERCENTILES.values())}) AS pct FROM columns)
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine percentiles of the usage panel's numeric columns, with at most 0.1% rank error."""
    panel = clean(read(spark, data_dir, "usage_panel"))
    return sketches.approx_quantiles(
        panel, assign_roles(panel.schema, ID, TARGET).continuous, rank_error=0.001
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts in the raw feed to find columns whose cardinality is too high to encode."""
    return sketches.approx_column_counts(read(spark, data_dir, "bill_feed"))


def target_mean_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bill for each account in the feed."""
    messages = deduplicate_non_empty_messages(
        read(spark, data_dir, "bill_feed"), ["account_id", TARGET]
    )
    return profiling.target_mean_by_level(messages, "account_id", TARGET)


TARGET_MEAN_BY_ACCOUNT_SQL = f"""
    SELECT account_id, count(*) AS n_rows, count(avgbill) AS n_targets, avg(avgbill) AS target_mean
    FROM ({NON_EMPTY_MESSAGES_SQL}) GROUP BY account_id
"""


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account's usage and bills, with exact quartiles regardless of account size."""
    messages = deduplicate_non_empty_messages(
        read(spark, data_dir, "bill_feed"), ["account_id", *ACCOUNT_MEASURES]
    )
    quartiles = {"p25": 25, "median": 50, "p75": 75}
    profile = profiling.profile_skewed_groups(
        messages, ["account_id"], ACCOUNT_MEASURES, quartiles
    )
    return profile.select(
        "account_id", "column_name", "n_values", "n_missing", "min", *quartiles, "max"
    )


ACCOUNT_PROFILE_SQL = f"""
    WITH messages AS ({NON_EMPTY_MESSAGES_SQL}), accounts AS (
        SELECT account_id, column_name, count(*) AS n_rows, {SORTED_VALUES_SQL} AS sorted
        FROM ({unpivot_sql("messages", ACCOUNT_MEASURES, "value", "DOUBLE", "account_id")}) GROUP BY ALL
    )
    SELECT account_id, column_name, coalesce(len(sorted), 0) AS n_values, n_rows - n_values AS n_missing,
           sorted[1] AS min, {percentile_sql("sorted", 25)} AS p25, {percentile_sql("sorted", 50)} AS median,
           {percentile_sql("sorted", 75)} AS p75, sorted[-1] AS max
    FROM accounts
"""


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's numeric columns by billing month to detect drift before reusing a model."""
    columns = (*NUMERIC_COLUMNS, TARGET)
    messages = deduplicate_messages(
        read(spark, data_dir, "bill_feed"), ["billed_at", *columns]
    )
    profile = profiling.profile_months(
        messages, "billed_at", columns, {"median": 50, "p95": 95}
    )
    stat_columns = "n_values", "n_missing", "mean", "median", "p95", "mean_ratio"
    return profile.selectExpr("month AS bill_month", "column_name", *stat_columns)


MONTHLY_PROFILE_SQL = f"""
    WITH messages AS ({MESSAGES_SQL} WHERE billed_at IS NOT NULL), months AS (
        SELECT date_trunc('month', billed_at)::DATE AS bill_month, column_name, count(*) AS n_rows,
               avg(value) FILTER (WHERE NOT isnan(value)) AS mean, {SORTED_VALUES_SQL} AS sorted
        FROM ({unpivot_sql("messages", [*NUMERIC_COLUMNS, TARGET], "value", "DOUBLE", "billed_at")}) GROUP BY ALL
    )
    SELECT this.bill_month, this.column_name, coalesce(len(this.sorted), 0) AS n_values,
           this.n_rows - n_values AS n_missing, this.mean, {percentile_sql("this.sorted", 50)} AS median,
           {percentile_sql("this.sorted", 95)} AS p95, this.mean / nullif(earlier.mean, 0) AS mean_ratio
    FROM months AS this LEFT JOIN months AS earlier
        ON earlier.column_name = this.column_name AND earlier.bill_month + INTERVAL 1 MONTH = this.bill_month
"""


def incremental_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the feed's pending quarterly loads into the exact profile in ``folder`` and return the profile."""
    profile = IncrementalProfile(
        spark, folder or make_unique_path(spark, "feed-profile"), NUMERIC_COLUMNS
    )
    non_empty_feed = drop_empty_rows(
        read(spark, data_dir, "bill_feed"), OBSERVATION_COLUMNS
    )
    for load in get_pending_quarterly_loads(
        non_empty_feed, NUMERIC_COLUMNS, profile.fingerprints()
    ):
        profile.merge(
            load.name,
            deduplicate_messages(load.rows, NUMERIC_COLUMNS),
            load.fingerprint,
        )
    return profile.read().select("column_name", *COUNTS, "min", "median", "mean", "max")


FEED_PROFILE_SQL = f"""
    WITH messages AS ({NON_EMPTY_MESSAGES_SQL}), stacked AS ({unpivot_sql("messages", NUMERIC_COLUMNS, "value", "DOUBLE")})
    SELECT column_name, {", ".join(COUNTS)}, min, median, mean, max FROM ({_UNPIVOTED_PROFILE_SQL})
"""


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the usage panel's numeric columns, including the target, to find redundant and predictive features."""
    panel = clean(read(spark, data_dir, "usage_panel"))
    numeric_columns = [
        field.name
        for field in panel.schema
        if isinstance(field.dataType, NumericType) and field.name != ID
    ]
    return pairwise_correlations(panel, numeric_columns)


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the subscribers table and report duplicate counts, a numeric profile and the mean bill per level."""
    subscribers = read(spark, data_dir, "subscribers")
    return explore(subscribers, assign_roles(subscribers.schema, ID, TARGET)).figures()


EXPLORATORY_REPORT_SQL = f"""
    WITH clean AS ({CLEAN_SUBSCRIBERS_SQL}), stacked AS ({unpivot_sql("clean", NUMERIC_COLUMNS, "value", "DOUBLE")})
    SELECT 'rows' AS section, NULL::TEXT AS column_name, unnest({list(AUDIT_COUNTS)}) AS item,
           unnest([{", ".join(AUDIT_COUNTS)}]::DOUBLE[]) AS figure
    FROM ({DUPLICATE_AUDIT_SQL}) WHERE source_table = 'subscribers'
    UNION ALL
    SELECT 'numeric', column_name, unnest({list(COUNTS + DISTRIBUTION)}), unnest([{", ".join(COUNTS + DISTRIBUTION)}])
    FROM ({_UNPIVOTED_PROFILE_SQL})
    UNION ALL
    SELECT 'category', column_name, level, avg(avgbill)
    FROM ({unpivot_sql("clean", CATEGORICAL_COLUMNS, "level", "TEXT", TARGET)}) GROUP BY ALL
"""
