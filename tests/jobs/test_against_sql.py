"""Check each job that has a SQL equivalent against that query, on both typical and edge-case data."""

import pytest

from tabreg.queries import (
    cleaning,
    encoding,
    evaluation,
    loading,
    profiling,
    splitting,
    streams,
    workflows,
)
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    loading.format_import: loading.CONTENT_BY_FORMAT_SQL,
    cleaning.drop_duplicate_rows: cleaning.DISTINCT_APPLICANTS_SQL,
    cleaning.drop_empty_rows: cleaning.NON_EMPTY_APPLICANTS_SQL,
    cleaning.clean_table: cleaning.CLEAN_SUBSCRIBERS_SQL,
    cleaning.duplicate_audit: cleaning.DUPLICATE_AUDIT_SQL,
    cleaning.conflicting_ids: cleaning.CONFLICTING_IDS_SQL,
    cleaning.invalid_row_quarantine: cleaning.INVALID_SUBSCRIBERS_SQL,
    profiling.numeric_profile: profiling.NUMERIC_PROFILE_SQL,
    profiling.numeric_summary: profiling.NUMERIC_SUMMARY_SQL,
    profiling.category_profile: profiling.CATEGORY_PROFILE_SQL,
    profiling.column_counts: profiling.COLUMN_COUNTS_SQL,
    profiling.exact_quantiles: profiling.EXACT_QUANTILES_SQL,
    profiling.target_mean_by_account: profiling.TARGET_MEAN_BY_ACCOUNT_SQL,
    profiling.account_profile: profiling.ACCOUNT_PROFILE_SQL,
    profiling.monthly_profile: profiling.MONTHLY_PROFILE_SQL,
    profiling.incremental_profile: profiling.FEED_PROFILE_SQL,
    profiling.exploratory_report: profiling.EXPLORATORY_REPORT_SQL,
    encoding.category_index: encoding.CATEGORY_INDEX_SQL,
    encoding.one_hot_encode: encoding.ONE_HOT_SQL,
    encoding.label_index: encoding.LABEL_INDEX_SQL,
    encoding.encode_label: encoding.RANKED_LABELS_SQL,
    encoding.model_table: encoding.MODEL_TABLE_SQL,
    encoding.model_table_mixed_types: encoding.MIXED_MODEL_TABLE_SQL,
    encoding.unseen_levels: encoding.UNSEEN_LEVELS_SQL,
    splitting.keyed_split: splitting.KEYED_SPLIT_SQL,
    splitting.split_sizes: splitting.SPLIT_SIZES_SQL,
    splitting.split_balance: splitting.SPLIT_BALANCE_SQL,
    evaluation.regression_metrics: evaluation.REGRESSION_METRICS_SQL,
    evaluation.residual_profile: evaluation.RESIDUAL_PROFILE_SQL,
    evaluation.level_mean_baseline: evaluation.LEVEL_MEAN_BASELINE_SQL,
    streams.stream_clean_feed: streams.CLEAN_OBSERVATIONS_SQL,
    streams.stream_numeric_profile: streams.FEED_SUMMARY_SQL,
    streams.stream_category_profile: streams.FEED_CATEGORY_PROFILE_SQL,
    streams.stream_daily_metrics: streams.DAILY_METRICS_SQL,
    workflows.settings_check: workflows.SETTINGS_CHECK_SQL,
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), JOBS_WITH_SQL[job], data_dir)
