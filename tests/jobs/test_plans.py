"""Test physical plan properties that matter at scale but would go unnoticed on small tables."""

import re

import pytest

from tabreg.queries import cleaning, encoding, evaluation, linear, profiling
from tabreg.queries.tables import read
from tests.comparing import get_physical_plan


def get_operator_names(plan: str) -> list[str]:
    """Return the operator names in a physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.duplicate_audit,
        profiling.target_mean_by_account,
        evaluation.regression_metrics,
    ],
)
def test_partial_aggregation_precedes_every_shuffle(spark, billing_dir, job):
    operators = get_operator_names(get_physical_plan(job(spark, billing_dir)))
    assert {
        previous
        for previous, name in zip(operators, operators[1:])
        if name == "Exchange"
    } == {"HashAggregate"}


@pytest.mark.parametrize("job", [linear.account_models, encoding.one_hot_encode])
def test_feed_scan_prunes_unused_columns(spark, billing_dir, job):
    (read_schema,) = re.findall(
        r"ReadSchema: .*", get_physical_plan(job(spark, billing_dir))
    )
    assert (
        "account_id" in read_schema
        and "tariff" not in read_schema
        and "received_at" not in read_schema
    )


def test_messages_are_not_deduplicated_again_after_counting_levels(spark, billing_dir):
    plan = get_physical_plan(encoding.one_hot_encode(spark, billing_dir))
    assert not re.search(r"hashpartitioning\(.*message_id", plan)


def test_panel_shuffle_contains_only_source_columns_in_order(spark, billing_dir):
    plan = get_physical_plan(profiling.predictor_correlations(spark, billing_dir))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*avgbill.*)", plan)
    assert (
        re.findall(r"(\w+)#", shuffle_input)
        == read(spark, billing_dir, "usage_panel").columns
    )


def test_scoring_shuffles_only_test_rows_and_uses_no_python_udfs(spark, billing_dir):
    plan = get_physical_plan(linear.linear_holdout_scores(spark, billing_dir))
    before_shuffle, _ = re.split(r"\(\d+\) Exchange", plan)
    assert "md5" in before_shuffle
    assert not re.search("Python|Arrow|UDF", plan)


def test_small_accounts_are_profiled_with_one_shuffle(spark, billing_dir):
    assert (
        get_operator_names(
            get_physical_plan(profiling.account_profile(spark, billing_dir))
        ).count("Exchange")
        == 1
    )
