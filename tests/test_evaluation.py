"""Tests for regression metrics and prediction error reports."""

from math import inf, nan

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tabreg import Roles
from tabreg.functions.columns import create_local_dataframe
from tabreg.functions.metrics import METRICS
from tabreg.operators.evaluation import (
    largest_errors,
    level_mean_baseline,
    regression_metrics,
)
from tabreg.operators.splitting import TrainTestSplit
from tests.comparing import assert_rows

SCORED_SCHEMA = "label double, prediction double"


def test_metrics_match_mllib(spark):
    scored_df = create_local_dataframe(
        spark, [(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)], SCORED_SCHEMA
    )
    assert_rows(
        regression_metrics(scored_df, decimals=3), [(4, 0, 0.949, 0.375, 0.612, 0.5)]
    )
    expected = [
        RegressionEvaluator(metricName=name).evaluate(scored_df) for name in METRICS
    ]
    assert_rows(regression_metrics(scored_df).select(*METRICS), [expected])


def test_constant_labels_give_null_r2_and_invalid_rows_give_null_metrics(spark):
    constant_df = create_local_dataframe(
        spark, [(0.1, 0.6)] * 7, SCORED_SCHEMA
    ).repartition(3)
    assert_rows(regression_metrics(constant_df), [(7, 0, None, 0.25, 0.5, 0.5)])
    invalid_df = create_local_dataframe(
        spark, [(1.0, nan), (None, 1.0), (1.0, -inf)], SCORED_SCHEMA
    )
    assert_rows(regression_metrics(invalid_df), [(0, 3, None, None, None, None)])


def test_largest_errors_breaks_ties_by_ascending_id_then_label(spark):
    scored_df = create_local_dataframe(
        spark,
        [(2, 0.0, 5.0), (1, 9.0, 4.0), (1, 1.0, 6.0), (3, 0.0, 7.0)],
        f"id int, {SCORED_SCHEMA}",
    )
    assert_rows(
        largest_errors(scored_df, 3).select("error_rank", "id", "label"),
        [(1, 3, 0.0), (2, 1, 1.0), (3, 1, 9.0)],
    )


def test_baseline_falls_back_to_global_mean_for_unseen_level(spark):
    rows = [
        ("train", "a", 10.0),
        ("train", "b", 30.0),
        ("test", "a", 11.0),
        ("test", "c", 21.0),
    ]
    split = TrainTestSplit(
        create_local_dataframe(spark, rows, "side string, plan string, bill double"),
        F.col("side"),
    )
    baseline_df = level_mean_baseline(split, Roles("id", "bill", ("plan",)))
    expected = [("plan", 2, 1, 1.0), ("(none)", 2, 2, 5.0)]
    assert_rows(
        baseline_df.select("column_name", "n_test", "n_fallback", "mae"), expected
    )
