"""Test the error bounds of approximate and sampling jobs, and the layout of the wide feature vector."""

import math

import numpy as np

from tabreg.queries import encoding, profiling, splitting, streams
from tests import brute_force as plain
from tests.comparing import assert_ranks_within, assert_records, assert_rows


def test_approx_quantiles_within_error_bound(spark, data_dir):
    rows = plain.clean(plain.load(data_dir, "usage_panel"))
    assert_ranks_within(
        profiling.approx_quantiles(spark, data_dir),
        rows,
        plain.panel_design(data_dir).numbers,
        0.001,
    )


def test_streaming_quantiles_within_error_bound(spark, data_dir):
    messages = plain.distinct(plain.load(data_dir, "bill_feed"))
    assert_ranks_within(
        streams.stream_approx_quantiles(spark, data_dir),
        messages,
        plain.NUMERIC_COLUMNS,
        0.01,
    )


def test_approx_distinct_counts_within_error_bound(spark, data_dir):
    rows = plain.load(data_dir, "bill_feed")
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(rows[0])
    for name, n_missing, estimate in estimates:
        exact = len(plain.distinct({name: row[name]} for row in rows))
        assert n_missing == sum(plain.is_missing(row[name]) for row in rows)
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_random_split_is_complete_unbiased_and_reproducible(spark, data_dir):
    split_df = splitting.random_split(spark, data_dir)
    assert_records(split_df.drop("side"), plain.subscriber_design(data_dir).rows)
    assert_rows(splitting.random_split(spark, data_dir), split_df)
    for sort_column in ("id", "avgbill"):
        train_mask = [
            row.side == "train" for row in split_df.orderBy(sort_column).collect()
        ]
        for subset in (
            train_mask,
            train_mask[: len(train_mask) // 2],
            train_mask[len(train_mask) // 2 :],
        ):
            assert abs(sum(subset) - 0.8 * len(subset)) <= 2 * math.sqrt(len(subset))


def test_feature_layout(spark, data_dir):
    design = plain.panel_design(data_dir)
    nonzero_counts = np.count_nonzero(design.features, axis=0).tolist()
    expected = [
        (index, *slot, nonzero_counts[index]) for index, slot in enumerate(design.slots)
    ]
    assert_rows(encoding.feature_layout(spark, data_dir), expected)
