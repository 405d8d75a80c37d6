"""Tests that the sort-based and search-based algorithms return the same exact percentiles."""

import random
import sys
from math import inf, nan, nextafter

import pytest
from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe
from tabreg.operators import percentiles
from tabreg.operators.percentiles import summarize_groups
from tests.brute_force import percentile
from tests.comparing import assert_rows

PERCENTS = {f"p{percent}": percent for percent in (1, 7, 25, 50, 55, 85, 99, 100)}


def make_edge_case_groups() -> dict:
    rng = random.Random(3)
    return {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 30) for _ in range(700)],
        "one coarse band": [5e9 + rng.randrange(10**6) for _ in range(500)],
        "one fine band": [
            nextafter(1.5, 2, steps=rng.randrange(300)) for _ in range(400)
        ],
        "around a power of two": [
            nextafter(8.0, rng.choice([0, 9]), steps=rng.randrange(9))
            for _ in range(99)
        ],
        "mostly zero": [0.0, -0.0] * 90 + [rng.random() for _ in range(20)],
        "extremes": [
            -inf,
            -sys.float_info.max,
            -5e-324,
            0.0,
            5e-324,
            sys.float_info.max,
            inf,
            nan,
            None,
        ]
        * 3,
        "exact ranks": [float(i) for i in range(1, 101)],
        "no values": [None, nan] * 20,
        None: [3.0, 1.0, 2.0] * 15,
        "single": [4.0],
    }


@pytest.mark.parametrize(
    ("sortable_rows", "searched_groups"), [(10**6, 99), (0, 99), (50, 99), (0, 2)]
)
def test_percentiles_are_exact_for_any_mix_of_sort_and_search(
    spark, monkeypatch, sortable_rows, searched_groups
):
    monkeypatch.setattr(percentiles, "MAX_SEARCHED_GROUPS", searched_groups)
    groups = make_edge_case_groups()
    rows = [(name, value, 1) for name, values in groups.items() for value in values]
    rows += [("spread", 2.5, 300), ("exact ranks", nan, 40)]
    groups["spread"] += [2.5] * 300
    groups["exact ranks"] += [nan] * 40

    df = create_local_dataframe(
        spark, rows, "`the.group` string, value double, n bigint"
    )
    summary_df = summarize_groups(
        df, ["the.group"], PERCENTS, [F.sum("n").alias("n_rows")], sortable_rows
    )
    expected = [
        (
            name,
            len(values),
            *(percentile(values, percent) for percent in PERCENTS.values()),
        )
        for name, values in groups.items()
    ]
    assert_rows(summary_df, expected, tolerance=0)


def test_large_groups_use_search_by_default(spark):
    df = spark.range(300_000).selectExpr(
        "id % 3 = 0 AS third", "1.7e15 + double(id) AS value", "1L AS n"
    )
    summary_df = summarize_groups(
        df, ["third"], {"median": 50}, [F.sum("n").alias("n_rows")]
    )
    assert_rows(
        summary_df,
        [(True, 100_000, 1.7e15 + 149_997), (False, 200_000, 1.7e15 + 149_999)],
        tolerance=0,
    )
