"""Tests that jointly trained trees match trees trained separately on each bootstrap sample."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tabreg.functions.batches import rebatch_by_rows


def make_noisy_df(spark, n_rows: int):
    features_df = spark.range(n_rows).selectExpr(
        "id", "pmod(hash(id), 4) AS x", "string(pmod(hash(id, 1), 4)) AS g"
    )
    return features_df.selectExpr(
        "*", "x * x + 7 * int(g) + pmod(hash(id, 2), 1000) / 200 AS label"
    )


def test_rebatching_ignores_input_batch_boundaries():
    input_batch = pa.record_batch({"n": range(10)})
    batches = rebatch_by_rows(
        [input_batch[:1], input_batch[1:9], input_batch[9:9], input_batch[9:]], 4
    )
    assert [batch["n"].to_pylist() for batch in batches] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
