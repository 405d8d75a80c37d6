"""Test pairwise correlations against NumPy, including floating-point edge cases."""

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa

from tabreg.operators.correlations import _summarize_task, pairwise_correlations
from tabreg.queries.profiling import predictor_correlations
from tests import brute_force as plain
from tests.comparing import assert_rows


def test_uses_pairwise_complete_observations(spark, data_dir):
    rows = plain.distinct(plain.load(data_dir, "usage_panel"))
    dtypes = spark.read.parquet(f"{data_dir}/usage_panel.parquet").drop("id").dtypes
    columns = {
        name: np.array([row[name] for row in rows], float)
        for name, dtype in dtypes
        if dtype != "string"
    }
    expected = []
    for a, b in combinations(columns, 2):
        finite_mask = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][finite_mask]
        y = columns[b][finite_mask]
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        expected.append(
            (a, b, len(x), float(np.corrcoef(x, y)[0, 1]) if has_variance else None)
        )
    assert_rows(predictor_correlations(spark, data_dir), expected)


def test_result_is_invariant_to_offset_scale_and_partitioning(spark):
    x = "double(id div 100)"
    y = "double(id % 7 + id div 300)"
    exprs = (
        f"1e15 + {x} AS far",
        f"1e300 * {y} AS huge",
        "if(id < 100, double(id), NULL) AS early",
    )
    df = spark.range(0, 1000, 1, 10).selectExpr(*exprs, "double(NULL) AS absent")
    ids = np.arange(1000)
    expected = [
        (
            "far",
            "huge",
            1000,
            float(np.corrcoef(ids // 100, ids % 7 + ids // 300)[0, 1]),
        ),
        ("far", "early", 100, None),
        ("huge", "early", 100, float(np.corrcoef(ids[:100] % 7, ids[:100])[0, 1])),
        *((name, "absent", 0, None) for name in ("far", "huge", "early")),
    ]
    assert_rows(pairwise_correlations(df, df.columns), expected, 1e-12)
    assert_rows(
        pairwise_correlations(df.limit(0), ["far", "huge"]), [("far", "huge", 0, None)]
    )


def test_task_peak_memory_is_bounded_for_wide_batch():
    values = np.random.default_rng(0).random((5000, 60))
    batch = pa.record_batch({"row": list(values)})
    tracemalloc.start()
    try:
        n_pairs = sum(map(len, _summarize_task([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_pairs == 60 * 59 // 2
    assert peak_bytes < 3 * values.nbytes
