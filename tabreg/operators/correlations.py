"""Pearson correlations for all column pairs, using pairwise-complete observations.

Each task aggregates its rows with NumPy, one batch at a time: fifty columns would need SQL aggregates for
over a thousand pairs. Each batch is centred and scaled by its own range, so large offsets and magnitudes
don't cause a loss of precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.batches import coalesce_batches, register_pickle_by_value
from tabreg.functions.columns import as_number, create_local_dataframe

register_pickle_by_value(__name__)

# Limits memory use: each pair being aggregated needs several temporary copies of its two columns.
_PAIR_BATCH_SIZE = 4

_SIDES = ("a", "b")
_STAT_COLUMNS = [
    f"{stat}_{side}" for side in _SIDES for stat in ("low", "high", "mean")
] + ["aa", "bb", "ab"]
_SUMMARY_SCHEMA = "a long, b long, n long, " + ", ".join(
    f"{name} double" for name in _STAT_COLUMNS
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n_rows`` and ``correlation`` for each pair of ``columns`` in one pass.

    Each pair uses the rows in which both values are finite. Its correlation is null if either column
    has fewer than two distinct values in those rows.
    """
    # Use a single array, or the optimizer would infer a copy of a filter on all columns for every subset of aliases.
    stats = df.select(F.array(*map(as_number, columns)).alias("row")).mapInArrow(
        _summarize_task, _SUMMARY_SCHEMA
    )
    window = Window.partitionBy(*_SIDES)
    n = F.col("n")
    for side in _SIDES:
        low, high, mean = (F.col(f"{stat}_{side}") for stat in ("low", "high", "mean"))
        pair_min = F.min(low).over(window)
        span = F.max(high).over(window) - pair_min
        scale = F.try_divide(high - low, span)
        centre = F.col("centre")
        stats = stats.withColumns(
            {
                f"scale_{side}": scale,
                "centre": F.try_divide(low - pair_min, span) + mean * scale,
            }
        )
        stats = stats.withColumn(
            f"gap_{side}",
            centre - F.sum(n * centre).over(window) / F.sum(n).over(window),
        )

    def scatter(left: str, right: str) -> Column:
        return F.expr(
            f"sum({left}{right} * scale_{left} * scale_{right} + n * gap_{left} * gap_{right})"
        )

    raw_corr = F.try_divide(
        scatter("a", "b"), F.sqrt(scatter("a", "a") * scatter("b", "b"))
    )
    correlation = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    corr_df = stats.groupBy(*_SIDES).agg(
        F.sum(n).alias("n_rows"), correlation.alias("correlation")
    )
    pairs = [
        (a, b, columns[a], columns[b]) for a, b in combinations(range(len(columns)), 2)
    ]
    pairs_df = create_local_dataframe(
        df.sparkSession, pairs, "a long, b long, column_a string, column_b string"
    )
    return (
        pairs_df.join(corr_df, list(_SIDES), "left").drop(*_SIDES).fillna(0, ["n_rows"])
    )


def _summarize_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        # Halve the values so the difference of two finite values cannot overflow.
        values = (
            batch["row"].flatten().to_numpy(False).reshape(len(batch), -1).T.copy() / 2
        )
        finite = np.isfinite(values)
        for a in range(len(values) - 1):
            b_cols = a + 1 + np.flatnonzero((finite[a] & finite[a + 1 :]).any(axis=1))
            if summaries := [
                _summarize_pairs(values, finite, a, list(b))
                for b in batched(b_cols, _PAIR_BATCH_SIZE)
            ]:
                yield pa.concat_batches(summaries)


def _summarize_pairs(
    values: np.ndarray, finite: np.ndarray, a: int, b: list[int]
) -> pa.RecordBatch:
    """Compute summary statistics for column ``a`` paired with each column in ``b``."""
    mask = finite[a] & finite[b]
    *stats_a, x = _standardize(np.broadcast_to(values[a], mask.shape), mask)
    *stats_b, y = _standardize(values[b], mask)
    cross_products = np.vecdot(x, x), np.vecdot(y, y), np.vecdot(x, y)
    summary = [
        np.full(len(b), a),
        b,
        mask.sum(axis=1),
        *stats_a,
        *stats_b,
        *cross_products,
    ]
    return pa.record_batch(summary, [*_SIDES, "n", *_STAT_COLUMNS])


def _standardize(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's min, max, and min-max scaled mean and deviations, using only values where ``mask`` is true."""
    low = values.min(axis=1, where=mask, initial=np.inf)
    high = values.max(axis=1, where=mask, initial=-np.inf)
    scaled = (np.where(mask, values, low[:, None]) - low[:, None]) / np.where(
        high > low, high - low, 1
    )[:, None]
    mean = scaled.sum(axis=1) / mask.sum(axis=1)
    return low, high, mean, (scaled - mean[:, None]) * mask
