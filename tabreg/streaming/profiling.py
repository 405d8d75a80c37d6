"""Cumulative profiles of a stream, published after each micro-batch.

These jobs run the batch operators incrementally, so they produce the same statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabreg.operators.profiling import (
    aggregate_numeric_summary,
    category_profile,
    add_missing_column_stats,
)
from tabreg.operators.sketches import list_sketched_quantiles, sketch_quantiles
from tabreg.streaming.job import Destination, StreamJob


def start_numeric_summary_stream(
    stream: DataFrame, columns: Sequence[str], destination: Destination
) -> StreamJob:
    """Maintain the running counts, range and mean of numeric columns."""
    return destination.publish(
        aggregate_numeric_summary(stream, columns),
        lambda stats_df: add_missing_column_stats(stats_df, columns),
    )


def start_category_profile_stream(
    stream: DataFrame, columns: Sequence[str], target: str, destination: Destination
) -> StreamJob:
    """Maintain the row count and target mean of each category level, including newly seen levels."""
    return destination.publish(category_profile(stream, columns, target))


def start_approx_quantiles_stream(
    stream: DataFrame,
    columns: Sequence[str],
    destination: Destination,
    rank_error: float = 0.01,
) -> StreamJob:
    """Maintain percentiles with a relative rank error of at most ``rank_error``. The state is one sketch per column."""
    return destination.publish(
        sketch_quantiles(stream, columns, rank_error),
        lambda sketch_df: list_sketched_quantiles(sketch_df, columns),
    )
