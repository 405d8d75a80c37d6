"""Compute exact percentiles per group without sorting a large group in a single task.

Uses the nearest-rank method: the p-th percentile of n values is the value at ascending rank
ceil(p * n / 100), with no interpolation. Small groups are sorted. Large groups use a histogram
search: values are counted in coarse bins, bins containing a target rank are split into fine bins,
and fine bins containing a target rank are counted by distinct value. Counts are partially aggregated
before each shuffle, and bins depend only on the value, so task retries are deterministic.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.columns import column, quoted

MAX_SORT_ROWS = 100_000
MAX_SEARCHED_GROUPS = 20_000

# Each doubling of the value spans 2^30 fine bins, and each coarse bin spans 2^22 fine bins. This limits
# a group to about a million coarse bins, and a fine bin to a few million distinct doubles.
_FINE_BINS_PER_DOUBLING = float(2**30)
_COARSE_SHIFT = 22
_MIN_EXPONENT = -1075


def has_value() -> Column:
    """Return a predicate for the rows included in percentiles: ``value`` is neither null nor NaN."""
    return F.expr("value IS NOT NULL AND NOT isnan(value)")


def summarize_groups(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    aggregates: Sequence[Column],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return one row per group with its ``keys``, ``aggregates`` and one column per entry in ``percentiles``.

    Args:
        values: DataFrame with ``keys``, a double ``value`` and its frequency ``n``. A value may
            appear in multiple rows. It is scanned more than once, so it should be materialized.
        keys: Grouping columns; null is a valid key value.
        percentiles: Mapping of output column name to an integer percentile from 1 to 100.
        aggregates: Additional aliased aggregates over ``value`` and ``n``; at least one is required.
        max_sort_rows: Larger groups use the histogram search, up to the group limit in ``split_by_group_size``.
    """
    small_df, large_df = split_by_group_size(values, keys, max_sort_rows)
    summary_df = summarize_small_groups(small_df, keys, percentiles, aggregates)
    return (
        summary_df
        if large_df is None
        else summary_df.unionByName(
            _summarize_large_groups(large_df, keys, percentiles, aggregates)
        )
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_sort_rows: int = MAX_SORT_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_sort_rows`` rows and larger groups (``None`` if there are none).

    To bound the broadcast size, only the top ``MAX_SEARCHED_GROUPS`` groups are treated as large. Any
    other group has less than 1 / ``MAX_SEARCHED_GROUPS`` of the rows and falls back to sorting.
    """
    sizes_df = df.groupBy(*map(column, keys)).agg(F.count("*").alias("_rows"))
    largest_df = (
        sizes_df.filter(F.col("_rows") > max_sort_rows)
        .orderBy(F.desc("_rows"))
        .limit(MAX_SEARCHED_GROUPS)
    )
    large_keys = largest_df.drop("_rows").toArrow()
    if not large_keys.num_rows:
        return df, None
    large_keys_df = df.sparkSession.createDataFrame(large_keys)
    return _null_safe_join(df, large_keys_df, keys, "anti"), _null_safe_join(
        df, large_keys_df, keys, "semi"
    )


def _null_safe_join(
    values: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join ``lookup_df`` on null-safe equality. It has at most one row per large group and percentile."""
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return values.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)), condition, how
    ).drop(*key_aliases.values())


def _percentile_aggregates(percentiles: Mapping[str, int]) -> list[Column]:
    """Build aggregates that select the smallest value whose cumulative count ``_upto`` reaches each target rank."""
    return [
        F.expr(
            f"min(CASE WHEN _total > 0 AND _upto * 100 >= _total * {percent} THEN value END)"
        ).alias(name)
        for name, percent in percentiles.items()
    ]


def summarize_small_groups(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute the ``summarize_groups`` result in a single pass, for groups known to be small enough to sort."""
    window = Window.partitionBy(*map(column, keys)).orderBy("value")
    valid_count = F.sum(F.when(has_value(), F.col("n")))
    ranked_df = values.select(
        "*",
        valid_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("_upto"),
        valid_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("_total"),
    )
    return ranked_df.groupBy(*map(column, keys)).agg(
        *aggregates, *_percentile_aggregates(percentiles)
    )


def _fine_bin(value: Column) -> Column:
    """Return a log-scale integer bin index that is monotonically non-decreasing in ``value``."""
    magnitude = F.log2(F.least(F.abs(value), F.lit(sys.float_info.max))) - _MIN_EXPONENT
    return F.when(value == 0, 0).otherwise(
        F.floor(F.signum(value) * magnitude * _FINE_BINS_PER_DOUBLING)
    )


def _find_rank_bins(
    candidates_df: DataFrame,
    keys: Sequence[str],
    bin_expr: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Count candidate values by ``bin_expr`` and return the bins that contain a target rank.

    Both input and output have ``_before``, the number of the group's values in preceding bins, and
    ``_total``, the group's value count, which is null until the first pass computes it.
    """
    group_cols = [*map(column, keys), "_before", "_total"]
    parent_bin_window = Window.partitionBy(*group_cols)
    histogram_df = candidates_df.groupBy(*group_cols, bin_expr.alias("_band")).agg(
        F.sum("n").alias("n")
    )
    cumulative_count = F.col("_before") + F.sum("n").over(
        parent_bin_window.orderBy("_band")
    )
    rank_ranges_df = histogram_df.select(
        *map(column, keys),
        "_band",
        (cumulative_count - F.col("n")).alias("_before"),
        cumulative_count.alias("_upto"),
        F.coalesce("_total", F.sum("n").over(parent_bin_window)).alias("_total"),
    )
    return rank_ranges_df.filter(
        " OR ".join(
            f"_total * {percent} BETWEEN _before * 100 + 1 AND _upto * 100"
            for percent in percentiles.values()
        )
    )


def _summarize_large_groups(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    aggregates: Sequence[Column],
) -> DataFrame:
    valid_df = values.filter(has_value())
    fine_bin = _fine_bin(F.col("value"))
    candidates_df = valid_df.selectExpr(
        "*", "0L AS _before", "CAST(NULL AS BIGINT) AS _total"
    )
    for bin_expr in (F.shiftright(fine_bin, _COARSE_SHIFT), fine_bin):
        target_bins_df = _find_rank_bins(candidates_df, keys, bin_expr, percentiles)
        candidates_df = _null_safe_join(
            valid_df.withColumn("_band", bin_expr),
            target_bins_df,
            [*keys, "_band"],
            "inner",
        )
    target_values_df = _find_rank_bins(
        candidates_df, keys, F.col("value"), percentiles
    ).withColumnRenamed("_band", "value")
    percentiles_df = target_values_df.groupBy(*map(column, keys)).agg(
        *_percentile_aggregates(percentiles)
    )
    return _null_safe_join(
        values.groupBy(*map(column, keys)).agg(*aggregates),
        percentiles_df,
        keys,
        "left",
    )
