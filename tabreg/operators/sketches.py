"""Approximate percentiles and distinct counts, for when exact results are too expensive.

Only bounded-size sketches are shuffled. Batch sketches are merged in two stages, so that no
single task receives a sketch from every partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tabreg.functions.columns import as_number, column, array_literal, unpivot_numeric
from tabreg.functions.validity import is_missing
from tabreg.operators.percentiles import has_value
from tabreg.operators.profiling import (
    PERCENTILES,
    add_missing_column_stats,
    exact_quantiles,
    explode_percentiles,
)

_PERCENTS = list(PERCENTILES.values())
_PROBABILITIES = [pct / 100 for pct in _PERCENTS]
_NUM_MERGE_BUCKETS = 256
_HLL_PRECISION = 14
# The rank error of a KLL sketch of size k has a standard deviation of about 1 / k.
_KLL_DEVIATIONS = 8
_MAX_KLL_SIZE = 65535


def _partial_aggregate(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> GroupedData:
    """Compute each column's ``aggregates`` per bucket of partitions and group the results by ``column_name``."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    by_bucket = df.withColumn(
        "_tabreg_merger", F.spark_partition_id() % _NUM_MERGE_BUCKETS
    ).groupBy("_tabreg_merger")
    return (
        by_bucket.agg(F.array(*structs).alias("cells"))
        .select(F.inline("cells"))
        .groupBy("column_name")
    )


def approx_column_counts(df: DataFrame) -> DataFrame:
    """Compute exact ``n_missing`` and estimated ``approx_distinct`` (standard error under 1%) per column.

    Values are hashed before being added to a HyperLogLog sketch, so null is counted and any type is supported.
    """
    aggregates = {
        field.name: [
            F.count_if(is_missing(field)).alias("n_missing"),
            F.hll_sketch_agg(F.xxhash64(column(field.name)), _HLL_PRECISION).alias(
                "sketch"
            ),
        ]
        for field in df.schema
    }
    stats_df = _partial_aggregate(df, aggregates).agg(
        F.sum("n_missing").alias("n_missing"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
    )
    return add_missing_column_stats(stats_df, df.columns).withColumnRenamed(
        "n_distinct", "approx_distinct"
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``exact_quantiles`` to within ``rank_error``, given as a fraction of the row count.

    KLL sketches are randomized, and are sized so that the chance of a larger error is negligible.
    Falls back to exact percentiles if the maximum sketch size is not precise enough.
    """
    if not columns or rank_error * _MAX_KLL_SIZE < _KLL_DEVIATIONS:
        return exact_quantiles(df, columns)
    sketch_size = math.ceil(_KLL_DEVIATIONS / rank_error)
    aggregates = {
        name: [F.kll_sketch_agg_double(as_number(name), sketch_size).alias("sketch")]
        for name in columns
    }
    merged_df = _partial_aggregate(df, aggregates).agg(
        F.kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    n_values = F.kll_sketch_get_n_double("sketch")
    quantiles = F.when(
        n_values > 0,
        F.kll_sketch_get_quantile_double(
            "sketch", array_literal(_PROBABILITIES, "double")
        ),
    )
    stats_df = merged_df.select(
        "column_name", n_values.alias("n_values"), quantiles.alias("quantiles")
    )
    return list_sketched_quantiles(stats_df, columns)


def sketch_quantiles(
    stream_df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute ``n_values`` and an array of approximate ``PERCENTILES`` per column in one streaming aggregation.

    This sketch has a deterministic error bound. The bound is set to half of ``rank_error`` to allow
    for rounding when a percentile is converted to a rank.
    """
    quantiles = F.percentile_approx("value", _PROBABILITIES, math.ceil(2 / rank_error))
    values_df = unpivot_numeric(stream_df, columns).filter(has_value())
    return values_df.groupBy("column_name").agg(
        F.count("*").alias("n_values"), quantiles.alias("quantiles")
    )


def list_sketched_quantiles(
    quantiles_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Reshape the output of ``sketch_quantiles`` to match ``exact_quantiles``."""
    return explode_percentiles(
        add_missing_column_stats(quantiles_df, columns),
        F.sort_array("quantiles"),
        _PERCENTS,
    )
