"""Profiling of numeric and categorical columns.

Columns are unpivoted and aggregated together, so the number of passes over a table doesn't depend
on how many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from tabreg.functions.columns import (
    as_level,
    as_number,
    column,
    array_literal,
    quoted,
    create_local_dataframe,
    unpivot,
    unpivot_categorical,
    unpivot_numeric,
)
from tabreg.functions.validity import all_missing, get_fields, is_invalid
from tabreg.operators.percentiles import (
    MAX_SORT_ROWS,
    has_value,
    split_by_group_size,
    summarize_groups,
    summarize_small_groups,
)
from tabreg.sources.storage import checkpoint_table, stored

# Numeric profile percentiles, keyed by output column name, and the profile's statistics in report order.
PERCENTILES = {
    "p01": 1,
    "p05": 5,
    "p10": 10,
    "p25": 25,
    "median": 50,
    "p75": 75,
    "p85": 85,
    "p95": 95,
    "p99": 99,
}
COUNTS = ("n_non_null", "n_distinct", "n_missing")
DISTRIBUTION = (
    "min",
    "p01",
    "p05",
    "p10",
    "p25",
    "median",
    "mean",
    "p75",
    "p85",
    "p95",
    "p99",
    "max",
)


def add_missing_column_stats(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure ``stats_df`` has a row for each of ``columns``, even for empty input. Missing counts default to 0."""
    columns_df = create_local_dataframe(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    count_columns = [name for name in stats_df.columns if name.startswith("n_")]
    return columns_df.join(stats_df, "column_name", "left").fillna(0, count_columns)


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def _range_and_mean(value: Column) -> list[Column]:
    mean = F.try_divide(F.sum(value * F.col("n")), _count_where(value.isNotNull()))
    return [F.min(value).alias("min"), mean.alias("mean"), F.max(value).alias("max")]


def _column_statistics() -> list[Column]:
    """Build count, range and mean aggregates where NaN sorts highest and propagates to the mean."""
    value = F.col("value")
    return [
        _count_where(value.isNotNull()).alias("n_non_null"),
        _count_where(~has_value()).alias("n_missing"),
        *_range_and_mean(value),
    ]


def _group_statistics() -> list[Column]:
    """Build count, range and mean aggregates that treat NaN as null."""
    return [
        _count_where(has_value()).alias("n_values"),
        _count_where(~has_value()).alias("n_missing"),
        *_range_and_mean(F.when(has_value(), F.col("value"))),
    ]


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_non_null``, ``n_missing``, ``min``, ``mean`` and ``max`` per column in one scan.

    These are the ``numeric_profile`` statistics that need only constant memory.
    """
    return add_missing_column_stats(aggregate_numeric_summary(df, columns), columns)


def aggregate_numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply the single aggregation behind ``numeric_summary``. Supports streaming; empty input yields no rows."""
    return (
        unpivot_numeric(df, columns)
        .withColumn("n", F.lit(1))
        .groupBy("column_name")
        .agg(*_column_statistics())
    )


def _exceeds_double_precision(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, LongType) or (
        isinstance(data_type, DecimalType) and data_type.precision > 15
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) of each ``value`` per numeric ``column_name``, including nulls.

    ``digits`` distinguishes longs and decimals that round to the same double.
    """
    high_precision = {
        field.name
        for field in get_fields(df, columns)
        if _exceeds_double_precision(field)
    }
    null_str = F.lit(None).cast("string")
    if high_precision:
        structs = {
            name: F.struct(
                as_number(name).alias("value"),
                (as_level(name) if name in high_precision else null_str).alias(
                    "digits"
                ),
            )
            for name in columns
        }
        values_df = unpivot(
            df, structs, "cell", "struct<value:double,digits:string>"
        ).select("column_name", "cell.*")
    else:
        values_df = unpivot_numeric(df, columns).withColumn("digits", null_str)
    return values_df.groupBy("column_name", "value", "digits").agg(
        F.count("*").alias("n")
    )


def merge_frequencies(union_df: DataFrame) -> DataFrame:
    """Merge the unioned ``value_frequencies`` of several tables by summing their counts."""
    return union_df.groupBy("column_name", "value", "digits").agg(F.sum("n").alias("n"))


def profile_from_frequencies(
    frequencies_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``numeric_profile`` of ``columns`` from their materialized ``value_frequencies``."""
    aggregates = [*_column_statistics(), F.count("*").alias("n_distinct")]
    stats_df = summarize_groups(
        frequencies_df, ["column_name"], PERCENTILES, aggregates
    )
    ordinal = (
        F.array_position(array_literal(columns, "string"), F.col("column_name"))
        .cast("int")
        .alias("ordinal")
    )
    return add_missing_column_stats(stats_df, columns).select(
        ordinal, "column_name", *COUNTS, *DISTRIBUTION
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean and nine exact percentiles per numeric column in one scan.

    Null and NaN are treated as missing, and each counts as one distinct value. Percentiles ignore
    both. Range and mean ignore only null, so a NaN propagates to the maximum and the mean.
    """
    return profile_from_frequencies(
        checkpoint_table(value_frequencies(df, columns)), columns
    )


def explode_percentiles(
    stats_df: DataFrame, quantiles: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Explode the ``quantiles`` array of ``stats_df`` into one row per column and ``pct``."""
    exploded_df = stats_df.select(
        "*", F.posexplode(array_literal(percentiles, "int")).alias("_position", "pct")
    )
    return exploded_df.select(
        "column_name",
        "pct",
        "n_values",
        quantiles[F.col("_position")].alias("quantile"),
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = tuple(PERCENTILES.values()),
) -> DataFrame:
    """Return ``n_values`` and the exact ``quantile`` for each column and ``pct``."""
    pct_by_name = {f"p{pct}": pct for pct in percentiles}
    frequencies_df = checkpoint_table(value_frequencies(df, columns))
    stats_df = summarize_groups(
        frequencies_df, ["column_name"], pct_by_name, _group_statistics()
    )
    return explode_percentiles(
        add_missing_column_stats(stats_df, columns),
        F.array(*pct_by_name),
        list(pct_by_name.values()),
    )


def profile_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Mapping[str, int] = PERCENTILES,
) -> DataFrame:
    """Compute ``n_values``, ``n_missing``, range, mean and exact percentiles per group and column.

    Duplicate values are pre-aggregated before the shuffle, which pays off for large groups.
    """
    group_keys = [*keys, "column_name"]
    values_df = unpivot_numeric(df, columns, keep=[column(key) for key in keys])
    frequencies_df = values_df.groupBy(*map(column, group_keys), "value").agg(
        F.count("*").alias("n")
    )
    return summarize_groups(
        checkpoint_table(frequencies_df), group_keys, percentiles, _group_statistics()
    )


def profile_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Mapping[str, int] = PERCENTILES,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute ``profile_groups`` for skewed data, where most groups are small and a few may be very large.

    Small groups gain little from pre-aggregation, so their rows are shuffled once and then unpivoted.
    """
    small_df, large_df = split_by_group_size(
        stored(df.select(*map(column, [*keys, *columns]))), keys, max_sort_rows
    )
    # Unlike ``unpivot``, ``inline`` preserves the output partitioning, which avoids another shuffle.
    structs = [
        F.struct(F.lit(name).alias("column_name"), as_number(name).alias("value"))
        for name in columns
    ]
    values_df = small_df.repartition(*map(column, keys)).select(
        *map(column, keys), F.inline(F.array(*structs))
    )
    group_keys = [*keys, "column_name"]
    stats_df = summarize_small_groups(
        values_df.withColumn("n", F.lit(1)),
        group_keys,
        percentiles,
        _group_statistics(),
    )
    return (
        stats_df
        if large_df is None
        else stats_df.unionByName(profile_groups(large_df, keys, columns, percentiles))
    )


def profile_months(
    df: DataFrame,
    time_column: str,
    columns: Sequence[str],
    percentiles: Mapping[str, int] = PERCENTILES,
) -> DataFrame:
    """Run ``profile_groups`` by calendar ``month`` and add the month-over-month ``mean_ratio``."""
    month = F.trunc(column(time_column).cast("date"), "month").alias("_month")
    dated_df = df.filter(column(time_column).isNotNull()).select(
        month, *map(column, columns)
    )
    month_window = Window.partitionBy("column_name").orderBy("_month")
    is_consecutive = F.lag("_month").over(month_window) == F.add_months("_month", -1)
    ratio = F.when(
        is_consecutive, F.try_divide("mean", F.lag("mean").over(month_window))
    )
    stats_df = profile_groups(dated_df, ["_month"], columns, percentiles)
    return stats_df.withColumn("mean_ratio", ratio).withColumnRenamed("_month", "month")


def _target_statistics(target: Column) -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count(target).alias("n_targets"),
        F.avg(target).alias("target_mean"),
    ]


def target_mean_by_level(
    df: DataFrame, category_column: str, target_column: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_targets`` and ``target_mean`` per value of a column of any type, including null."""
    return df.groupBy(column(category_column)).agg(
        *_target_statistics(as_number(target_column))
    )


def category_profile(
    df: DataFrame, columns: Sequence[str], target_column: str
) -> DataFrame:
    """Compute ``n_rows`` and ``target_mean`` per ``column_name`` and ``column_value``. Supports streaming.

    Null is a separate level. Null targets are ignored, and a NaN target makes the mean NaN.
    """
    levels_df = unpivot_categorical(
        df, columns, keep=[as_number(target_column).alias("target")]
    )
    return (
        levels_df.groupBy("column_name", "column_value")
        .agg(*_target_statistics(F.col("target")))
        .drop("n_targets")
    )


def _typed_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``n``) of each value per ``column_name``, comparing values in their original type.

    The result has one value column per data type. Each row populates only the one for its source column's type.
    """
    fields = get_fields(df, columns)
    typed_nulls = {
        field.dataType: f"if(false, {quoted(field.name)}, NULL)" for field in fields
    }

    def build_struct(field: StructField) -> Column:
        exprs = {**typed_nulls, field.dataType: quoted(field.name)}.values()
        return F.expr(
            f"struct({', '.join(f'{expr} AS typed_{i}' for i, expr in enumerate(exprs))})"
        )

    unpivoted_df = unpivot(
        df,
        {field.name: build_struct(field) for field in fields},
        "cell",
        "struct<typed_0:string>",
    )
    values_df = unpivoted_df.select("column_name", "cell.*")
    return values_df.groupBy(*values_df.columns).agg(F.count("*").alias("n"))


def column_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact ``n_non_null``, ``n_distinct`` and ``n_missing`` for columns of any type (default: all).

    Null and NaN are treated as missing, and each counts as one distinct value.
    """
    columns = df.columns if columns is None else columns
    frequencies_df = _typed_frequencies(df, columns)
    value_columns = frequencies_df.columns[1:-1]
    stats_df = frequencies_df.groupBy("column_name").agg(
        _count_where(
            F.expr(" OR ".join(f"{name} IS NOT NULL" for name in value_columns))
        ).alias("n_non_null"),
        F.count("*").alias("n_distinct"),
        _count_where(all_missing(frequencies_df, value_columns)).alias("n_missing"),
    )
    return add_missing_column_stats(stats_df, columns)


def content_summary(df: DataFrame) -> DataFrame:
    """Compute column statistics that are independent of file format, to reconcile a copy with its source.

    ``n_missing`` counts null, NaN and empty strings, which CSV cannot distinguish from null.
    ``n_distinct`` counts the remaining distinct values, and ``mean`` covers only finite numbers.
    """
    frequencies_df = _typed_frequencies(df, df.columns)
    value_columns = frequencies_df.columns[1:-1]
    is_missing = all_missing(frequencies_df, value_columns)
    finite_value = F.lit(None).cast("double")
    for field in get_fields(frequencies_df, value_columns):
        if isinstance(field.dataType, StringType):
            is_missing |= F.col(field.name).eqNullSafe("")
        elif isinstance(field.dataType, NumericType):
            finite_value = F.when(is_invalid(field), finite_value).otherwise(
                as_number(field.name)
            )
    stats_df = frequencies_df.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        _count_where(is_missing).alias("n_missing"),
        F.count_if(~is_missing).alias("n_distinct"),
        *_range_and_mean(finite_value),
    )
    return add_missing_column_stats(stats_df, df.columns).drop("min", "max")
