"""Predicates for missing values and invalid model inputs.

A value is *missing* if it is null or NaN, and *invalid* if it is missing or infinite.
Empty strings, empty arrays and structs of nulls are valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabreg.functions.columns import column, quoted


def get_fields(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[StructField]:
    """Return the schema fields for ``columns`` (default: all)."""
    return list(df.schema) if columns is None else [df.schema[name] for name in columns]


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def _missing_sql(field: StructField) -> str:
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if _is_floating(field)
        else f"({name} IS NULL)"
    )


def _valid_sql(field: StructField) -> str:
    name = quoted(field.name)
    # Spark orders NaN above infinity, so one comparison rules out both.
    finite_clause = f" AND abs({name}) < double('inf')" if _is_floating(field) else ""
    return f"({name} IS NOT NULL{finite_clause})"


def is_missing(field: StructField) -> Column:
    """Check whether the field is null or NaN."""
    return F.expr(_missing_sql(field))


def is_invalid(field: StructField) -> Column:
    """Check whether the field is null, NaN or infinite."""
    return F.expr(f"NOT {_valid_sql(field)}")


def all_missing(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check whether a row has only null or NaN values in ``columns`` (default: all)."""
    return F.expr(" AND ".join(map(_missing_sql, get_fields(df, columns))) or "true")


def all_valid(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Check whether a row has no null, NaN or infinite values in ``columns`` (default: all)."""
    return F.expr(" AND ".join(map(_valid_sql, get_fields(df, columns))) or "true")


def canonical(field: StructField) -> Column:
    """Normalize floats to one bit pattern per value: -0.0 becomes 0.0, and every NaN the canonical NaN."""
    value = column(field.name)
    if not _is_floating(field):
        return value
    return (
        F.nanvl(value + 0.0, F.lit(float("nan"))).cast(field.dataType).alias(field.name)
    )
