"""DuckDB SQL fragments shared by the ``*_SQL`` statements defined alongside the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from tabreg.queries.tables import NUMERIC_COLUMNS, OBSERVATION_SCHEMA, TARGET


def non_empty_row_sql(schema: str) -> str:
    """Build a SQL predicate checking that at least one column in ``schema`` is neither null nor NaN."""
    fields = (field.split(maxsplit=1) for field in schema.split(", "))
    return " OR ".join(
        f"NOT isnan({name})" if dtype == "double" else f"{name} IS NOT NULL"
        for name, dtype in fields
    )


def unpivot_sql(
    source: str,
    columns: Sequence[str],
    value_column: str,
    value_type: str,
    id_column: str = "",
) -> str:
    """Build SQL to unpivot ``columns`` of ``source`` into ``column_name`` and ``value_column``, keeping ``id_column``."""
    return " UNION ALL ".join(
        f"SELECT {id_column}{', ' if id_column else ''}'{name}' AS column_name, {name}::{value_type} AS {value_column} FROM {source}"
        for name in columns
    )


def percentile_sql(sorted_values: str, percent: int | str) -> str:
    """Build a SQL expression for the element of ``sorted_values`` at rank ceil(percent * n / 100)."""
    return f"{sorted_values}[({percent} * len({sorted_values}) + 99) // 100]"


SORTED_VALUES_SQL = "list(value ORDER BY value) FILTER (WHERE NOT isnan(value))"
IS_TRAIN_SQL = "('0x' || md5('1234:' || id)[:8])::BIGINT < 0.8 * 4294967296"
VALID_SUBSCRIBERS_SQL = f"""
    SELECT DISTINCT * FROM subscribers
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(COLUMNS({[*NUMERIC_COLUMNS, TARGET]})::DOUBLE)
"""
MESSAGES_SQL = "SELECT DISTINCT * FROM bill_feed"
NON_EMPTY_MESSAGES_SQL = f"{MESSAGES_SQL} WHERE {non_empty_row_sql(OBSERVATION_SCHEMA)}"
METRICS_SQL = """
    CASE WHEN min(label) < max(label) THEN 1 - avg((label - prediction) ** 2) / var_pop(label) END AS r2,
    avg((label - prediction) ** 2) AS mse,
    sqrt(avg((label - prediction) ** 2)) AS rmse,
    avg(abs(label - prediction)) AS mae
"""


def clean_sql(table: str) -> str:
    """Build SQL to deduplicate ``table`` and drop rows where every column is null or NaN."""
    return f"SELECT * FROM {table} EXCEPT {empty_rows_sql(table)}"


def empty_rows_sql(table: str) -> str:
    """Build SQL to select the rows of ``table`` where every column is null or NaN."""
    return f"SELECT * FROM {table} WHERE {is_missing_sql('COLUMNS(*)')}"


def is_missing_sql(expr: str) -> str:
    """Build a SQL predicate checking that ``expr``, of any type, is null or NaN."""
    return f"({expr} IS NULL OR (typeof({expr}) IN ('FLOAT', 'DOUBLE') AND {expr}::VARCHAR LIKE '%nan'))"
