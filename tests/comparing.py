"""Test helpers for comparing results, ignoring row order and floating-point noise."""

from __future__ import annotations

import io
import itertools
import math
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import PERCENTS, is_missing


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point noise rarely changes the row order."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (True, 0) if math.isnan(value) else (False, float(f"{value:.7e}"))
        for value in floats
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, counting duplicates. NaN equals NaN."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} instead of {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(value, expected_value, tolerance)
            for value, expected_value in pairs
        ), f"{row} instead of {expected_row}"


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as ``sql`` run on the tables in ``data_dir``."""
    with open_tables(data_dir) as conn:
        expected = conn.sql(sql)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def assert_records(
    actual: DataFrame, expected: Iterable[dict], tolerance: float = 1e-7
) -> None:
    """Like ``assert_rows``, but with expected rows as dictionaries. Only the columns of ``actual`` are compared."""
    assert_rows(
        actual,
        [[record[name] for name in actual.columns] for record in expected],
        tolerance,
    )


def assert_ranks_within(
    quantiles_df: DataFrame,
    rows: Sequence[dict],
    columns: Sequence[str],
    rank_error: float,
) -> None:
    """Assert that each estimated percentile occurs in its column within ``rank_error`` of the exact rank."""
    estimates = sorted(quantiles_df.collect())
    assert [(row.column_name, row.pct) for row in estimates] == list(
        itertools.product(sorted(columns), PERCENTS)
    )
    for name, percent, n_values, quantile in estimates:
        values = sorted(row[name] for row in rows if not is_missing(row[name]))
        min_rank = bisect_left(values, quantile) + 1
        max_rank = bisect_right(values, quantile)
        rank_tolerance = math.ceil(rank_error * len(values))
        assert n_values == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= math.ceil(percent * len(values) / 100)
            <= max_rank + rank_tolerance
        )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
