"""Remove duplicate, empty and invalid rows, and audit what was removed.

Rows are compared on the full values of all columns: null equals null, NaN equals NaN and -0.0 equals 0.0.
Duplicates are aggregated map-side before the shuffle, so a heavily duplicated row does not
cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.errors import InvalidRowsError
from tabreg.functions.columns import column, names_where, quoted
from tabreg.functions.digests import is_hashable_field, row_digest
from tabreg.functions.validity import all_missing, all_valid, get_fields, is_invalid
from tabreg.operators.levels import look_up
from tabreg.sources.snapshots import SnapshotStore
from tabreg.sources.storage import checkpoint_table

AUDIT_COUNTS = ("rows_before", "distinct_before", "rows_after", "distinct_after")

_COPIES = "_tabreg_copies"
_DIGEST = "_tabreg_digest"
_EMPTY = "_tabreg_empty"
_ID = "_tabreg_id"
_REPEATED = "_tabreg_repeated"
_WAS_EMPTY = "_tabreg_was_empty"


def drop_duplicate_rows(df: DataFrame, in_column_order: bool = False) -> DataFrame:
    """Deduplicate rows on all columns.

    Spark's ``distinct`` reorders columns for its shuffle. For batch DataFrames, ``in_column_order`` preserves
    their order, which improves compression in wide tables where related columns are adjacent.
    """
    if in_column_order and df.columns and not df.isStreaming:
        return count_row_occurrences(df).drop(_COPIES, _EMPTY)
    return df.distinct()


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that contain only null or NaN in ``columns`` (default: all)."""
    return df.filter(~all_missing(df, columns))


def drop_invalid_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of ``columns`` (default: all)."""
    return df.filter(all_valid(df, columns))


def clean(df: DataFrame) -> DataFrame:
    """Drop empty and duplicate rows. Rows with only some values missing are kept."""
    return drop_duplicate_rows(drop_empty_rows(df), in_column_order=True)


def select_modelling_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with invalid values in ``columns``, deduplicate on the full row, then select ``columns``."""
    return drop_duplicate_rows(drop_invalid_rows(df, columns)).selectExpr(
        *map(quoted, columns)
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences and flag empty rows, so cleaning and auditing can share one shuffle."""
    counts_df = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(_COPIES))
    return counts_df.withColumn(_EMPTY, all_missing(df))


def clean_from_counts(counts_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty rows from the output of ``count_row_occurrences``."""
    return counts_df.filter(~F.col(_EMPTY)).drop(_COPIES, _EMPTY)


def audit_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute the four ``AUDIT_COUNTS`` from the output of ``count_row_occurrences``."""
    n_non_empty = F.count_if(~F.col(_EMPTY))
    count_exprs = (
        F.coalesce(F.sum(_COPIES), F.lit(0)),
        F.count("*"),
        n_non_empty,
        n_non_empty,
    )
    return counts_df.agg(
        *[expr.alias(name) for name, expr in zip(AUDIT_COUNTS, count_exprs)]
    )


def audit_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the exact total and distinct row counts before and after cleaning.

    Counting doesn't need the original values, so hashable columns are shuffled as one SHA-256 digest
    regardless of their number or size. Other columns, such as arrays and structs, are compared directly.
    """
    hashable_fields = [field for field in df.schema if is_hashable_field(field)]
    unhashable_cols = [
        column(field.name) for field in df.schema if not is_hashable_field(field)
    ]
    hashed = df.select(
        row_digest(hashable_fields).alias(_DIGEST),
        *unhashable_cols,
        all_missing(df).alias(_WAS_EMPTY),
    )
    return audit_from_counts(
        count_row_occurrences(hashed).withColumn(_EMPTY, F.col(_WAS_EMPTY))
    )


def find_conflicts(df: DataFrame, id_column: str) -> DataFrame:
    """Return IDs that have multiple distinct rows, along with the conflicting columns.

    Most IDs are unique and are ruled out by scanning only the ID column. For duplicate IDs,
    a column conflicts if its minimum and maximum differ or it is null in only some rows.
    This takes constant space per ID, regardless of its row count.
    """
    keyed = df.withColumn(_ID, column(id_column))
    dup_ids = (
        keyed.groupBy(_ID)
        .agg(F.count("*").alias("n_rows"), F.lit(True).alias(_REPEATED))
        .filter("n_rows > 1")
    )
    candidates = look_up(
        keyed.filter(F.col(_ID).isNotNull()), checkpoint_table(dup_ids), [_ID]
    ).filter(_REPEATED)
    versions = count_row_occurrences(candidates.drop(_ID, _REPEATED))
    n_versions = F.count("*")
    conflict_flags = {
        name: (F.min(column(name)) != F.max(column(name)))
        | F.count(column(name)).between(1, n_versions - 1)
        for name in df.columns
        if name != id_column
    }
    return (
        versions.groupBy(column(id_column))
        .agg(
            F.sum(_COPIES).alias("n_rows"),
            n_versions.alias("n_versions"),
            F.array_join(names_where(conflict_flags), ",").alias("differing_columns"),
        )
        .filter("n_versions > 1")
    )


def find_invalid_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each row that ``drop_invalid_rows`` drops as a ``row`` struct, with ``n_bad`` and ``bad_columns``."""
    bad_cols = names_where(
        {field.name: is_invalid(field) for field in get_fields(df, columns)}
    )
    return df.filter(~all_valid(df, columns)).select(
        F.struct("*").alias("row"),
        F.size(bad_cols).alias("n_bad"),
        F.array_join(bad_cols, ",").alias("bad_columns"),
    )


def validate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Raise ``InvalidRowsError``, listing the affected columns, if any row is invalid."""
    fields = get_fields(df, columns)
    invalid_counts = df.agg(
        *[F.count_if(is_invalid(field)) for field in fields]
    ).first()
    violations = [
        f"{field.name!r} ({count} rows)"
        for field, count in zip(fields, invalid_counts)
        if count
    ]
    if violations:
        raise InvalidRowsError(
            f"null, NaN or infinite values in {', '.join(violations)}"
        )


@dataclass(frozen=True)
class QuarantineResult:
    """Valid rows ready for encoding, and the invalid rows written to quarantine."""

    passed: DataFrame
    quarantined: DataFrame


def quarantine_invalid(
    df: DataFrame, output_path: str, strict: bool = False
) -> QuarantineResult:
    """Write invalid rows to ``output_path``, replacing any previous quarantine, and return both sets of rows.

    In ``strict`` mode, any invalid row raises an error before anything is written.
    """
    if strict:
        validate_rows(df)
    quarantined = SnapshotStore(df.sparkSession, output_path).replace(
        "quarantine", find_invalid_rows(df)
    )
    return QuarantineResult(drop_invalid_rows(df), quarantined)
