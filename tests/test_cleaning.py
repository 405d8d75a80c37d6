"""Test the handling of duplicate, empty, conflicting and invalid rows."""

import re
from math import inf, nan

import pytest

from tabreg import InvalidRowsError
from tabreg.functions.columns import create_local_dataframe
from tabreg.operators.cleaning import (
    audit_duplicates,
    clean,
    find_conflicts,
    quarantine_invalid,
)
from tests.comparing import assert_rows, get_physical_plan

SCHEMA = "id int, `the plan` string, `usage.gb` double"
RETAINED_ROWS = [
    (1, "a", 0.0),
    (1, "A", 0.0),
    (2, None, nan),
    (2, None, None),
    (3, "b", inf),
    (None, "", None),
]
DROPPED_ROWS = [
    (1, "a", -0.0),
    (2, None, nan),
    (3, "b", inf),
    (None, None, None),
    (None, None, None),
    (None, None, nan),
]


@pytest.fixture
def table(spark):
    return create_local_dataframe(spark, RETAINED_ROWS + DROPPED_ROWS, SCHEMA)


def test_clean_keeps_partially_null_rows_and_is_idempotent(table):
    assert_rows(clean(table), RETAINED_ROWS)
    assert_rows(clean(clean(table)), RETAINED_ROWS)


def test_clean_preserves_schema_and_deduplicates_nested_values(table):
    nested_df = table.selectExpr(
        "id AS count", "array(`usage.gb`) AS list", "struct(`the plan`) AS details"
    )
    assert clean(nested_df).schema == nested_df.schema
    assert sorted(map(repr, clean(nested_df).collect())) == sorted(
        map(repr, nested_df.distinct().collect())
    )
    assert clean(table.limit(0)).count() == clean(table.select()).count() == 0


def test_clean_supports_streaming_append_mode(spark, table, tmp_path):
    source_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("source", "output", "state")
    )
    table.filter("id > 1 OR id IS NULL").write.parquet(source_dir)
    writer = clean(
        spark.readStream.schema(table.schema).parquet(source_dir)
    ).writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint_dir).awaitTermination()
    assert_rows(spark.read.parquet(output_dir), RETAINED_ROWS[2:])


def test_audit_reports_row_counts(table):
    assert_rows(audit_duplicates(table), [(12, 8, 6, 6)])
    assert_rows(audit_duplicates(table.limit(0)), [(0, 0, 0, 0)])


def test_audit_shuffles_row_digest_instead_of_raw_columns(table):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(audit_duplicates(table))
    )
    assert exchange_inputs
    assert not [
        name
        for name in table.columns
        for columns in exchange_inputs
        if f"{name}#" in columns
    ]


# The malformed strings in these cases are synthetic test data.
@pytest.mark.parametrize(
    ("values", "n_distinct", "n_kept"),
    [
        (
            [
                "NULL",
                "''",
                "'null'",
                "'a'",
                "'A'",
                "'a '",
                "string(x'ff')",
                "string(x'fe')",
            ],
            8,
            7,
        ),
        (["repeat('a', 30000) || 'b'", "repeat('a', 30000) || 'c'"], 2, 2),
        (["'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"], 1, 1),
        (
            [
                "NULL",
                "double('nan')",
                "0d",
                "-0d",
                "double('inf')",
                "double('-inf')",
                "0.3d",
                "0.1d + 0.2d",
            ],
            7,
            5,
        ),
        (["NULL", "float('nan')", "0f", "-0f", "1f", "1.0000001f"], 5, 3),
        (["12345678901234567890BD", "12345678901234567891BD"], 2, 2),
        (["NULL", "true", "false"], 3, 2),
        (["date'0001-01-01'", "date'0000-01-01'", "date'-0001-01-01'"], 3, 3),
        (
            [
                "timestamp'2024-01-01 00:00:00.000001'",
                "timestamp'2024-01-01 00:00:00.000002'",
            ],
            2,
            2,
        ),
        (
            [
                "timestamp_ntz'2024-01-01 00:00:00.000001'",
                "timestamp_ntz'2024-01-01 00:00:00.000002'",
            ],
            2,
            2,
        ),
        (
            [
                "NULL",
                "array()",
                "array(NULL)",
                "array(0d, 1d)",
                "array(-0d, 1d)",
                "array(1d, 0d)",
            ],
            5,
            4,
        ),
        (["NULL", "struct(double(NULL))", "struct(0d)", "struct(-0d)"], 3, 2),
    ],
)
def test_audit_counts_distinct_values_for_each_data_type(
    spark, values, n_distinct, n_kept
):
    df = spark.range(0, 2, 1, 2).selectExpr(
        f"explode(array({', '.join(values)})) AS value"
    )
    assert_rows(audit_duplicates(df), [(2 * len(values), n_distinct, n_kept, n_kept)])


def test_audit_respects_column_boundaries_for_null_and_non_null_ids(spark):
    string_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        (None, None),
    ]
    rows = [(key, *pair) for key in (1, 1, None) for pair in string_pairs]
    assert_rows(
        audit_duplicates(
            create_local_dataframe(spark, rows, "id int, one string, other string")
        ),
        [(24, 16, 15, 15)],
    )


def test_null_and_nan_conflict_but_exact_duplicates_do_not(table):
    assert_rows(
        find_conflicts(table, "id"), [(1, 3, 2, "the plan"), (2, 3, 2, "usage.gb")]
    )


def test_quarantine_splits_input_into_valid_and_invalid_rows(table, tmp_path):
    result = quarantine_invalid(clean(table), str(tmp_path))
    assert_rows(result.passed.union(result.quarantined.select("row.*")), RETAINED_ROWS)
    expected_errors = [
        (2, "the plan,usage.gb"),
        (2, "the plan,usage.gb"),
        (1, "usage.gb"),
        (2, "id,usage.gb"),
    ]
    assert_rows(result.quarantined.drop("row"), expected_errors)


def test_strict_mode_reports_invalid_columns_and_writes_nothing(table, tmp_path):
    with pytest.raises(InvalidRowsError, match=r"'usage.gb' \(4 rows\)"):
        quarantine_invalid(clean(table), str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    assert (
        quarantine_invalid(
            table.filter("id = 1"), str(tmp_path), strict=True
        ).passed.count()
        == 3
    )
