"""Tests for loading, exporting and restoring files."""

import datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tabreg import SchemaError, export_table, load_table
from tabreg.functions.columns import create_local_dataframe
from tabreg.sources.csv_lines import validate_lines, write_csv_files
from tabreg.sources.files import load_with_expected_schema
from tabreg.streaming.job import Destination, read_file_stream
from tests.comparing import assert_rows

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
EDGE_CASE_STRINGS = [
    " a ",
    "NA",
    "01",
    '"',
    'a,"b"',
    "\\",
    'a,\\"',
    "a,b\\",
    "#",
    "x\ny",
    "x\r\ny",
    "x\ry",
    "\t",
    "東部",
]


def make_archive_df(spark, *lines: str):
    return create_local_dataframe(
        spark,
        [(1, line_no, text) for line_no, text in enumerate(lines, start=1)],
        LINE_SCHEMA,
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_export_round_trip_preserves_schema_and_rows(spark, tmp_path, file_format):
    rows = [
        (text, 0.1 + 0.2, Decimal(77 * 10**18 + 1), datetime.date(2024, 2, 29), None)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        (None, value, None, None, None)
        for value in (nan, inf, -inf, 5e-324, None, None)
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "`a text` string, `a.number` double, serial decimal(20,0), day date, unused int",
    )
    export_table(df, str(tmp_path / "copy"), file_format)
    loaded_df = load_table(spark, str(tmp_path / "copy"), file_format)
    assert loaded_df.dtypes == df.dtypes
    assert_rows(loaded_df, rows)


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        export_table(spark.range(1), str(tmp_path), "csv")
    assert (tmp_path / "mine.txt").read_text() == "keep"


@pytest.mark.parametrize("order", [1, -1])
def test_schema_inference_widens_types_regardless_of_row_order(spark, tmp_path, order):
    columns = [
        ("int", "1", ""),
        ("bigint", "1", "2147483648"),
        ("decimal(19,0)", "5000000000", "-9999999999999999999"),
        ("double", "1", "1.5E1"),
        ("double", "1" * 39, "NaN"),
        ("boolean", "TRUE", "false"),
        ("date", "2024-02-29", ""),
        ("timestamp", "2024-02-29", "2024-03-01 10:00:00"),
        ("string", "2024-03-01 10:00:00", "2024"),
        ("string", "12:30", "13:45"),
        ("string", "1", "NA"),
        ("string", "3D", "4F"),
        ("double", "-Inf", "Infinity"),
        ("string", "1", '"2,5"'),
        ("string", "", ""),
    ]
    expected_types, *rows = zip(*columns)
    header = [f"c{i}" for i in range(len(columns))]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(map(",".join, [header, *rows[::order]]))
    )
    assert load_table(spark, str(tmp_path / "sheet.csv")).dtypes == list(
        zip(header, expected_types)
    )


def test_expected_schema_is_applied_to_raw_strings(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Code,Count,other\n04,1.5,x\n7,2,y\n")
    loaded_df = load_with_expected_schema(
        spark, str(tmp_path), StructType.fromDDL("count int, code string")
    )
    assert_rows(loaded_df, [(None, "04"), (2, "7")])
    with pytest.raises(SchemaError, match="absent"):
        load_with_expected_schema(
            spark, str(tmp_path), StructType.fromDDL("absent int")
        )


def test_suffixed_numbers_parse_as_null_in_batch_and_streaming(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("n,x\n1,30d\n2,5F\n3,1e3\n4,-Inf\n5,NaN\n6,?\n")
    path = str(tmp_path / "sheet.csv")
    schema = "n int, x double"
    expected = [(1, None), (2, None), (3, 1000.0), (4, -inf), (5, nan), (6, None)]
    assert_rows(
        load_with_expected_schema(spark, path, StructType.fromDDL(schema)), expected
    )
    assert_rows(
        Destination(str(tmp_path / "job"))
        .append(read_file_stream(spark, path, schema, "csv"))
        .finish(),
        expected,
    )
    assert_rows(
        load_table(spark, path, "csv", schema, nanValue="?").filter("n = 6"), [(6, nan)]
    )


def test_plain_json_with_nan_and_infinity_loads_as_numbers(spark, tmp_path):
    rows = [
        ("04", "NaN", 0.1 + 0.2),
        ("7", "none", nan),
        ("7", None, -inf),
        (None, "1", 5e-324),
    ]
    df = create_local_dataframe(spark, rows, "code string, note string, `x.y` double")
    df.write.json(str(tmp_path / "plain"))
    loaded_df = load_table(spark, str(tmp_path / "plain"), "json")
    assert loaded_df.dtypes == df.dtypes
    assert_rows(loaded_df, rows)


def test_each_partition_is_written_as_csv_with_header(spark, tmp_path):
    lines_df = make_archive_df(spark, "n,text", *(f"{i}, x " for i in range(10)))
    output_dir = write_csv_files(lines_df.repartition(3), str(tmp_path / "files"))
    parts = [file.read_text().splitlines() for file in tmp_path.glob("files/part-*")]
    assert [part[0] for part in parts] == ["n,text"] * 3
    assert sorted(line for part in parts for line in part[1:]) == [
        f"{i}, x " for i in range(10)
    ]
    assert_rows(load_table(spark, output_dir), [(i, " x ") for i in range(10)])


def test_archive_requires_header_but_not_data_rows(spark, tmp_path):
    loaded_df = load_table(
        spark, write_csv_files(make_archive_df(spark, "n,text"), str(tmp_path / "bare"))
    )
    assert (loaded_df.columns, loaded_df.collect()) == (["n", "text"], [])
    with pytest.raises(SchemaError, match="no header"):
        write_csv_files(make_archive_df(spark), str(tmp_path / "empty"))


def test_numeric_columns_are_validated_strictly(spark):
    # Synthetic lines, most deliberately malformed, mapped to the expected rejection reason and column.
    expected_by_line = {
        "+1,1e3": (None, None),
        '"",NaN': (None, None),
        "-2147483648,-.5": (None, None),
        ",": (None, None),
        " 1,1": ("bad_value", "n"),
        "1.0,x": ("bad_value", "n"),
        "2147483648,1": ("bad_value", "n"),
        "١,1": ("bad_value", "n"),
        "1,1d": ("bad_value", "a.x"),
        "1,1 ": ("bad_value", "a.x"),
        "1,nan": ("bad_value", "a.x"),
        "1,Infinity": ("bad_value", "a.x"),
        "1": ("field_count", None),
        '"1,1"': ("field_count", None),
        "x,1,": ("field_count", None),
    }
    validated_df = validate_lines(
        make_archive_df(spark, "n,a.x", *expected_by_line, "", "  "),
        StructType.fromDDL("n int, `a.x` double"),
    )
    assert [
        (row.reason, row.column_name)
        for row in validated_df.orderBy("line_no").collect()
    ] == list(expected_by_line.values())
