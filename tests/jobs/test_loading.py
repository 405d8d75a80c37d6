"""Check the CSV ingestion jobs against Python's built-in CSV reader."""

from tabreg.queries import loading, streams
from tabreg.sources.snapshots import SnapshotStore
from tests import brute_force as plain
from tests.comparing import assert_records, assert_rows


def test_csv_import_returns_one_row_per_data_line(spark, data_dir):
    assert_records(
        loading.csv_import(spark, data_dir),
        plain.read_csv_rows(data_dir, "billing_csv", plain.BILLING_COLUMN_TYPES),
    )


def test_streaming_ingest_returns_cleaned_rows(spark, data_dir):
    expected = plain.clean(
        plain.read_csv_rows(data_dir, "billing_csv", plain.BILLING_COLUMN_TYPES)
    )
    assert_records(streams.stream_csv_ingest(spark, data_dir), expected)


def test_streaming_ingest_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = streams.stream_csv_ingest(spark, odd_dir, str(tmp_path)).collect()
    assert_rows(
        streams.stream_csv_ingest(spark, odd_dir, str(tmp_path)), first_run_rows
    )


def test_schema_inference_considers_every_line(spark, data_dir):
    assert [
        row[1:]
        for row in loading.csv_schema_inference(spark, data_dir)
        .orderBy("ordinal")
        .collect()
    ] == [
        ("id", "bigint", "id"),
        ("Tariff Name", "string", "categorical"),
        ("usage.gb", "double", "continuous"),
        ("roaming bytes", "bigint", "continuous"),
        ("sim_serial", "decimal(20,0)", "continuous"),
        ("auto_pay", "boolean", "continuous"),
        ("joined_on", "date", "unsupported"),
        ("last_seen", "timestamp", "unsupported"),
        ("fax", "string", "categorical"),
        ("credit score", "string", "categorical"),
        ("label", "int", "continuous"),
        ("features", "string", "categorical"),
        ("remark", "string", "categorical"),
        ("AvgBill", "double", "target"),
    ]


def test_declared_schema_load_accounts_for_all_lines_and_overwrites_on_rerun(
    spark, data_dir, tmp_path
):
    header, lines = plain.read_csv_lines(data_dir, "billing_csv")
    dtypes = [
        {**plain.BILLING_COLUMN_TYPES, "rating": "int"}.get(name.lower())
        for name in header
    ]
    loaded, rejected = [], []
    for line, fields in lines:
        values = [plain.parse_field(text, dtype) for text, dtype in zip(fields, dtypes)]
        invalid_columns = [
            name
            for name, text, value in zip(header, fields, values)
            if text and value is None
        ]
        if len(fields) != len(header):
            rejected.append({**line, "reason": "field_count", "column_name": None})
        elif invalid_columns:
            rejected.append(
                {**line, "reason": "bad_value", "column_name": invalid_columns[0]}
            )
        else:
            loaded.append(values)

    loading.csv_declared_load(spark, data_dir, str(tmp_path))
    assert_records(loading.csv_declared_load(spark, data_dir, str(tmp_path)), rejected)
    assert_rows(SnapshotStore(spark, str(tmp_path)).read("loaded"), loaded)
    assert "rating" in {line["column_name"] for line in rejected}


def test_customer_care_column_roles(spark, data_dir):
    columns_by_role = {}
    for row in loading.column_roles(spark, data_dir).orderBy("ordinal").collect():
        columns_by_role.setdefault(row.role, []).append(row.column_name)
    assert columns_by_role == {
        "id": ["id"],
        "target": ["avgbill"],
        "categorical": ["tariff", "brand", "tariff_index", "agent_note"],
        "continuous": [
            "auto_pay",
            "credit_limit",
            "sim_serial",
            "signal_db",
            "household",
            "fax_minutes",
            "features",
        ],
        "unsupported": ["joined_on", "last_contact", "addons", "address"],
    }
