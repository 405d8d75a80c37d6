"""Load tables by path and format, and export them so that they round-trip unchanged."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tabreg.errors import SchemaError
from tabreg.functions.columns import column
from tabreg.sources.filesystem import read_json_document, write_document

log = logging.getLogger(__name__)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Stricter than Spark's parsers, which also trim whitespace and accept suffixes, as in '30d' or '4F'.
REAL_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
)
_NON_FINITE_PATTERN = r"\A(?:NaN|[+-]?Inf(?:inity)?)\z"
# Reader options that set a custom string representation for non-finite values.
_NON_FINITE_OPTIONS = {
    "nanvalue": "NaN",
    "positiveinf": "Infinity",
    "negativeinf": "-Infinity",
}
_DATE_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_METADATA_FILE = "_table.json"

READ_OPTIONS = {"csv": {"header": "true"}}
_EXPORT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


def load_table(
    spark: SparkSession,
    path: str,
    source_format: str = "csv",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Load a file, folder or glob in any format that Spark supports.

    CSV files are expected to have a header. Column types come from ``schema`` if given, then from
    the metadata file written by ``export_table``. Otherwise they are inferred from all files, which
    takes up to two extra passes for CSV and JSON. ``options`` are passed to Spark's reader.
    """
    metadata = read_json_document(spark, f"{path}/{_METADATA_FILE}")
    if metadata is not None:
        schema = schema or StructType.fromJson(metadata["schema"])
        options = {**metadata["options"], **options}
    reader = spark.read.format(source_format).options(
        **{**READ_OPTIONS.get(source_format.lower(), {}), **options}
    )
    if source_format.lower() == "csv":
        schema = _infer_csv_schema(reader, path, options) if schema is None else schema
        return load_csv(reader, path, schema, options)
    df = reader.load(path, schema=schema)
    return (
        _cast_json_numeric_columns(df)
        if schema is None and source_format.lower() == "json"
        else df
    )


def load_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str],
) -> DataFrame:
    """Load CSV files as a batch or stream, parsing fractional columns strictly so malformed values become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fractional_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, FractionalType)
    }
    read_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in fractional_types
                else field
            )
            for field in schema
        ]
    )
    parsed = {
        name: _numeric_text_or_null(column(name), options).try_cast(dtype).alias(name)
        for name, dtype in fractional_types.items()
    }
    return reader.load(path, schema=read_schema).select(
        *[parsed.get(name, column(name)) for name in schema.names]
    )


def _numeric_text_or_null(text: Column, options: Mapping[str, str]) -> Column:
    """Return ``text`` if it represents a number, NaN or infinity, and null otherwise."""
    numeric_text = F.when(
        text.rlike(f"{REAL_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}"), text
    )
    for name, value in options.items():
        if name.lower() in _NON_FINITE_OPTIONS:
            numeric_text = numeric_text.when(
                text == value, _NON_FINITE_OPTIONS[name.lower()]
            )
    return numeric_text


def _all_numeric(text: Column, options: Mapping[str, str]) -> Column:
    return F.count(_numeric_text_or_null(text, options)) == F.count(text)


def _cast_json_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast numeric columns to double if they were inferred as strings because JSON quotes NaN and infinity."""
    string_cols = {
        field.name: column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    if not string_cols:
        return df
    checks = [
        _all_numeric(text, {}) & F.bool_or(text.rlike(_NON_FINITE_PATTERN))
        for text in string_cols.values()
    ]
    numeric_cols = [
        name
        for name, is_numeric in zip(string_cols, df.agg(*checks).first())
        if is_numeric
    ]
    return (
        df.withColumns(
            {name: string_cols[name].cast("double") for name in numeric_cols}
        )
        if numeric_cols
        else df
    )


def _infer_csv_schema(
    reader: DataFrameReader, path: str, options: Mapping[str, str]
) -> StructType:
    """Infer the schema with Spark, then validate double, decimal and timestamp columns against the raw strings."""
    inferred = reader.option("inferSchema", "true").load(path).schema
    fields_to_check = [
        field
        for field in inferred
        if isinstance(field.dataType, (FractionalType, TimestampType))
    ]
    if not fields_to_check:
        return inferred
    raw_df = reader.load(
        path,
        schema=StructType([StructField(name, StringType()) for name in inferred.names]),
    )
    ddl_types = raw_df.agg(
        *[_infer_strict_type(field, options) for field in fields_to_check]
    ).first()
    types = {
        field.name: DataType.fromDDL(ddl_type)
        for field, ddl_type in zip(fields_to_check, ddl_types)
    }
    return StructType(
        [
            StructField(field.name, types.get(field.name, field.dataType))
            for field in inferred
        ]
    )


def _infer_strict_type(field: StructField, options: Mapping[str, str]) -> Column:
    """Build an aggregate giving the DDL type that fits all values of an inferred double, decimal or timestamp column.

    Spark infers '12:30' and '2024-03' as timestamps, and even '2024' if it follows a timestamp. It also
    infers '3D' as a double and '1.5E1' and '2,5' as integers, and widens decimals to bigint precision.
    """
    text = column(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.when(
            F.bool_and(text.rlike(_DATE_PREFIX_PATTERN)), "timestamp"
        ).otherwise("string")
    double_or_string = F.when(_all_numeric(text, options), "double").otherwise("string")
    if not isinstance(field.dataType, DecimalType):
        return double_or_string
    decimal_type = F.format_string(
        "decimal(%d,0)", F.max(F.length(F.ltrim(text, F.lit("+-0"))))
    )
    return F.when(F.bool_and(text.rlike(INTEGER_PATTERN)), decimal_type).otherwise(
        double_or_string
    )


def load_with_expected_schema(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    source_format: str = "csv",
    **options: str,
) -> DataFrame:
    """Load text files with schema inference and conform the result to ``expected_schema``.

    Header names are matched case-insensitively. A column inferred as a different type is
    re-parsed as the expected type, and values that don't fit become null. Casting instead
    would turn 1.5 into 1 and the code '04' into '4'.
    """
    df = load_table(spark, path, source_format, **options)
    expected_fields = {field.name.lower(): field for field in expected_schema}
    missing_cols = expected_fields.keys() - {name.lower() for name in df.columns}
    if missing_cols:
        raise SchemaError(
            f"the files in {path} lack the columns {sorted(missing_cols)}"
        )
    resolved_fields = [
        expected_fields.get(field.name.lower(), field) for field in df.schema
    ]
    read_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(df.columns, resolved_fields)
        ]
    )
    if read_schema != df.schema:
        log.warning(
            "%s looks like %s but is read as %s",
            path,
            df.schema.simpleString(),
            read_schema.simpleString(),
        )
        df = load_table(spark, path, source_format, read_schema, **options)
    return df.toDF(*[field.name for field in resolved_fields]).select(
        *map(column, expected_schema.names)
    )


def export_table(df: DataFrame, path: str, target_format: str) -> None:
    """Write ``df`` to a new folder, with a metadata file that lets ``load_table`` restore it.

    Text formats don't store types: without the metadata, a JSON date column would be read back
    as strings, and a CSV column of digit codes as numbers.
    """
    options = _EXPORT_OPTIONS.get(target_format.lower(), {})
    df.write.format(target_format).options(**options).save(path)
    metadata = {"schema": df.schema.jsonValue(), "options": options}
    write_document(df.sparkSession, f"{path}/{_METADATA_FILE}", metadata)
