"""Helpers for quoting, unpivoting and constructing columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quoted(name))


def as_number(name: str) -> Column:
    """Cast a numeric column to the nearest double; booleans become 0 and 1."""
    return F.expr(f"CAST({quoted(name)} AS DOUBLE)")


def as_level(name: str) -> Column:
    """Cast a categorical column to string; integer codes become decimal strings."""
    return F.expr(f"CAST({quoted(name)} AS STRING)")


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending the values to Spark in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def unpivot(
    df: DataFrame,
    values: Mapping[str, Column],
    value_name: str,
    value_type: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, with ``keep``, ``column_name`` and the value.

    The long format allows any number of columns to be aggregated in a single pass.
    """
    if not values:
        placeholder = {"": F.lit(None).cast(value_type)}
        return unpivot(df.limit(0), placeholder, value_name, value_type, keep)
    wide_df = df.select(*keep, *values.values())
    id_columns = wide_df.columns[: len(keep)]
    temp_names = [f"_stacked_{position}" for position in range(len(values))]
    value_columns = [
        F.expr(f"{temp_name} AS {quoted(name)}")
        for temp_name, name in zip(temp_names, values)
    ]
    return wide_df.toDF(*id_columns, *temp_names).unpivot(
        [quoted(name) for name in id_columns], value_columns, "column_name", value_name
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``keep``, ``column_name`` and a double ``value``."""
    return unpivot(
        df, {name: as_number(name) for name in columns}, "value", "double", keep
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``keep``, ``column_name`` and a string ``column_value``."""
    return unpivot(
        df, {name: as_level(name) for name in columns}, "column_value", "string", keep
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    flagged = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    return F.array_compact(F.array(*flagged).cast("array<string>"))


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of ``columns`` that is independent of row order."""
    hash_inputs = [
        expr for name in columns for expr in (column(name).isNull(), column(name))
    ]
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as weights or metrics. Reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
