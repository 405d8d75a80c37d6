"""Row hashes used in place of the full values when rows only need to be compared for equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tabreg.functions.validity import canonical

_HASHABLE_TYPES = (BooleanType, NumericType, DateType, TimestampType, TimestampNTZType)


def is_hashable_field(field: StructField) -> bool:
    """Return whether the field is a boolean, numeric, date, timestamp or default-collation string."""
    return isinstance(field.dataType, _HASHABLE_TYPES) or field.dataType == StringType()


def row_digest(fields: Sequence[StructField]) -> Column:
    """Return the full SHA-256 digest of hashable ``fields``, with the same equality semantics as ``groupBy``."""
    values = [
        _to_json_safe(field).alias(str(position))
        for position, field in enumerate(fields)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def _to_json_safe(field: StructField) -> Column:
    """Cast the field for lossless JSON: ``to_json`` truncates timestamps to milliseconds and replaces invalid UTF-8."""
    value = canonical(field)
    if isinstance(field.dataType, StringType):
        return value.cast("binary")
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(value)
    if isinstance(field.dataType, (DateType, TimestampNTZType)):
        return value.cast("string")
    return value
