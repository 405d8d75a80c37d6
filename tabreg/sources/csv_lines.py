"""Ingestion of CSV exports archived as a table of ``file_id``, ``line_no`` and ``line_text``.

Line 1 of each file is its header. Multiline records are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tabreg.errors import SchemaError
from tabreg.functions.columns import content_digest
from tabreg.sources.files import REAL_NUMBER_PATTERN, INTEGER_PATTERN
from tabreg.sources.snapshots import SnapshotStore
from tabreg.sources.storage import cached

# ``monotonically_increasing_id`` stores the row number within each partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def write_csv_files(lines: DataFrame, folder: str) -> str:
    """Append the data lines to ``folder`` as new CSV files and return the folder.

    Records are independent of their source file and order, so no shuffle is needed: each task writes
    its partition as one file, regardless of the size of any single export. The first export's
    header is used for all files, as when Spark reads a folder of CSV files.
    """
    header = lines.filter("line_no = 1").orderBy("file_id").first()
    if header is None:
        raise SchemaError("the archive holds no header line")
    is_partition_start = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    line_array = F.array(
        F.when(is_partition_start, F.lit(header.line_text)),
        F.expr("if(line_no > 1, line_text, NULL)"),
    )
    output_df = (
        lines.select(line_array.alias("texts"))
        .select(F.explode("texts").alias("text"))
        .filter("text IS NOT NULL")
    )
    output_df.write.mode("append").option("maxRecordsPerFile", 0).text(folder)
    return folder


def land_new_files(lines: DataFrame, folder: str, manifest_folder: str) -> str:
    """Like ``write_csv_files``, but only for the exports that are new or have changed since the last call.

    Delivery is at-least-once: the manifest is updated after the files are written, so a failure
    between the two steps causes duplicates rather than data loss.
    """
    manifest = SnapshotStore(lines.sparkSession, manifest_folder)
    with cached(
        lines.groupBy("file_id").agg(
            content_digest(["line_no", "line_text"]).alias("digest")
        )
    ) as file_digests:
        if manifest.latest():
            changed_files = file_digests.subtract(manifest.read("exports"))
            if not changed_files.count():
                return folder
            lines = lines.join(changed_files, "file_id", "semi")
        write_csv_files(lines, folder)
        manifest.replace("exports", file_digests)
    return folder


@dataclass(frozen=True)
class DeclaredLoadResult:
    """Tables written by ``load_with_declared_schema``. Every data line is either loaded or rejected."""

    loaded: DataFrame
    rejected: DataFrame


def _parse_strictly(raw_value: Column, field: StructField) -> Column:
    """Cast ``raw_value`` to the field's type, returning null if its format is invalid for that type."""
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        return F.when(raw_value.rlike(INTEGER_PATTERN), value)
    if isinstance(field.dataType, FractionalType):
        return F.when(raw_value.rlike(REAL_NUMBER_PATTERN), value)
    return value


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a ``record`` struct and validate it against ``schema``.

    ``reason`` is null for a valid line, ``field_count`` for a line with too few or too many
    fields, and ``bad_value`` for a type mismatch, with the first invalid field in ``column_name``.
    Empty fields are valid for any type. ``line_text`` is retained only for rejected lines.
    """
    raw_columns = [f"_text_{index}" for index in range(len(schema))]
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*raw_columns, "_ragged"]]
    )
    raw_record = F.from_csv(
        "line_text", raw_schema.simpleString(), {"columnNameOfCorruptRecord": "_ragged"}
    )
    parsed_df = lines.filter(
        "line_no > 1 AND line_text RLIKE r'[^\\x00-\\x20]'"
    ).select("*", F.inline(F.array(raw_record)))

    record = F.struct(
        *[
            _parse_strictly(F.col(raw_column), field).alias(field.name)
            for raw_column, field in zip(raw_columns, schema)
        ]
    )
    type_mismatches = [
        F.when(
            F.col(raw_column).isNotNull() & F.col("record")[name].isNull(), F.lit(name)
        )
        for raw_column, name in zip(raw_columns, schema.names)
    ]
    has_wrong_field_count = F.col("_ragged").isNotNull()
    return (
        parsed_df.withColumn("record", record)
        .withColumn(
            "column_name", F.when(~has_wrong_field_count, F.coalesce(*type_mismatches))
        )
        .withColumn(
            "reason",
            F.when(has_wrong_field_count, "field_count").when(
                F.col("column_name").isNotNull(), "bad_value"
            ),
        )
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .select("file_id", "line_no", "reason", "column_name", "line_text", "record")
    )


def load_with_declared_schema(
    lines: DataFrame, schema: StructType, output_folder: str
) -> DeclaredLoadResult:
    """Write lines that match ``schema`` to a typed table and the rest to a quarantine table.

    Each line is parsed once. A rerun replaces both tables in ``output_folder`` in a single snapshot.
    """
    with cached(validate_lines(lines, schema)) as validated_df, SnapshotStore(
        lines.sparkSession, output_folder
    ).publish() as snapshot:
        return DeclaredLoadResult(
            loaded=snapshot.write(
                "loaded", validated_df.filter("reason IS NULL").select("record.*")
            ),
            rejected=snapshot.write(
                "rejected", validated_df.filter("reason IS NOT NULL").drop("record")
            ),
        )
