"""Update persisted results incrementally. Each merge reads, shuffles and writes only the incoming load."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.errors import SchemaError
from tabreg.functions.columns import column, content_digest, create_local_dataframe
from tabreg.operators.profiling import (
    merge_frequencies,
    profile_from_frequencies,
    value_frequencies,
)
from tabreg.sources.snapshots import SegmentedTable
from tabreg.sources.storage import checkpoint_table, make_unique_path

log = logging.getLogger(__name__)

MAX_SEGMENTS = 16

_LOAD_COLUMN = "tabreg_load"


class Load(NamedTuple):
    """A named batch of ``rows`` with a content ``fingerprint`` for change detection."""

    name: str
    rows: DataFrame
    fingerprint: str


def find_changed_loads(
    df: DataFrame, name: Column, merged_fingerprints: Collection[str] = ()
) -> list[Load]:
    """Return the loads in ``df`` whose fingerprints are not in ``merged_fingerprints``.

    ``name`` evaluates to each row's load name, which must be a valid directory name. Only new or
    changed loads are staged, partitioned by name so each can be read without scanning the others.
    """
    tagged_df = df.withColumn(_LOAD_COLUMN, name)
    digests = tagged_df.groupBy(_LOAD_COLUMN).agg(content_digest(df.columns)).collect()
    changed_loads = {
        load: f"{load}:{digest}"
        for load, digest in sorted(digests)
        if f"{load}:{digest}" not in merged_fingerprints
    }
    if not changed_loads:
        return []
    staging_path = make_unique_path(df.sparkSession, "loads")
    reader = df.sparkSession.read.schema(df.schema)
    tagged_df.filter(F.col(_LOAD_COLUMN).isin(*changed_loads)).write.partitionBy(
        _LOAD_COLUMN
    ).parquet(staging_path)
    return [
        Load(load, reader.parquet(f"{staging_path}/{_LOAD_COLUMN}={load}"), fingerprint)
        for load, fingerprint in changed_loads.items()
    ]


def _fingerprint(load_df: DataFrame) -> str:
    return load_df.agg(content_digest(load_df.columns)).first()[0]


class IncrementalProfile:
    """Maintain an exact numeric profile across all merged loads.

    Distinct counts and percentiles are not mergeable, so value frequencies are stored per load
    and the profile is computed from them on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> None:
        self._table = SegmentedTable(spark, folder, {"columns": list(columns)})
        self._columns = list(columns)
        if (stored_columns := self._table.facts()["columns"]) != self._columns:
            raise SchemaError(
                f"{folder} holds a profile of other columns: {stored_columns}"
            )

    def fingerprints(self) -> set[str]:
        """Return the fingerprints of all merged loads."""
        return set(self._table.fingerprints().values())

    def merge(
        self, name: str, load_df: DataFrame, fingerprint: str | None = None
    ) -> bool:
        """Merge a complete load under ``name`` and return whether the stored state changed.

        Merging the same name again with different data overwrites the previous version.
        """
        fingerprint = fingerprint or _fingerprint(load_df)
        previous_fingerprint = self._table.fingerprints().get(name)
        if fingerprint == previous_fingerprint:
            return False
        if previous_fingerprint:
            log.warning(
                "the load %s has changed, and replaces its earlier version", name
            )
        self._table.put(name, value_frequencies(load_df, self._columns), fingerprint)
        return True

    def read(self) -> DataFrame:
        """Return the ``numeric_profile`` of all merged loads."""
        frequencies_df = self._table.read()
        if frequencies_df is None:
            frequencies_df = create_local_dataframe(
                self._table.spark,
                [],
                "column_name string, value double, digits string, n bigint",
            )
        return profile_from_frequencies(
            checkpoint_table(merge_frequencies(frequencies_df)), self._columns
        )


class LatestRows:
    """Maintain the latest row per ``key``, defined as the maximum by the ``order`` columns.

    Taking the maximum is idempotent and order-independent, so late or replayed loads are safe. Each load is
    deduplicated and written as its own segment, and segments are merged on read. Once there are
    ``MAX_SEGMENTS`` segments, the next merge compacts them into one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, order: Sequence[str]
    ) -> None:
        self._table = SegmentedTable(spark, folder)
        self.key = key
        self.order = list(order)

    def fingerprints(self) -> set[str]:
        """Return the fingerprints of all merged loads."""
        return set(self._table.fingerprints())

    def merge(self, load_df: DataFrame, fingerprint: str | None = None) -> bool:
        """Upsert a load, keeping the latest row per key. Return ``False`` if the load was already merged."""
        fingerprint = fingerprint or _fingerprint(load_df)
        if fingerprint in self.fingerprints():
            return False
        should_compact = len(self._table.paths()) >= MAX_SEGMENTS
        segment_df = (
            load_df.unionByName(self._table.read()) if should_compact else load_df
        )
        self._table.put(
            fingerprint,
            self._latest(segment_df),
            fingerprint,
            covers_all=should_compact,
        )
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._table.read()
        if df is None:
            raise FileNotFoundError(
                f"nothing has been merged into {self._table.folder}"
            )
        return self._latest(df)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (self.key, *self.order)
        ]
        latest_df = df.groupBy(column(self.key)).agg(
            F.max(F.struct(*map(column, self.order + value_cols))).alias("_row")
        )
        return latest_df.select(column(self.key), "_row.*").select(
            *map(column, df.columns)
        )
