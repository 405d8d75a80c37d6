"""Versioned outputs that are replaced atomically.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here each version
is written to a numbered subfolder and committed by writing its manifest, so a job that fails
midway leaves the previous output usable, and a job can read the output it replaces.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabreg.sources.filesystem import (
    OwnedFolder,
    list_names,
    read_json_document,
    write_document,
)

_MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{32}")
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Snapshot:
    """One version of an output: named Parquet tables, plus small JSON metadata in ``facts``."""

    spark: SparkSession
    path: str
    facts: dict = field(default_factory=dict)
    schemas: dict = field(default_factory=dict)

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to an uncommitted snapshot and return the stored copy."""
        table.write.partitionBy(*partition_by).parquet(f"{self.path}/{name}")
        self.schemas[name] = table.schema.jsonValue()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` from this snapshot."""
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.path}/{name}"
        )


class SnapshotStore:
    """Versioned storage for one output. Concurrent writers are not supported.

    Each instance deletes its own oldest versions once they exceed the retention limit. Versions
    written by other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._own: list[OwnedFolder] = []

    def _versions(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_VERSION_PATTERN.fullmatch, list_names(self.spark, self.folder)),
            )
        )

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or ``None`` if there is none."""
        for version in reversed(self._versions()):
            path = f"{self.folder}/{version[0]}"
            manifest = read_json_document(self.spark, f"{path}/{_MANIFEST}")
            if manifest is not None:
                return Snapshot(self.spark, path, **manifest)
        return None

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` from the latest snapshot."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return snapshot.read(name)

    @contextmanager
    def publish(self) -> Iterator[Snapshot]:
        """Yield a new snapshot to write to, and commit it if the block exits without an error."""
        next_version = 1 + max(
            (int(version[1]) for version in self._versions()), default=0
        )
        folder = OwnedFolder(self.spark, self.folder, f"v{next_version:010d}")
        snapshot = Snapshot(self.spark, folder.path)
        yield snapshot
        write_document(
            self.spark,
            f"{folder.path}/{_MANIFEST}",
            {"facts": snapshot.facts, "schemas": snapshot.schemas},
        )
        self._own.append(folder)
        if len(self._own) > _RETAINED_VERSIONS:
            self._own.pop(0).remove()

    def replace(self, name: str, table: DataFrame) -> DataFrame:
        """Publish a snapshot containing only ``table`` and return the stored copy."""
        with self.publish() as snapshot:
            return snapshot.write(name, table)


class SegmentedTable:
    """A table of named segments, each of which can be added or replaced without rewriting the others.

    Each segment is written to its own folder and committed by publishing a manifest that lists it.
    The ``facts`` metadata is stored with the first version. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, facts: dict | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._lists = SnapshotStore(spark, folder)
        self._initial = {**(facts or {}), "paths": {}, "fingerprints": {}}

    def facts(self) -> dict:
        """Return the current segment listing along with the table's initial metadata."""
        snapshot = self._lists.latest()
        return snapshot.facts if snapshot else self._initial

    def fingerprints(self) -> dict[str, str]:
        """Return the recorded fingerprints, keyed by segment name."""
        return self.facts()["fingerprints"]

    def paths(self) -> list[str]:
        """Return the paths of the current segments."""
        return [f"{self.folder}/{path}" for path in self.facts()["paths"].values()]

    def put(
        self, name: str, df: DataFrame, fingerprint: str, covers_all: bool = False
    ) -> None:
        """Add or replace a segment. With ``covers_all``, it supersedes the rows of all other segments."""
        metadata = self.facts()
        path = f"segment-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{path}")
        paths = {name: path} if covers_all else {**metadata["paths"], name: path}
        fingerprints = {**metadata["fingerprints"], name: fingerprint}
        with self._lists.publish() as snapshot:
            snapshot.facts.update(
                metadata,
                paths=paths,
                fingerprints=fingerprints,
                schema=df.schema.jsonValue(),
            )

    def read(self) -> DataFrame | None:
        """Read all segments, or return ``None`` if there are none."""
        paths = self.paths()
        return (
            self.spark.read.schema(StructType.fromJson(self.facts()["schema"])).parquet(
                *paths
            )
            if paths
            else None
        )
