"""Checkpointed job stages that later attempts reuse instead of recomputing."""

from __future__ import annotations

import hashlib
import json
import logging
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabreg.sources.snapshots import Snapshot, SnapshotStore

log = logging.getLogger(__name__)


def fingerprint_files(spark: SparkSession, path: str) -> list[int]:
    """Fingerprint the files at ``path`` by path, size and modification time, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return list(
        files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


class JobAttempt:
    """One attempt of a job whose stages are checkpointed in ``folder``. Attempts are numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        attempt_store = SnapshotStore(spark, f"{folder}/attempts")
        previous_attempt = attempt_store.latest()
        self.number = previous_attempt.facts["number"] + 1 if previous_attempt else 1
        with attempt_store.publish() as snapshot:
            snapshot.facts["number"] = self.number

    def stage(
        self, name: str, inputs: list, compute: Callable[[Snapshot], None]
    ) -> Snapshot:
        """Return the snapshot of stage ``name`` for ``inputs``, calling ``compute`` to write it if none exists.

        ``inputs`` lists all of the stage's dependencies as JSON values: its settings and the paths
        of its upstream stages. Their hash determines the storage path, so a snapshot built from
        different inputs is never reused. Partially written snapshots are also ignored.
        """
        store = self._store(name, inputs)
        existing_snapshot = store.latest()
        if existing_snapshot is not None:
            log.info(
                "stage %s is reused from attempt %d",
                name,
                existing_snapshot.facts["attempt"],
            )
            return existing_snapshot
        start_time = time.perf_counter()
        with store.publish() as snapshot:
            compute(snapshot)
            snapshot.facts["attempt"] = self.number
        log.info(
            "stage %s took %.1f s and is stored in %s",
            name,
            time.perf_counter() - start_time,
            snapshot.path,
        )
        return snapshot

    def _store(self, name: str, inputs: list) -> SnapshotStore:
        digest = hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:32]
        return SnapshotStore(self._spark, f"{self._folder}/{name}/{digest}")
