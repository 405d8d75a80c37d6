"""Shared storage paths, and helpers to checkpoint, materialize and cache intermediate results."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabreg.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If it is unset, only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_folder and not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="tabreg-"))
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tabreg/{prefix}-{uuid.uuid4().hex}"


def get_stable_path(spark: SparkSession, prefix: str, source: str) -> str:
    """Return a path in the shared folder that is the same for every run of a job on ``source``."""
    return f"{get_shared_folder(spark)}/tabreg/{prefix}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the shared folder so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def stored(table: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``table`` as Parquet at ``path``, or at a unique path in the shared folder.

    The files survive executor loss, and later reads benefit from column pruning and predicate pushdown.
    """
    spark = table.sparkSession
    path = path or make_unique_path(spark, "table")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` for the duration of the block. If the caller already cached it, it stays cached."""
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()
