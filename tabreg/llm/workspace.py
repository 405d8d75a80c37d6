"""Manage scratch files in the cluster's shared folder, and resolve filesystem and tokenizer paths."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tabreg.sources.filesystem import OwnedFolder
from tabreg.sources.storage import get_shared_folder, stored

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to clean up each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a shared scratch folder, which is deleted on exit.

    Each materialized step survives executor loss, and its shuffle files are cleaned up before the next
    step starts. Use ``stored`` instead for results that must outlive the context.
    """
    folder = OwnedFolder(spark, f"{get_shared_folder(spark)}/tabreg", purpose)
    step_counter = itertools.count()
    try:
        with releasing_shuffles(spark):
            yield lambda df: stored(df, f"{folder.path}/step-{next(step_counter)}")
    finally:
        folder.remove()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark ``path`` to a PyArrow filesystem and a path within it, for use inside tasks."""
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + path.removeprefix("s3a") if scheme == "s3a" else path
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
