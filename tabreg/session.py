"""Helpers for creating a Spark session and running independent jobs concurrently in it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A random forest with default settings exceeds Spark's default 1 GB of driver memory.
    "spark.driver.memory": "8g",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression slows down plan construction for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_METHOD_BYTES = 8000


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``master`` defaults to the ``spark-submit`` value.

    Intended for the CLI and tests. The library works with any Spark session.
    """
    builder = SparkSession.builder.appName("tabreg").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit generated methods to a size that the JVM can JIT-compile.

    With a few dozen columns, whole-stage codegen produces a method above that limit, which is then
    interpreted for every row. A limit already set by the caller is left unchanged.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, _MAX_COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_SETTING)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    Training a tree model runs many short, sequential stages that leave cores idle, so independent
    fits parallelize well. Jobs inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
