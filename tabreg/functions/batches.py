"""Helpers for the few steps that work on Arrow batches inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

CHUNK_BYTES = 16 * 2**20


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions to tasks as code, so that executors need not have the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Join a task's batches into chunks of about ``chunk_bytes``, in which more rows can be combined."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= chunk_bytes:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of exactly ``n_rows``, and one of the rest, however they were batched before."""
    waiting, size = [], 0
    for batch in batches:
        while size + batch.num_rows >= n_rows:
            yield pa.concat_batches([*waiting, batch[: n_rows - size]])
            batch = batch[n_rows - size :]
            waiting = []
            size = 0
        waiting.append(batch)
        size += batch.num_rows
    if size:
        yield pa.concat_batches(waiting)
