"""Stream deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.batches import coalesce_batches, register_pickle_by_value
from tabreg.functions.columns import quoted
from tabreg.functions.validity import canonical
from tabreg.operators.cleaning import drop_empty_rows
from tabreg.streaming.job import Destination, StreamJob

register_pickle_by_value(__name__)

_DIGEST_COLUMN = "_tabreg_digest"
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def deduplicate_by_key(
    stream: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``columns`` from the first row received for each key. Only the keys are kept in state.

    Spark shuffles all rows with the same key to the task that holds its state. To limit skew, each task
    deduplicates its own rows first, so only a few copies of a hot key are shuffled.
    """
    messages = stream.selectExpr(*map(quoted, dict.fromkeys([key, *columns])))
    return messages.mapInArrow(
        partial(_deduplicate_batches, key=key), messages.schema
    ).dropDuplicates([key])


def _deduplicate_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        _, first_indices = np.unique(
            batch[key].dictionary_encode(null_encoding="encode").indices,
            return_index=True,
        )
        yield batch.take(first_indices)


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, keeping the first occurrence.

    The state holds a SHA-256 digest of each row, which stays small regardless of row size.
    Values are canonicalized first so that equal rows have the same digest.
    """
    canonical_df = stream.select(*map(canonical, stream.schema))
    digest = F.unhex(F.sha2(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS), 256))
    return deduplicate_by_key(
        canonical_df.withColumn(_DIGEST_COLUMN, digest),
        _DIGEST_COLUMN,
        canonical_df.columns,
    ).drop(_DIGEST_COLUMN)


def start_cleaning_stream(stream: DataFrame, destination: Destination) -> StreamJob:
    """Start a job that drops empty and duplicate rows and appends the rest to a table."""
    return destination.append(deduplicate_rows(drop_empty_rows(stream)))
