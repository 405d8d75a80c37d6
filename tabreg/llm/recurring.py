"""Shuffling and duplicate key detection for large numbers of small per-document records.

Records are stored in NumPy structured arrays with a ``doc_id`` field. For a shuffle they are packed into one
binary row per map-side buffer and shard. A task holds one shard of about ``SHARD_RECORDS`` records at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabreg.llm.arrays import binary_array, mix64, is_singleton_run, is_run_start

SHARD_RECORDS = 500_000

RecordMaker = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
# Sets ``recurs`` on duplicate records in place, and returns the index of one representative record per key.
DuplicateMarker = Callable[[np.ndarray], np.ndarray]

_PACKED_SCHEMA = "shard long, records binary"


def keyed_record_dtype(**fields: str) -> np.dtype:
    """Build a record dtype with ``key``, ``recurs``, ``doc_id`` and the given ``fields``.

    Producers must fill ``key`` with a well-distributed hash and leave the ``recurs`` flag unset.
    """
    return np.dtype(
        [("key", "<u8"), ("recurs", "?"), ("doc_id", "<i8"), *fields.items()]
    )


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles records of ``dtype`` across a fixed number of ``shards``."""

    dtype: np.dtype
    shards: int

    @classmethod
    def sized(
        cls, spark: SparkSession, dtype: np.dtype, expected_records: int
    ) -> RecordShuffle:
        """Create a shuffle with enough shards for ``expected_records``, and at least one per core."""
        return cls(
            dtype,
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(expected_records / SHARD_RECORDS),
            ),
        )

    def every(self, df: DataFrame, make_records: RecordMaker) -> DataFrame:
        """Return all records generated from ``df``, packed for ``by_document``."""
        return df.mapInArrow(
            lambda batches: map(
                self._homewards, _buffer_records(make_records(batches))
            ),
            _PACKED_SCHEMA,
        )

    def recurring(self, df: DataFrame, make_records: RecordMaker) -> DataFrame:
        """Return the records generated from ``df`` that have a duplicate key, packed for ``by_document``.

        Each map-side buffer sends only one record per key to that key's shard. The others are already known
        to be duplicates and are distributed evenly over all shards, so hot keys don't cause skew. Rows are
        first sorted by their unique ``doc_id``, so that shard assignment is deterministic across task retries.
        """
        return self._marked(df, make_records, _mark_duplicates)

    def later(
        self, df: DataFrame, make_records: RecordMaker, order: Sequence[str]
    ) -> DataFrame:
        """Like ``recurring``, but exclude each key's first record when sorted by the fields in ``order``."""
        return self._marked(
            df, make_records, partial(_mark_later_duplicates, order=order)
        )

    def _marked(
        self, df: DataFrame, make_records: RecordMaker, mark_duplicates: DuplicateMarker
    ) -> DataFrame:
        def assign_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in _buffer_records(make_records(batches)):
                salt = np.arange(len(records), dtype=np.uint64)
                salt[mark_duplicates(records)] = 0
                yield self._pack(records, records["key"] + salt)

        def select_duplicates(shard: pa.Table) -> pa.Table:
            records = self._unpack(shard)
            mark_duplicates(records)
            return pa.Table.from_batches(
                [self._homewards(records.compress(records["recurs"]))]
            )

        sharded = df.sortWithinPartitions("doc_id").mapInArrow(
            assign_shards, _PACKED_SCHEMA
        )
        return sharded.groupBy("shard").applyInArrow(select_duplicates, _PACKED_SCHEMA)

    def by_document(
        self,
        packed: DataFrame,
        output_col: str,
        get_values: Callable[[np.ndarray], list[np.ndarray]],
    ) -> DataFrame:
        """Group records by ``doc_id``, collecting the integers from ``get_values`` into the array ``output_col``."""

        def collect_values(shard: pa.Table) -> pa.Table:
            records = self._unpack(shard)
            records = records.take(np.argsort(records["doc_id"]))
            doc_starts = np.flatnonzero(is_run_start(records["doc_id"]))
            values = np.stack(get_values(records), axis=1)
            offsets = pa.array(
                values.shape[1] * np.append(doc_starts, len(records)), pa.int32()
            )
            value_lists = pa.ListArray.from_arrays(
                offsets, values.astype(np.int64).ravel()
            )
            return pa.table(
                {"doc_id": records["doc_id"][doc_starts], output_col: value_lists}
            )

        return packed.groupBy("shard").applyInArrow(
            collect_values, f"doc_id long, {output_col} array<long>"
        )

    def _homewards(self, records: np.ndarray) -> pa.RecordBatch:
        return self._pack(records, mix64(records["doc_id"].astype(np.uint64)))

    def _pack(self, records: np.ndarray, shard_keys: np.ndarray) -> pa.RecordBatch:
        shard_ids = (shard_keys % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
        packed = binary_array(
            records.take(order).tobytes(),
            np.append(shard_starts, len(records)) * self.dtype.itemsize,
        )
        return pa.record_batch(
            [shard_ids[order[shard_starts]].astype(np.int64), packed],
            ["shard", "records"],
        )

    def _unpack(self, shard: pa.Table) -> np.ndarray:
        return np.frombuffer(bytearray().join(shard["records"].to_pylist()), self.dtype)


def _buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_records += len(chunk)
        if n_records >= SHARD_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_records = [], 0
    if n_records:
        yield np.concatenate(buffer)


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Set ``recurs`` on all ``records`` with a duplicate key, and return the index of each key's first occurrence."""
    keys = records["key"].copy()
    order = np.argsort(keys)
    keys = keys[order]
    records["recurs"][order[~is_singleton_run(keys)]] = True
    return np.minimum.reduceat(order, np.flatnonzero(is_run_start(keys)))


def _mark_later_duplicates(records: np.ndarray, order: Sequence[str]) -> np.ndarray:
    """Set ``recurs`` on all but each key's first record by ``order``, and return the indices of those first records."""
    sorted_indices = np.lexsort([records[field] for field in (*reversed(order), "key")])
    is_first = is_run_start(records["key"][sorted_indices])
    records["recurs"][sorted_indices[~is_first]] = True
    return sorted_indices[is_first]
