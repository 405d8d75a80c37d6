"""Exact deduplication using an extendible hash index on shared storage.

A text's key is a prefix of the SHA-256 digest of its ASCII-lowercased bytes. The *directory* maps the
leading bits of a key to a *bucket*, a Parquet folder that stores the distinct texts in that key range.
A bucket that would exceed its capacity splits on the next bit, and the directory doubles if the bucket's
local depth already equals the global depth. Each bucket is written by one task, which resolves hash
collisions by chaining and comparing bytes. Adding documents rewrites only buckets that receive rows or split.
"""

from __future__ import annotations

import hashlib
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm.arrays import rows_to_batches, iter_rows, iter_text_chunks
from tabreg.llm.documents import select_unique_documents, deduplicate_by_id, without
from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.workspace import releasing_shuffles
from tabreg.sources.filesystem import list_names, read_json_document, write_document
from tabreg.sources.storage import make_unique_path, stored

KEY_BITS = 63
BUCKET_BYTES = 64 * 2**20
# Caps the directory at 4 million slots, or 256 TB of distinct text; beyond that, buckets grow without splitting.
MAX_DEPTH = 22
CHUNK_BYTES = 16 * 2**20

_ENTRY_OVERHEAD = 40
_KEYED_SCHEMA = "doc_id long, key long, n_bytes long, digest binary"
_INCOMING_SCHEMA = "key long, bucket long, text binary, keep_id long, group_size long"
_ENTRY_SCHEMA = "key long, text binary, keep_id long, group_size long, n_bytes long, chain_length long"


class Bucket(NamedTuple):
    """A bucket of keys whose leading ``depth`` bits equal ``prefix``. ``files`` is its folder, if it has entries."""

    prefix: int
    depth: int
    files: str | None = None

    def slots(self, depth: int) -> slice:
        """Return this bucket's slice of an array indexed by the leading ``depth`` bits of a key."""
        return slice(
            self.prefix << (depth - self.depth),
            (self.prefix + 1) << (depth - self.depth),
        )


class BucketDirectory:
    """Extendible hash directory: ``slots`` maps a key's leading ``depth`` bits to an index into ``buckets``."""

    def __init__(self, buckets: Iterable[Bucket]) -> None:
        self.buckets = list(buckets)
        self.depth = max(bucket.depth for bucket in self.buckets)
        self.slots = np.empty(2**self.depth, np.int32)
        for bucket_id, bucket in enumerate(self.buckets):
            self.slots[bucket.slots(self.depth)] = bucket_id

    def split(self, bucket_id: int) -> None:
        """Split a bucket's key range in two, appending the upper half as a new bucket. Neither has files yet."""
        prefix, depth, _ = self.buckets[bucket_id]
        if depth == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        self.buckets[bucket_id] = Bucket(2 * prefix, depth + 1)
        self.buckets.append(Bucket(2 * prefix + 1, depth + 1))
        self.slots[self.buckets[-1].slots(self.depth)] = len(self.buckets) - 1

    def split_overfull(self, prefix_bytes: np.ndarray, capacity: int) -> None:
        """Split buckets until each fits ``capacity`` or covers a single key prefix of ``prefix_bytes``."""
        max_depth = len(prefix_bytes).bit_length() - 1
        bucket_id = 0
        while bucket_id < len(self.buckets):
            bucket = self.buckets[bucket_id]
            if (
                bucket.depth < max_depth
                and prefix_bytes[bucket.slots(max_depth)].sum() > capacity
            ):
                self.split(bucket_id)
            else:
                bucket_id += 1


class DedupIndex:
    """Persistent deduplication index in ``folder``, which all executors must share. A new index starts empty.

    Each ``add`` writes new bucket folders and then commits a new directory version, so a failed write leaves
    the index unchanged. Concurrent writes are not supported. ``key_bits`` is fixed by the first ``add``;
    fewer bits produce longer collision chains but never change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._version = sum(
            name.endswith(".json") for name in list_names(spark, f"{folder}/directory")
        )
        initial_state = {"key_bits": key_bits, "n_bytes": 0, "buckets": [Bucket(0, 0)]}
        state = (
            read_json_document(spark, self._directory_path(self._version))
            or initial_state
        )
        self._key_bits = state["key_bits"]
        self._n_bytes = state["n_bytes"]
        self.directory = BucketDirectory(Bucket(*bucket) for bucket in state["buckets"])

    def entries(self) -> DataFrame:
        """Return each distinct text with its ``key``, ``keep_id``, ``group_size``, ``n_bytes`` and ``chain_length``."""
        return self._read(self.directory.buckets)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents that are not yet indexed and return their groups, as ``find_exact_duplicates`` does.

        Groups include previously indexed documents.
        """
        texts = select_unique_documents(docs)
        with releasing_shuffles(self._spark):
            doc_keys = stored(_with_hash_keys(texts, self._key_bits))
            self._insert(texts, doc_keys)
        return self._look_up(texts, doc_keys)

    def _directory_path(self, version: int) -> str:
        return f"{self._folder}/directory/{version:08d}.json"

    def _read(self, buckets: Iterable[Bucket]) -> DataFrame:
        paths = [f"{self._folder}/{bucket.files}" for bucket in buckets if bucket.files]
        return (
            self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], _ENTRY_SCHEMA)
        )

    def _measure(self, doc_keys: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each key prefix's projected bytes and whether it gets new rows, at sub-bucket granularity."""
        entry_bytes = F.col("n_bytes") + _ENTRY_OVERHEAD
        max_bytes = self._n_bytes + (doc_keys.agg(F.sum(entry_bytes)).first()[0] or 0)
        depth = min(
            MAX_DEPTH,
            max(
                self.directory.depth,
                math.ceil(max_bytes / self._bucket_bytes).bit_length() + 2,
            ),
        )
        existing_keys = self.entries().select(
            "key", "n_bytes", F.lit(False).alias("new")
        )
        all_keys = doc_keys.select("key", "n_bytes", F.lit(True).alias("new")).union(
            existing_keys
        )
        distinct = all_keys.groupBy("key", "n_bytes").agg(F.max("new").alias("new"))
        stats = (
            distinct.groupBy(F.shiftright("key", KEY_BITS - depth))
            .agg(F.sum(entry_bytes), F.max("new"))
            .toArrow()
        )
        prefixes, sizes, new_flags = (column.to_numpy() for column in stats.columns)
        prefix_bytes = np.zeros(2**depth, np.int64)
        has_new_rows = np.zeros(2**depth, bool)
        prefix_bytes[prefixes], has_new_rows[prefixes] = sizes, new_flags
        return prefix_bytes, has_new_rows

    def _insert(self, texts: DataFrame, doc_keys: DataFrame) -> None:
        prefix_bytes, has_new_rows = self._measure(doc_keys)
        new_directory = BucketDirectory(self.directory.buckets)
        new_directory.split_overfull(prefix_bytes, self._bucket_bytes)
        generation = f"buckets-{uuid.uuid4().hex}"
        for bucket_id, bucket in enumerate(new_directory.buckets):
            prefix_range = bucket.slots(len(prefix_bytes).bit_length() - 1)
            if has_new_rows[prefix_range].any() or (
                not bucket.files and prefix_bytes[prefix_range].any()
            ):
                new_directory.buckets[bucket_id] = bucket._replace(
                    files=f"{generation}/bucket={bucket_id}"
                )

        to_rewrite = self._read(
            set(self.directory.buckets) - set(new_directory.buckets)
        ).select("text", "keep_id", "group_size")
        bucketed = _combine_and_bucket(
            to_rewrite.union(texts.select("text", "doc_id", F.lit(1))),
            new_directory,
            self._key_bits,
        )
        partitioned = bucketed.repartitionById(
            len(new_directory.buckets), F.col("bucket").cast("int")
        ).sortWithinPartitions("key")
        entries = partitioned.mapInArrow(
            _build_chain_entries, f"{_ENTRY_SCHEMA}, bucket long"
        )
        entries.write.partitionBy("bucket").parquet(f"{self._folder}/{generation}")

        state = {
            "key_bits": self._key_bits,
            "n_bytes": int(prefix_bytes.sum()),
            "buckets": new_directory.buckets,
        }
        write_document(self._spark, self._directory_path(self._version + 1), state)
        self.directory, self._n_bytes, self._version = (
            new_directory,
            state["n_bytes"],
            self._version + 1,
        )

    def _look_up(self, texts: DataFrame, doc_keys: DataFrame) -> DataFrame:
        """Join indexed documents to their entries by key, comparing text bytes only on hash collisions."""
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        output_cols = (
            "doc_id",
            "keep_id",
            "group_size",
            is_kept,
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
        entries = self.entries()
        hot_keys = HotKeys(entries.select("key", "group_size"))
        key_matches = hot_keys.join(
            doc_keys, entries.filter("chain_length = 1"), ["key"], "doc_id"
        ).select(*output_cols)
        collisions = entries.filter("chain_length > 1")
        if not collisions.count():
            return key_matches
        lowercased = F.translate(
            F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
        )
        colliding_docs = doc_keys.join(collisions, "key", "left_semi").join(
            texts, "doc_id"
        )
        text_matches = colliding_docs.withColumn(
            "text", lowercased.cast("binary")
        ).join(collisions, ["key", "text"])
        return key_matches.union(text_matches.select(*output_cols))


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group documents whose full texts are identical after ASCII lowercasing.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lowercased text. Null and empty texts form one
    group. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the
    greatest text. Other columns are ignored. Empty input gives an empty result.

    The index is built at a new path on shared storage. Use ``DedupIndex`` for incremental deduplication.
    """
    spark = docs.sparkSession
    return DedupIndex(spark, make_unique_path(spark, "copy-index"), bucket_bytes).add(
        docs
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_exact_duplicates`` keeps."""
    docs = deduplicate_by_id(docs)
    return without(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def _digest_to_key(digest: bytes, key_bits: int) -> int:
    return int.from_bytes(digest[:8]) >> (64 - key_bits) << (KEY_BITS - key_bits)


def _with_hash_keys(texts: DataFrame, key_bits: int) -> DataFrame:
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in iter_rows(batches):
            digest = hashlib.sha256(text.lower()).digest()
            yield doc_id, _digest_to_key(digest, key_bits), len(text), digest

    return texts.mapInArrow(
        lambda batches: rows_to_batches(hash_texts(batches), _KEYED_SCHEMA),
        _KEYED_SCHEMA,
    )


def _merge_duplicate_groups(
    groups: Iterable[tuple[bytes, int, int]],
) -> dict[bytes, tuple[int, int]]:
    """Aggregate groups by text, returning the largest id and total group size for each."""
    merged: dict[bytes, tuple[int, int]] = {}
    for text, keep_id, size in groups:
        max_id, total_size = merged.get(text, (keep_id, 0))
        merged[text] = (max(max_id, keep_id), total_size + size)
    return merged


def _combine_and_bucket(
    groups: DataFrame, directory: BucketDirectory, key_bits: int
) -> DataFrame:
    """Assign texts to buckets, combining duplicates map-side so that a frequent text cannot skew the shuffle."""
    slots = directory.slots
    shift = KEY_BITS - directory.depth

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
            lowercased = zip(
                map(bytes.lower, texts),
                rows["keep_id"].to_pylist(),
                rows["group_size"].to_pylist(),
            )
            for text, group in _merge_duplicate_groups(lowercased).items():
                key = _digest_to_key(hashlib.sha256(text).digest(), key_bits)
                yield key, int(slots[key >> shift]), text, *group

    return groups.mapInArrow(
        lambda batches: rows_to_batches(assign_buckets(batches), _INCOMING_SCHEMA),
        _INCOMING_SCHEMA,
    )


def _build_chain_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build index entries from a partition sorted by key, holding one collision chain in memory at a time."""

    def iter_entries() -> Iterator[tuple]:
        for (key, bucket), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            chain = _merge_duplicate_groups(row[2:] for row in rows)
            for text, group in chain.items():
                yield key, text, *group, len(text), len(chain), bucket

    return rows_to_batches(iter_entries(), f"{_ENTRY_SCHEMA}, bucket long")
