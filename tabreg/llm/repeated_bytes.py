"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus, using suffix arrays.

A single suffix array for the whole corpus would be rewritten once per byte of its longest document. Instead,
the corpus is sharded by content into many collections of short passages, keeping identical windows together:

1. Split texts into passages around anchors. A passage with a unique anchor can't contain a duplicate,
   so only spans of text with recurring anchors are kept as candidates.
2. Deduplicate identical passages, keeping the earliest, so that heavily copied text can't overload a task.
3. Group passages that share an anchor into one collection. In its suffix array, identical windows are
   adjacent rows with a long common prefix, and the earliest of each such run is a first occurrence.
4. Remove the bytes of every window in a candidate span that is not a first occurrence.

Hashes are only used for partitioning, so the result is exact. Runs of windows are represented by their
start and end offsets, stored in any order in the ``edges`` column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.arrays import (
    rows_to_batches,
    iter_rows,
    lengths_to_offsets,
    is_singleton_run,
    iter_text_chunks,
)
from tabreg.llm.burrows_wheeler import MAX_PREFIX, suffix_array
from tabreg.llm.documents import select_unique_documents, total_bytes
from tabreg.llm.passages import anchor_length, split_passages
from tabreg.llm.recurring import RecordShuffle, keyed_record_dtype
from tabreg.llm.workspace import Store, scratch_tables
from tabreg.sources.storage import get_shared_folder, stored

COLLECTION_BYTES = 4 * 2**20
CHUNK_BYTES = 4 * 2**20
# An anchor with more distinct passages than this is a hot key, and its windows are partitioned individually.
CROWDED_PASSAGES = 2048

_ANCHOR_RECORD = keyed_record_dtype(start="<i4", windows="u1")
_RUN_RECORD = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1")])
_CANDIDATE_SPAN_SCHEMA = "doc_id long, start long, end long, text binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CLEANED_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, work_folder: str | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Texts are
    compared as their original UTF-8 bytes, after malformed bytes are converted to replacement characters.
    Occurrences may overlap but never span documents. Temporary suffix array files are written to
    ``work_folder``, which defaults to the cluster's shared folder.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal removed
    spans, as byte offsets) and ``kept`` (the remaining bytes). A span may end inside a multi-byte character.
    A null or empty text gives empty output, and long texts are not truncated. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the greatest text. Other columns are
    ignored. An empty input gives an empty result.
    """
    if not 8 <= window <= MAX_PREFIX:
        raise ValueError(f"window must be from 8 to {MAX_PREFIX} bytes")
    spark = docs.sparkSession
    texts = select_unique_documents(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    )
    work_folder = work_folder or f"{get_shared_folder(spark)}/tabreg"
    with scratch_tables(spark, "repeated-bytes") as store:
        candidates = store(_find_candidate_spans(texts, window))
        passages = store(_distinct_passages(candidates, window))
        partitioned = (
            _split_hot_anchors(passages, window, store)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        shuffle = RecordShuffle.sized(spark, _RUN_RECORD, passages.count())
        first_occurrences = shuffle.every(
            partitioned,
            partial(_find_first_occurrences, window=window, folder=work_folder),
        )
        # First occurrences lie within the candidate spans, so their combined boundaries delimit the duplicates.
        edges = shuffle.by_document(first_occurrences, "edges", _run_boundaries).union(
            candidates.select("doc_id", F.array("start", "end"))
        )
        duplicates = stored(
            edges.groupBy("doc_id").agg(
                F.flatten(F.collect_list("edges")).alias("edges")
            )
        )
    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, window=window), _CLEANED_SCHEMA
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``text`` for each maximal run of windows with recurring anchors."""

    def make_anchor_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for passages in split_passages(
            ((doc_id, 0, text) for doc_id, text in iter_rows(batches)), window
        ):
            records = np.zeros(len(passages.anchor), _ANCHOR_RECORD)
            records["key"], records["doc_id"] = passages.anchor, passages.doc_id
            records["start"], records["windows"] = passages.start, passages.windows
            yield records

    def extract_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            for doc_id, text, runs in _iter_document_runs(*chunk, reach=0):
                yield from (
                    (doc_id, start, end, text[start : end + window - 1])
                    for start, end in runs
                )

    expected_records = 2 * total_bytes(texts) // (window - anchor_length(window) + 2)
    shuffle = RecordShuffle.sized(texts.sparkSession, _ANCHOR_RECORD, expected_records)
    candidates = texts.join(
        shuffle.by_document(
            shuffle.recurring(texts, make_anchor_records), "edges", _run_boundaries
        ),
        "doc_id",
    )
    return candidates.mapInArrow(
        lambda batches: rows_to_batches(extract_spans(batches), _CANDIDATE_SPAN_SCHEMA),
        _CANDIDATE_SPAN_SCHEMA,
    )


def _distinct_passages(candidate_spans: DataFrame, window: int) -> DataFrame:
    def split_and_deduplicate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for passages in split_passages(iter_rows(batches), window):
            latest_first = np.lexsort((passages.start, passages.doc_id))[::-1]
            starts, ends = (
                passages.at[latest_first],
                (passages.at + passages.windows + window - 1)[latest_first],
            )
            texts = (
                passages.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            )
            earliest = dict(zip(texts, latest_first.tolist()))
            indices = np.fromiter(earliest.values(), np.int64)
            columns = [
                passages.anchor.view(np.int64)[indices],
                list(earliest),
                passages.doc_id[indices],
                passages.start[indices],
            ]
            yield pa.record_batch(columns, ["anchor", "text", "doc_id", "start"])

    spans = candidate_spans.select("doc_id", "start", "text")
    return _deduplicate_passages(
        spans.mapInArrow(
            split_and_deduplicate, "anchor long, text binary, doc_id long, start long"
        )
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    first_position = F.min(F.struct("doc_id", "start")).alias("place")
    return (
        passages.groupBy("anchor", "text")
        .agg(first_position)
        .select("anchor", "text", "place.*")
    )


def _split_hot_anchors(passages: DataFrame, window: int, store: Store) -> DataFrame:
    """Split the passages of hot anchors into single windows, each anchored by its own hash, to avoid skew."""
    hot_anchors = store(
        passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > CROWDED_PASSAGES)
        .select("anchor")
    )
    if not hot_anchors.count():
        return passages
    offsets = F.explode(F.sequence(F.lit(0), F.length("text") - window))
    text = F.substring("text", F.col("offset") + 1, window)
    exploded = passages.join(hot_anchors, "anchor", "left_semi").withColumn(
        "offset", offsets
    )
    windows = exploded.select(
        F.xxhash64(text), text, "doc_id", F.col("start") + F.col("offset")
    ).toDF(*passages.columns)
    return passages.join(hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_passages(windows)
    )


def _batch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted passages to about ``COLLECTION_BYTES``, keeping each anchor in a single batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= COLLECTION_BYTES:
            combined = pa.concat_batches(buffer)
            anchors = combined["anchor"].to_numpy()
            last_anchor_start = np.searchsorted(anchors, anchors[-1])
            yield combined.slice(0, last_anchor_start)
            buffer = [combined.slice(last_anchor_start)]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], window: int, folder: str
) -> Iterator[np.ndarray]:
    """Yield the runs of windows that have no earlier duplicate."""
    for collection in filter(len, _batch_by_anchor(batches)):
        doc_id = collection["doc_id"].to_numpy()
        start = collection["start"].to_numpy()
        order = np.lexsort((start, doc_id))
        doc_id = doc_id[order]
        start = start[order]
        texts = collection["text"].to_numpy(False)[order]
        # Assign window ids in corpus order, leaving an unused id after each passage as a separator.
        id_offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64) - window + 2
        )
        is_first = np.ones(id_offsets[-1], bool)
        is_first[id_offsets[1:] - 1] = False

        candidates = np.flatnonzero(
            ~is_singleton_run(collection["anchor"].to_numpy())[order]
        )
        if len(candidates):
            suffixes = suffix_array(texts[candidates], folder)
            matches_previous = suffixes.common >= window
            duplicate_rows = np.flatnonzero(
                matches_previous | np.roll(matches_previous, -1)
            )
            window_ids = (
                id_offsets[candidates[suffixes.string[duplicate_rows]]]
                + suffixes.offset[duplicate_rows]
            )
            is_group_start = ~matches_previous[duplicate_rows]
            first_ids = np.minimum.reduceat(window_ids, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
            is_first[window_ids[window_ids != first_ids]] = False

        edges = np.flatnonzero(np.diff(is_first, prepend=False))
        passage_index = np.searchsorted(id_offsets, edges[0::2], side="right") - 1
        runs = np.empty(len(passage_index), _RUN_RECORD)
        runs["doc_id"], runs["windows"] = (
            doc_id[passage_index],
            edges[1::2] - edges[0::2],
        )
        runs["start"] = start[passage_index] + edges[0::2] - id_offsets[passage_index]
        yield runs


def _run_boundaries(runs: np.ndarray) -> list[np.ndarray]:
    return [runs["start"], runs["start"] + runs["windows"]]


def _iter_document_runs(
    batch: pa.RecordBatch, texts: list[bytes], reach: int
) -> Iterator[tuple[int, bytes, list[tuple]]]:
    """Iterate over each document's id, text and the runs delimited by its ``edges``, extended by ``reach`` and merged."""
    # Use batch-wide offsets with a gap between documents, so that all boundaries can be sorted at once.
    doc_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    edge_counts = batch["edges"].value_lengths().fill_null(0).to_numpy()
    edges = np.sort(
        batch["edges"].flatten().to_numpy() + np.repeat(doc_offsets[:-1], edge_counts)
    )
    is_nonempty = edges[0::2] < edges[1::2]
    start = edges[0::2][is_nonempty]
    end = edges[1::2][is_nonempty] + reach
    is_group_start = np.ones(len(start), bool)
    is_group_start[1:] = start[1:] > end[:-1]
    start = start[is_group_start]
    end = end[np.roll(is_group_start, -1)]

    run_offsets = np.searchsorted(start, doc_offsets)
    doc_start = np.repeat(doc_offsets[:-1], np.diff(run_offsets))
    runs = list(zip((start - doc_start).tolist(), (end - doc_start).tolist()))
    return zip(
        batch["doc_id"].to_pylist(),
        texts,
        (runs[first:last] for first, last in pairwise(run_offsets.tolist())),
    )


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
        removed_spans, cleaned_texts = [], []
        for _, text, runs in _iter_document_runs(batch, texts, reach=window - 1):
            retained_spans = batched(chain([0], *runs, [len(text)]), 2)
            removed_spans.append(runs)
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in retained_spans)
            )
        n_bytes, n_retained = (
            np.fromiter(map(len, strings), np.int64)
            for strings in (texts, cleaned_texts)
        )
        columns = [
            batch["doc_id"],
            n_bytes,
            n_bytes - n_retained,
            pa.array(removed_spans, _SPANS_TYPE),
            cleaned_texts,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_bytes", "n_removed", "removed", "kept"]
        )
