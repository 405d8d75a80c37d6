"""Corpus-wide deduplication of lines, paragraphs and long passages.

All unit types are handled the same way: units are normalised and grouped by digest across the corpus. Every
occurrence after the first is removed, unless the unit is short and its frequency is consistent with chance.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabreg.llm.arrays import iter_text_chunks
from tabreg.llm.documents import deduplicate_by_id, select_text_bytes, total_bytes
from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.recurring import RecordShuffle
from tabreg.llm.word_windows import (
    ANCHOR_RECORD,
    WINDOW_RECORD,
    Windows,
    coverage_mask,
    normalised,
)
from tabreg.llm.words import Words, hash_words
from tabreg.llm.workspace import Store, scratch_tables
from tabreg.sources.storage import stored

CHUNK_BYTES = 2**20
# A short unit's duplicates are removed only if the probability of that many occurring by chance is below this.
SIGNIFICANCE = 1e-3
# Unit delimiters: a line break, or a line break followed by blank lines.
SEPARATORS = {"line": r"\n", "paragraph": r"\n(?:[^\S\n]*\n)+"}

Span = tuple[int, int]

_WORD = re.compile(r"\S+[^\S\n]*")
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "rank": pa.float64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "words": pa.list_(pa.int64()),
    }
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_removed_units": pa.int64(),
        "n_removed_chars": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 5,
    rank: Column | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Deduplicate lines or paragraphs within and across documents, keeping the first occurrence.

    Units are compared by their words, ignoring case and the whitespace between them. Occurrences are
    ordered by the numeric ``rank`` (ascending, nulls last), then by ``doc_id``, then by position. Every
    non-blank unit is considered, and a unit is removed together with its separator.

    A unit of fewer than ``min_words`` words may repeat by chance. Its duplicates are retained only if their
    count is consistent with corpus word frequencies: a lone "the." is retained, while a footer is removed.

    Line matching misses a passage pasted into the middle of a line. With ``passage_words``, every window
    of that many words in the original text is also a unit, unless all its words are already removed with
    their lines. Windows may overlap and span lines, and are compared by 64-bit digests. The words of all
    but the first occurrence are removed; each contiguous span, with its trailing spaces, counts as one unit.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_removed_units``,
    ``n_removed_chars`` and ``removed`` (each removed unit's code point offsets in the original text).
    A null or empty text gives empty output, and long texts are not truncated. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the greatest text. Other columns are
    ignored. An empty input gives an empty result.

    Digests are aggregated map-side and joins on them are salted, so even a unit that appears in every
    document doesn't cause skew.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}")
    if min_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("min_words and passage_words must be at least 1")
    processor = _UnitProcessor(re.compile(SEPARATORS[unit]), min_words, passage_words)
    sort_key = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("nan")))
    )
    texts = select_text_bytes(deduplicate_by_id(docs), sort_key.alias("rank"))

    with scratch_tables(texts.sparkSession, "repeated-units") as store:
        retained = (
            _find_retained_units(texts, processor, store)
            .groupBy("doc_id")
            .agg(F.collect_set("start").alias("staying"))
        )
        if passage_words:
            dedup_offsets = stored(
                _with_repeated_windows(store(retained), texts, processor, store)
            )
        else:
            dedup_offsets = stored(retained).withColumn(
                "repeats", F.lit(None).cast("array<long>")
            )
    return (
        texts.drop("rank")
        .join(dedup_offsets, "doc_id", "left")
        .mapInArrow(processor.clean, from_arrow_schema(_CLEANED_SCHEMA))
    )


def _find_retained_units(
    texts: DataFrame, processor: _UnitProcessor, store: Store
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of each unit's first occurrence, and of all repeats attributable to chance."""
    occurrences = store(
        texts.mapInArrow(processor.occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA))
    )
    first_position = F.min(F.struct("rank", "doc_id", "start")).alias("place")
    unit_stats = occurrences.groupBy("digest").agg(
        first_position, F.count("*").alias("n"), F.first("words").alias("words")
    )
    unit_stats = store(unit_stats)
    is_short = F.col("words").isNotNull()

    word_counts = texts.select("text").mapInArrow(
        processor.word_counts, "word long, uses long"
    )
    chance_digests = store(
        _find_chance_repeats(
            unit_stats.where(is_short), word_counts, occurrences.count(), store
        )
    )
    hot_keys = HotKeys(unit_stats.where(is_short).select("digest", "n"))
    chance_repeats = hot_keys.join(
        occurrences.where(is_short), chance_digests, ["digest"], "doc_id"
    )
    return unit_stats.select("place.doc_id", "place.start").union(
        chance_repeats.select("doc_id", "start")
    )


def _find_chance_repeats(
    short_units: DataFrame, word_counts: DataFrame, n_units: int, store: Store
) -> DataFrame:
    """Return the ``digest`` of each repeated unit in ``short_units`` whose duplicate count is consistent with chance.

    If all units of a given length were made of words sampled from the corpus, a unit's duplicate count would
    follow a Poisson distribution. Its duplicates are excluded from the word frequencies, so that boilerplate
    such as a footer can't inflate its own expected count.
    """
    vocabulary = store(word_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    n_nonfinal_words = (vocabulary.agg(F.sum("uses")).first()[0] or 0) - n_units
    short_units = short_units.withColumn("length", F.size("words"))
    counts_by_length = short_units.groupBy("length").agg(F.sum("n").alias("peers"))

    words = short_units.where(F.col("n") > 1).withColumn("word", F.explode("words"))
    word_freqs = HotKeys(words.groupBy("word").count()).join(
        words, vocabulary, ["word"], "digest"
    )
    n_duplicates = F.col("n") - 1
    duplicate_uses = n_duplicates * F.size(
        F.filter("words", lambda word: word == F.col("word"))
    )
    unit_stats = word_freqs.groupBy("digest", "n", "length").agg(
        F.sum(F.log(F.col("uses") - duplicate_uses)).alias("log_uses")
    )

    log_sequence_count = math.log(max(1, n_units)) + (F.col("length") - 1) * math.log(
        max(1, n_nonfinal_words)
    )
    log_mean = F.log("peers") + F.col("log_uses") - log_sequence_count
    # Chernoff bound on the probability of at least this many duplicates; only valid above the mean.
    log_tail = n_duplicates * (1 + log_mean - F.log(n_duplicates)) - F.exp(log_mean)
    is_chance_repeat = (n_duplicates <= F.exp(log_mean)) | (
        log_tail >= math.log(SIGNIFICANCE)
    )
    return (
        unit_stats.join(F.broadcast(counts_by_length), "length")
        .where(is_chance_repeat)
        .select("digest")
    )


def _with_repeated_windows(
    retained: DataFrame, texts: DataFrame, processor: _UnitProcessor, store: Store
) -> DataFrame:
    """Add ``repeats``: the starting word offsets of each document's windows that also occur earlier."""
    spark = texts.sparkSession
    # Assume about three anchors per window length and six bytes per word.
    anchor_shuffle = RecordShuffle.sized(
        spark, ANCHOR_RECORD, total_bytes(texts) // (2 * processor.passage_words)
    )
    recurring_anchors = anchor_shuffle.recurring(texts, processor.anchors)
    candidates = store(
        anchor_shuffle.by_document(
            recurring_anchors, "suspects", lambda runs: [runs["start"], runs["end"]]
        )
    )

    # Start and end offsets alternate, so this sums the range lengths.
    n_windows = F.aggregate(
        "suspects", F.lit(0).cast("long"), lambda acc, offset: offset - acc
    )
    window_shuffle = RecordShuffle.sized(
        spark, WINDOW_RECORD, candidates.agg(F.sum(n_windows)).first()[0] or 0
    )
    candidate_docs = texts.join(candidates.join(retained, "doc_id", "left"), "doc_id")
    duplicate_windows = window_shuffle.later(
        candidate_docs, processor.windows, order=("rank", "doc_id", "start")
    )
    repeats = window_shuffle.by_document(
        duplicate_windows, "repeats", lambda records: [records["start"]]
    )
    return retained.join(repeats, "doc_id", "full")


@dataclass(frozen=True)
class _UnitProcessor:
    """Executor-side batch processing. The ``staying`` column holds the start offsets of retained lines or paragraphs."""

    separator: re.Pattern
    min_words: int
    passage_words: int | None

    def occurrences(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per unit occurrence; ``words`` is populated only for short units."""
        for batch, texts in _decode_batches(batches):
            units = [
                {
                    "unit": normalised(text[start:end]),
                    "rank": rank,
                    "doc_id": doc_id,
                    "start": start,
                }
                for doc_id, rank, text in zip(
                    batch["doc_id"].to_pylist(), batch["rank"].to_pylist(), texts
                )
                for start, end in self._spans(text)
            ]
            short_units = [
                row for row in units if row["unit"].count(b" ") + 1 < self.min_words
            ]
            hashes, _, offsets = _hash_unit_words([row["unit"] for row in short_units])
            for row, (first, last) in zip(short_units, pairwise(offsets)):
                row["words"] = hashes[first:last].tolist()
            yield pa.RecordBatch.from_pylist(
                [row | {"digest": _digest(row["unit"])} for row in units],
                _OCCURRENCE_SCHEMA,
            )

    def word_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in _decode_batches(batches):
            words = _hash_unit_words(
                [
                    normalised(text[start:end])
                    for text in texts
                    for start, end in self._spans(text)
                ]
            )
            yield pa.record_batch(
                list(np.unique(words.hashes, return_counts=True)), ["word", "uses"]
            )

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, texts in _decode_batches(batches):
            yield Windows(batch, texts, self.passage_words).anchors()

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, texts in _decode_batches(batches):
            spans = map(self._spans, texts, batch["staying"].to_pylist())
            removed_offsets = pa.array(
                map(_to_word_offsets, texts, spans), pa.list_(pa.int64())
            )
            yield Windows(batch, texts, self.passage_words).digests(
                batch["suspects"], removed_offsets
            )

    def clean(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _decode_batches(batches):
            cleaned = []
            for text, row in zip(texts, batch.drop_columns("text").to_pylist()):
                spans = self._spans(text, row["staying"])
                if row["repeats"]:
                    spans = sorted(
                        spans + self._passages(text, np.array(row["repeats"]), spans)
                    )
                cleaned.append(_remove_spans(row["doc_id"], text, spans))
            yield pa.RecordBatch.from_pylist(cleaned, _CLEANED_SCHEMA)

    def _spans(
        self, text: str, retained_starts: Sequence[int] | None = None
    ) -> list[Span]:
        """Return the spans of non-blank lines or paragraphs, excluding those that start at ``retained_starts``."""
        bounds = pairwise(
            [0, *(match.end() for match in self.separator.finditer(text)), len(text)]
        )
        retained = set(retained_starts or ())
        return [
            (start, end)
            for start, end in bounds
            if start not in retained and text[start:end].strip()
        ]

    def _passages(
        self, text: str, repeat_starts: np.ndarray, removed_spans: list[Span]
    ) -> list[Span]:
        """Return the spans of words covered by a repeated window but not already by ``removed_spans``."""
        words = list(_WORD.finditer(text))
        removed_offsets = np.array(_to_word_offsets(text, removed_spans), np.int64)
        is_repeated = coverage_mask(
            repeat_starts, repeat_starts + self.passage_words, len(words)
        )
        is_repeated &= ~coverage_mask(
            removed_offsets[0::2], removed_offsets[1::2], len(words)
        )
        edges = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        return [(words[first].start(), words[last - 1].end()) for first, last in edges]


def _decode_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
        yield batch, [text.decode(errors="replace") for text in texts]


def _digest(unit: bytes) -> bytes:
    return hashlib.sha256(unit).digest()[:16]


def _hash_unit_words(units: Sequence[bytes]) -> Words:
    """Hash the words of normalised units to signed integers.

    A unit's last word usually carries the full stop, so its hash is inverted to count it separately.
    """
    words = hash_words(units)
    hashes = words.hashes.view(np.int64)
    hashes[words.offsets[1:] - 1] ^= -1
    return words._replace(hashes=hashes)


def _to_word_offsets(text: str, spans: list[Span]) -> list[int]:
    """Convert the start and end of each span to word offsets. Span boundaries must fall between words."""
    return list(
        accumulate(
            len(text[start:end].split()) for start, end in pairwise(chain([0], *spans))
        )
    )


def _remove_spans(doc_id: int, text: str, spans: list[Span]) -> dict:
    adjacent_spans = pairwise([(0, 0), *spans, (len(text), len(text))])
    cleaned_text = "".join(
        text[prev_span[1] : next_span[0]] for prev_span, next_span in adjacent_spans
    )
    counts = {
        "n_removed_units": len(spans),
        "n_removed_chars": len(text) - len(cleaned_text),
    }
    return {"doc_id": doc_id, "text": cleaned_text, **counts, "removed": spans}
