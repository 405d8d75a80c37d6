"""Benchmark contamination detection in training documents, including near-duplicate matches.

Each benchmark item is indexed by its rare word n-grams, called *seeds*. Tasks look up their documents'
n-grams in that index, then align each candidate passage with the item using the Smith-Waterman algorithm,
which tolerates word substitutions, insertions and deletions. An n-gram's probability is estimated from
corpus unigram frequencies rather than from its own count, so an item that leaked thousands of times
keeps its seeds. Texts are never shuffled.
"""

from __future__ import annotations

import logging
import math
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm.arrays import HashTable, concat_ranges, is_run_start, iter_text_chunks
from tabreg.llm.documents import (
    select_unique_documents,
    deduplicate_by_id,
    select_text_bytes,
    total_bytes,
    without,
)
from tabreg.llm.words import WHITE_SPACE, Words, hash_ngrams, hash_words
from tabreg.sources.storage import stored

CHUNK_BYTES = 2**20
BLOCK_BYTES = 8 * 2**20
MATRIX_CELLS = 2**18
MATCH, MISMATCH, GAP = 2, -1, -1

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# UTF-8 sequences for Latin-1 symbols and general punctuation such as typographic quotes, dashes and spaces.
_WIDE_SEPARATORS = (
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)
_MATCH_SCHEMA = "doc_id long, item_id long, score long, similarity double"
_ABSENT, _PADDING = -1, -2
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for contamination matching. Alignments score 2 per matching word and -1 per mismatch or gap.

    A passage matches an item if it reaches ``min_similarity`` of the item's maximum score, or the score of
    ``sure_words`` consecutive matching words. Matches shorter than ``min_words`` may be coincidental, so they
    count only if their expected number of random occurrences in the corpus is at most ``max_chance_copies``.
    Items shorter than ``min_words`` that fail this test are indistinguishable from ordinary text; their count
    is logged as a warning.

    An n-gram of ``seed_words`` words is a seed if its estimated probability is at most ``max_chance`` and it
    occurs at most ``max_uses`` times across the items. The rarer half of an item's n-grams are always seeds.
    Items too short for such an n-gram to survive an edit use shorter seeds.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    max_uses: int = 32
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    max_chance_copies: float = 1e-3

    def telling_words(self, word_freqs: np.ndarray, corpus_size: int) -> int:
        """Return the number of matching words needed to rule out a coincidental match with an item.

        ``word_freqs`` holds the relative corpus frequency of each word in the item. Assumes the worst
        case, where the matching words are the most frequent ones.
        """
        expected_count = float(corpus_size)
        for n_words, freq in enumerate(
            sorted(word_freqs.tolist(), reverse=True)[: self.min_words - 1], 1
        ):
            expected_count *= freq
            if (
                math.comb(len(word_freqs), n_words) * expected_count
                <= self.max_chance_copies
            ):
                return n_words
        return self.min_words

    def least_score(
        self, item_lengths: np.ndarray, min_matches: np.ndarray
    ) -> np.ndarray:
        """Return each item's score threshold, given its length and ``min_matches`` from ``telling_words``."""
        # Subtracting one point requires the same number of matching words but allows one edit between them.
        floor = MATCH * min_matches - (
            min_matches < np.minimum(item_lengths, self.min_words)
        )
        return np.maximum(
            floor,
            MATCH * np.minimum(self.min_similarity * item_lengths, self.sure_words),
        )

    def seed_size(
        self, item_lengths: np.ndarray, min_matches: np.ndarray
    ) -> np.ndarray:
        """Return each item's seed length in words, capped at the item length, or half of it if edits are allowed."""
        return np.clip(
            np.where(min_matches < item_lengths, item_lengths // 2, item_lengths),
            1,
            self.seed_words,
        )


def _hash_normalised_words(texts: Sequence[bytes]) -> Words:
    normalised = [text.decode(errors="replace").lower().encode() for text in texts]
    for pattern in _WIDE_SEPARATORS:
        normalised = [
            text if text.isascii() else pattern.sub(b" ", text) for text in normalised
        ]
    return hash_words(normalised, _SEPARATORS)


def local_alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the best local alignment score between each row of ``items`` and the same row of ``passages``."""
    scores = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    best_scores = np.zeros_like(scores)
    gap_penalties = GAP * np.arange(scores.shape[1], dtype=np.int32)
    for word in items.T:
        diagonal = (
            scores[:, :-1]
            + MISMATCH
            + (passages == word[:, None]) * np.int32(MATCH - MISMATCH)
        )
        scores[:, 1:] = np.maximum(np.maximum(diagonal, scores[:, 1:] + GAP), 0)
        # The gap penalty is linear, so one cumulative maximum covers all gaps that skip passage words.
        scores = np.maximum.accumulate(scores - gap_penalties, axis=1) + gap_penalties
        np.maximum(best_scores, scores, out=best_scores)
    return best_scores.max(axis=1)


class _BenchmarkBlock:
    """A block of benchmark items, with their words mapped to vocabulary ids."""

    def __init__(self, ids: np.ndarray, texts: Sequence[bytes]) -> None:
        self.ids = ids
        self.hashes, _, self.offsets = _hash_normalised_words(texts)
        self.lengths = np.diff(self.offsets)
        vocab, self.words = np.unique(self.hashes, return_inverse=True)
        self.n_distinct = len(vocab)
        self.numbers = HashTable(vocab, np.arange(len(vocab)), _ABSENT)

    def word_shares(self, texts: DataFrame) -> tuple[np.ndarray, int]:
        """Return the relative frequency of each vocabulary word in ``texts``, and the total word count."""
        vocab, n_bins = self.numbers, self.n_distinct + 1

        def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_bins, np.int64)
            for _, chunk in iter_text_chunks(batches, CHUNK_BYTES):
                counts += np.bincount(
                    vocab.get(_hash_normalised_words(chunk).hashes) - _ABSENT,
                    minlength=n_bins,
                )
            yield pa.record_batch(
                [np.flatnonzero(counts), counts[counts > 0]], ["word", "n"]
            )

        totals = (
            texts.select("text")
            .mapInArrow(count_words, "word long, n long")
            .groupBy("word")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros(n_bins)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts[1:] / max(1, counts.sum()), int(counts.sum())


class _SeedIndex:
    """Inverted index from seed hash to item and position for one benchmark block, sorted by hash."""

    def __init__(
        self,
        items: _BenchmarkBlock,
        word_freqs: np.ndarray,
        corpus_size: int,
        rule: ContaminationRule,
    ) -> None:
        self.items, word_freqs = items, word_freqs[items.words]
        min_matches = np.array(
            [
                rule.telling_words(word_freqs[a:b], corpus_size)
                for a, b in pairwise(items.offsets)
            ],
            int,
        )
        self.least_score = rule.least_score(items.lengths, min_matches)
        sizes = rule.seed_size(items.lengths, min_matches)
        detectable = min_matches <= items.lengths
        self.n_too_common = np.count_nonzero(items.lengths[~detectable])

        counts = (items.lengths - sizes + 1) * detectable
        item_idx, starts = np.repeat(np.arange(len(counts)), counts), concat_ranges(
            items.offsets[:-1], counts
        )
        probs, ngrams = np.zeros(len(starts)), np.zeros(len(starts), np.uint64)
        self.sizes = sorted({rule.seed_words, *sizes[detectable].tolist()})
        for size in self.sizes:
            mask = sizes[item_idx] == size
            probs[mask] = np.prod(
                [word_freqs[starts[mask] + offset] for offset in range(size)], axis=0
            )
            ngrams[mask] = hash_ngrams(items.hashes, size)[starts[mask]]
        item_idx, starts, probs, ngrams = (
            values[probs > 0] for values in (item_idx, starts, probs, ngrams)
        )
        _, ngram_idx, ngram_counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        too_frequent = ngram_counts[ngram_idx] > rule.max_uses

        counts = np.bincount(item_idx, minlength=len(counts))
        rank = np.empty(len(item_idx), np.int64)
        rank[np.lexsort((probs, too_frequent, item_idx))] = concat_ranges(0, counts)
        # A single edit can break up to n overlapping n-grams, so keep more than n seeds per item.
        rarest = (2 * rank < counts[item_idx]) | (rank <= sizes[item_idx])
        seeds = np.flatnonzero(rarest | ((probs <= rule.max_chance) & ~too_frequent))
        seeds = seeds[np.argsort(ngrams[seeds])]
        run_starts = np.flatnonzero(is_run_start(ngrams[seeds]))
        self.numbers = HashTable(
            ngrams[seeds[run_starts]], np.arange(len(run_starts)), _ABSENT
        )
        self.bounds = np.append(run_starts, len(seeds))
        self.item = item_idx[seeds]
        self.position = starts[seeds] - items.offsets[item_idx[seeds]]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of matching (document, item) pairs, with the best score for each pair."""
        for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
            words = _hash_normalised_words(texts)
            doc_idx, item_idx, band = self._candidates(words)
            lengths = self.items.lengths[item_idx]
            # A match starts within its band; extend the window by half an item on each side to allow for insertions.
            starts = words.offsets[doc_idx] + band * lengths - lengths // 2
            ends = np.minimum(starts + 3 * lengths, words.offsets[doc_idx + 1])
            scores = self._scores(
                words.hashes, np.maximum(starts, words.offsets[doc_idx]), ends, item_idx
            )

            pair_idx = np.flatnonzero(is_run_start(doc_idx) | is_run_start(item_idx))
            scores = np.maximum.reduceat(scores, pair_idx)
            is_match = scores >= self.least_score[item_idx[pair_idx]]
            pair_idx = pair_idx[is_match]
            scores = scores[is_match]
            ids = (
                rows["doc_id"].take(doc_idx[pair_idx]),
                self.items.ids[item_idx[pair_idx]],
            )
            columns = [*ids, scores, scores / (MATCH * lengths[pair_idx])]
            yield pa.record_batch(columns, ["doc_id", "item_id", "score", "similarity"])

    def _candidates(self, words: Words) -> np.ndarray:
        """Return sorted, distinct (document, item, band) candidates.

        The band is the estimated start offset of the match, in units of the item's length.
        """
        return np.unique(
            np.concatenate([self._hits(words, size) for size in self.sizes]), axis=0
        ).T

    def _hits(self, words: Words, size: int) -> np.ndarray:
        """Return a (document, item, band) row for each occurrence of a seed of ``size`` words."""
        seed_ids = self.numbers.get(hash_ngrams(words.hashes, size))
        starts = np.flatnonzero(seed_ids != _ABSENT)
        doc_idx = np.searchsorted(words.offsets, starts, side="right") - 1
        seed_offsets = self.bounds[seed_ids[starts]]
        counts = (self.bounds[seed_ids[starts] + 1] - seed_offsets) * (
            starts + size <= words.offsets[doc_idx + 1]
        )
        seeds = concat_ranges(seed_offsets, counts)
        doc_idx = np.repeat(doc_idx, counts)
        starts = np.repeat(starts, counts)
        band = (
            starts - words.offsets[doc_idx] - self.position[seeds]
        ) // self.items.lengths[self.item[seeds]]
        return np.stack([doc_idx, self.item[seeds], band], axis=1)

    def _scores(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Score each passage against its item in batches of bounded matrix size, longest items first."""
        lengths = self.items.lengths[item_idx]
        pending = np.argsort(-lengths)
        scores = np.zeros(len(item_idx), np.int64)
        while len(pending):
            batch, pending = np.split(
                pending, [max(1, MATRIX_CELLS // (3 * lengths[pending[0]]))]
            )
            sizes = ends[batch] - starts[batch]
            passages = _pad_sequences(
                self.items.numbers.get(hashes[concat_ranges(starts[batch], sizes)]),
                sizes,
                _ABSENT,
            )
            item_words = self.items.words[
                concat_ranges(self.items.offsets[item_idx[batch]], lengths[batch])
            ]
            scores[batch] = local_alignment_scores(
                _pad_sequences(item_words, lengths[batch], _PADDING), passages
            )
        return scores


def _pad_sequences(
    values: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    matrix = np.full((len(lengths), lengths.max()), pad_value, np.int32)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score`` and ``similarity`` for each matching (document, item) pair.

    ``benchmark`` has an integer ``item_id`` and ``text``. It is split by total size and sent to the tasks
    in blocks of about ``block_bytes``; each block requires two passes over the corpus. Text is lowercased
    and split on whitespace and punctuation. Texts are never truncated; null and empty texts match nothing.
    In both inputs, rows with a null id are dropped, duplicate ids keep the lexicographically greatest
    text, and other columns are ignored. The result is empty if either input is empty.
    """
    return _match_benchmark(select_unique_documents(docs), benchmark, rule, block_bytes)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Aggregate ``find_contamination`` matches to one row per document: ``doc_id``, ``contaminated`` and ``n_items``.

    ``item_id``, ``score`` and ``similarity`` come from the most similar item, with ties broken by the
    smallest id. Clean documents have a null ``item_id`` and zero ``n_items``, ``score`` and ``similarity``.
    """
    texts = select_unique_documents(docs)
    best_match = F.min_by(
        F.struct("item_id", "score", "similarity"),
        F.struct(-F.col("similarity"), "item_id"),
    )
    matches = _match_benchmark(texts, benchmark, rule, BLOCK_BYTES)
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("closest")
    )
    joined = texts.select("doc_id").join(matches_by_doc, "doc_id", "left")
    report = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "closest.*",
    )
    return report.fillna(0, ["n_items", "score", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Deduplicate documents by id and drop those matched by ``find_contamination``, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return without(
        docs, _match_benchmark(select_text_bytes(docs), benchmark, rule, BLOCK_BYTES)
    )


def _match_benchmark(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule, block_bytes: int
) -> DataFrame:
    item_texts = select_unique_documents(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).filter(F.length("text") > 0)
    n_blocks = math.ceil(total_bytes(item_texts) / block_bytes)
    block_matches = [create_local_dataframe(texts.sparkSession, [], _MATCH_SCHEMA)]
    for block_idx in range(n_blocks):
        block = item_texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        items = _BenchmarkBlock(block["doc_id"].to_numpy(), block["text"].to_pylist())
        index = _SeedIndex(items, *items.word_shares(texts), rule)
        if index.n_too_common:
            _LOG.warning(
                "%d benchmark items are too short and common to be told from chance",
                index.n_too_common,
            )
        block_matches.append(stored(texts.mapInArrow(index.search, _MATCH_SCHEMA)))
    return reduce(DataFrame.union, block_matches)
