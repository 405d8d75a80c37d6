"""Fixed-size sliding word windows for finding duplicate passages that start and end mid-line.

A window starts at every word, so shuffling all of them is too expensive. A window's *anchor* (minimizer) is its
minimum n-gram hash, with n a third of the window size. Identical windows have the same anchor, and adjacent windows
usually share one. Anchors are shuffled first, followed by the digests of only those windows with a duplicate anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tabreg.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    mix64,
    rolling_min,
    is_run_start,
)
from tabreg.llm.recurring import keyed_record_dtype
from tabreg.llm.words import hash_words

# ``start`` and ``end`` are word indices in a document; an anchor applies to the windows that start in that range.
ANCHOR_RECORD = keyed_record_dtype(start="<i4", end="<i4")
WINDOW_RECORD = keyed_record_dtype(rank="<f8", start="<i4")

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def normalised(text: str) -> bytes:
    """Case-fold ``text``, join its words with single spaces and encode it as UTF-8."""
    return " ".join(text.casefold().split()).encode()


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


class Windows:
    """Sliding windows of ``size`` words over ``texts``; ``batch`` holds each text's ``doc_id`` and ``rank``."""

    def __init__(self, batch: pa.RecordBatch, texts: Sequence[str], size: int) -> None:
        self._rows, self._size = batch, size
        self._hashes, _, self._offsets = hash_words(list(map(normalised, texts)))
        counts = np.maximum(np.diff(self._offsets) - size + 1, 0)
        self._starts = concat_ranges(self._offsets[:-1], counts)
        self._owners = np.repeat(np.arange(len(texts)), counts)

    def anchors(self) -> np.ndarray:
        """Return an ``ANCHOR_RECORD`` for each run of consecutive windows that share an anchor occurrence."""
        ngram_size = max(1, self._size // 3)
        hashes = _rolling_hashes(self._hashes, ngram_size)
        ngrams_per_window = self._size - ngram_size + 1
        keys = rolling_min(hashes, ngrams_per_window)[self._starts]
        ends_with_anchor = hashes[self._starts + ngrams_per_window - 1] == keys
        run_starts = np.flatnonzero(
            is_run_start(keys) | is_run_start(self._owners) | ends_with_anchor
        )
        records = self._records(ANCHOR_RECORD, run_starts, mix64(keys[run_starts]))
        records["end"] = records["start"] + np.diff(run_starts, append=len(keys))
        return records

    def digests(
        self, candidate_ranges: pa.ListArray, removed_ranges: pa.ListArray
    ) -> np.ndarray:
        """Return a ``WINDOW_RECORD`` for each window that starts in a candidate range and is not fully removed.

        ``candidate_ranges`` and ``removed_ranges`` hold alternating start and end word indices for each text.
        """
        retained_cumsum = np.append(0, np.cumsum(~self._within(removed_ranges)))
        has_retained_word = (
            retained_cumsum[self._starts + self._size] > retained_cumsum[self._starts]
        )
        indices = np.flatnonzero(
            self._within(candidate_ranges)[self._starts] & has_retained_word
        )
        records = self._records(
            WINDOW_RECORD,
            indices,
            _rolling_hashes(self._hashes, self._size)[self._starts[indices]],
        )
        records["rank"] = self._rows["rank"].to_numpy()[self._owners[indices]]
        return records

    def _within(self, ranges: pa.ListArray) -> np.ndarray:
        boundaries = ranges.flatten().to_numpy() + np.repeat(
            self._offsets[:-1], ranges.value_lengths().to_numpy()
        )
        return coverage_mask(boundaries[0::2], boundaries[1::2], len(self._hashes))

    def _records(
        self, dtype: np.dtype, window_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        records = np.zeros(len(window_indices), dtype)
        doc_indices = self._owners[window_indices]
        records["key"], records["doc_id"] = (
            keys,
            self._rows["doc_id"].to_numpy()[doc_indices],
        )
        records["start"] = self._starts[window_indices] - self._offsets[doc_indices]
        return records


def _rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of ``size`` hashes, using prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base))
        for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return mix64(window_sums * inverses[: len(window_sums)])
