"""Split texts into short passages so that identical windows always fall in passages with the same key.

A *window* is a fixed-length byte string. Its *anchor* is the substring starting at the position with the
smallest content hash, so identical windows have identical anchors (a minimizer; Roberts et al., 2004).
Adjacent windows usually share an anchor, and each such run of windows forms one passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tabreg.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, rolling_min
from tabreg.llm.words import sliding_uint64, hash_spans

CHUNK_BYTES = 2**19
# Small enough that positions in a block, and in the windows that start in it, fit in 16 bits.
_BLOCK_BYTES = 2**15


class Passages(NamedTuple):
    """Passage ``i`` spans ``windows[i]`` windows, at offset ``start[i]`` in its document and ``at[i]`` in ``data``."""

    data: bytes
    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    at: np.ndarray
    windows: np.ndarray


def anchor_length(window: int) -> int:
    """Return about a third of the window size: longer anchors produce more passages, shorter ones repeat by chance."""
    return 8 * max(1, window // 24)


def split_passages(
    excerpts: Iterable[tuple[int, int, bytes]], window: int
) -> Iterator[Passages]:
    """Split ``(doc_id, offset, text)`` excerpts into passages in bounded chunks. Each window is in one passage."""
    chunk, chunk_bytes = [], 0
    for doc_id, start, text in excerpts:
        for offset in range(0, len(text) - window + 1, CHUNK_BYTES):
            chunk.append(
                (
                    doc_id,
                    start + offset,
                    text[offset : offset + CHUNK_BYTES + window - 1],
                )
            )
            chunk_bytes += len(chunk[-1][2])
            if chunk_bytes >= CHUNK_BYTES:
                yield _split_chunk(chunk, window)
                chunk, chunk_bytes = [], 0
    if chunk:
        yield _split_chunk(chunk, window)


def _split_chunk(excerpts: list[tuple[int, int, bytes]], window: int) -> Passages:
    doc_ids, starts, texts = zip(*excerpts)
    data = b"".join(texts)
    bounds = lengths_to_offsets(list(map(len, texts)))
    window_ends = bounds[1:] - window + 1
    anchor_offsets = _anchor_distances(data, window)
    is_split = np.zeros(len(anchor_offsets) + 1, bool)
    is_split[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_split[bounds[:-1]] = is_split[window_ends] = True

    splits = np.flatnonzero(is_split)
    excerpt_idx = np.searchsorted(bounds, splits[:-1], side="right") - 1
    in_bounds = splits[:-1] < window_ends[excerpt_idx]
    data_offsets = splits[:-1][in_bounds]
    n_windows = np.diff(splits)[in_bounds]
    excerpt_idx = excerpt_idx[in_bounds]
    anchor_hashes = hash_spans(
        data,
        data_offsets + anchor_offsets[data_offsets],
        np.full(len(data_offsets), anchor_length(window)),
    )
    doc_offsets = data_offsets + (np.array(starts) - bounds[:-1])[excerpt_idx]
    return Passages(
        data,
        anchor_hashes,
        np.array(doc_ids)[excerpt_idx],
        doc_offsets,
        data_offsets,
        n_windows,
    )


def _anchor_distances(data: bytes, window: int) -> np.ndarray:
    """Return the anchor's offset within each window, breaking hash ties by leftmost position."""
    n_candidates = window - anchor_length(window) + 1
    byte_ngrams = sliding_uint64(data)
    positions = np.arange(_BLOCK_BYTES + n_candidates, dtype=np.uint32)
    anchor_offsets = np.empty(len(data) - window + 1, np.uint8)
    for start in range(0, len(anchor_offsets), _BLOCK_BYTES):
        block = anchor_offsets[start : start + _BLOCK_BYTES]
        hashes = (
            byte_ngrams[start : start + len(block) + n_candidates - 1] * GOLDEN_RATIO_64
        ) >> 48
        minimizers = rolling_min(
            (hashes.astype(np.uint32) << 16) | positions[: len(hashes)], n_candidates
        )
        block[:] = minimizers - positions[: len(block)]
    return anchor_offsets
