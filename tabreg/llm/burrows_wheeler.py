"""External-memory suffix array construction for a string collection, column by column with sequential I/O.

Strings are processed right to left. Each round inserts one more suffix of every string into the collection's
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array, by streaming the previous round's file
into a new one (Bauer, Cox and Rosone, 2013; LCP extension by Cox et al., 2016).
Suffixes are never compared directly: a suffix's row is derived from symbol counts in the BWT, and its LCP
values from range minima between equal symbols. A round keeps one block and a few integers per string in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabreg.llm.workspace import resolve_filesystem

BLOCK_ROWS = 2**17
# Each row is stored as a 16-bit integer: the BWT symbol in the low byte and the LCP length in the high byte.
MAX_PREFIX = 255

_SYMBOLS = np.arange(256, dtype=np.uint8)
_NO_OWNER = -1


class SuffixArray(NamedTuple):
    """All suffixes in sorted order, including empty ones. Equal suffixes of different strings are adjacent.

    ``common`` is the LCP length with the previous suffix, capped at ``MAX_PREFIX``.
    """

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


class _Suffixes(NamedTuple):
    """One suffix per string, sorted by ``row``, with its LCP lengths against the rows above and below."""

    string: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def suffix_array(strings: Sequence[bytes], folder: str) -> SuffixArray:
    """Build the suffix array of one or more short ``strings``, which must not contain byte 255 (UTF-8 never does).

    Temporary files are written to a new subdirectory of ``folder``, which is deleted afterwards.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    longest_first = np.argsort(-lengths, kind="stable").astype(np.int32)
    # Column k holds the symbol preceding offset k: the byte value plus 1, or the sentinel 0 at the start of a string.
    padded = np.zeros((len(strings), lengths.max() + 1), np.uint8)
    padded[:, 1:][np.arange(lengths.max()) < lengths[:, None]] = (
        np.frombuffer(b"".join(strings), np.uint8) + 1
    )
    columns = padded[longest_first].T.copy()
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1].tolist()

    rows = _build_bwt(columns, active_counts, folder)
    string_ids, offsets = _invert_bwt(rows.astype(np.uint8), active_counts)
    return SuffixArray(longest_first[string_ids], offsets, (rows >> 8).astype(np.uint8))


def _build_bwt(
    columns: np.ndarray, active_counts: list[int], folder: str
) -> np.ndarray:
    """Build the packed BWT and LCP array with one insertion round per column.

    The first ``active_counts[k]`` strings have length at least ``k``; shorter strings are added in later rounds.
    """
    fs, base_dir = resolve_filesystem(folder)
    temp_dir = f"{base_dir}/transform-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        source_path, target_path = f"{temp_dir}/even", f"{temp_dir}/odd"
        fs.open_output_stream(source_path).close()
        suffixes, size = _Suffixes(*np.zeros((4, 0), np.int64)), 0
        for column, count in zip(columns[::-1], active_counts[::-1]):
            # Empty suffixes sort first, ordered by string id.
            new_ids = np.arange(len(suffixes.string), count)
            empty_suffixes = _Suffixes(
                new_ids, new_ids, np.zeros_like(new_ids), np.zeros_like(new_ids)
            )
            suffixes = _Suffixes(
                *map(
                    np.append,
                    empty_suffixes,
                    suffixes._replace(row=suffixes.row + count),
                )
            )
            size += count
            with fs.open_input_stream(source_path) as reader, fs.open_output_stream(
                target_path
            ) as writer:
                suffixes = _InsertionRound(suffixes, column[suffixes.string]).run(
                    reader, writer, size
                )
            fs.delete_file(source_path)
            source_path, target_path = target_path, source_path
        with fs.open_input_stream(source_path) as final_reader:
            return np.frombuffer(final_reader.read_buffer(2 * size), "<u2")
    finally:
        fs.delete_dir(temp_dir)


class _InsertionRound:
    """Inserts ``suffixes`` with their preceding ``symbols`` and locates each suffix extended by one symbol."""

    def __init__(self, suffixes: _Suffixes, symbols: np.ndarray) -> None:
        self.suffixes, self.symbols = suffixes, symbols
        self.rank, self.above, self.below = np.zeros((3, len(symbols)), np.int64)
        # Per-symbol state carried across blocks: the occurrence count, the minimum LCP since the last
        # occurrence, and the index of the suffix inserted at that occurrence, if any.
        self.seen = np.zeros(256, np.int64)
        self.least = np.full(256, -1)
        self.last = np.full(256, _NO_OWNER)

    def run(self, reader: pa.NativeFile, writer: pa.NativeFile, size: int) -> _Suffixes:
        """Write ``size`` rows and return the extended suffixes, whose row indices exclude the empty suffixes."""
        rows = self.suffixes.row
        lcp_above = self.suffixes.above
        lcp_below = self.suffixes.below
        for start in range(0, size, BLOCK_ROWS):
            end = min(size, start + BLOCK_ROWS)
            in_block, next_in_block = (
                slice(*np.searchsorted(rows, [start - shift, end - shift]))
                for shift in (0, 1)
            )
            insert_rows = rows[in_block] - start
            is_existing = np.ones(end - start, bool)
            is_existing[insert_rows] = False
            block = np.empty(end - start, "<u2")
            block[is_existing] = np.frombuffer(
                reader.read_buffer(2 * (len(block) - len(insert_rows))), "<u2"
            )
            block_bytes = block.view(np.uint8).reshape(-1, 2)
            block_bytes[rows[next_in_block] + 1 - start, 1] = lcp_below[next_in_block]
            block[insert_rows] = self.symbols[in_block] | (lcp_above[in_block] << 8)
            writer.write(block.view(np.uint8))
            self._scan(block, is_existing, insert_rows, in_block)

        order = np.argsort(self.symbols, kind="stable")
        bucket_starts = np.cumsum(self.seen) - self.seen
        capped_lcps = (
            np.minimum(lengths, MAX_PREFIX) for lengths in (self.above, self.below)
        )
        extended = (
            self.suffixes.string,
            bucket_starts[self.symbols] + self.rank,
            *capped_lcps,
        )
        return _Suffixes(*(values[order] for values in extended))

    def _scan(
        self,
        block: np.ndarray,
        is_existing: np.ndarray,
        insert_rows: np.ndarray,
        in_block: slice,
    ) -> None:
        """Compute each inserted row's symbol rank, and LCP values from the nearest rows with the same symbol."""
        bwt = block.astype(np.uint8)
        symbols = self.symbols[in_block]
        # Append a sentinel so a row range can end, or be empty, at the end of the block.
        lcp = np.append((block >> 8).astype(np.uint8), np.uint8(MAX_PREFIX))
        by_symbol = np.argsort(bwt, kind="stable")
        starts = np.searchsorted(bwt, _SYMBOLS, sorter=by_symbol)
        ends = np.append(starts[1:], len(block))
        sorted_pos = np.empty(len(insert_rows), np.int64)
        sorted_pos[np.argsort(symbols, kind="stable")] = np.flatnonzero(
            ~is_existing.take(by_symbol)
        )
        is_first = sorted_pos == starts[symbols]
        is_last = sorted_pos + 1 == ends[symbols]

        prev_rows = np.where(is_first, -1, by_symbol[sorted_pos - 1])
        next_rows = np.where(
            is_last, insert_rows, by_symbol.take(sorted_pos + 1, mode="clip")
        )
        min_above, min_below = _range_minima(
            lcp, prev_rows + 1, insert_rows + 1, next_rows + 1
        )
        min_above[is_first] = np.minimum(
            min_above[is_first], self.least[symbols[is_first]]
        )
        self.rank[in_block] = (self.seen - starts)[symbols] + sorted_pos
        self.above[in_block], self.below[in_block] = min_above + 1, np.where(
            is_last, 0, min_below + 1
        )

        present = np.flatnonzero(ends > starts)
        head_ends = by_symbol[starts[present]] + 1
        tail_starts = by_symbol[ends[present] - 1] + 1
        (head_min,) = _range_minima(lcp, np.zeros_like(head_ends), head_ends)
        (tail_min,) = _range_minima(
            lcp, tail_starts, np.full_like(tail_starts, len(block))
        )
        is_pending = self.last[present] != _NO_OWNER
        self.below[self.last[present][is_pending]] = (
            np.minimum(self.least[present], head_min)[is_pending] + 1
        )
        self.seen += ends - starts
        self.least = np.minimum(self.least, lcp.min())
        self.least[present], self.last[present] = tail_min, _NO_OWNER
        self.last[symbols[is_last]] = in_block.start + np.flatnonzero(is_last)


def _range_minima(values: np.ndarray, *bounds: np.ndarray) -> np.ndarray:
    """Return range minima of ``values``, using each consecutive pair of ``bounds`` arrays as start and end indices."""
    minima = np.minimum.reduceat(values, np.stack(bounds, axis=1).ravel())
    return minima.reshape(-1, len(bounds)).T[:-1].astype(np.int64)


def _invert_bwt(
    bwt: np.ndarray, active_counts: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's string id and offset by following the LF mapping from every string's empty suffix."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    string_ids = np.empty(len(bwt), np.int32)
    offsets = np.empty(len(bwt), np.int16)
    rows = np.zeros(0, np.int64)
    for position, count in reversed(list(enumerate(active_counts))):
        rows = np.append(lf_mapping[rows], np.arange(len(rows), count))
        string_ids[rows], offsets[rows] = np.arange(count), position
    return string_ids, offsets
