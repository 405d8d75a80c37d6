"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers in which every bit affects every other."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between each offset and the next; 0 where there are none."""
    return np.diff(lengths_to_offsets(values)[offsets])


def rolling_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row, by doubling the reach."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach = reach + step
    return values


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flags the values that differ from the one before them, and the first."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def is_singleton_run(values: np.ndarray) -> np.ndarray:
    """Flags the values that differ from both neighbours: in a sorted array, those that occur once."""
    flags = is_run_start(values)
    flags[:-1] &= flags[1:]
    return flags


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each offset and the next, without copying them."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def token_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Each document's token ids, as a list or ``packed`` into little-endian unsigned 32-bit integers."""
    if packed:
        return binary_array(ids.astype("<u4", copy=False), 4 * offsets)
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def token_type(packed: bool) -> str:
    """The SQL type of ``token_column``."""
    return "binary" if packed else "array<int>"


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``chunk_bytes`` in their ``text`` column, each with those texts."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        cuts = np.flatnonzero(is_run_start(offsets[:-1] // chunk_bytes)).tolist()
        for start, end in pairwise([*cuts, len(batch)]):
            rows = batch.slice(start, end - start)
            yield rows, rows["text"].to_pylist()


def iter_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 1024
) -> Iterator[tuple]:
    """The rows of batches without nulls, as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from zip(
                *(
                    values.to_numpy(False).tolist()
                    for values in batch.slice(start, at_once).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: str, at_once: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows`` of integers and bytes, under the names in the SQL ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]
    return (pa.record_batch(list(zip(*some)), names) for some in batched(rows, at_once))


class HashTable:
    """Maps distinct unsigned 64-bit keys to 32-bit values by linear probing, whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int) -> None:
        bits = (4 * len(keys) + 4).bit_length()
        self._shift = 64 - bits
        self._mask = 2**bits - 1
        self._missing = missing
        self._keys = np.zeros(2**bits, np.uint64)
        self._values = np.full(2**bits, missing, np.int32)
        slots = self._home(keys)
        while len(keys):
            free = np.flatnonzero(self._values[slots] == missing)
            taken, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._keys[taken], self._values[taken] = keys[placed], values[placed]
            keys, values, slots = (
                np.delete(part, placed)
                for part in (keys, values, (slots + 1) & self._mask)
            )

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``missing``."""
        slots = self._home(keys)
        found = self._values[slots]
        probing = np.flatnonzero((self._keys[slots] != keys) & (found != self._missing))
        slots = slots[probing]
        while len(probing):
            slots = (slots + 1) & self._mask
            found[probing] = values = self._values[slots]
            again = (self._keys[slots] != keys[probing]) & (values != self._missing)
            probing, slots = probing[again], slots[again]
        return found
