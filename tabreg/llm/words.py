"""Vectorized word splitting, hashing and cached encoding for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabreg.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
MEMO_WORDS = 500_000
MEMO_WORD_BYTES = 48

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Words(NamedTuple):
    """Flattened word hashes and lengths for a batch; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that occur in ``byte_values``."""
    lookup_table = bytearray(256)
    for value in byte_values:
        lookup_table[value] = True
    return np.frombuffer(data.translate(lookup_table), bool)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padding the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's content."""
    blocks = sliding_uint64(data)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail = (
        blocks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, span_indices, mix64(tail + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return hashes


def hash_words(texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> Words:
    """Split ``texts`` on ``separators``, which must include the space character, and hash each word."""
    data = b" ".join([b"", *texts, b""])
    is_separator = byte_mask(data, separators)
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return Words(hash_spans(data, starts, lengths), lengths, offsets)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of length ``size`` starting at each position, zero-padding the end of ``hashes``."""
    ngram_hashes = hashes.copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-offset] += hashes[offset:]
    return ngram_hashes


class CachedWordEncoder:
    """Encodes texts word by word, caching the results to avoid re-encoding repeated words.

    Texts are split wherever ASCII whitespace follows a non-whitespace character, so each word keeps
    its leading whitespace. ``encode_words`` maps a list of words to one packed ``dtype`` array per
    word. At most ``MEMO_WORDS`` short words are cached; the cache contents do not affect the results.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[bytes]], dtype: str
    ) -> None:
        self._encode_words = encode_words
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of ``texts`` and the offsets that delimit each text's encoding."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = self._cuts(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        encodings = pa.array(
            self._codes(words.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        _, offset_buffer, value_buffer = encodings.take(words.indices).buffers()
        offsets = (
            np.frombuffer(offset_buffer, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // self._dtype.itemsize
        )
        return np.frombuffer(value_buffer, self._dtype, offsets[-1]), offsets

    @staticmethod
    def _cuts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        byte_values = np.frombuffer(data, np.uint8)
        is_space = byte_mask(data, WHITE_SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (byte_values >= 0x80))
        is_boundary[
            multibyte_ends[np.isin(byte_values[multibyte_ends - 1], _WIDE_SPACE_BYTES)]
            + 1
        ] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _codes(self, words: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        misses = [i for i, encoding in enumerate(encodings) if encoding is None]
        for i, encoding in zip(
            misses,
            self._encode_words([words[i].decode(errors="replace") for i in misses]),
        ):
            encodings[i] = encoding
        cacheable = (
            (words[i], encodings[i]) for i in misses if len(words[i]) <= MEMO_WORD_BYTES
        )
        self._known.update(islice(cacheable, MEMO_WORDS - len(self._known)))
        return encodings
