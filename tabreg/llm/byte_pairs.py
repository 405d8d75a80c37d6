"""Vectorized byte-level BPE encoding and decoding.

Text is pre-tokenized into pieces with ``SPLIT_PATTERN``. Pieces are bucketed by length into padded
matrices of token ids, one piece per row. Each iteration merges the leftmost lowest-rank pair in every
row, shrinks the matrix by one column and drops finished rows. Only the ranks of the two pairs adjacent
to each merge are recomputed.
"""

from __future__ import annotations

import base64
import heapq
import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tabreg.llm.arrays import (
    HashTable,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    token_column,
    token_type,
)
from tabreg.llm.documents import select_text_bytes
from tabreg.llm.words import CachedWordEncoder

# Pre-tokenization pattern: contractions, letters, digits, symbols and whitespace. Merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 2 * 2**20
MATRIX_CELLS = 2**17
# Matrix merging is quadratic in the row length, so longer pieces use a heap-based merge instead.
MAX_ROW_BYTES = 1024

_NO_TOKEN = np.iinfo(np.int32).max
_CLASSES = (r"\s", r"\p{L}", r"\p{N}")
_PLANE, _SURROGATES = 2**16, range(0xD800, 0xE000)


def compile_split_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN``, expanding its character classes with the Unicode tables of ``tokenizers``.

    Regex engines support different Unicode versions, so they split recently added letters
    differently. Token ids must match those produced by the trained model's tokenizer.
    """

    def build_matcher(pattern: str) -> Split:
        return Split(Regex(pattern), "removed", invert=True)

    combined_matcher, char_ranges = (
        build_matcher("|".join(f"{char_class}+" for char_class in _CLASSES)),
        [],
    )
    supplementary_planes = (
        range(start, start + _PLANE) for start in range(_PLANE, sys.maxunicode, _PLANE)
    )
    for code_points in (
        range(_SURROGATES.start),
        range(_SURROGATES.stop, _PLANE),
        *supplementary_planes,
    ):
        characters = (
            np.arange(code_points.start, code_points.stop, dtype="<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        char_ranges += [
            (run[0], run[-1])
            for run, _ in combined_matcher.pre_tokenize_str(characters)
        ]
    spaces, letters, numbers = (
        "".join(
            f"{re.escape(first)}-{re.escape(last)}"
            for first, last in char_ranges
            if matcher.pre_tokenize_str(first)
        )
        for matcher in map(build_matcher, _CLASSES)
    )
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    return re.compile(
        re.sub(
            "|".join(map(re.escape, expansions)),
            lambda match: expansions[match[0]],
            SPLIT_PATTERN,
        )
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << 32) | right.astype(np.uint64)


class BytePairCodec:
    """BPE encoder and decoder whose token ids are merge ranks. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._split = compile_split_pattern()
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.large_binary(),
        )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = HashTable(_pair_keys(left, right), merged, _NO_TOKEN)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text to token ids, packed as little-endian uint32."""
        pieces = list(map(self._split.findall, texts))
        ids, counts = self._encode_pieces(
            list(map(str.encode, chain.from_iterable(pieces)))
        )
        packed = ids.astype("<u4").tobytes()
        offsets = (
            4 * lengths_to_offsets(counts)[lengths_to_offsets(list(map(len, pieces)))]
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids, delimited by ``offsets``, to bytes."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        _, byte_offsets, data = tokens.buffers()
        return binary_array(data, np.frombuffer(byte_offsets, np.int64)[offsets])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece.

        Merged ids are written in place over the start of each piece's byte ids.
        """
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = lengths_to_offsets(counts)[:-1]
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        piece_ranks = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces], np.int32
        )
        in_vocab = piece_ranks != _NO_TOKEN
        ids[starts[in_vocab]], counts[in_vocab] = piece_ranks[in_vocab], 1

        widths = np.where(
            counts > MAX_ROW_BYTES, 0, 2 ** np.ceil(np.log2(counts))
        ).astype(np.int64)
        for piece_idx in np.flatnonzero(widths == 0):
            merged = self._merge_long(
                ids[starts[piece_idx] :][: counts[piece_idx]], pieces[piece_idx]
            )
            ids[starts[piece_idx] :][: len(merged)], counts[piece_idx] = merged, len(
                merged
            )
        for width in (2**power for power in range(1, MAX_ROW_BYTES.bit_length())):
            bucket = np.flatnonzero(widths == width)
            for batch_start in range(0, len(bucket), MATRIX_CELLS // width):
                rows = bucket[batch_start : batch_start + MATRIX_CELLS // width]
                # Pad one column on each side so that every token has two neighbours.
                matrix = np.full((len(rows), width + 2), _NO_TOKEN, np.int32)
                matrix[:, 1:-1][np.arange(width) < counts[rows, None]] = ids[
                    concat_ranges(starts[rows], counts[rows])
                ]
                merged = self._merge_rows(matrix)
                token_mask = merged != _NO_TOKEN
                counts[rows] = token_mask.sum(axis=1)
                ids[concat_ranges(starts[rows], counts[rows])] = merged[token_mask]
        return ids[concat_ranges(starts, counts)], counts

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. ``ranks[r, c]`` is the merge rank of columns ``c`` and ``c + 1``."""
        result = np.full_like(matrix, _NO_TOKEN)
        rows = np.arange(len(matrix))
        ranks = self._merges.get(
            _pair_keys(matrix.ravel(), np.roll(matrix.ravel(), -1))
        ).reshape(matrix.shape)
        while len(rows):
            width = matrix.shape[1]
            cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), cols]
            active = min_ranks != _NO_TOKEN
            if not active.all():
                result[rows[~active], :width] = matrix[~active]
                rows, matrix, ranks, cols, min_ranks = (
                    arr[active] for arr in (rows, matrix, ranks, cols, min_ranks)
                )
            right_idx = np.arange(len(rows)) * width + cols + 1
            flat_ids, ranks = np.delete(matrix, right_idx), np.delete(ranks, right_idx)
            merge_idx = np.arange(len(rows)) * (width - 1) + cols
            flat_ids[merge_idx] = min_ranks
            ranks[merge_idx - 1] = self._merges.get(
                _pair_keys(flat_ids[merge_idx - 1], min_ranks)
            )
            ranks[merge_idx] = self._merges.get(
                _pair_keys(min_ranks, flat_ids[merge_idx + 1])
            )
            matrix, ranks = flat_ids.reshape(-1, width - 1), ranks.reshape(
                -1, width - 1
            )
        return result

    def _merge_long(self, ids: np.ndarray, piece: bytes) -> list[int]:
        """Apply BPE merges to one long piece using a heap, in the same order as ``_merge_rows``.

        ``ends[i]`` is 0 unless a token starts at byte ``i``.
        """
        size = len(piece)
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        initial_ranks = self._merges.get(_pair_keys(ids[:-1], ids[1:])).tolist()
        heap = [
            (rank, start, start + 2)
            for start, rank in enumerate(initial_ranks)
            if rank != _NO_TOKEN
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for left, right in ((prev_starts[start], end), (start, ends[end])):
                if (
                    0 <= left < right
                    and (rank := self._ranks.get(piece[left:right])) is not None
                ):
                    heapq.heappush(heap, (rank, left, right))
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize every row in one pass without a shuffle, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. ``round_trip`` adds a
    ``decoded`` column with the ids decoded back to bytes. Special token strings are encoded as ordinary
    text. Texts and pieces are never truncated, and null or empty text yields no tokens. Rows with null
    or duplicate ids are processed normally, other columns are ignored, and empty input returns an
    empty result.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(codec.encode, "<u4")
        for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            columns = {"doc_id": rows["doc_id"], "n_tokens": np.diff(offsets)}
            columns["token_ids"] = token_column(ids, offsets, packed)
            if round_trip:
                columns["decoded"] = codec.decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = f"doc_id long, n_tokens long, token_ids {token_type(packed)}"
    return select_text_bytes(docs).mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` (array or packed), returning ``doc_id`` and the ``decoded`` bytes.

    A null array is treated as empty and null token ids are skipped. Out-of-vocabulary ids raise an error.
    """
    packed = dict(encoded.dtypes)["token_ids"] == token_type(True)
    token_ids = (
        F.col("token_ids")
        if packed
        else F.array_compact("token_ids").cast(token_type(False))
    )
    empty_ids = F.lit(b"") if packed else F.array().cast(token_type(False))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                np.frombuffer(row.as_py(), "<u4") if packed else row.values.to_numpy()
                for row in batch["ids"]
            ]
            decoded = [codec.decode(ids, np.array([0, len(ids)])) for ids in rows]
            yield pa.record_batch(
                [batch["doc_id"], pa.concat_arrays(decoded)], ["doc_id", "decoded"]
            )

    doc_tokens = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce(token_ids, empty_ids).alias("ids")
    )
    return doc_tokens.mapInArrow(decode_batches, "doc_id long, decoded binary")
