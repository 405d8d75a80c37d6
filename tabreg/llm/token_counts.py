"""Count WordPiece tokens in linear time without materializing them.

Greedy WordPiece tokenization matches the longest vocabulary piece at the start of a word, then the
longest continuation piece, and so on. The vocabulary is stored as a trie with failure links: on a
mismatch, each node gives the number of pieces to emit and the node at which the remaining suffix
resumes. Matching never backtracks (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

import re
import string
import struct
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tabreg.llm.arrays import segment_sums, iter_text_chunks
from tabreg.llm.documents import select_text_bytes
from tabreg.llm.words import CachedWordEncoder

CHUNK_BYTES = 2 * 2**20

_PUNCTUATION = re.escape(string.punctuation)
_WORD = re.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _CONTINUATION, _DEAD_END = 0, 1, -1


class WordPieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._add(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._add(_CONTINUATION, piece) for piece in continuation_pieces
        }
        self.failure = [_DEAD_END] * len(self.children)
        self.popped = [0] * len(self.children)
        self._link(terminal_nodes)

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str]) -> WordPieceAutomaton:
        """Build an automaton from a vocabulary whose continuation pieces are prefixed with ``##``."""
        pieces = list(pieces)
        initial_pieces = [piece for piece in pieces if not piece.startswith("##")]
        return cls(
            initial_pieces, [piece[2:] for piece in pieces if piece.startswith("##")]
        )

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts breadth-first, since links point to shallower nodes."""
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _CONTINUATION, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while (
                    fallback != _DEAD_END and character not in self.children[fallback]
                ):
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _DEAD_END:
                    self.failure[node], self.popped[node] = (
                        self.children[fallback][character],
                        popped,
                    )

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _DEAD_END:
                    return 0
            node = children[node][character]
        while node != _CONTINUATION:
            node, n_pieces = failure[node], n_pieces + popped[node]
            if node == _DEAD_END:
                return 0
        return n_pieces


def load_word_pieces(model_path: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Single characters may also start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in special_checks)
    ]
    continuation_pieces = [piece for piece in pieces if "▁" not in piece]
    initial_pieces = {piece.lstrip("▁") for piece in pieces if piece.startswith("▁")}
    initial_pieces |= {piece for piece in continuation_pieces if len(piece) == 1}
    return sorted(filter(_WORD.fullmatch, initial_pieces)) + [
        f"##{piece}" for piece in continuation_pieces
    ]


def count_tokens(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, in one pass without a shuffle.

    Text is split on whitespace, and each ASCII punctuation mark is a separate word. There is no word length
    limit; a word that cannot be tokenized counts as one unknown token. Null or empty text has zero counts.
    Rows with null or duplicate ids are processed normally, other columns are ignored, and empty input
    produces an empty result.
    """

    def count_segment(segment: str) -> bytes:
        counts = list(map(automaton.count, _WORD.findall(segment)))
        n_unknown = counts.count(0)
        return struct.pack("<3i", len(counts), sum(counts) + n_unknown, n_unknown)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(
            lambda segments: list(map(count_segment, segments)), "<i4,<i4,<i4"
        )
        for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
            counts, offsets = encoder.encode(texts)
            sums = [
                segment_sums(counts[field], offsets) for field in counts.dtype.names
            ]
            yield pa.record_batch(
                [batch["doc_id"], *sums], ["doc_id", "n_words", "n_tokens", "n_unknown"]
            )

    return select_text_bytes(docs).mapInArrow(
        count_partition, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
