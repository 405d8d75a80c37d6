"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ("ka", "lo", "mi", "ter", "un", "sa", "ré", "ing", "po", "dö", "wen", "a")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "row",
    "kept",
    "key",
    "node",
    "root",
    "group",
    "rank",
    "start",
    "host",
    "path",
    "quality",
    "label",
    "keep_id",
    "item_id",
    "n_tokens",
    "token_ids",
    "edges",
    "odd.name",
    "words",
    "features",
    "toxicity",
    "repeats",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, each with a 10% chance of a trailing full stop."""
    rng = random.Random(seed)
    return " ".join(
        word + "." * (rng.random() < 0.1) for word in rng.choices(WORDS, k=n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(seed % 700, 120) for seed in range(720))
EDGE_CASE_ROWS = [
    (0, generate_text(1000, 60)),
    (1, None),
    (2, ""),
    (3, " \t\n \r\n"),
    (4, generate_text(1000, 60)),
    (5, generate_text(1000, 60).encode().upper().decode()),
    (6, generate_text(1000, 60).upper()),
    (7, "one"),
    (8, "One  two\vthree\n"),
    (9, "one two three"),
    (10, LONG_TEXT),
    (
        11,
        f"{generate_text(1001, 30)}\n{generate_text(699, 120)}\r\n\n{generate_text(1002, 30)}",
    ),
    (12, "a" * 5000),
    (13, "ab " * 700),
    (
        14,
        "naïve İstanbul ΟΔΟΣ 日本語のテキスト 🙂🙂 é     x　 \x00\x1c\x85 it's 12,345.6 <|endoftext|>",
    ),
    (15, generate_text(1003, 40)),
    (15, generate_text(1003, 40)),
    (16, "a lesser text under a shared id"),
    (16, "the greater text under a shared id"),
    (16, None),
    (None, generate_text(1004, 40)),
    (None, None),
    (-7, replace_random_words(generate_text(1000, 60), 1, 0)),
    (2**63 - 1, generate_text(1003, 40)),
]


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from (id, text) rows, with partly null metadata and conflicting extra columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            [("en", "de", None)[len(text or "") % 3] for _, text in rows], pa.string()
        ),
        "source": pa.array(
            [("web", None)[len(text or "") % 2] for _, text in rows], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    columns |= {
        name: pa.array(["other"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def resolve_texts_by_id(rows) -> dict[int, str]:
    """Return the lexicographically greatest text per non-null id, ordered by id. Null text is treated as empty."""
    ids = sorted({doc_id for doc_id, _ in rows if doc_id is not None})
    return {
        target_id: max(text or "" for doc_id, text in rows if doc_id == target_id)
        for target_id in ids
    }


def read_table_rows(
    folder: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(values.to_pylist() for values in table.columns)))


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
