"""Read and write token ids as flat binary files that a training loop can memory-map.

A corpus is a folder of shards in ascending order of ``doc_id``. Each shard has three little-endian files:

- ``<shard>.tokens``: concatenated token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary needs it;
- ``<shard>.offsets``: the unsigned 64-bit start offset of each document, followed by the final end offset;
- ``<shard>.docs``: each document's signed 64-bit id.

``manifest.json`` lists each shard with its *base* offset, the number of tokens in all preceding shards. Every
task attempt writes under a unique name. The manifest is written last and lists only successful attempts,
so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import math
import os
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    iter_text_chunks,
    token_column,
    token_type,
)
from tabreg.llm.documents import select_unique_documents, total_bytes
from tabreg.llm.words import CachedWordEncoder
from tabreg.llm.workspace import resolve_filesystem, releasing_shuffles
from tabreg.sources.filesystem import read_json_document, write_document

MANIFEST = "manifest.json"
SHARD_BYTES = 256 * 2**20
CHUNK_BYTES = 2 * 2**20
CHUNK_TOKENS = 2**20

Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> dict:
    """Tokenize every document, append ``end_id`` to each, write the corpus to ``folder`` and return its manifest.

    ``folder`` must be shared by all executors and must not already contain a corpus. Each shard covers up to
    about ``shard_bytes`` of text. ``by_word`` calls the tokenizer once per distinct word, which is several
    times faster; use it only with tokenizers that always split where whitespace begins and add no prefix.

    Texts are never truncated or padded, and null or empty text is encoded as just ``end_id``. Rows with a
    null id are dropped, and rows are deduplicated by id, keeping the text that sorts last. Other columns
    are ignored. Empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    if read_json_document(spark, f"{folder}/{MANIFEST}") is not None:
        raise FileExistsError(f"{folder} already holds a corpus")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, CHUNK_BYTES)
        if first := next(chunks, None):
            shard = _write_shard(
                folder,
                chain([first], chunks),
                _build_encoder(tokenizer_json, dtype, by_word),
                end_id,
            )
            yield pa.RecordBatch.from_pylist([shard])

    unique_docs = select_unique_documents(docs)
    n_cores = spark.sparkContext.defaultParallelism
    shards_per_core = max(
        1, math.ceil(total_bytes(unique_docs) / shard_bytes / n_cores)
    )
    sorted_df = unique_docs.repartitionByRange(
        shards_per_core * n_cores, "doc_id"
    ).sortWithinPartitions("doc_id")
    with releasing_shuffles(spark):
        shard_rows = sorted_df.mapInArrow(
            write_partition,
            "name string, first_doc_id long, n_docs long, n_tokens long",
        ).collect()

    shard_rows.sort(key=lambda shard: shard.first_doc_id)
    base_offsets = list(accumulate((shard.n_tokens for shard in shard_rows), initial=0))
    shards = [
        {**shard.asDict(), "base": base_offset}
        for shard, base_offset in zip(shard_rows, base_offsets)
    ]
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "n_tokens": base_offsets[-1],
        "shards": shards,
    }
    write_document(spark, f"{folder}/{MANIFEST}", manifest)
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    Token ids are returned as an array or, if ``packed`` is set, as binary little-endian unsigned 32-bit integers.
    """
    manifest = read_json_document(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no complete corpus")
    dtype = manifest["dtype"]
    shard_rows = [(shard["name"], shard["base"]) for shard in manifest["shards"]]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{folder}/{shard['name']}", shard["base"], dtype, packed
                )

    shards_df = create_local_dataframe(
        spark, shard_rows, "name string, base long"
    ).repartition(max(1, len(shard_rows)))
    return shards_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, token_ids {token_type(packed)}",
    )


def load_shard_array(path: str, dtype: str) -> np.ndarray:
    """Load a shard file as an array, memory-mapping it on a local filesystem and reading it in full otherwise."""
    filesystem, fs_path = resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def _build_encoder(tokenizer_json: str, dtype: str, by_word: bool) -> Encoder:
    # Spark allocates one core per task, so disable the tokenizer's own thread pool.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    type_code = np.dtype(dtype).char

    def encode_to_bytes(texts: list[str]) -> list[bytes]:
        batches = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        return [
            struct.pack(f"<{len(encoding)}{type_code}", *encoding.ids)
            for batch in batches
            for encoding in batch
        ]

    def encode_documents(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = encode_to_bytes([text.decode(errors="replace") for text in texts])
        token_ids = np.frombuffer(b"".join(encodings), dtype)
        return (
            token_ids,
            lengths_to_offsets(list(map(len, encodings))) // token_ids.itemsize,
        )

    return (
        CachedWordEncoder(encode_to_bytes, dtype).encode
        if by_word
        else encode_documents
    )


def _write_shard(
    folder: str,
    chunks: Iterable[tuple[pa.RecordBatch, list[bytes]]],
    encode: Encoder,
    end_id: int,
) -> dict:
    filesystem, fs_path = resolve_filesystem(folder)
    filesystem.create_dir(fs_path)
    name = f"shard-{uuid.uuid4().hex}"
    shard = {"name": name, "first_doc_id": None, "n_docs": 0, "n_tokens": 0}
    with (
        filesystem.open_output_stream(f"{fs_path}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{fs_path}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{fs_path}/{name}.docs") as doc_file,
    ):
        offset_file.write(bytes(8))
        for batch, texts in chunks:
            token_ids, offsets = encode(texts)
            token_file.write(np.insert(token_ids, offsets[1:], end_id).tobytes())
            offset_file.write(
                (shard["n_tokens"] + np.cumsum(np.diff(offsets) + 1))
                .astype("<u8")
                .tobytes()
            )
            doc_file.write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
            if not shard["n_docs"]:
                shard["first_doc_id"] = batch["doc_id"][0].as_py()
            shard["n_docs"] += len(texts)
            shard["n_tokens"] += len(token_ids) + len(texts)
    return shard


def _read_shard(
    path: str, base_offset: int, dtype: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    tokens = load_shard_array(f"{path}.tokens", dtype)
    doc_ids = load_shard_array(f"{path}.docs", "<i8")
    offsets = load_shard_array(f"{path}.offsets", "<u8").view("<i8")
    chunk_starts = np.flatnonzero(is_run_start(offsets[:-1] // CHUNK_TOKENS))
    for start, end in pairwise([*chunk_starts, len(doc_ids)]):
        chunk_offsets = offsets[start : end + 1]
        token_ids = token_column(
            tokens[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
            packed,
        )
        columns = [
            doc_ids[start:end],
            base_offset + chunk_offsets[:-1],
            np.diff(chunk_offsets),
            token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
