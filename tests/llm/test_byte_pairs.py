"""Test that byte-level BPE produces the same token ids as tiktoken and decodes them back to the input."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabreg.llm import jobs
from tabreg.llm.byte_pairs import (
    MAX_ROW_BYTES,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from tabreg.llm.words import CachedWordEncoder
from tabreg.llm.workspace import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_table_rows,
    sort_rows,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def expected():
    lines = Path(resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode(codec, text):
    return CachedWordEncoder(codec.encode, "<u4").encode([text.encode()])[0].tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("atsl'1. \n\t\r\v\x1c\x85    　àé日🙂", max_size=60))
def test_whitespace_and_contraction_splitting_matches_tiktoken(codec, expected, text):
    assert encode(codec, text) == expected(text)


def test_code_point_splitting_matches_tiktoken(codec, expected):
    # An apostrophe is grouped with preceding punctuation, but starts a contraction after a letter or digit.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode(codec, text) == expected(text)


@pytest.mark.parametrize("size", [MAX_ROW_BYTES, MAX_ROW_BYTES + 1, 20_000])
@pytest.mark.parametrize("letters", ["a", "etaoinshr", "=-"])
def test_long_pretokens_merge_leftmost_first(codec, expected, size, letters):
    text = "".join(random.Random(size).choices(letters, k=size))
    assert encode(codec, text) == expected(text)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, expected, packed):
    encoded = encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), codec, packed)
    actual = [
        (doc_id, n, np.frombuffer(ids, "<u4").tolist() if packed else ids)
        for doc_id, n, ids in encoded.collect()
    ]
    expected_tokens = [
        (doc_id, expected(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected_tokens
    )
    decoded = [
        (doc_id, bytes(text))
        for doc_id, text in decode_documents(encoded, codec).collect()
    ]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_null_token_ids_decode_to_empty_bytes(spark, codec, expected):
    rows = [(1, None), (2, []), (3, [None, *expected("hi")])]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<long>"), codec
    ).collect()
    assert [bytes(row.decoded) for row in decoded] == [b"", b"", b"hi"]


@pytest.mark.parametrize("unknown", [-1, 10**6])
def test_unknown_token_id_raises(codec, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(np.array([5, unknown]), np.array([0, 2]))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text_have_no_tokens(spark, codec, rows):
    assert encode_documents(
        make_documents_df(spark, rows), codec, round_trip=True
    ).collect() == [(1, 0, [], b"")] * len(rows)


def test_job_reports_digests_of_token_ids_and_decoded_bytes(
    spark, corpus_dir, expected
):
    def compute_digests(text):
        ids = np.array(expected(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = jobs.byte_pair_round_trip(spark, corpus_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in read_table_rows(corpus_dir)
    )
