"""Test suffix arrays against a naive sort, and byte deduplication against a brute-force sliding window."""

import hashlib
import os
import random
import re

import pytest

from tabreg.llm import burrows_wheeler, jobs, passages, repeated_bytes
from tabreg.llm.burrows_wheeler import MAX_PREFIX, suffix_array
from tabreg.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    make_documents_df,
    read_table_rows,
)


def brute_force_deduplicate_windows(texts, window):
    seen, cleaned = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(substring)
        retained_bytes = b"".join(
            data[slice(*match.span())]
            for match in re.finditer(b"[^x]+", duplicate_mask)
        )
        removed_spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        cleaned[doc_id] = (
            doc_id,
            len(data),
            len(data) - len(retained_bytes),
            removed_spans,
            retained_bytes,
        )
    return cleaned


@pytest.mark.parametrize(
    ("block_rows", "longest", "count"),
    [(1, 6, 6), (7, 12, 20), (64, 25, 30), (2**17, 300, 8)],
)
@pytest.mark.parametrize("letters", [b"a", b"ab", b"\x00abcdefg\xfe"])
def test_suffix_array_is_sorted_with_correct_lcp_lengths(
    tmp_path, monkeypatch, block_rows, longest, count, letters
):
    monkeypatch.setattr(burrows_wheeler, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    strings = [
        bytes(rng.choices(letters, k=size))
        for size in (0, longest, *rng.choices(range(longest), k=count))
    ]
    strings.append(strings[1])
    actual = suffix_array(strings, str(tmp_path))

    positions = [
        (i, offset)
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    ]
    assert sorted(zip(actual.string, actual.offset)) == positions
    suffixes = [strings[i][offset:] for i, offset in zip(actual.string, actual.offset)]
    assert suffixes == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert actual.common.tolist() == [min(length, MAX_PREFIX) for length in lcp_lengths]
    assert not list(tmp_path.iterdir())


def test_edge_cases_match_brute_force_deduplication(spark):
    actual = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert actual == brute_force_deduplicate_windows(
        resolve_texts_by_id(EDGE_CASE_ROWS), 100
    )
    assert (actual[12].kept, actual[13].kept, actual[4].kept) == (b"a", b"ab ", b"")


@pytest.mark.parametrize("crowded", [3, 2048])
def test_result_is_independent_of_partitioning(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_bytes, "CROWDED_PASSAGES", crowded)
    monkeypatch.setattr(repeated_bytes, "COLLECTION_BYTES", 2000)
    monkeypatch.setattr(passages, "CHUNK_BYTES", 150)
    rng = random.Random(crowded)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(300))))
        for doc_id in rng.sample(range(99), 40)
    ]
    assert collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, rows), window=18)
    ) == brute_force_deduplicate_windows(resolve_texts_by_id(rows), 18)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_job_reports_counts_and_digest_per_document(spark, corpus_dir):
    cleaned = brute_force_deduplicate_windows(
        dict(sorted(read_table_rows(corpus_dir))), 100
    ).values()
    expected = [
        (*counts, len(removed_spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, removed_spans, retained_bytes in cleaned
    ]
    assert sorted(jobs.repeated_byte_removal(spark, corpus_dir).collect()) == expected
