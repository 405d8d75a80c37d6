"""Test exact deduplication with the extendible hash index."""

import hashlib

import numpy as np

from tabreg.llm import jobs
from tabreg.llm.exact_copies import (
    Bucket,
    DedupIndex,
    BucketDirectory,
    find_exact_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    make_documents_df,
    generate_text,
    sort_rows,
)


def expected_duplicate_groups(texts):
    normalized = {doc_id: text.encode().lower() for doc_id, text in texts.items()}
    expected = {}
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        expected[doc_id] = (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text).hexdigest(),
        )
    return expected


def test_only_overfull_buckets_split_and_directory_doubles():
    directory = BucketDirectory([Bucket(0, 0)])
    directory.split_overfull(np.array([6, 6, 0, 1, 1, 0, 0, 2]), capacity=10)
    assert directory.depth == 3
    slot_buckets = [
        directory.buckets[bucket_index][:2] for bucket_index in directory.slots
    ]
    assert slot_buckets == [
        (0, 3),
        (1, 3),
        (1, 2),
        (1, 2),
        (1, 1),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def test_groups_duplicates_in_edge_case_rows(spark, tiny_batches):
    actual = collect_by_id(
        find_exact_duplicates(
            make_documents_df(spark, EDGE_CASE_ROWS), bucket_bytes=100_000
        )
    )
    assert actual == expected_duplicate_groups(resolve_texts_by_id(EDGE_CASE_ROWS))
    assert (actual[0].keep_id, actual[1].keep_id, actual[6].group_size) == (5, 2, 1)


def test_incremental_index_handles_hash_collisions(spark, tmp_path):
    first_batch = [(doc_id, generate_text(doc_id % 40, 10)) for doc_id in range(60)]
    second_batch = [
        (-1, generate_text(3, 10)),
        (100, generate_text(3, 10)),
        (101, generate_text(777, 150)),
    ]
    index = DedupIndex(spark, str(tmp_path), bucket_bytes=1000, key_bits=4)
    assert collect_by_id(
        index.add(make_documents_df(spark, first_batch))
    ) == expected_duplicate_groups(dict(first_batch))

    reopened = DedupIndex(spark, str(tmp_path), bucket_bytes=1000)
    expected = expected_duplicate_groups(dict(first_batch + second_batch))
    assert collect_by_id(reopened.add(make_documents_df(spark, second_batch))) == {
        doc_id: expected[doc_id] for doc_id, _ in second_batch
    }
    entries = reopened.entries().collect()
    assert (len(entries), sum(entry.group_size for entry in entries)) == (41, 63)
    assert max(entry.chain_length for entry in entries) > 1
    assert len(reopened.directory.buckets) > len(index.directory.buckets)
    assert len(set(index.directory.buckets) - set(reopened.directory.buckets)) <= 2


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(jobs.EXACT_DUPLICATE_GROUPS_SQL)
    result_df = jobs.exact_duplicate_groups(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert sort_rows(result_df.collect()) == sort_rows(expected.fetchall())
