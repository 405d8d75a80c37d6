"""Test that token files match the tokenizer's output for whole documents, ordered by document ID."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabreg.llm import jobs
from tabreg.llm.token_files import load_shard_array, read_token_files, write_token_files
from tabreg.llm.workspace import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    resolve_texts_by_id,
    make_documents_df,
    read_table_rows,
)


def expected_corpus(texts, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch_fast([*texts.values()], add_special_tokens=False)
    token_ids = [[*encoding.ids, end_id] for encoding in encodings]
    return list(
        zip(
            texts,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "dtype"),
    [
        (jobs.WORD_PAIR_TOKENIZER, True, 1, "<u2"),
        ("byte_bpe_50k.json", False, 70_000, "<u4"),
    ],
)
def test_edge_cases_round_trip_through_token_files(
    spark, tmp_path, name, by_word, end_id, dtype
):
    output_dir = str(tmp_path)
    expected = expected_corpus(resolve_texts_by_id(EDGE_CASE_ROWS), name, end_id)
    # Simulate a partial shard left by a task attempt on a lost executor.
    (tmp_path / "shard-lost.tokens").write_bytes(b"\x07")
    manifest = write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS),
        output_dir,
        resolve_tokenizer_path(name),
        end_id,
        by_word,
    )

    assert sorted(read_token_files(spark, output_dir).collect()) == expected
    assert manifest["dtype"] == dtype
    shards = [
        load_shard_array(f"{output_dir}/{shard['name']}.tokens", dtype)
        for shard in manifest["shards"]
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [
        token for *_, token_ids in expected for token in token_ids
    ]


def test_empty_corpus_export_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    output_dir = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_PAIR_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)
    write_token_files(make_documents_df(spark, []), output_dir, tokenizer_path, 1)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS), output_dir, tokenizer_path, 1
        )


def test_job_reports_offsets_and_checksums(spark, corpus_dir):
    expected = expected_corpus(
        dict(sorted(read_table_rows(corpus_dir))), jobs.WORD_PAIR_TOKENIZER, 1
    )
    actual = sorted(jobs.token_file_export(spark, corpus_dir).collect())
    assert actual == [
        (*index_entry, zlib.crc32(np.array(token_ids, "<u4")))
        for *index_entry, token_ids in expected
    ]
