"""Test that each corpus pipeline stage applies its filter and clean documents are retained."""

import hashlib

import pytest

import corpus_pipeline
from tabreg.functions.columns import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
)

BENCHMARK_TEXT = generate_text(5000, 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 5 + 7 * (doc_id - 100)))
    for doc_id in range(100, 140)
]
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_ROWS = [
    (doc_id, f"{generate_text(doc_id, 1)}### " * (doc_id - 190))
    for doc_id in range(200, 400, 10)
]
# The insult is made up for the test.
TOXIC_ROWS = [
    (doc_id, f"{generate_text(doc_id, 60)} grobnik.") for doc_id in range(400, 416)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    injected_rows = [
        (500, CLEAN_ROWS[20][1]),
        (501, replace_random_words(CLEAN_ROWS[30][1], 2, 0)),
        (502, f"{generate_text(1, 50)} {replace_random_words(BENCHMARK_TEXT, 3, 0)}"),
    ]
    make_documents_df(
        spark,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *TOXIC_ROWS,
            *injected_rows,
            (503, None),
            CLEAN_ROWS[5],
        ],
    ).write.parquet(f"{path}/documents.parquet")
    labeled_groups = (CLEAN_ROWS, 1, 0), (LOW_QUALITY_ROWS, 0, 0), (TOXIC_ROWS, 1, 1)
    labels = [
        (doc_id, quality, toxic)
        for rows, quality, toxic in labeled_groups
        for doc_id, _ in rows[::2]
    ]
    create_local_dataframe(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{path}/labels.parquet")
    create_local_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_tokenizes_only_clean_deduplicated_documents(spark, folder):
    expected = dict(CLEAN_ROWS)
    expected[500] = expected.pop(120)
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }
    assert {doc_id: row.decoded_sha256 for doc_id, row in actual.items()} == digests
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in actual.values())


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good_documents, {1, 2, 3}),
        (corpus_pipeline.keep_one_of_equal_texts, {0, 1, 4, 15}),
        (corpus_pipeline.keep_one_of_similar_texts, {0, 4, 5, 9, 2**63 - 1}),
        (corpus_pipeline.keep_uncontaminated, set()),
    ],
)
def test_filters_return_one_intact_row_per_id_for_edge_cases(
    spark, folder, stage, dropped
):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    actual_df = stage(spark, docs_df, folder)
    assert actual_df.dtypes == docs_df.dtypes
    expected = {
        doc_id: text
        for doc_id, text in resolve_texts_by_id(EDGE_CASE_ROWS).items()
        if doc_id not in dropped
    }
    assert {
        doc_id: row.text or "" for doc_id, row in collect_by_id(actual_df).items()
    } == expected


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), folder).collect() == []
