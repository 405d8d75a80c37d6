"""Test the quality classifier's held-out accuracy and the effect of site priors on its predictions."""

import pytest
from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm import jobs
from tabreg.llm.quality import score_quality, parse_site
from tabreg.queries.tables import read
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Return synthetic, deliberately corrupted text."""
    return " ".join([generate_text(seed, 4).upper().replace(" ", "!! ")] * 15)


def test_classifies_held_out_documents_accurately(spark, corpus_dir):
    train_df = read(spark, corpus_dir, "labels").filter("doc_id % 2 = 0")
    scores = collect_by_id(
        score_quality(
            read(spark, corpus_dir, "documents"),
            train_df,
            *jobs.document_site_columns(),
        )
    )
    held_out = [
        row
        for row in read_table_rows(corpus_dir, "labels", ("doc_id", "quality"))
        if row[0] % 2
    ]
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            scores[doc_id].kept == label
            for doc_id, quality in held_out
            if quality == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, corpus_dir):
    docs_df = read(spark, corpus_dir, "documents")
    train_df = read(spark, corpus_dir, "labels").filter("doc_id % 3 > 0")
    scores = collect_by_id(
        score_quality(
            docs_df, train_df, *jobs.document_site_columns(), toxic_label="toxic"
        )
    )
    label_rows = read_table_rows(corpus_dir, "labels", ("doc_id", "quality", "toxic"))
    held_out = [
        (doc_id, toxic)
        for doc_id, quality, toxic in label_rows
        if quality and doc_id % 3 == 0
    ]
    # With about 30 toxic training examples, the model learns only the more frequent terms.
    for label, min_recall in ((0, 0.98), (1, 0.5)):
        is_correct = [
            scores[doc_id].kept != label for doc_id, toxic in held_out if toxic == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_learns_toxic_terms_and_detects_them_at_end_of_long_text(spark):
    # The insult is made up for the test.
    rows = [
        (doc_id, generate_text(doc_id, 50) + " you Grobnik!" * (doc_id % 5 == 0))
        for doc_id in range(100, 300)
    ]
    label_rows = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(100, 250)] + [
        (0, 1, None),
        (None, 1, 1),
    ]
    rows += [(1000, f"{LONG_TEXT} GROBNIK, you"), *EDGE_CASE_ROWS]
    labels_df = create_local_dataframe(
        spark, label_rows, f"{LABEL_SCHEMA}, abusive int"
    )
    scores = collect_by_id(
        score_quality(
            make_documents_df(spark, rows),
            labels_df,
            *jobs.document_site_columns(),
            toxic_label="abusive",
        )
    )
    assert {doc_id for doc_id, row in scores.items() if not row.kept} == {
        1,
        2,
        3,
        *range(100, 300, 5),
        1000,
    }
    assert scores[1] == (1, None, None, None, 0.0, None, False)


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (4, 1, None)]])
def test_toxicity_is_zero_without_positive_labels(spark, labels):
    labels = create_local_dataframe(spark, labels, f"{LABEL_SCHEMA}, toxic int")
    scores = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS),
        labels,
        *jobs.document_site_columns(),
        toxic_label="toxic",
    ).collect()
    assert {(row.toxicity, row.kept) for row in scores} == {(0.0, True), (None, False)}


def test_large_sites_track_observed_rate_and_sparse_sites_shrink_to_prior(spark):
    sites = [
        ("good.example/news", 60, 0),
        ("mixed.example/blog", 27, 3),
        ("mixed.example/ads", 3, 27),
    ]
    sites += [("bad.example/shop", 3, 57), ("tiny.example/home", 0, 0)]
    rows, unlabeled_ids = [], []
    for url, n_good, n_bad in sites:
        rows += [
            (generate_text(len(rows) + seed, 60), url, 1) for seed in range(n_good)
        ]
        rows += [
            (generate_corrupted_text(len(rows) + seed), url, 0) for seed in range(n_bad)
        ]
        unlabeled_ids.append(len(rows))
        rows.append(
            (generate_text(0, 45) + " " + generate_corrupted_text(0)[:200], url, None)
        )
    doc_rows = [
        (doc_id, text, f"https://{url}/{doc_id}?q=1")
        for doc_id, (text, url, _) in enumerate(rows)
    ]
    docs_df = create_local_dataframe(
        spark, doc_rows, "doc_id long, text string, url string"
    )
    label_rows = [(doc_id, label) for doc_id, (*_, label) in enumerate(rows)]
    labels_df = create_local_dataframe(
        spark, [*label_rows, (0, 0), (0, 1), (None, 1), (10**6, 0)], LABEL_SCHEMA
    )
    scores = collect_by_id(
        score_quality(docs_df, labels_df, *parse_site(F.col("url")), max_labels=120)
    )

    good, blog, ads, bad, tiny = (scores[doc_id] for doc_id in unlabeled_ids)
    assert good.evidence == pytest.approx(bad.evidence)
    assert good.quality > blog.quality > tiny.quality > ads.quality > bad.quality
    assert blog.host_rate == pytest.approx(ads.host_rate)
    assert tiny.path_rate == pytest.approx(93 / 180, abs=0.03)
    assert 0.8 < blog.path_rate < 27 / 30
    assert all(
        scores[doc_id].kept == label
        for doc_id, label in label_rows
        if label is not None
    )


@pytest.mark.parametrize(("labels", "kept"), [([], True), ([(0, 0), (4, None)], False)])
def test_scores_edge_cases_with_empty_or_single_class_labels(spark, labels, kept):
    scores = collect_by_id(
        score_quality(
            make_documents_df(spark, EDGE_CASE_ROWS),
            create_local_dataframe(spark, labels, LABEL_SCHEMA),
            *jobs.document_site_columns(),
        )
    )
    expected = {
        doc_id: kept and bool(text.strip())
        for doc_id, text in resolve_texts_by_id(EDGE_CASE_ROWS).items()
    }
    assert {doc_id: row.kept for doc_id, row in scores.items()} == expected
    assert scores[1] == (1, None, None, None, 0.0, False)


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_documents_df(spark, []),
            create_local_dataframe(spark, [(1, 1)], LABEL_SCHEMA),
            *jobs.document_site_columns(),
        ).collect()
        == []
    )
