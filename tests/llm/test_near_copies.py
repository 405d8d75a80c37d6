"""Test that MinHash finds the same connected components as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm import hot_keys, jobs, near_copies
from tabreg.llm.components import connected_components
from tabreg.llm.near_copies import MinHash, find_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
    sort_rows,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def expected_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    def meets_jaccard_threshold(left_id, right_id):
        n_shared = len(shingles[left_id] & shingles[right_id])
        return n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        )

    roots = find_connected_components(
        shingles,
        [pair for pair in combinations(shingles, 2) if meets_jaccard_threshold(*pair)],
    )
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    }


def test_handles_edge_cases_transitive_matches_and_threshold_pairs(spark):
    words = [f"w{i}" for i in range(200)]
    chain_rows = [(130 - step, " ".join(words[5 * step :][:44])) for step in range(6)]
    boundary_rows = [
        (201, " ".join(words[100:144])),
        (202, " ".join(words[100:134])),
        (203, " ".join(words[111:144])),
    ]
    rows = EDGE_CASE_ROWS + chain_rows + boundary_rows
    actual = collect_by_id(find_near_duplicates(make_documents_df(spark, rows)))
    assert actual == expected_near_duplicates(resolve_texts_by_id(rows))
    assert [actual[doc_id].component_id for doc_id in (2, 5, 9, 130, 202, 203)] == [
        2,
        -7,
        8,
        125,
        201,
        203,
    ]


@pytest.mark.parametrize("share_rows", [hot_keys.MIN_SHARE_ROWS, 4])
def test_groups_exceeding_block_size_preserve_all_matches(
    spark, monkeypatch, share_rows
):
    monkeypatch.setattr(hot_keys, "MIN_SHARE_ROWS", share_rows)
    monkeypatch.setattr(near_copies, "SIGNATURE_BLOCK_BYTES", 3000)
    monkeypatch.setattr(near_copies, "TEXT_BLOCK_BYTES", 6000)
    base_text = generate_text(1, 100)
    passage = generate_text(2, 70)
    texts = [replace_random_words(base_text, seed % 5, seed) for seed in range(80)]
    texts += [
        replace_random_words(text, 1, 500 + seed)
        for seed, text in enumerate(texts[4::5])
    ]
    texts += [
        f"{passage} {generate_text(seed, 8 + seed % 12)}" for seed in range(100, 150)
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert collect_by_id(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == expected_near_duplicates(dict(rows))


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash()
    words = [f"w{i}" for i in range(40_000)]
    texts = [
        " ".join(words[start + shift :][:74]).encode()
        for start in range(0, 40_000, 100)
        for shift in (0, 10)
    ]
    signatures = minhash.minima(minhash.shingle_sets(texts))
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.75 * minhash.functions, rel=0.01)
    assert match_counts.std() == pytest.approx(
        np.sqrt(0.75 * 0.25 * minhash.functions), rel=0.15
    )
    assert 0.55 * minhash.functions < minhash.least_agreement() < match_counts.min()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, 300),
        (101, 200),
    ]
    actual = connected_components(
        create_local_dataframe(spark, [*edges, (None, 400)], "a long, b long")
    ).collect()
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(jobs.NEAR_DUPLICATE_GROUPS_SQL)
    actual_df = jobs.near_duplicate_groups(spark, corpus_dir)
    assert actual_df.columns == expected.columns
    assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())
