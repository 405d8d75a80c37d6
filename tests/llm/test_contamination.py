"""Check contamination detection against all-pairs Smith-Waterman alignment. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm import jobs
from tabreg.llm.contamination import (
    local_alignment_scores,
    find_contamination,
    flag_contaminated,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    replace_random_words,
    make_documents_df,
    generate_text,
    read_table_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == item_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_scores_match_smith_waterman():
    rng = np.random.default_rng(0)
    items = rng.integers(5, size=(100, 12))
    passages = rng.integers(5, size=(100, 30))
    assert local_alignment_scores(items, passages).tolist() == list(
        map(smith_waterman, items.tolist(), passages.tolist())
    )


def test_edited_copy_detection_matches_all_pairs_alignment(spark):
    items = [
        (item_id, generate_text(2000 + item_id, 14 + 9 * item_id))
        for item_id in range(6)
    ]
    copies = []
    for item_id, text in items:
        tokens = text.split()
        copies += [
            text,
            text.upper().replace(" ", " — "),
            replace_random_words(text, len(tokens) // 5, item_id),
        ]
        copies += [
            " ".join(tokens[:6]),
            " ".join(tokens[-13:]),
            " ".join(random.Random(0).sample(tokens, len(tokens))),
        ]
        copies.append(" ".join(word for i, word in enumerate(tokens) if i % 6))
        copies.append(
            " ".join(word + " um" * (i % 5 == 0) for i, word in enumerate(tokens))
        )
    rows = [
        (
            seed,
            f"{generate_text(seed, seed % 4 * 20)} {copy} {generate_text(99, seed % 3)}",
        )
        for seed, copy in enumerate(copies)
    ]
    expected = [
        (doc_id, item_id, score, score / (2 * len(words(item))))
        for doc_id, text in rows
        for item_id, item in items
        if (score := smith_waterman(words(item), words(text)))
        >= max(16, min(len(words(item)), 26))
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, items, ITEM_SCHEMA),
        block_bytes=1000,
    )
    assert sorted(result_df.collect()) == expected
    assert len(expected) == 6 * len(items)


def test_short_items_are_detected_unless_likely_to_match_by_chance(spark, caplog):
    items = {size: [f"rare{size}x{i}" for i in range(size)] for size in range(2, 10)}
    copies = [(size, item, 2 * size) for size, item in items.items()]
    for size in range(4, 10):
        copies += [
            (size, [*items[size][:i], "um", *items[size][i + 1 :]], 2 * size - 3)
            for i in range(1, size - 1)
        ]
    common_text = "so it was, is it so, and it is so"
    rows = [
        (seed, f"{generate_text(seed, 200)} {' '.join(copy)} {common_text}")
        for seed, (_, copy, _) in enumerate(copies)
    ]
    rows += [(100, "rare2x0"), (101, "rare2x1"), (102, " ".join(reversed(items[7])))]
    benchmark = create_local_dataframe(
        spark,
        [(0, "It is so."), *((size, " ".join(item)) for size, item in items.items())],
        ITEM_SCHEMA,
    )
    expected = [
        (doc_id, size, score, score / (2 * size))
        for doc_id, (size, _, score) in enumerate(copies)
    ]
    assert (
        sorted(find_contamination(make_documents_df(spark, rows), benchmark).collect())
        == expected
    )
    assert "1 benchmark items are too short and common" in caplog.text


def test_handles_edge_cases_and_widespread_contamination(spark):
    leaked_text = generate_text(3000, 20)
    rows = EDGE_CASE_ROWS + [(doc_id, leaked_text) for doc_id in range(100, 400)]
    items = [
        (1, LONG_TEXT[-200:]),
        (2, None),
        (3, ""),
        (4, "one two three"),
        (None, generate_text(1000, 60)),
        (5, "..."),
    ]
    items += [(7, leaked_text), (6, leaked_text), (6, leaked_text)]
    actual = collect_by_id(
        flag_contaminated(
            make_documents_df(spark, rows),
            create_local_dataframe(spark, items, ITEM_SCHEMA),
        )
    )
    assert actual.keys() == resolve_texts_by_id(rows).keys()
    assert {doc_id for doc_id, row in actual.items() if row.contaminated} == {
        8,
        9,
        10,
        *range(100, 400),
    }
    assert (actual[100], actual[1]) == (
        (100, True, 2, 6, 40, 1.0),
        (1, False, 0, None, 0, 0.0),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(1, 20))]), ([(1, "text")], []), ([(1, "")], [(1, "?")])],
)
def test_no_contamination_when_either_input_has_no_words(spark, rows, items):
    actual = flag_contaminated(
        make_documents_df(spark, rows),
        create_local_dataframe(spark, items, ITEM_SCHEMA),
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(rows)


def test_job_flags_long_overlaps_but_not_unrelated_documents(spark, corpus_dir):
    def get_ngrams(text, size):
        tokens = words(text)
        return set(zip(*(tokens[start:] for start in range(size))))

    items = [
        text
        for _, text in read_table_rows(corpus_dir, "benchmark", ("item_id", "text"))
    ]

    def find_overlapping_ids(size):
        benchmark_ngrams = set().union(*(get_ngrams(item, size) for item in items))
        return {
            doc_id
            for doc_id, text in read_table_rows(corpus_dir)
            if get_ngrams(text, size) & benchmark_ngrams
        }

    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, corpus_dir).collect()
        if row.contaminated
    }
    assert set() < find_overlapping_ids(13) <= flagged_ids <= find_overlapping_ids(6)
