"""Test line, paragraph and passage deduplication against a sequential reference implementation."""

import math
import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tabreg.llm import jobs
from tabreg.llm.repeated_lines import remove_repeated_units
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    resolve_texts_by_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)


def find_significant_repeats(texts):
    lines = [
        words
        for text in texts.values()
        for line in text.split("\n")
        if (words := tuple(line.casefold().split()))
    ]
    nonfinal_counts = Counter(word for words in lines for word in words[:-1])
    final_counts = Counter(words[-1] for words in lines)
    length_counts = Counter(map(len, lines))
    boilerplate = set()
    for words, count in Counter(lines).items():
        if len(words) < 5 and (n_duplicates := count - 1):
            word_probs = [
                (nonfinal_counts[word] - n_duplicates * words[:-1].count(word))
                / nonfinal_counts.total()
                for word in words[:-1]
            ]
            expected_count = (
                length_counts[len(words)]
                * math.prod(word_probs)
                * (final_counts[words[-1]] - n_duplicates)
                / len(lines)
            )
            if (
                n_duplicates > expected_count
                and n_duplicates
                - expected_count
                - n_duplicates * math.log(n_duplicates / expected_count)
                < math.log(1e-3)
            ):
                boilerplate.add(words)
    return boilerplate


def brute_force_deduplicate_lines(texts):
    seen = set()
    cleaned = {}
    boilerplate = find_significant_repeats(texts)
    for doc_id, text in texts.items():
        retained_text, removed_spans = "", []
        for line in re.finditer(r"[^\n]*\n?", text):
            words = tuple(line[0].casefold().split())
            if (len(words) >= 5 or words in boilerplate) and words in seen:
                removed_spans.append(line.span())
            else:
                retained_text += line[0]
            seen.add(words)
        cleaned[doc_id] = (
            doc_id,
            retained_text,
            len(removed_spans),
            len(text) - len(retained_text),
            removed_spans,
        )
    return cleaned


def brute_force_deduplicate_passages(texts, passage_words):
    seen, cleaned = set(), {}
    for doc_id, (*_, line_spans) in brute_force_deduplicate_lines(texts).items():
        text = texts[doc_id]
        words = list(re.finditer(r"\S+[^\S\n]*", text))
        removed_offsets = {offset for span in line_spans for offset in range(*span)}
        normalized_words = text.casefold().split()
        is_retained = [word.start() not in removed_offsets for word in words]
        is_duplicate = [False] * len(words)
        for start in range(len(words) - passage_words + 1):
            window = slice(start, start + passage_words)
            if any(is_retained[window]):
                if (passage := " ".join(normalized_words[window])) in seen:
                    is_duplicate[window] = is_retained[window]
                seen.add(passage)
        duplicate_runs = [
            list(run)
            for should_remove, run in groupby(
                range(len(words)), is_duplicate.__getitem__
            )
            if should_remove
        ]
        removed_spans = sorted(
            line_spans
            + [(words[run[0]].start(), words[run[-1]].end()) for run in duplicate_runs]
        )
        removed_offsets = {offset for span in removed_spans for offset in range(*span)}
        retained_text = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        cleaned[doc_id] = (
            doc_id,
            retained_text,
            len(removed_spans),
            len(removed_offsets),
            removed_spans,
        )
    return cleaned


@pytest.mark.parametrize(
    ("unit", "gap", "passage_words"), [("line", "\n", 50), ("paragraph", "\n\n", None)]
)
def test_removes_short_footers_and_keeps_coincidental_duplicates(
    spark, unit, gap, passage_words
):
    # The footers are synthetic. Many lines end in "the.", so it can plausibly occur as a whole line by chance.
    footers = gap.join(
        ["All rights reserved.", "Back to the top", "Advertisement", "* * *"]
    )
    bodies = [
        f"{generate_text(doc_id, 20)} the.{gap}" + f"the.{gap}" * (doc_id % 30 == 0)
        for doc_id in range(300)
    ]
    rows = [(doc_id, body + footers) for doc_id, body in enumerate(bodies)]
    actual = collect_by_id(
        remove_repeated_units(
            make_documents_df(spark, rows), unit, passage_words=passage_words
        )
    )
    assert [actual[doc_id].text for doc_id in range(300)] == [rows[0][1], *bodies[1:]]


def test_excludes_own_duplicates_from_short_line_baseline_and_keeps_blank_lines(spark):
    actual = collect_by_id(
        remove_repeated_units(
            make_documents_df(spark, [(doc_id, "menu\n \n") for doc_id in range(20)])
        )
    )
    assert [actual[doc_id].text for doc_id in range(20)] == ["menu\n \n"] + [" \n"] * 19


def test_removes_inline_duplicate_passages_unless_below_min_length(spark, tiny_batches):
    passage = generate_text(2000, 50)
    rewrapped = passage.upper().replace(" ", "\n", 20)
    truncated = passage.partition(" ")[2]
    rows = [(100 + i, f"before{i} {passage} after{i}") for i in range(40)]
    rows += [(200, f"é {rewrapped} ü"), (201, f"x {truncated} y"), *EDGE_CASE_ROWS]
    actual = collect_by_id(
        remove_repeated_units(make_documents_df(spark, rows), passage_words=50)
    )
    assert actual == brute_force_deduplicate_passages(resolve_texts_by_id(rows), 50)
    assert [actual[doc_id].text for doc_id in (139, 200)] == ["before39 after39", "é ü"]
    assert actual[100].removed == actual[201].removed == []


@pytest.mark.parametrize("size", [1, 9])
def test_keeps_overlapping_passages_in_top_ranked_document(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices(["a ", "B ", "b\n", "c\u2003"], k=doc_id)))
        for doc_id in range(90)
    ]
    rank = F.when(F.col("doc_id") >= 10, -F.col("doc_id"))
    actual = collect_by_id(
        remove_repeated_units(
            make_documents_df(spark, rows), rank=rank, passage_words=size
        )
    )
    assert actual == brute_force_deduplicate_passages(
        dict(rows[:9:-1] + rows[:10]), size
    )


def test_removes_only_later_occurrences_in_edge_cases(spark, tiny_batches):
    actual = collect_by_id(
        remove_repeated_units(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert actual == brute_force_deduplicate_lines(resolve_texts_by_id(EDGE_CASE_ROWS))
    assert (actual[6].text, actual[10].n_removed_units, actual[11].n_removed_units) == (
        "",
        20,
        1,
    )


def test_keeps_paragraphs_in_top_ranked_document(spark):
    rows = [
        (1, "é own\n\nsame\nwords\n \n\nend"),
        (2, "Same words"),
        (3, "same  WORDS\n\nsame"),
    ]
    rank = F.when(F.col("doc_id") > 1, 7)
    actual = collect_by_id(
        remove_repeated_units(
            make_documents_df(spark, rows), "paragraph", min_words=2, rank=rank
        )
    )
    assert [actual[doc_id].text for doc_id in (1, 2, 3)] == [
        "é own\n\nend",
        "Same words",
        "same",
    ]
    assert actual[1].removed == [(7, 21)]


@pytest.mark.parametrize("passage_words", [None, 50])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows, passage_words):
    actual = remove_repeated_units(
        make_documents_df(spark, rows), passage_words=passage_words
    ).collect()
    assert actual == [(1, "", 0, 0, [])] * len(rows)


def test_unknown_unit_raises_value_error(spark):
    with pytest.raises(ValueError, match="line, paragraph"):
        remove_repeated_units(make_documents_df(spark, []), "sentence")


def test_job_deduplicates_full_corpus(spark, corpus_dir):
    expected = brute_force_deduplicate_passages(
        dict(sorted(read_table_rows(corpus_dir))), 50
    )
    assert collect_by_id(jobs.repeated_line_removal(spark, corpus_dir)) == expected
