"""Test chat formatting and parsing. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe
from tabreg.llm.chats import PART_TYPE, TURN_END, TURN_START, format_chats, parse_turns
from tabreg.llm.jobs import chat_digests
from tests.llm.samples import LONG_TEXT, sort_rows

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = (
    "<",
    "|",
    "\\",
    "\n",
    "<|image|>",
    TURN_START,
    TURN_END,
    "<|newline|>",
    "assistant",
    "é🙂",
    "$1",
)


def test_content_parts_render_as_ordered_placeholders(spark):
    question = [
        {"kind": "text", "text": "See <"},
        {"kind": None, "text": "|image|> "},
        {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"kind": "document", "pages": 2},
        {"kind": "audio", "seconds": float("nan")},
        {"text": "ok"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    messages = create_local_dataframe(
        spark, rows, f"conv_id long, turn long, role string, content array<{PART_TYPE}>"
    )
    (chat,) = (
        format_chats(messages, "content")
        .withColumn("read", parse_turns(F.col("text")))
        .collect()
    )

    assert chat.text == (
        "<|im_start|>user\nSee <\\|image|> <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|><|audio|>ok<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "<|document|><|audio|>ok"
    ]
    assert chat.attachments == [
        (0, 2, "image", "a.png", 3),
        (0, 4, "audio", "b.wav", 38),
        (1, 0, "document", None, 512),
        (1, 1, "audio", None, 1),
    ]
    assert (chat.n_turns, chat.attachment_tokens) == (3, 554)
    assert [turn.role for turn in chat.read] == ["user", "assistant", "user"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)

    def make_fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (1, turn, rng.choice(["assistant", "user", make_fuzz_text()]), make_fuzz_text())
        for turn in range(-5, 700)
    ]
    rows += [
        (2, 0, None, None),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
        (2, 1, "assistant", "b"),
    ]
    rows += [(2, 1, "user", ""), (2, None, "assistant", LONG_TEXT)]
    rows += [(None, 0, "user", "no id"), (3, 9, "assistant", None)]

    def build_expected_row(conv_id):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest

    messages = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), MESSAGE_SCHEMA
    )
    actual = chat_digests(messages).drop("formatted_chars").collect()
    assert sort_rows(actual) == sort_rows(map(build_expected_row, (1, 2, 3, None)))


def test_long_conversation_is_segmented_despite_conflicting_column_names(spark):
    conflicting_columns = dict.fromkeys(
        ["segment", "parts", "content", "header", "end", "turns"], F.lit("other")
    )
    messages = create_local_dataframe(
        spark, [(1, turn, "user", "hi") for turn in range(10)], MESSAGE_SCHEMA
    ).withColumns(conflicting_columns)
    actual = (
        format_chats(messages, turns_per_segment=4)
        .select("segment", "n_turns")
        .collect()
    )
    assert sorted(actual) == [(0, 4), (1, 4), (2, 2)]


def test_empty_input_returns_no_chats(spark):
    assert (
        chat_digests(create_local_dataframe(spark, [], MESSAGE_SCHEMA)).collect() == []
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, corpus_dir, capsys):
    chat_digests(spark.read.parquet(f"{corpus_dir}/conversations.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))
