"""Formatting conversations for training, with SQL expressions only.

A turn becomes ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its content is a list of typed parts: text is
kept, and each image, sound or document becomes a placeholder such as ``<|image|>``.

Every control string begins with ``<|``, which escaped text never holds: a backslash is put after each
``<`` that comes before ``|``, before a backslash or at the end of a text. Removing the backslash after
each ``<`` gives the text back.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.columns import column

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT_KINDS = ("image", "audio", "document")
TURNS_PER_SEGMENT = 256

# Stands for a line break within a role, where a real one would end the role.
_ROLE_SEPARATOR = "<|newline|>"


def escape(text: Column) -> Column:
    """``text`` without control strings, also where it is joined to another escaped text. Null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


class PartVisitor(ABC):
    """Builds one expression for a content part of any kind. A null or unknown kind is text."""

    def visit(self, part: Column) -> Column:
        """The expression of the method that is named after the part's kind."""
        return (
            F.when(part["kind"] == "image", self.image(part))
            .when(part["kind"] == "audio", self.audio(part))
            .when(part["kind"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """For a part with ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """For a part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """For a part with ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """For a part with ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PartRenderer(PartVisitor):
    """Gives a part's ``content`` in the template, and the ``n_tokens`` that a model expands its placeholder to.

    An image takes a token per square patch. A size that is missing, not positive or beyond a 32-bit
    integer counts as one patch side, one token of sound or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return self._flat(escape(part["text"]), F.lit(0))

    def image(self, part: Column) -> Column:
        across, down = (
            self._count(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self._flat(F.lit("<|image|>"), across * down)

    def audio(self, part: Column) -> Column:
        return self._flat(
            F.lit("<|audio|>"), self._count(part["seconds"] * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return self._flat(
            F.lit("<|document|>"), self._count(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def _count(amount: Column) -> Column:
        return F.when((amount > 0) & (amount < 2**31), F.ceil(amount)).otherwise(1)

    @staticmethod
    def _flat(content: Column, n_tokens: Column) -> Column:
        return F.struct(
            content.alias("content"), n_tokens.cast("long").alias("n_tokens")
        )


def text_parts(text: Column) -> Column:
    """A plain text as a list of one typed part."""
    return F.array(
        F.struct(F.lit("text"), text.cast("string"), *[F.lit(None)] * 5).cast(PART_TYPE)
    )


def format_chats(
    messages: DataFrame,
    parts_column: str | None = None,
    flattener: PartRenderer = PartRenderer(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Render the rows of ``conv_id``, ``turn``, ``role`` and ``text`` in the template.

    With ``parts_column``, that list of ``PART_TYPE`` is the content instead of ``text``. The result has
    a row per ``conv_id`` and ``segment``, a range of ``turns_per_segment`` turn numbers, so that an endless
    conversation is spread over tasks; its segments in order make up the whole. The other columns are

    - ``n_turns`` and the formatted ``text``;
    - ``loss_spans``: the code point offsets of the content of each turn of ``trained_role``;
    - ``attachments``: ``turn``, ``part``, ``kind``, ``uri`` and ``n_tokens`` in the order of the placeholders;
    - ``attachment_tokens``: the tokens that all placeholders expand to.

    Every row is a turn, also a repeated one. Rows with equal turns are ordered by role and content, and
    those with a null turn form a last segment, numbered null. A null role, text, part or list of parts
    is empty, and rows with a null ``conv_id`` are one conversation. Texts are never shortened. Other
    columns are ignored. An empty table gives an empty result.
    """
    turn = F.col("turn").cast("long")
    given = column(parts_column) if parts_column else text_parts(F.col("text"))

    def flatten(part: Column, place: Column) -> Column:
        flat = flattener.visit(part)
        fields = {
            "turn": turn,
            "part": place,
            "kind": part["kind"],
            "uri": part["uri"],
            "n_tokens": flat["n_tokens"],
        }
        attachment = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.struct(
            flat["content"].alias("content"), attachment.alias("attachment")
        )

    role = F.replace(
        escape(F.col("role").cast("string")), F.lit("\n"), F.lit(_ROLE_SEPARATOR)
    )
    flattened = messages.select(
        "conv_id",
        F.floor(turn / turns_per_segment).alias("segment"),
        turn.alias("turn"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.col("role").eqNullSafe(trained_role).alias("trained"),
        F.transform(F.coalesce(given, F.array()), flatten).alias("parts"),
    )
    attached = F.filter(
        "parts.attachment",
        lambda attachment: attachment["kind"].isin(*ATTACHMENT_KINDS),
    )
    turns = flattened.withColumns(
        {"content": F.array_join("parts.content", ""), "attached": attached}
    ).drop("parts")

    in_order = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "header", "content", "attached"
    )
    size = F.length("header") + F.length("content") + len(TURN_END)
    end = F.sum(size).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - len(TURN_END)
    span = F.struct((F.col("end") - F.length("content")).alias("start"), "end").alias(
        "span"
    )
    rendered = F.concat("header", "content", F.lit(TURN_END)).alias("text")
    listed = F.sort_array(
        F.collect_list(F.struct(span, rendered, "trained", "attached"))
    ).alias("turns")
    segments = turns.withColumn("end", end).groupBy("conv_id", "segment").agg(listed)

    attachments = F.flatten("turns.attached")
    expanded = F.aggregate(
        attachments,
        F.lit(0).cast("long"),
        lambda total, attachment: total + attachment["n_tokens"],
    )
    return segments.select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        F.filter("turns", lambda each: each["trained"])["span"].alias("loss_spans"),
        attachments.alias("attachments"),
        expanded.alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and unescaped ``text`` of each turn of a formatted text. Placeholders stay as they are."""

    def read(turn: Column) -> Column:
        lines = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = unescape(F.replace(lines[0], F.lit(_ROLE_SEPARATOR), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(lines[1]).alias("text"))

    return F.transform(F.array_remove(F.split(text, re.escape(TURN_END)), ""), read)


def extract_spans(text: Column, spans: Column) -> Column:
    """The unescaped text within each of the ``spans`` of a formatted text."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
