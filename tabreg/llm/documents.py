"""Input conventions and shared helpers for document DataFrames.

Operators read only the columns they specify, so other columns may have any name. Null text is treated
as empty. Row-wise operators process every row, regardless of its id. Operators that compare documents
require unique, non-null ids, so they apply ``deduplicate_by_id`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import column


def select_text_bytes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes and any ``extra_columns`` for every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row with the lexicographically greatest text.

    Checks for duplicates first to avoid shuffling the full rows when ids are already unique.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if not docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).count():
        return docs_with_id
    row = F.struct(*map(column, docs.columns))
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, deduplicated by id."""
    return select_text_bytes(deduplicate_by_id(docs.select("doc_id", "text")))


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, keeping all columns in their original order."""
    return docs.join(excluded.select("doc_id"), "doc_id", "left_anti").select(
        *map(column, docs.columns)
    )
