"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
The four filter stages preserve the input columns, regardless of how any extra columns are named. They drop
rows with a null id and, for duplicate ids, keep the row with the maximum text value. The first stage removes
null and empty texts; when run standalone, later stages handle them as their underlying operators do. Long
texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.byte_pairs import BytePairCodec, encode_documents
from tabreg.llm.contamination import drop_contaminated
from tabreg.llm.exact_copies import drop_exact_duplicates
from tabreg.llm.jobs import BYTE_PAIR_RANKS, document_site_columns
from tabreg.llm.near_copies import drop_near_duplicates
from tabreg.llm.quality import drop_low_quality
from tabreg.llm.workspace import releasing_shuffles, resolve_tokenizer_path
from tabreg.queries.tables import read
from tabreg.sources.storage import make_unique_path, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as low quality or toxic by a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs,
        read(spark, sf_dir, "labels"),
        *document_site_columns(),
        toxic_label="toxic",
    )


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text match, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE. Return ``doc_id``, ``n_tokens``, ``token_ids`` and a hash of the decoded text."""
    encoded_df = encode_documents(
        docs,
        BytePairCodec.from_file(resolve_tokenizer_path(BYTE_PAIR_RANKS)),
        round_trip=True,
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("minhash_near_dedup", keep_one_of_similar_texts),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to shared storage as Parquet."""
    output_dir = make_unique_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
