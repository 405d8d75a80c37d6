"""Predefined jobs over a folder of corpus tables: ``documents``, ``labels``, ``benchmark`` and ``conversations``.

Each job takes a Spark session and the folder. Where an operator's output is as large as the corpus, the job
returns counts and digests instead, which can be compared across runs and copies of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.byte_pairs import BytePairCodec, encode_documents
from tabreg.llm.chats import format_chats, extract_spans, parse_turns
from tabreg.llm.contamination import flag_contaminated
from tabreg.llm.exact_copies import find_exact_duplicates
from tabreg.llm.near_copies import find_near_duplicates
from tabreg.llm.quality import score_quality
from tabreg.llm.repeated_bytes import remove_repeated_bytes
from tabreg.llm.repeated_lines import remove_repeated_units
from tabreg.llm.token_counts import WordPieceAutomaton, count_tokens, load_word_pieces
from tabreg.llm.token_files import read_token_files, write_token_files
from tabreg.llm.workspace import resolve_tokenizer_path
from tabreg.queries.tables import read
from tabreg.sources.storage import make_unique_path

# Public tokenizer files, and the end-of-document token id used in token files.
WORD_PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
WORD_PAIR_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def document_site_columns() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns, since ``documents`` has no URL."""
    return F.col("source"), F.col("lang")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces, to size a training run."""
    pieces = load_word_pieces(resolve_tokenizer_path(WORD_PIECE_MODEL, tokenizer_dir))
    return count_tokens(
        read(spark, data_dir, "documents"), WordPieceAutomaton.from_word_pieces(pieces)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.75 on five-word shingles, keeping the smallest id per group."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text
    ) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, using its text and documents of the same source and language."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return score_quality(docs, labels, *document_site_columns(), toxic_label="toxic")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences; return per-document removal counts and digests."""
    cleaned = remove_repeated_bytes(read(spark, data_dir, "documents"))
    n_spans = F.size("removed").cast("long")
    digest = F.sha2("kept", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations and parse them back, returning per-conversation digests of the turns and loss spans.

    Partial SHA-256 digests can't be merged, so each conversation must be in one partition. Repartitioning
    first lets the formatting step reuse that partitioning, so the texts are shuffled only once.
    """
    formatted = format_chats(
        messages.select("conv_id", "turn", "role", "text").repartition("conv_id")
    )
    text = F.col("text")
    lines = F.transform(
        parse_turns(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    segment_loss_text = F.array_join(extract_spans(text, F.col("loss_spans")), "")
    segment = F.struct(
        F.isnull("segment"),
        "segment",
        lines.alias("lines"),
        segment_loss_text.alias("loss"),
    )
    conversations = formatted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    turns = F.flatten("segments.lines")
    loss_text = F.array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated lines and 50-word passages, recording their offsets. Keep short lines that repeat by chance."""
    return remove_repeated_units(read(spark, data_dir, "documents"), passage_words=50)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are equal ignoring ASCII case, keeping the largest id per group."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
WINDOW copies AS (PARTITION BY lowered)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a full, partial or edited copy of a benchmark item."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, and read back each document's offset, length and checksum."""
    folder = folder or make_unique_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(WORD_PAIR_TOKENIZER, tokenizer_dir)
    write_token_files(
        read(spark, data_dir, "documents"),
        folder,
        tokenizer_path,
        END_OF_DOCUMENT,
        by_word=True,
    )
    exported = read_token_files(spark, folder, packed=True)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    encoded = encode_documents(
        read(spark, data_dir, "documents"), codec, packed=True, round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)
