"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature of each document's word shingles using universal hash functions.
   Documents with identical shingle sets are represented by the one with the smallest id.
2. Split the signatures into bands; documents that match on an entire band share an LSH bucket.
3. Within buckets, link documents with enough matching signature values into candidate clusters.
4. Within clusters, verify links on the full shingle sets and return the connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    is_singleton_run,
    is_run_start,
    iter_text_chunks,
)
from tabreg.llm.components import connected_components
from tabreg.llm.documents import select_unique_documents, deduplicate_by_id, without
from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.linking import PairPredicate, link_within_groups
from tabreg.llm.recurring import RecordShuffle, keyed_record_dtype
from tabreg.llm.words import hash_ngrams, hash_words
from tabreg.llm.workspace import Store, scratch_tables
from tabreg.sources.storage import stored

# Small enough for a chunk's shingles to stay in the CPU cache while every hash function is applied.
CHUNK_BYTES = 2**18
SIGNATURE_BLOCK_BYTES = 2**18
TEXT_BLOCK_BYTES = 4 * 2**20

_SKETCH_SCHEMA = "doc_id long, n_bytes long, n_shingles long, set_digest binary, signature binary, bands binary"
_BAND_RECORD = keyed_record_dtype()


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for linking documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The band count and the minimum signature agreement are chosen so that each of the two filters has a
    false negative rate of at most ``miss_rate`` at the threshold, and a far lower one for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands, and therefore of buckets per document."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def functions(self) -> int:
        """The number of hash functions, which is also the signature length."""
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return how many signature values must match: the ``miss_rate`` quantile of a binomial distribution."""
        n_matches = np.arange(self.functions)
        log_ratios = np.log(
            (self.functions - n_matches)
            / (n_matches + 1)
            * self.threshold
            / (1 - self.threshold)
        )
        pmf = np.exp(
            self.functions * math.log1p(-self.threshold)
            + np.append(0, np.cumsum(log_ratios))
        )
        return int(np.searchsorted(np.cumsum(pmf), self.miss_rate))

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        word_hashes, _, offsets = hash_words([text.lower() for text in texts])
        # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
        padding = self.shingle_words - 1
        shingles = mix64(
            hash_ngrams(
                np.insert(word_hashes, np.repeat(offsets[1:], padding), 0),
                self.shingle_words,
            )
        )
        n_words = np.diff(offsets)
        starts = offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every multiply-add hash function, or zeros for an empty set."""
        multipliers, addends = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.functions), dtype=np.uint32
        )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        hashed = np.empty_like(shingles)
        nonempty_minhashes = np.empty((self.functions, len(starts)), np.uint32)
        for multiplier, addend, row in zip(
            multipliers | 1, addends, nonempty_minhashes
        ):
            np.multiply(shingles, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        minhashes = np.zeros((len(shingle_sets), self.functions), np.uint64)
        minhashes[sizes > 0] = nonempty_minhashes.T
        return minhashes

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's sizes, shingle set digest, signature (one byte per MinHash value) and band keys."""
        for rows, texts in iter_text_chunks(batches, CHUNK_BYTES):
            shingle_sets = self.shingle_sets(texts)
            minhashes = mix64(
                self.minima(shingle_sets)
                + np.arange(self.functions, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            band_keys = minhashes.reshape(
                len(shingle_sets), self.bands, self.band_rows
            ).sum(axis=2)
            row_offsets = np.arange(len(shingle_sets) + 1)
            columns = {
                "doc_id": rows["doc_id"],
                "n_bytes": list(map(len, texts)),
                "n_shingles": list(map(len, shingle_sets)),
                "set_digest": [
                    hashlib.sha256(shingle_set).digest()[:16]
                    for shingle_set in shingle_sets
                ],
                "signature": binary_array(
                    minhashes.astype(np.uint8).tobytes(), row_offsets * self.functions
                ),
                "bands": binary_array(
                    band_keys.astype("<u8").tobytes(), row_offsets * 8 * self.bands
                ),
            }
            yield pa.record_batch(columns)

    def overlap_test(self, texts: Sequence[bytes]) -> PairPredicate:
        """Build a Jaccard predicate on the full shingle sets. Shingles unique to one text only affect its set size."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        shingle_ids = np.empty(len(shingles), np.int64)
        shingle_ids[order] = np.where(
            is_singleton_run(shingles[order]),
            0,
            np.cumsum(is_run_start(shingles[order])),
        )
        shared_ids = shingle_ids[shingle_ids > 0]
        offsets = lengths_to_offsets(shingle_ids > 0)[lengths_to_offsets(sizes)]
        shared_counts = np.diff(offsets)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        in_query = np.zeros(len(shingles) + 1, bool)

        def meets_threshold(
            overlap: np.ndarray, query_idx: int, candidates: np.ndarray
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (
                sizes[query_idx] + sizes[candidates] - overlap
            )

        def is_similar(query_idx: int, candidates: np.ndarray) -> np.ndarray:
            is_match = meets_threshold(
                np.minimum(shared_counts[query_idx], shared_counts[candidates]),
                query_idx,
                candidates,
            )
            if len(to_verify := candidates[is_match]):
                query_shingles = shared_ids[offsets[query_idx] : offsets[query_idx + 1]]
                in_query[query_shingles] = True
                overlap_mask = in_query[
                    shared_ids[
                        concat_ranges(offsets[to_verify], shared_counts[to_verify])
                    ]
                ]
                in_query[query_shingles] = False
                overlap = np.add.reduceat(
                    overlap_mask,
                    lengths_to_offsets(shared_counts[to_verify])[:-1],
                    dtype=np.int64,
                )
                is_match[np.flatnonzero(is_match)] = meets_threshold(
                    overlap, query_idx, to_verify
                )
            return is_match

        return is_similar


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components of similar texts.

    Full texts are ASCII-lowercased and split into words on ASCII whitespace.
    A text with fewer words than the shingle size forms a single shingle. A null, empty or blank text
    has no shingles and matches nothing. Shingles are compared by their 64-bit hashes.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    component, including its own) and ``kept``. Rows with a null id are dropped, and rows with the same
    id are deduplicated by keeping the greatest text. Other columns are ignored. Empty input gives an
    empty result.
    """
    texts = select_unique_documents(docs)
    with scratch_tables(docs.sparkSession, "near-copies") as store:
        sketches = store(texts.mapInArrow(minhash.sketch, _SKETCH_SCHEMA))
        nonempty = sketches.filter("n_shingles > 0")
        set_groups = nonempty.groupBy("set_digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_docs")
        )
        set_groups = store(set_groups.filter("n_docs > 1"))
        same_set_docs = HotKeys(set_groups.select("set_digest", "n_docs")).join(
            nonempty, set_groups, ["set_digest"], "doc_id"
        )
        duplicates = store(
            same_set_docs.filter("doc_id != node").select("doc_id", "node")
        )

        clusters = _find_candidate_clusters(
            without(nonempty, duplicates), sketches.count(), minhash, store
        )
        edges = link_within_groups(
            clusters,
            texts.toDF("node", "payload"),
            minhash.overlap_test,
            TEXT_BLOCK_BYTES,
            store,
        )
        roots = connected_components(edges, store)

        nodes = sketches.join(duplicates, "doc_id", "left").withColumn(
            "node", F.coalesce("node", "doc_id")
        )
        component = F.coalesce("root", "node")
        output_cols = (
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (F.col("doc_id") == component).alias("kept"),
        )
        nodes_with_roots = HotKeys(set_groups.select("node", "n_docs")).join(
            nodes, roots, ["node"], "doc_id", "left"
        )
        return stored(nodes_with_roots.select(*output_cols))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per group, with all input columns: the document that ``find_near_duplicates`` keeps."""
    docs = deduplicate_by_id(docs)
    return without(docs, find_near_duplicates(docs, minhash).filter(~F.col("kept")))


def _find_candidate_clusters(
    sketches: DataFrame, n_docs: int, minhash: MinHash, store: Store
) -> DataFrame:
    """Cluster documents by LSH bands and signatures, returning the members as ``link_within_groups`` expects them.

    A document's centrality is the number of buckets it shares with other documents.
    """
    n_bands = minhash.bands
    n_hashes = minhash.functions
    min_matches = minhash.least_agreement()

    def iter_band_records(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            records = np.zeros(len(batch) * n_bands, _BAND_RECORD)
            records["key"] = np.frombuffer(b"".join(batch["bands"].to_pylist()), "<u8")
            records["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), n_bands)
            yield records

    def make_signature_predicate(signatures: Sequence[bytes]) -> PairPredicate:
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, n_hashes)
        return (
            lambda query_idx, candidates: (matrix[candidates] == matrix[query_idx]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    shuffle = RecordShuffle.sized(sketches.sparkSession, _BAND_RECORD, n_docs * n_bands)
    shared_bands = shuffle.recurring(
        sketches.select("doc_id", "bands"), iter_band_records
    )
    buckets = shuffle.by_document(
        shared_bands, "groups", lambda records: [records["key"]]
    )
    with_signatures = buckets.join(
        sketches.select("doc_id", "n_bytes", "signature"), "doc_id"
    )
    candidate_docs = store(
        with_signatures.withColumnRenamed("doc_id", "node").withColumn(
            "centrality", F.size("groups")
        )
    )

    bucket_members = candidate_docs.select(
        F.explode("groups").alias("group"),
        "node",
        "centrality",
        F.lit(n_hashes).alias("n_bytes"),
    )
    signatures = candidate_docs.select("node", F.col("signature").alias("payload"))
    roots = connected_components(
        link_within_groups(
            bucket_members,
            signatures,
            make_signature_predicate,
            SIGNATURE_BLOCK_BYTES,
            store,
        ),
        store,
    )
    cluster_members = roots.union(
        roots.select("root").distinct().select("root", "root")
    ).toDF("node", "group")
    return store(
        cluster_members.join(
            candidate_docs.select("node", "centrality", "n_bytes"), "node"
        )
    )
