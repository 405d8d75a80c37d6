"""Document quality scoring from text features and host and path priors.

A logistic regression on text features, trained on labelled documents, gives each document's *evidence*:
the log-likelihood ratio of its text under the good and bad classes. Its prior is the fraction of good
documents at its path, shrunk towards the host rate, which is in turn shrunk towards the corpus rate.
The shrinkage strength is estimated from the variance between sites (empirical Bayes), so a site with
few documents stays close to its parent's rate, while a large site's rate is dominated by its own data.

These text features do not distinguish toxic text from other prose. If toxicity labels are given, the
same hierarchical priors are applied to word-based evidence.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import column
from tabreg.llm.arrays import mix64, is_run_start, segment_sums, iter_text_chunks
from tabreg.llm.documents import deduplicate_by_id, select_text_bytes, without
from tabreg.llm.hot_keys import HotKeys
from tabreg.llm.wording import with_word_odds
from tabreg.llm.words import hash_ngrams, hash_words
from tabreg.sources.storage import stored

CHUNK_BYTES = 2**19
MAX_LABELS = 50_000
# Lower and upper bounds on a prior's weight, as a pseudo-count of documents.
PRIOR_WEIGHTS = (2.0, 1e9)

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+=@^_~",
    "layout": "|<>[]{}\\/\t",
    "line_breaks": "\n",
}
# Smooth ratios with a pseudo-count of ordinary words, so that very short texts give only weak evidence.
_CALM_WORDS, _WORD_BYTES = 10, 5
_PROBABILITY_EPSILON = 1e-6


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lower-cased host and first path segment, each null if missing."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.get(F.split(path, "/"), 1)


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one feature row per text: log word count, byte class ratios, word length statistics and repetition."""
    hashes, lengths, offsets = hash_words([text.lower() for text in texts])
    n_words = np.diff(offsets)
    smoothed_words = n_words + _CALM_WORDS
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    smoothed_bytes = histograms.sum(axis=1) + _CALM_WORDS * _WORD_BYTES
    features = [np.log1p(n_words)]
    features += [
        histograms[:, list(chars.encode())].sum(axis=1) / smoothed_bytes
        for chars in BYTE_CLASSES.values()
    ]
    features += [
        segment_sums(mask, offsets) / smoothed_words
        for mask in (lengths <= 3, lengths >= 20)
    ]
    features.append(
        np.log(
            (segment_sums(lengths, offsets) + _CALM_WORDS * _WORD_BYTES)
            / smoothed_words
        )
    )

    text_index = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    words_left = np.repeat(offsets[1:], n_words) - np.arange(len(hashes))
    for size in (1, 3):
        keys = np.sort(
            ((text_index << 40) | (mix64(hash_ngrams(hashes, size)) >> 24))[
                words_left >= size
            ]
        )
        repeat_text_index = (keys[~is_run_start(keys)] >> 40).astype(np.int64)
        features.append(
            np.bincount(repeat_text_index, minlength=len(texts)) / smoothed_words
        )
    features.append(
        segment_sums((hashes == np.roll(hashes, -1)) & (words_left > 1), offsets)
        / smoothed_words
    )
    return np.stack(features, axis=1).astype(np.float32)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labels: int = MAX_LABELS,
    toxic_label: str | None = None,
) -> DataFrame:
    """Estimate the probability that each document is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0). The classifier is trained on at most ``max_labels``
    labelled documents, sampled by a hash of their ids. Site rates use all documents and are computed
    leave-one-out, so that a document's text isn't counted twice. Null labels are ignored, and conflicting
    labels are resolved by majority vote, with ties counted as good. Unless both classes are present,
    the evidence is zero and documents are kept, except when every label is 0.

    Returns one row per document: ``doc_id``, ``evidence``, ``host_rate``, ``path_rate``, ``quality``
    and ``kept`` (``quality >= threshold``). Texts are not truncated. A null, empty or blank text has
    quality 0 and null for the other scores. A null host or path is treated as an empty string. Rows with
    a null id are dropped, and rows that share an id are deduplicated by keeping the greatest text. Other
    columns are ignored. An empty input gives an empty result.

    ``toxic_label`` names a second column of ``labels`` that is 1 for toxic documents. It is sampled
    separately by the same rules, with ties counted as toxic. The result then includes a ``toxicity``
    probability, and documents above 0.5 are not kept. If no document is labelled toxic, toxicity is 0.
    """
    site_cols = [
        F.coalesce(part.cast("string"), F.lit("")).alias(name)
        for name, part in (("host", host), ("path", path))
    ]
    texts = select_text_bytes(deduplicate_by_id(docs), *site_cols)
    if toxic_label:
        toxic_sample = _sample_labels(texts, labels, toxic_label, max_labels)
        texts = with_word_odds(texts, toxic_sample.of(texts), toxic_sample.label_odds)
    schema = (
        texts.drop("text")
        .withColumn("measures", F.array().cast("array<float>"))
        .schema.simpleString()
    )
    features = stored(texts.mapInArrow(_measure, schema))
    has_words = F.col("measures")[0] > 0

    df = features.filter(has_words)
    score_cols = ["quality"]
    is_kept = F.col("quality") >= threshold
    quality_sample = _sample_labels(df, labels, "quality", max_labels)
    evidence = _fit_classifier(df, quality_sample)
    df = df.withColumn("evidence", evidence).drop("measures")
    if toxic_label:
        df = _with_toxicity(df, toxic_sample)
        score_cols = [*score_cols, "toxicity"]
        is_kept = is_kept & (F.col("toxicity") <= 0.5)
    posteriors = _with_posterior(
        df, "quality", F.col("evidence"), quality_sample.label_odds
    )

    scored = posteriors.select(
        "doc_id",
        "evidence",
        "host_rate",
        "path_rate",
        *score_cols,
        is_kept.alias("kept"),
    )
    blank_docs = features.filter(~has_words).select(
        "doc_id", F.lit(0.0).alias("quality")
    )
    return scored.unionByName(
        blank_docs.withColumn("kept", F.lit(threshold <= 0)), allowMissingColumns=True
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, **settings
) -> DataFrame:
    """Return the documents that ``score_quality`` keeps with ``settings``, deduplicated by id and with all columns."""
    docs = deduplicate_by_id(docs)
    return without(
        docs, score_quality(docs, labels, host, path, **settings).filter(~F.col("kept"))
    )


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches, CHUNK_BYTES):
        features = pa.array(list(extract_text_features(texts)), pa.list_(pa.float32()))
        yield batch.drop_columns("text").append_column("measures", features)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


class _LabelledSample(NamedTuple):
    """A sample of at most ``max_labels`` documents with its class counts. ``verdicts`` has ``doc_id`` and ``label``."""

    verdicts: DataFrame
    ones: int
    zeros: int

    @property
    def label_odds(self) -> float:
        return math.log((self.ones + 1) / (self.zeros + 1))

    def of(self, docs: DataFrame) -> DataFrame:
        return docs.join(F.broadcast(self.verdicts), "doc_id")


def _sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int
) -> _LabelledSample:
    valid_labels = labels.select(
        "doc_id", column(label_col).cast("double").alias("label")
    ).filter(F.col("label").isin(0.0, 1.0))
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("double").alias("label")
    )
    labelled = docs.select("doc_id").join(majority_labels, "doc_id")
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    sample = stored(
        labelled.filter(sample_key * labelled.count() < max_labels)
        .orderBy(sample_key, "doc_id")
        .limit(max_labels)
    )
    class_counts = dict(sample.groupBy("label").count().collect())
    return _LabelledSample(sample, class_counts.get(1.0, 0), class_counts.get(0.0, 0))


def _fit_classifier(features: DataFrame, sample: _LabelledSample) -> Column:
    """Fit a logistic regression and return the log-likelihood ratio of a good label as an expression of ``measures``."""
    if not (sample.ones and sample.zeros):
        return F.lit(0.0)
    # Materialise the training set: it holds only a few values per label, and fitting scans it many times.
    training_set = stored(
        sample.of(features).select("doc_id", "measures", "label").orderBy("doc_id")
    )
    vectors = training_set.select(
        array_to_vector("measures").alias("features"), "label"
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(vectors)
    terms = (
        F.col("measures")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept - sample.label_odds))


def _with_toxicity(df: DataFrame, sample: _LabelledSample) -> DataFrame:
    if not sample.ones:
        return df.withColumn("toxicity", F.lit(0.0))
    posteriors = _with_posterior(
        df, "toxicity", F.col("word_odds") - sample.label_odds, sample.label_odds
    )
    return posteriors.select(*df.columns, "toxicity")


def _with_posterior(
    df: DataFrame, output_col: str, evidence: Column, label_log_odds: float
) -> DataFrame:
    """Add a label's host and path rates, and its posterior probability given ``evidence`` as ``output_col``."""
    with_rates = _with_site_rates(
        df.withColumn("chance", _sigmoid(evidence + label_log_odds))
    )
    prior = F.greatest(
        F.lit(_PROBABILITY_EPSILON),
        F.least(F.lit(1 - _PROBABILITY_EPSILON), "path_rate"),
    )
    return with_rates.withColumn(
        output_col, _sigmoid(evidence + F.log(prior / (1 - prior)))
    )


def _with_site_rates(df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means ``host_rate`` and ``path_rate``, from the probabilities in ``chance``."""
    prob = F.col("chance")
    n = F.col("n")
    total = F.col("total")
    path_aggs = (
        F.count("*").cast("double").alias("n"),
        F.sum(prob).alias("total"),
        F.sum(prob * prob).alias("squares"),
    )
    path_stats = stored(df.groupBy("host", "path").agg(*path_aggs))
    sum_aggs = [F.sum(name).alias(name) for name in ("n", "total", "squares")]
    anova_aggs = {
        "groups": F.count("*"),
        "explained": F.sum(total * total / n),
        "bulk": F.sum(n * n) / F.sum(n),
    }
    host_stats = stored(
        path_stats.groupBy("host").agg(
            *sum_aggs, *(expr.alias(name) for name, expr in anova_aggs.items())
        )
    )
    by_path = F.struct(*map(F.sum, anova_aggs)).alias("paths")
    by_host = F.struct(*anova_aggs.values()).alias("hosts")
    corpus = host_stats.agg(*sum_aggs, by_path, by_host).first()
    if not corpus.n:
        return df.withColumns({"host_rate": prob, "path_rate": prob})

    host_weight = _estimate_prior_weight(
        corpus.n, corpus.squares, corpus.hosts, (1, corpus.total**2 / corpus.n)
    )
    path_weight = _estimate_prior_weight(
        corpus.n, corpus.squares, corpus.paths, corpus.hosts[:2]
    )
    host_totals = host_stats.select(
        "host", n.alias("host_n"), total.alias("host_total")
    )
    site_stats = stored(path_stats.drop("squares").join(host_totals, "host"))

    def shrink_rate(
        count: Column, prob_sum: Column, weight: float, prior: Column | float
    ) -> Column:
        return (prob_sum - prob + weight * prior) / (count - 1 + weight)

    host_rate = shrink_rate(
        F.col("host_n"), F.col("host_total"), host_weight, corpus.total / corpus.n
    )
    rates = {
        "host_rate": host_rate,
        "path_rate": shrink_rate(n, total, path_weight, host_rate),
    }
    hot_keys = HotKeys(site_stats.select("host", "path", "n"))
    return hot_keys.join(df, site_stats, ["host", "path"], "doc_id").withColumns(rates)


def _estimate_prior_weight(
    n: float,
    sum_squares: float,
    level_stats: Sequence[float],
    parent_stats: Sequence[float],
) -> float:
    """Estimate the pseudo-count of a parent's rate as the ratio of within-group to between-group variance.

    Both variances come from a one-way ANOVA. ``level_stats`` holds the number of groups, the sum of squares
    explained by their means, and the size-weighted mean group size summed over parents. ``parent_stats``
    holds the first two of these for the parent level.
    """
    (n_groups, explained_ss, weighted_size), (n_parents, parent_ss) = (
        level_stats,
        parent_stats,
    )
    min_weight, max_weight = PRIOR_WEIGHTS
    if n_groups in (n, n_parents):
        return max_weight
    within_var = max(0.0, sum_squares - explained_ss) / (n - n_groups)
    between_var = (explained_ss - parent_ss - (n_groups - n_parents) * within_var) / (
        n - weighted_size
    )
    return (
        min(max_weight, max(min_weight, within_var / between_var))
        if between_var > 0
        else max_weight
    )
