"""Bag-of-words scoring for labels that a text's structural features cannot predict.

No predefined vocabulary is needed. Words associated with label 1 are selected from their counts, and an
L1-regularized logistic regression weights them and drops those that merely co-occur with predictive words.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.workspace import scratch_tables

MAX_WORDS = 20_000
# Minimum z-score of a word's count under label 1, relative to the count expected by chance.
MIN_ASSOCIATION_SCORE = 3.0
# Regularization strength in units of the gradient's sampling noise, which scales as 1 / sqrt(sample size).
PENALTY = 0.25


def with_word_odds(
    df: DataFrame, train_df: DataFrame, prior_log_odds: float
) -> DataFrame:
    """Add ``word_odds``, the log odds of label 1 from a model fitted on ``text`` and ``label`` in ``train_df``.

    If no word is predictive of the label, every row gets ``prior_log_odds``.
    """
    with scratch_tables(df.sparkSession, "wording") as materialize:
        tokenized_df = materialize(
            train_df.select(F.array_distinct(_tokenize()).alias("words"), "label")
        )
        vocabulary = _select_predictive_words(tokenized_df)
        if not vocabulary:
            return df.withColumn("word_odds", F.lit(prior_log_odds))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "words", "features", binary=True
        )
        lr = LogisticRegression(
            regParam=PENALTY / math.sqrt(tokenized_df.count()),
            elasticNetParam=1.0,
            tol=1e-4,
        )
        model = lr.fit(vectorizer.transform(tokenized_df))
    scored_df = model.transform(
        vectorizer.transform(df.withColumn("words", _tokenize()))
    )
    return scored_df.select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("word_odds")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _select_predictive_words(tokenized_df: DataFrame) -> list[str]:
    """Return words associated with label 1 that occur in at least three positive texts, highest z-score first."""
    n_words = F.size("words")
    base_rate = tokenized_df.agg(
        F.try_divide(F.sum(n_words * F.col("label")), F.sum(n_words))
    ).first()[0]
    if base_rate in (None, 0, 1):
        return []
    words_df = tokenized_df.select(F.explode("words").alias("word"), "label")
    counts_df = (
        words_df.groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
        .filter("hits >= 3")
    )
    z_score = (F.col("hits") - F.col("n") * base_rate) / F.sqrt(
        F.col("n") * base_rate * (1 - base_rate)
    )
    top_words_df = (
        counts_df.filter(z_score >= MIN_ASSOCIATION_SCORE)
        .orderBy(z_score.desc(), "word")
        .limit(MAX_WORDS)
    )
    return [row.word for row in top_words_df.collect()]
