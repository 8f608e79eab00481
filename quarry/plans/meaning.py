"""Messages by meaning: vectors pooled from word vectors, and the theme that each message is closest to.

Words are runs of letters of the lower-cased text without the ``core`` stop words. A repeated
delivery of a message counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.vectors import dot, length, mean_vectors, unit_vectors
from quarry.plans import sms
from quarry.sources.tables import read_table

MEALS = ("breakfast", "lunch", "dinner")
# Similarities closer than this are equal.
TIE = 1e-9


def message_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(msg_id, n_words, vector) of all messages, and the unit vectors of words behind them."""
    messages = sms.messages(spark, data_dir)
    vectors, size = unit_vectors(read_table(spark, data_dir, "word_vectors"))
    words = sms.message_tokens(messages, sms.stop_words(spark, data_dir))
    pooled = mean_vectors(words, vectors, size, "msg_id")
    return (messages.select("msg_id").join(pooled, "msg_id", "left")
            .withColumn("n_words", F.coalesce("n_words", F.lit(0)).cast("long"))), vectors


def word_vector_document_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of the unit vectors of each message's words; null without a known word."""
    return message_vectors(spark, data_dir)[0]


def closest_theme(texts: DataFrame, vectors: DataFrame, themes: Sequence[str]) -> DataFrame:
    """Add a cosine similarity for each of ``themes``, and ``theme``, the name of the highest.

    A similarity is null if the text has no vector or one of length zero, or if the theme's word is unknown.
    """
    known = dict(vectors.where(F.col("word").isin(*themes)).collect())  # one row for each theme
    for name in themes:
        there = F.array(*[F.lit(x) for x in known[name]]) if name in known else F.lit(None).cast("array<double>")
        norm = length(F.col("vector"))
        texts = texts.withColumn(name, F.when(norm > 0, dot(F.col("vector"), there) / (norm * length(there))))
    best, theme = F.greatest(*themes), F.lit(None).cast("string")
    for name in sorted(themes, reverse=True):
        theme = F.when(F.col(name) > best - TIE, name).otherwise(theme)
    return texts.withColumn("theme", theme)


def message_theme_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meal that each message is closest to in meaning."""
    texts, vectors = message_vectors(spark, data_dir)
    return closest_theme(texts, vectors, MEALS).select("msg_id", *MEALS, "theme")
