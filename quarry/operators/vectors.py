"""Vectors of words, and of texts as the mean of their words' vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vocabulary of up to this many words is sent to every task, and of a larger one as many
# of its most frequent words. At 300 dimensions these are about 60 MB.
BROADCAST_WORDS = 25_000
# Components are summed as whole multiples of 2^-40, so that a sum does not depend on its order.
UNIT = float(2 ** 40)


def length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit_vectors(words: DataFrame, word: str = "word", vector: str = "vector") -> tuple[DataFrame, int]:
    """(word, vector) at length one, and the number of components.

    The usual number of components is that of most words. Words without a direction are left out: a
    null, a component that is null or not finite, another number of components, or length zero.
    """
    rows = words.select(F.col(word).alias("word"), F.col(vector).cast("array<double>").alias("vector"))
    size = rows.agg(F.mode(F.nullif(F.size("vector"), F.lit(-1)), True)).first()[0] or 0
    norm = length(F.col("vector"))
    usable = (F.col("word").isNotNull() & (F.size("vector") == size) & (norm > 0) & (norm < float("inf")))
    return rows.where(usable).select("word", F.transform("vector", lambda x: x / norm).alias("vector")), size


def mean_vectors(tokens: DataFrame, vectors: DataFrame, size: int, key: str, word: str = "word") -> DataFrame:
    """(key, n_words, vector): the mean vector of each text's known words, repeated ones counted each time.

    Texts without a known word have no row. ``vectors`` has each word once. Words meet their vectors
    without a shuffle if the vocabulary is small. Otherwise this holds for the most frequent words, and
    only the others are shuffled, so no word gathers a large share of the tokens in one task. Components
    are added up before any of them is shuffled.
    """
    tokens = tokens.select(key, F.col(word).alias("word"))
    if vectors.count() <= BROADCAST_WORDS:
        found = tokens.join(F.broadcast(vectors), "word")
    else:
        frequent = (tokens.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(BROADCAST_WORDS)
                    .select("word"))
        common = vectors.join(F.broadcast(frequent), "word", "left_semi")
        found = (tokens.join(F.broadcast(common), "word")
                 .union(tokens.join(F.broadcast(frequent), "word", "left_anti").join(vectors, "word")))
    parts = [F.sum(F.round(F.col("vector")[i] * UNIT).cast("long")).alias(f"_{i}") for i in range(size)]
    sums = found.groupBy(key).agg(F.count(F.lit(1)).alias("n_words"), *parts)
    return sums.select(key, "n_words", F.array(*[F.col(f"_{i}") / UNIT / F.col("n_words") for i in range(size)])
                       .alias("vector"))
