"""Small shared steps of the text classifiers: drawing labelled rows and fitting weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.keys import uniform


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, text: str = "text",
                    key: str = "doc_id", where: Column | None = None, seed: int = 5) -> tuple[DataFrame, float]:
    """(key, text, label) of at most ``max_rows`` labelled keys, and the share of label 1 among all.

    Up to half of the keys is drawn from either class, by a hash of the key. Rows without a
    label are left out; of contradicting labels of a key, 1 wins. Only the drawn keys are
    broadcast, so the texts are filtered where they are read.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    if where is not None:
        known = known.where(where)
    known = known.groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    drawn = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(uniform(seed, "key"), "key").limit(max_rows // 2)
        drawn = part if drawn is None else drawn.union(part)
    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .join(F.broadcast(drawn), "key"))
    return rows, float(share or 0.0)


def class_weights(labels: np.ndarray, share: float) -> np.ndarray:
    """Row weights that give a drawn sample the class shares of the whole, with mean 1."""
    drawn = labels.mean() if len(labels) else 0.5
    if drawn in (0.0, 1.0):
        return np.ones(len(labels))
    return np.where(labels == 1, share / drawn, (1 - share) / (1 - drawn))


def descend(weights: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], steps: int,
            rate: float) -> np.ndarray:
    """Minimise by Adam steps over the whole sample, with a rate that falls to zero."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        size = rate * (1 - (step - 1) / steps)
        weights = weights - size * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights
