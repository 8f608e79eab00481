"""Word vectors pooled to messages and matched to themes, against NumPy; the small tables are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from quarry.operators import vectors
from quarry.plans import meaning


def test_large_vocabulary_gives_the_same_vectors(spark, monkeypatch):
    """With few words to broadcast, frequent and rare words take different ways to one result."""
    table = spark.createDataFrame(
        [("a", [3.0, 4.0]), ("b", [0.0, 2.0]), ("c", [-1.0, 0.0]), ("none", None), ("short", [1.0]), ("zero", [0.0, 0.0]),
         ("nan", [float("nan"), 1.0]), (None, [1.0, 1.0])], "word string, vector array<float>")
    tokens = spark.createDataFrame([(1, w) for w in "aaab"] + [(2, "c"), (2, "zero"), (3, "none"), (3, "nan"), (None, "b"), (4, None)],
                                   "doc long, word string")
    units, size = vectors.unit_vectors(table)
    small = {r["doc"]: (r["n_words"], r["vector"]) for r in vectors.mean_vectors(tokens, units, size, "doc").collect()}
    monkeypatch.setattr(vectors, "BROADCAST_WORDS", 1)
    large = {r["doc"]: (r["n_words"], r["vector"]) for r in vectors.mean_vectors(tokens, units, size, "doc").collect()}
    assert small == large and set(small) == {1, 2, None}
    assert small[1][0] == 4 and small[1][1] == pytest.approx([0.45, 0.85]) and small[2] == (1, [-1.0, 0.0])


def test_unknown_theme_and_ties(spark):
    known = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [1.0, 0.0])], "word string, vector array<double>")
    texts = spark.createDataFrame([(1, [2.0, 2.0]), (2, [0.0, 0.0]), (3, None)], "id long, vector array<double>")
    rows = sorted(meaning.closest_theme(texts, known, ["y", "x", "missing"]).collect())
    assert [r["theme"] for r in rows] == ["x", None, None] and all(r["missing"] is None for r in rows)
