"""Context-tree weighting against a plain recursion; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import context_trees
from quarry.llm.context_trees import DEPTH, END, START

SHAPE = "doc_id long, text string, slice string, code int"


def plain_symbols(text):
    text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "").strip(" ")
    return [START] * DEPTH + list(re.sub("[A-Z]", lambda m: m[0].lower(), text).encode()) + [END]


def log_kt(n0, n1):
    return math.lgamma(n0 + .5) + math.lgamma(n1 + .5) - math.lgamma(n0 + n1 + 1) - math.log(math.pi)


def log_tree(events, depth=0):
    """Log probability that the weighted tree gives to (context, bit) events of one decision."""
    own = log_kt(sum(1 for _, b in events if not b), sum(1 for _, b in events if b))
    if depth == DEPTH or not events:
        return own
    groups = {}
    for context, bit in events:
        groups.setdefault(context[-1 - depth], []).append((context, bit))
    below = sum(log_tree(g, depth + 1) for g in groups.values())
    return math.log(.5) + max(own, below) + math.log1p(math.exp(-abs(own - below)))


def plain_score(text, training):
    """log10 probability: each decision's weight with it, over the weight without it."""
    events = {}
    for other in training:
        s = plain_symbols(other)
        for i in range(DEPTH, len(s)):
            for bit in range(8):
                events.setdefault((bit, s[i] >> (8 - bit)), []).append((tuple(s[i - DEPTH:i]), s[i] >> (7 - bit) & 1))
    total, s = 0.0, plain_symbols(text)
    for i in range(DEPTH, len(s)):
        for bit in range(8):
            known = events.get((bit, s[i] >> (8 - bit)), [])
            total += log_tree(known + [(tuple(s[i - DEPTH:i]), s[i] >> (7 - bit) & 1)]) - log_tree(known)
    return total / math.log(10)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "The THE the", "Ünï ñ — é", "a b c  d"]
    texts += [" ".join(rng.choice(["one", "two", "Three", "four.", "fi"]) for _ in range(rng.randint(1, 9))) for _ in range(14)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "one two", "y", None)], SHAPE)


def test_scores_match_a_plain_recursion(docs):
    rows = docs.collect()
    training = [r["text"] for r in rows if r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 != 2]
    training += [r["text"] for r in rows if r["doc_id"] is None]
    tokens = Counter()
    for t in training:
        tokens.update([re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""])
    n, v = sum(tokens.values()), len(tokens)
    want = []
    for r in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")] + [""]
        want.append((r["doc_id"], len(own), sum(w in tokens for w in own), n,
                     sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in own), plain_score(r["text"], training)))
    got = context_trees.text_scores(docs, ~context_trees.held_out()).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=order), sorted(want, key=order)):
        assert tuple(g[:4]) == w[:4]
        assert g["base_score"] == pytest.approx(w[4], abs=1e-9) and g["score"] == pytest.approx(w[5], rel=1e-5)


def test_empty_table_and_no_training_text(docs):
    assert context_trees.text_scores(docs.where("doc_id < -1"), F.lit(True)).count() == 0
    untrained = context_trees.text_scores(docs, F.lit(None).cast("boolean")).collect()
    assert all(r["bits_per_byte"] == pytest.approx(8.0, rel=1e-5) and r["n_known"] == 0 for r in untrained)


def test_long_text_and_many_slices(spark, monkeypatch):
    """A text longer than a slice, and slices of few texts, change no score."""
    docs = spark.createDataFrame([(i, "lorem ipsum dolor " * n) for i, n in enumerate([1, 5, 4000, 2, 3])], "doc_id long, text string")
    whole = {r["key"]: r["score"] for r in context_trees.text_scores(docs, F.lit(True)).collect()}
    monkeypatch.setattr(context_trees, "SLICE_BYTES", 10)
    parts = {r["key"]: r["score"] for r in context_trees.text_scores(docs, F.lit(True)).collect()}
    assert whole.keys() == parts.keys() and all(parts[k] == pytest.approx(whole[k], rel=1e-5) for k in whole)
