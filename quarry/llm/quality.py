"""Quality rules: plain text statistics first, then a learned verdict on what passes them.

The learned part is a logistic regression on hashed words, pairs of neighbouring words and
character trigrams of each text, so that the order of words counts too. Its probabilities are calibrated on labelled rows that took no part in the fit, and a
text is kept from a fixed probability on. All of it is a sum over words and pairs; apart from
the pairs, a task scores each distinct word once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.learning import class_weights, descend, labelled_sample, sigmoid
from quarry.llm.words import (Words, mix, segment_sums, slices, split_words, string_hashes, window_hashes)
from quarry.sources.tables import read_table, table_path

# Labelled documents that the weights are fitted to, at most; half of them of low quality.
TRAINING_ROWS = 4000
BUCKETS = 1 << 18
KEEP_FROM = 0.5
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"


# ------------------------------------------------------------------------ text statistics

def repeated_window_words(words: Words, width: int = WINDOW) -> np.ndarray:
    """Per text, the words covered by ``width``-word windows that occur in it more than once."""
    hashes = string_hashes(words.vocab)[words.ids] if len(words.ids) else np.zeros(0, np.uint64)
    keys = window_hashes(hashes, width)
    owner = words.owners
    with np.errstate(over="ignore"):
        at = np.flatnonzero(owner[:len(keys)] == owner[width - 1:]) if len(keys) else np.zeros(0, np.int64)
        keys = keys[at] ^ mix(owner[at])
    # Most windows are alone in their slot of a coarse table and need no sorting.
    slot = (keys >> np.uint64(42)).astype(np.int64)
    maybe = np.bincount(slot, minlength=1)[slot] > 1
    at, keys = at[maybe], keys[maybe]
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    edges = np.zeros(len(words.ids) + 1, np.int64)
    edges[at[again]] += 1
    edges[at[again] + width] -= 1
    return words.total((np.cumsum(edges[:-1]) > 0).astype(np.int64))


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    lines = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    real = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[lines]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    different = np.unique(owner[real] * np.int64(len(coded.dictionary) + 1) + lines[real])
    counts = np.bincount(different // (len(coded.dictionary) + 1), minlength=len(texts))
    return segment_sums(real.astype(np.int64), starts) - counts


def statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Word, character, symbol, repeated line and repeated word counts of each text."""
    length = pc.utf8_length(words.vocab).to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = pc.count_substring_regex(words.vocab, f"[{SYMBOLS}]").to_numpy(zero_copy_only=False).astype(np.int64)
    return {"n_words": words.counts, "word_chars": words.total(length[words.ids]),
            "n_symbols": words.total(symbols[words.ids]), "n_dup_lines": repeated_lines(texts),
            "n_repeat_words": repeated_window_words(words)}


# ------------------------------------------------------------------------------ the model

def trigrams(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's character trigrams, edges included, and the offsets of the words."""
    text = " " + " ".join(vocab.to_pylist()) + " "
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(vocab).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    middle = np.arange(int(starts[-1])) + np.repeat(np.arange(len(sizes)), sizes) + 1
    packed = (points[middle - 1] << np.uint64(42)) | (points[middle] << np.uint64(21)) | points[middle + 1]
    return (mix(packed, 3) % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, starts


def word_buckets(vocab: pa.Array) -> np.ndarray:
    return (string_hashes(vocab) % np.uint64(BUCKETS)).astype(np.int64)


def pair_buckets(words: Words) -> np.ndarray:
    """Bucket of each word with the word after it, which for a text's last word is in another text."""
    hashes = string_hashes(words.vocab)[words.ids] if len(words.ids) else np.zeros(0, np.uint64)
    return (window_hashes(hashes, 2) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class QualityModel:
    weights: np.ndarray  # words, then trigrams
    bias: float
    scale: float         # calibration: probability = sigmoid(scale * margin + shift)
    shift: float
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))  # weights of word pairs

    def margins(self, words: Words) -> np.ndarray:
        """Mean over a text's words of the weights of the word and its pair with the next, and its trigrams' mean."""
        grams, starts = trigrams(words.vocab)
        sizes = np.maximum(np.diff(starts), 1)
        value = (self.weights[word_buckets(words.vocab)]
                 + segment_sums(self.weights[grams].astype(np.float64), starts) / sizes)
        value, owner = value[words.ids], words.owners
        value[:-1] += np.where(owner[:-1] == owner[1:], self.pairs[pair_buckets(words)], 0)
        return self.bias + words.total(value) / np.maximum(words.counts, 1)

    def probabilities(self, words: Words) -> np.ndarray:
        return sigmoid(self.scale * self.margins(words) + self.shift)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(fold, label, buckets, values): each text's features, summed up by bucket."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        grams, starts = trigrams(words.vocab)
        first, sizes, pairs = word_buckets(words.vocab), np.diff(starts), pair_buckets(words) + 2 * BUCKETS
        buckets, values = [], []
        for a, b in zip(words.starts, words.starts[1:]):
            ids, n = np.unique(words.ids[a:b], return_counts=True)
            n, near = n / max(1, b - a), pairs[a:max(a, b - 1)]
            own = np.concatenate([grams[starts[i]:starts[i + 1]] for i in ids]) if len(ids) else grams[:0]
            where, back = np.unique(np.concatenate([first[ids], own, near]), return_inverse=True)
            buckets.append(where.astype(np.int32))
            values.append(np.bincount(back, np.concatenate([
                n, np.repeat(n / np.maximum(sizes[ids], 1), sizes[ids]), np.full(len(near), 1 / max(1, b - a))]))
                .astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("fold"), batch.column("label"), pa.array(buckets, pa.list_(pa.int32())),
             pa.array(values, pa.list_(pa.float32()))], ["fold", "label", "buckets", "values"])


def fit(docs: DataFrame, labels: DataFrame, where: Column | None = None, max_rows: int = TRAINING_ROWS,
        steps: int = 100, penalty: float = 1e-6) -> QualityModel:
    """Fit and calibrate on the ``quality`` labels of at most ``max_rows`` documents.

    A fifth of them, drawn by key, serves the calibration. Without labels of both classes,
    every text gets the probability 1.
    """
    sample, share = labelled_sample(docs, labels, "quality", max_rows, where=where)
    rows = (sample.select(F.pmod(F.xxhash64("key"), F.lit(5)).cast("int").alias("fold"), "label", "text")
            .mapInArrow(_features, "fold int, label int, buckets array<int>, values array<float>")
            .toArrow().combine_chunks())
    label, held = rows["label"].to_numpy().astype(np.float64), rows["fold"].to_numpy() == 0
    if len(np.unique(label)) < 2:
        return QualityModel(np.zeros(2 * BUCKETS, np.float32), 0.0, 0.0, np.inf)
    columns = pc.list_flatten(rows["buckets"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(rows["values"]).to_numpy().astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["buckets"]).to_numpy(), dtype=np.int64)])
    owner = np.repeat(np.arange(len(label)), np.diff(starts))
    weight = class_weights(label, share)
    used = np.where(held, 0.0, weight) if 0 < label[~held].mean() < 1 else weight

    def margins(w: np.ndarray) -> np.ndarray:
        return w[-1] + segment_sums(w[columns] * values, starts)

    def gradient(w: np.ndarray) -> np.ndarray:
        slope = (sigmoid(margins(w)) - label) * used / used.sum()
        return np.append(np.bincount(columns, slope[owner] * values, 3 * BUCKETS) + penalty * w[:-1], slope.sum())

    fitted = descend(np.zeros(3 * BUCKETS + 1), gradient, steps, 0.5)
    line = np.array([1.0, 0.0])
    check = held if held.any() and 0 < label[held].mean() < 1 else ~held
    margin = margins(fitted)[check]

    def line_gradient(x: np.ndarray) -> np.ndarray:
        slope = (sigmoid(x[0] * margin + x[1]) - label[check]) * weight[check] / weight[check].sum()
        return np.array([slope @ margin + 1e-3 * (x[0] - 1.0), slope.sum()])

    scale, shift = descend(line, line_gradient, 300, 0.05)
    weights = fitted[:-1].astype(np.float32)
    return QualityModel(weights[:2 * BUCKETS], float(fitted[-1]), float(scale), float(shift), weights[2 * BUCKETS:])


def judge(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text",
          keep_from: float = KEEP_FROM) -> DataFrame:
    """(key, statistics, base_failed, kept, quality) of every text.

    ``base_failed`` holds for fewer than 20 words or over 30% of words in repeated windows;
    so an empty or null text fails. ``kept`` needs the base and a probability of ``keep_from``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            found = statistics(batch.column("text"), words)
            n = found["n_words"]
            failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
            good = shared.value.probabilities(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(found[c], pa.int64()) for c in counts], pa.array(failed),
                 pa.array(~failed & (good >= keep_from)), pa.array(good)],
                ["key", *counts, "base_failed", "kept", "quality"])

    shape = ("key long, " + ", ".join(f"{c} long" for c in counts)
             + ", base_failed boolean, kept boolean, quality double")
    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, shape))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return judge(docs, model).withColumnRenamed("key", "doc_id")
