"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

Only whole documents carry labels, though a document is toxic because of a few sentences.
Each sentence gets a probability from the sum of its words' weights, and the document's
probability is their noisy-or: it is toxic unless every sentence is harmless. The weights are
fitted to the document labels through this noisy-or, which leaves sentence scores that show
where the offending text stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.learning import class_weights, descend, labelled_sample, sigmoid
from quarry.llm.words import mix, segment_sums, slices, split_words, string_hashes
from quarry.sources.tables import read_table, table_path

# Labelled documents that the weights are fitted to, at most; half of them toxic.
TRAINING_ROWS = 8000
THRESHOLD = 0.3
BUCKETS = 1 << 20
# A sentence ends with a full stop, question or exclamation mark, or after so many words.
LONGEST_SENTENCE = 64
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RESULT = ("score double, predicted int, "
          "toxic_sentences array<struct<start: int, end: int, score: double>>")


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, the first word of each sentence (and the end), and of each text.

    Case and symbols around a word are ignored.
    """
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.vocab), characters=EDGES)
    buckets = (string_hashes(plain) % np.uint64(BUCKETS)).astype(np.int32)[words.ids]
    closes = pc.match_substring_regex(words.vocab, r"[.!?][^\p{L}\p{N}]*$").to_numpy(zero_copy_only=False)
    n = len(words.ids)
    opens = np.zeros(n + 1, dtype=bool)
    opens[1:] = closes[words.ids]
    opens[words.starts] = True
    begin = np.maximum.accumulate(np.where(opens, np.arange(n + 1), 0))
    opens |= (np.arange(n + 1) - begin) % LONGEST_SENTENCE == 0
    opens[n] = True
    firsts = np.flatnonzero(opens)
    return buckets, firsts, np.searchsorted(firsts, words.starts)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by bucket
    bias: float

    def sentence_scores(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return self.bias + segment_sums(self.weights[buckets].astype(np.float64), firsts)


def noisy_or(logits: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """1 - product of (1 - probability) over each text's sentences; 0 without any."""
    return -np.expm1(-segment_sums(np.logaddexp(0.0, logits), texts))


def telling_words(buckets: np.ndarray, firsts: np.ndarray, toxic: np.ndarray,
                  least: float = 20.0) -> np.ndarray:
    """Buckets found in sentences of toxic documents more often than chance explains.

    Chance is ruled out by a likelihood ratio statistic of ``least``, high enough for many
    thousand words. Equal sentences count once, so copies of a document lend no weight.
    """
    with np.errstate(over="ignore"):
        names = np.add.reduceat(mix(np.append(buckets, 0)), firsts[:-1]) if len(firsts) > 1 else np.zeros(0)
    own = np.unique(names, return_index=True)[1]
    first_seen = np.zeros(len(firsts) - 1, bool)
    first_seen[own] = True
    sentence = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    counted = first_seen[sentence]
    pairs = np.unique(sentence[counted] * np.int64(BUCKETS) + buckets[counted])
    of, word = pairs // BUCKETS, pairs % BUCKETS
    hits = np.bincount(word[toxic[of]], minlength=BUCKETS).astype(np.float64)
    total = np.bincount(word, minlength=BUCKETS).astype(np.float64)
    share = toxic[own].mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = total - hits
        ratio = 2 * (np.nan_to_num(hits * np.log(hits / (total * share)))
                     + np.nan_to_num(rest * np.log(rest / (total * (1 - share)))))
    return np.flatnonzero((ratio >= least) & (hits > total * share))


def fit(docs: DataFrame, labels: DataFrame, where: Column | None = None, max_rows: int = TRAINING_ROWS,
        steps: int = 80, penalty: float = 2e-5) -> ToxicityModel:
    """Fit word weights to the ``toxic`` labels of at most ``max_rows`` documents.

    ``where`` restricts the labels that may be used. Without labels of both classes, every
    sentence scores 0.
    """
    sample, share = labelled_sample(docs, labels, "toxic", max_rows, where=where)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, firsts, texts = sentences(batch.column("text"))
            at = firsts[texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"),
                 pa.array([buckets[a:b] for a, b in zip(at, at[1:])], pa.list_(pa.int32())),
                 pa.array([np.diff(firsts[a:b + 1]) for a, b in zip(texts, texts[1:])], pa.list_(pa.int32()))],
                ["label", "buckets", "sizes"])

    rows = (sample.select("label", "text").mapInArrow(run, "label int, buckets array<int>, sizes array<int>")
            .toArrow().combine_chunks())
    label = rows["label"].to_numpy().astype(np.float64)
    if len(np.unique(label)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -np.inf)
    buckets = pc.list_flatten(rows["buckets"]).to_numpy()
    firsts = np.concatenate([[0], np.cumsum(pc.list_flatten(rows["sizes"]).to_numpy(), dtype=np.int64)])
    texts = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["sizes"]).to_numpy(), dtype=np.int64)])
    used = telling_words(buckets, firsts, np.repeat(label, np.diff(texts)) == 1)
    place = np.full(BUCKETS, -1, np.int64)
    place[used] = np.arange(len(used))
    keep = place[buckets] >= 0
    kept = np.concatenate([[0], np.cumsum(keep)])
    firsts, columns = kept[firsts], place[buckets[keep]]
    sentence = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    weight = class_weights(label, share)
    of = np.repeat(np.arange(len(label)), np.diff(texts))

    def gradient(w: np.ndarray) -> np.ndarray:
        logits = w[-1] + segment_sums(w[columns], firsts)
        total = np.maximum(segment_sums(np.logaddexp(0.0, logits), texts), 1e-9)
        pull = np.where(label == 1, -1.0 / np.expm1(np.minimum(total, 500.0)), 1.0) * weight / len(label)
        slope = pull[of] * sigmoid(logits)
        return np.append(np.bincount(columns, slope[sentence], len(w) - 1) + penalty * w[:-1], slope.sum())

    start = np.zeros(len(used) + 1)
    start[-1] = -6.0
    fitted = descend(start, gradient, steps, 0.3)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = fitted[:-1]
    return ToxicityModel(weights, float(fitted[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score``, ``predicted`` (1 from ``threshold`` on) and ``toxic_sentences``.

    The sentences listed are those of predicted documents that reach the threshold alone, or
    else the worst one, as code point ranges. An empty or null text scores 0. Columns of these
    names that ``docs`` already has are replaced.
    """
    added = ["score", "predicted", "toxic_sentences"]
    kept = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            buckets, firsts, texts = sentences(batch.column(text))
            logits = shared.value.sentence_scores(buckets, firsts)
            scores = noisy_or(logits, texts)
            places: list[list[dict]] = [[] for _ in scores]
            for i in np.flatnonzero(scores >= threshold).tolist():
                a, b = int(texts[i]), int(texts[i + 1])
                own = sigmoid(logits[a:b])
                bad = np.flatnonzero(own >= min(threshold, own.max()))
                spans = [m.span() for m in WORD.finditer(batch.column(text)[i].as_py())]
                first = firsts[a:b + 1] - firsts[a]
                places[i] = [{"start": spans[first[k]][0], "end": spans[first[k + 1] - 1][1],
                              "score": float(own[k])} for k in bad.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), pa.array(places, spans_type)],
                kept + added)

    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    shape = docs.select(*kept).schema
    for field in docs.sparkSession.createDataFrame([], RESULT).schema:
        shape = shape.add(field)
    return docs.select(*kept).mapInArrow(run, shape)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            buckets, firsts, texts = sentences(batch.column(text))
            yield batch.filter(pa.array(noisy_or(shared.value.sentence_scores(buckets, firsts), texts) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: Column | str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are kept for checking the model."""
    return F.coalesce(F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")), ~held_out())
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_sentences")
