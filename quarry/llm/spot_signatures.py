"""Document fingerprints from spot signatures.

Common words such as "the" or "der" are spread over running text but rare in navigation and
lists. Each one is an anchor, and the chain of the next content words after it is a
signature. So that texts with few common words have signatures too, a fixed share of the other
words, chosen by hash, are anchors, and so is each word that has no anchor shortly before it.
Whether a word is an anchor depends on its near surroundings only, so an edit changes only the
signatures around it. A document's fingerprint is the set of its signatures, so two documents are as
alike as their sets overlap (Jaccard). Sets of very different sizes cannot overlap much:
documents are compared only within neighbouring ranges of set length, and a comparison
stops where the sizes rule a match out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import mix, slices, split_words, string_hashes
from quarry.session import cut_lineage

CHAIN = 3
PICKED = 4  # one in so many distinct words is an anchor in every text
GAP = 8  # words after an anchor before every word is one
# Anchors: common English, German, French and Spanish words.
ANCHORS = """a an and are as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine für im ist mit nicht und von zu
au avec dans de des du en est et la le les par pour que qui sur un une
con del el en es la las los para por que se su un una y""".split()
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def signatures(texts: pa.Array, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit signatures of each text in ascending order, and the offsets of the texts.

    Case and symbols around words are ignored. Chains near the end of a text are shorter; an
    anchor without content after it counts only in a text that has no other signature.
    """
    words = split_words(texts)
    plain = pc.utf8_trim(pc.utf8_lower(words.vocab), characters=EDGES)
    common = pc.is_in(plain, value_set=pa.array(ANCHORS)).to_numpy(zero_copy_only=False)
    real = pc.greater(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)[words.ids]
    ids, starts = words.ids[real], np.concatenate([[0], np.cumsum(real)])[words.starts]
    owner, place, hashes = np.repeat(np.arange(len(texts)), np.diff(starts)), np.arange(len(ids)), string_hashes(plain)
    anchor = (common | (hashes % np.uint64(PICKED) == 0))[ids]
    latest = np.concatenate([[-1], np.maximum.accumulate(np.where(anchor, place, -1))])[:-1]
    spots = np.flatnonzero(anchor | (latest < starts[owner]) | (place - latest > GAP))
    hashes, content = hashes[ids], np.flatnonzero(~common[ids])
    before = np.concatenate([[0], np.cumsum(~common[ids])])
    follows, last = before[spots + 1], before[starts[1:]][owner[spots]]
    value = np.zeros(len(spots), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(chain):
            there = follows + k < last
            at = content[np.minimum(follows + k, max(len(content) - 1, 0))] if len(content) else follows
            part = hashes[at] if len(content) else np.zeros(len(spots), np.uint64)
            value = value * np.uint64(0x100000001B3) + np.where(there, mix(part, k), np.uint64(0))
        value = mix(value + hashes[spots]) >> np.uint64(32)
    chained = np.bincount(owner[spots[follows < last]], minlength=len(texts)) > 0
    keep = (follows < last) | ~chained[owner[spots]]
    keys = np.unique((owner[spots[keep]].astype(np.uint64) << np.uint64(32)) | value[keep])
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return keys & np.uint64(0xFFFFFFFF), starts


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Jaccard overlap of the i-th sets of two collections; two empty sets are equal."""
    def keyed(sets):
        values, starts = sets
        return (np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts)) << np.uint64(32)) | values

    both = np.intersect1d(keyed(a), keyed(b), assume_unique=True) >> np.uint64(32)
    n = len(a[1]) - 1
    shared = np.bincount(both.astype(np.int64), minlength=n)
    total = np.diff(a[1]) + np.diff(b[1]) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 1.0)


def _hex(sets: tuple[np.ndarray, np.ndarray]) -> list[str]:
    text, cuts = sets[0].astype(">u4").tobytes().hex(), (sets[1] * 8).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def fingerprint(docs: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]] | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (all but the texts by default), fingerprints and likenesses.

    ``texts`` maps each new fingerprint column to its text column; ``compared`` maps each new
    likeness column to two of the fingerprints. A fingerprint is the text's signatures in
    ascending order, eight hexadecimal digits each; that of an empty or null text is empty.
    """
    compared = compared or {}
    new = [*texts, *compared]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in texts.values() and c not in new]
    sources = list(dict.fromkeys(texts.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, sources[0]):
            found = {c: signatures(batch.column(c)) for c in sources}
            sets = {name: found[c] for name, c in texts.items()}
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(_hex(sets[name])) for name in texts]
                + [pa.array(likeness(sets[a], sets[b])) for a, b in compared.values()], keep + new)

    shape = T.StructType([docs.schema[c] for c in keep] + [T.StructField(c, T.StringType()) for c in texts]
                         + [T.StructField(c, T.DoubleType()) for c in compared])
    return docs.select(*keep, *sources).mapInArrow(run, shape)


def near_pairs(prints: DataFrame, threshold: float = 0.8, column: str = "fingerprint") -> DataFrame:
    """(a, b, likeness): distinct fingerprints that are at least ``threshold`` alike, a < b.

    Two sets can only reach the threshold if they share one of their rarest few signatures,
    so only sets that do, in the same or the next range of set length, are compared.
    """
    prints = prints.select(F.col(column).alias("print")).where(F.length(column) > 0).distinct()
    items = prints.select(F.md5("print").alias("id"), F.explode(F.array_distinct(
        F.regexp_extract_all("print", F.lit("(.{8})"), F.lit(1)))).alias("item"))
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    size = F.size("items")
    sets = cut_lineage(items.join(uses, "item").groupBy("id")
                       .agg(F.array_sort(F.collect_list(F.struct("uses", "item")))["item"].alias("items")))
    rare = sets.select("id", size.alias("size"), F.floor(F.log(size) / -math.log(threshold) + 1e-9).alias("range"),
                       F.explode(F.slice("items", F.lit(1), size - F.ceil(size * threshold - 1e-9).cast("int") + 1))
                       .alias("item"))
    near = rare.withColumn("range", F.explode(F.array(F.col("range"), F.col("range") + 1)))
    a, b = near.alias("a"), near.alias("b")
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    pairs = (a.join(b, (F.col("a.range") == F.col("b.range")) & (F.col("a.item") == F.col("b.item"))
                    & (F.col("a.id") < F.col("b.id")) & (small >= large * threshold - 1e-9))
             .select(F.col("a.id").alias("_a"), F.col("b.id").alias("_b")).distinct())
    shared = F.size(F.array_intersect("_x", "_y"))
    alike = (pairs.join(sets.select(F.col("id").alias("_a"), F.col("items").alias("_x")), "_a")
             .join(sets.select(F.col("id").alias("_b"), F.col("items").alias("_y")), "_b")
             .withColumn("likeness", shared / (F.size("_x") + F.size("_y") - shared))
             .where(F.col("likeness") >= threshold))
    in_order = [F.array_join(F.array_sort(c), "") for c in ("_x", "_y")]  # the fingerprints again
    return alike.select(F.least(*in_order).alias("a"), F.greatest(*in_order).alias("b"), "likeness")
