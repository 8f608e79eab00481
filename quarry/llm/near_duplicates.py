"""Near-duplicate documents by order MinHash and banded alignment.

Equal texts are collapsed first. Every distinct text then gets ``SKETCHES`` sketches. A sketch
takes the ``PICKED`` least five-word runs under its own hash, with repeated runs told apart
by their occurrence number, and keeps them in text order. Two texts share a sketch with a
probability that falls with their edit distance, also when words are only moved around.

Texts that share a sketch are candidates. Each one is first aligned with the least text of its
bucket, so a group of n copies costs about n alignments. Links are joined to classes. Texts of a
bucket that are then still in different classes are compared with each other too, unless the
numbers of their words alone rule a link out. Alignments run in a band as wide as the allowed
distance, one machine operation for many cells. Sketches are random: of the pairs whose words are alike to the accepted degree, and
differ in scattered places, about nineteen in twenty share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graphs import components
from quarry.llm.words import Words, mix, slices, split_words, string_hashes, window_hashes
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

RUN = 5
SKETCHES = 32
PICKED = 2
SIMILARITY = 0.85
# Bytes of text sketched at a time; the arrays for them take about twenty times as much.
SLICE = 1 << 20
# Candidates aligned with one copy of their bucket's least text.
PER_COPY = 200
# Words are counted in this many groups to rule out links.
BINS = 1024
SPACES = "[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace()) + "]"
# Texts of a large bucket are compared in blocks of about this many.
BLOCK = 1000
# Alignments of a text with other classes of a bucket in the first attempt; later ones take more.
TRIES = 1


# ----------------------------------------------------------------------------- sketches

def labelled_runs(texts: pa.Array, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``run``-word windows with their occurrence number, and the texts' offsets.

    A shorter text is one window by itself; an empty or null text has none.
    """
    words = split_words(texts)
    n = words.counts
    hashes = string_hashes(words.vocab)[words.ids] if len(words.ids) else np.zeros(0, np.uint64)
    padded = np.concatenate([hashes, np.zeros(run - 1, np.uint64)])
    own = np.minimum(n, run)  # windows of a short text end with it
    sizes = np.where(n > 0, np.maximum(n - run + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(starts[-1]) + np.repeat(words.starts[:-1] - starts[:-1], sizes)
    with np.errstate(over="ignore"):
        keys = window_hashes(padded, run)[at] if len(at) else np.zeros(0, np.uint64)
        for i in np.flatnonzero((n > 0) & (n < run)):
            short = hashes[words.starts[i]:words.starts[i + 1]]
            keys[starts[i]] = mix(window_hashes(short, len(short)), int(own[i]))[0]
        owner = np.repeat(np.arange(len(n)), sizes)
        unique = keys ^ mix(owner)
        slot = (unique >> np.uint64(42)).astype(np.int64)
        maybe = np.flatnonzero(np.bincount(slot, minlength=1)[slot] > 1)
        order = maybe[np.argsort(unique[maybe], kind="stable")]
        same = np.concatenate([[False], unique[order][1:] == unique[order][:-1]])
        place = np.arange(len(order))
        number = place - np.maximum.accumulate(np.where(same, 0, place)) if len(order) else place
        keys[order] = mix(keys[order] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys, starts


def sketches(texts: pa.Array, n_sketches: int = SKETCHES, picked: int = PICKED) -> np.ndarray:
    """Order MinHash sketches, one row per text; a text without words gets zeros."""
    keys, starts = labelled_runs(texts)
    sizes = np.diff(starts)
    out = np.zeros((len(sizes), n_sketches), np.uint64)
    if not len(keys):
        return out
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Only values below a bound that about 30 of a text's runs pass can be among the least.
    share = np.minimum(30.0 / np.maximum(sizes, 1), 1.0)
    bound = np.where(share >= 1.0, 2**64 - 1, (share * 2.0**63).astype(np.uint64) * np.uint64(2)).astype(np.uint64)
    bound = np.repeat(bound, sizes)
    with np.errstate(over="ignore"):
        for s in range(n_sketches):
            seed = np.uint64((0x9E3779B97F4A7C15 * (2 * s + 3)) % 2**64)
            value = (keys ^ (seed >> np.uint64(7))) * (seed | np.uint64(1))
            value ^= value >> np.uint64(32)
            value *= np.uint64(0xD6E8FEB86659FD93)
            at = np.flatnonzero(value <= bound)
            at = at[np.lexsort((value[at], owner[at]))]
            text = owner[at]
            rank = np.arange(len(at)) - np.searchsorted(text, text)
            at = np.sort(at[rank < picked])
            text = owner[at]
            place = np.arange(len(at)) - np.searchsorted(text, text)
            for k in range(picked):
                here = place == k
                out[text[here], s] = mix(out[text[here], s] + keys[at[here]], k)
    return out


def word_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and how many (up to 255) fall into each of ``BINS`` groups.

    Words are those that alignment sees, which also end at white space beyond ASCII.
    """
    texts, owner, ids, vocab = len(words.starts) - 1, words.owners, words.ids, words.vocab
    if pc.any(pc.match_substring_regex(vocab, SPACES)).as_py():
        parts = [w.split() for w in vocab.to_pylist()]
        sizes = np.array([len(p) for p in parts], np.int64)
        own, vocab = sizes[ids], pa.array([w for p in parts for w in p], pa.string())
        owner = np.repeat(owner, own)
        ids = np.arange(len(owner)) + np.repeat((np.cumsum(sizes) - sizes)[ids] - (np.cumsum(own) - own), own)
    # The length and the first bytes of a word choose its group.
    ends = np.frombuffer(vocab.buffers()[1], np.int32)[vocab.offset:vocab.offset + len(vocab) + 1].astype(np.int64)
    letters = np.append(np.frombuffer(vocab.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8)).astype(np.uint64)
    group = np.diff(ends).astype(np.uint64)
    for k in range(8):
        group = group * np.uint64(0x100000001B3) + np.where(ends[:-1] + k < ends[1:], letters[ends[:-1] + k], np.uint64(0))
    bins = (mix(group) % np.uint64(BINS)).astype(np.int64)
    counts = np.bincount(owner * BINS + bins[ids], minlength=texts * BINS).reshape(texts, BINS)
    return counts.sum(axis=1), np.minimum(counts, 255).astype(np.uint8)


# ---------------------------------------------------------------------------- alignment

def word_places(words: list[str]) -> dict[str, list[int] | int]:
    """For each word its positions in order, or for a frequent word one number with these bits set.

    A number is as long as the text, so only words that stand for a thousandth of it get one.
    """
    places: dict[str, list[int] | int] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    for word, own in places.items():
        if len(own) > max(8, len(words) // 1000):
            mask = bytearray(own[-1] // 8 + 1)
            for i in own:
                mask[i >> 3] |= 1 << (i & 7)
            places[word] = int.from_bytes(mask, "little")
    return places


def places_from(found: list[int] | int, first: int, width: int) -> int:
    """The positions from ``first`` to ``first + width - 1`` as set bits."""
    if isinstance(found, int):
        return (found >> first if first >= 0 else found << -first) & ((1 << width) - 1)
    bits = 0
    for i in found[bisect_left(found, first):bisect_left(found, first + width)]:
        bits |= 1 << (i - first)
    return bits


def banded_distance(places: dict[str, list[int] | int], n: int, other: list[str], limit: int) -> int:
    """Word edit distance to a text of ``n`` words given by their places; ``limit`` + 1 if it is greater.

    Columns of the alignment table are kept as bits that say where neighbouring cells differ,
    and only ``limit`` cells to either side of the diagonal are kept.
    """
    m = len(other)
    if abs(n - m) > limit:
        return limit + 1
    width = 2 * limit + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    # Bit i of column j is row j - limit + i; rows up to 0 do not rise.
    rises, falls = full & ~((1 << limit) - 1), 0
    score = limit  # of the band's last row
    for j, word in enumerate(other):
        match = places_from(places.get(word, 0), j - limit, width)
        level = ((((match & rises) + rises) ^ rises) | match | falls) & full
        right_up = falls | (full & ~(level | rises))
        right_down = level & rises
        below = level >> 1
        rises = right_down | (full & ~(below | right_up))
        falls = below & right_up
        score += not level & top
        # The last row is at most 2 * limit above any cell of its column that still matters.
        if score > 3 * limit:
            return limit + 1
    # Walk up the last column from row m + limit to row n.
    for i in range(width - 1, n - m + limit, -1):
        score -= (rises >> (i - 1)) & 1
        score += (falls >> (i - 1)) & 1
    return min(score, limit + 1)


# ------------------------------------------------------------------------------- tables

def sketch_table(docs: DataFrame) -> DataFrame:
    """(node, first, sketches): each distinct text by its digest, with its least key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            rows = sketches(batch.column("text")).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("node"), pa.array(list(rows), pa.list_(pa.int64()))],
                ["key", "node", "sketches"])

    return (docs.select("key", "node", "text").mapInArrow(run, "key long, node binary, sketches array<long>")
            .groupBy("node").agg(F.min("key").alias("first"), F.first("sketches").alias("sketches")))


def candidates(table: DataFrame) -> DataFrame:
    """(bucket, node, pivot, held): texts that share a sketch, with the least and the number of texts of their bucket.

    Of buckets with the same texts one is kept.
    """
    buckets = cut_lineage(table.select("node", F.posexplode("sketches").alias("place", "sketch"))
                          .where("sketch != 0").select("node", F.xxhash64("place", "sketch").alias("bucket")))
    pivots = (buckets.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("held"),
                                            F.bit_xor(F.xxhash64("node")).alias("texts"))
              .where("held > 1").dropDuplicates(["pivot", "held", "texts"]).drop("texts"))
    return cut_lineage(buckets.join(pivots, "bucket"))


def _blocks(placed: DataFrame) -> DataFrame:
    """Texts of buckets with several classes, dealt into blocks so that texts of different classes meet.

    The largest class of a bucket meets all others, and these meet each other. Texts of side 0 are to be
    compared with those of side 1, and those of side 2 with each other.
    """
    mixed = (placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"))
             .groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("total"))
             .where("total > main.size")
             .select("bucket", F.col("main.root").alias("main"), F.ceil(F.col("main.size") / BLOCK).alias("mains"),
                     F.ceil((F.col("total") - F.col("main.size")) / BLOCK).alias("others")))
    dealt = placed.join(mixed, "bucket").withColumn(
        "part", F.expr("pmod(xxhash64(node), if(root = main, mains, others))"))
    return dealt.withColumn("at", F.explode(F.expr("""
        if(root = main,
           transform(sequence(0L, others - 1), q -> struct(0 AS kind, part AS i, q AS j, 0 AS side)),
           concat(transform(sequence(0L, mains - 1), p -> struct(0 AS kind, p AS i, part AS j, 1 AS side)),
                  transform(sequence(0L, others - 1), q -> struct(1 AS kind, least(part, q) AS i, greatest(part, q) AS j,
                                                                  if(part = q, 2, if(part < q, 0, 1)) AS side))))"""))
    ).select(F.xxhash64("bucket", "at.kind", "at.i", "at.j").alias("block"), "at.side", "node", "root",
             (F.col("node") == F.col("pivot")).alias("tried"))


def _grouped(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of ``column``, which come one after the other."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]):
            if held and values[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = values[start]
    if held:
        yield pa.Table.from_batches(held)


def possible_links(block: pa.Table, similarity: float, tries: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Places of texts of different classes that may be linked, and whether some pairs were put off.

    An edit changes at most two word counts by one, so counts that differ more rule a link out. Each text is paired
    with the ``tries`` most similar ones of classes that are larger than its own.
    """
    root = np.unique(block["root"].to_numpy(), return_inverse=True)[1]
    side, tried, n = (block[c].to_numpy() for c in ("side", "tried", "n"))
    counts = np.frombuffer(b"".join(block["counts"].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
    order = np.argsort(n, kind="stable")
    limit = ((1 - similarity) * n[order] + 1e-9).astype(np.int64)
    ends = np.searchsorted(n[order] - limit, n[order], side="right")
    found = [np.zeros((3, 0), np.int64)]
    for i, a in enumerate(order):
        if tried[a]:
            continue
        b = order[i + 1:ends[i]]
        open_ = (root[b] != root[a]) & ~tried[b] & ((side[b] != side[a]) | (side[a] == 2))
        b, most = b[open_], 2 * limit[i + 1:ends[i]][open_]
        apart = np.abs(counts[b] - counts[a]).sum(axis=1)
        b, apart = b[apart <= most], apart[apart <= most]
        found.append(np.stack([np.full(len(b), a), b, apart]))
    a, b, apart = np.concatenate(found, axis=1)
    size = np.bincount(root)
    swap = (size[root[a]] > size[root[b]]) | ((size[root[a]] == size[root[b]]) & (root[a] > root[b]))
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    order = np.lexsort((b, apart, a))
    a, b = a[order], b[order]
    near = np.arange(len(a)) - np.searchsorted(a, a) < tries
    return a[near], b[near], not near.all()


def further_candidates(placed: DataFrame, texts: DataFrame, similarity: float, tries: int) -> DataFrame:
    """(node, pivot, more): texts of a bucket that are in different classes and may yet be linked.

    ``placed`` has the texts of all buckets with a number for their class, ``root``. ``more`` tells that others were
    put off.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            n, counts = word_counts(split_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(n), pa.array(
                [row.tobytes() for row in counts], pa.binary())], ["node", "n", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _grouped(batches, "block"):
            a, b, more = possible_links(block, similarity, tries)
            if len(a):
                node = block["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b)),
                                                  pa.array(np.full(len(a), more))], ["node", "pivot", "more"])

    counted = texts.select("node", "text").mapInArrow(count, "node binary, n long, counts binary")
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_blocks(placed).join(counted, "node").repartition(parts, "block").sortWithinPartitions("block")
            .mapInArrow(run, "node binary, pivot binary, more boolean")
            .groupBy("node", "pivot").agg(F.max("more").alias("more")))


def shared_texts(shared: DataFrame, docs: DataFrame, table: DataFrame) -> DataFrame:
    """(node, text) for the texts in ``shared``."""
    # One row stands for all copies of a text, chosen before any text is moved.
    chosen = table.join(shared.select("node").distinct(), "node").select("node", F.col("first").alias("key"))
    return cut_lineage(docs.join(chosen, ["node", "key"]).dropDuplicates(["node"]).select("node", "text"))


def verified(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The (node, pivot) pairs whose edit similarity over words reaches ``similarity``.

    A pivot's text meets its candidates in groups of about ``PER_COPY``, however many there are.
    """
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / PER_COPY).cast("int").alias("copies"))
    dealt = pairs.join(sizes, "pivot").withColumn("part", F.pmod(F.xxhash64("node"), F.col("copies")).cast("int"))
    roles = dealt.select(F.col("node").alias("of"), "pivot", "part", F.lit(1).alias("role")).union(
        sizes.select(F.col("pivot").alias("of"), "pivot", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)),
                     F.lit(0)))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (roles.join(texts.withColumnRenamed("node", "of"), "of").repartition(parts, "pivot", "part")
            .sortWithinPartitions("pivot", "part", "role", "of"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, n = {}, 0
        for batch in slices(batches, "text"):
            linked = np.zeros(batch.num_rows, bool)
            texts = batch.column("text")
            for i, role in enumerate(batch.column("role").to_pylist()):
                words = texts[i].as_py().split()
                if role == 0:
                    places, n = word_places(words), len(words)
                    continue
                limit = int((1 - similarity) * max(n, len(words)) + 1e-9)
                linked[i] = banded_distance(places, n, words, limit) <= limit
            yield pa.RecordBatch.from_arrays([batch.column("of"), batch.column("pivot")],
                                             ["node", "pivot"]).filter(pa.array(linked))

    return rows.select("of", "pivot", "role", "text").mapInArrow(run, "node binary, pivot binary")


NO_KEY = -2**63  # stands for a null key in joins and sorts before all others


def name_of(key: Column, node: Column) -> Column:
    """A name for a distinct text that sorts by the least key of its rows."""
    return F.concat(F.unhex(F.lpad(F.hex(key.bitwiseXOR(F.lit(NO_KEY))), 16, "0")), node)


def key_in(name: Column) -> Column:
    return F.conv(F.hex(F.substring(name, 1, 8)), 16, -10).cast("long").bitwiseXOR(F.lit(NO_KEY))


def _named(docs: DataFrame, key: str, text: str) -> DataFrame:
    named = docs.withColumns({"_key": F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)),
                              "_text": F.coalesce(F.col(text).cast("string"), F.lit(""))})
    return named.withColumn("_node", F.unhex(F.md5("_text")))


def _classes(named: DataFrame, similarity: float) -> DataFrame:
    """(node, kept_key, kept_node): for each distinct text, the row that stands for its class."""
    plain = named.select(F.col("_key").alias("key"), F.col("_node").alias("node"), F.col("_text").alias("text"))
    table = cut_lineage(sketch_table(plain))
    names = table.select("node", name_of(F.col("first"), F.col("node")).alias("name"))

    shared = candidates(table)
    texts = shared_texts(shared, plain, table)

    def links(pairs: DataFrame) -> DataFrame:
        return (verified(pairs, texts, similarity).join(names, "node")
                .select(F.col("name").alias("a"), F.col("pivot").alias("node"))
                .join(names, "node").select("a", F.col("name").alias("b")))

    # The least name of a class belongs to the row that is kept, so members need not be gathered to find it.
    roots = components(links(shared.where("node != pivot").select("node", "pivot").distinct()))
    root, tries, more = F.coalesce("b", "name"), TRIES, True
    while more:
        classes = names.join(roots.withColumnRenamed("a", "name"), "name", "left").select("node", F.xxhash64(root).alias("root"))
        placed = shared.where("held > 2").join(classes, "node")
        pairs = cut_lineage(further_candidates(placed, texts, similarity, tries))
        more = pairs.agg(F.max("more")).first()[0]
        if more is not None:  # there are pairs
            roots = components(roots.union(links(pairs.drop("more"))))
        tries *= 64
    return names.join(roots.withColumnRenamed("a", "name"), "name", "left").select("node", key_in(root).alias("kept_key"),
                                                    F.substring(root, 9, 16).alias("kept_node"))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """(key, class_id): the least key among all documents that are copies of each other.

    Null and empty texts are copies of each other; a text without words is a copy of equal
    texts only. A null key comes before all others, so a class that has one has a null class_id.
    """
    named = _named(docs, key, text)
    classes = _classes(named, similarity).select(F.col("node").alias("_node"), "kept_key")
    return named.select("_key", "_node").join(classes, "_node").select(
        F.nullif("_key", F.lit(NO_KEY)).alias("key"), F.nullif("kept_key", F.lit(NO_KEY)).alias("class_id"))


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of copies, with all columns: the one with the least key."""
    named = _named(docs, key, text)
    kept = _classes(named, similarity).select(F.col("kept_key").alias("_key"), F.col("kept_node").alias("_node")).distinct()
    return named.join(kept, ["_key", "_node"]).dropDuplicates(["_key", "_node"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")
