"""Scores of texts by context-tree weighting, beside those of single words.

A text is read as bytes, and each byte as eight yes/no decisions, most significant bit first.
The bytes before it are its context. For every context of 0 to ``DEPTH`` bytes and every run
of decisions already taken, the training texts give counts of 0 and 1, which make a
Krichevsky-Trofimov estimate. Estimates of all depths are mixed with the weights that
context-tree weighting derives from how well each depth codes the training texts.

The counts grow with the corpus, so no task and not the driver ever holds them all. Texts are
put into slices of about ``SLICE_BYTES``. Each slice asks once for every distinct context with its
next byte that it holds. Contexts with the same last two bytes meet in one of ``BUCKETS`` buckets,
where their counts are added up and turned into log probabilities, which go back to the slices that
asked. Only the contexts of 0 and 1 bytes, at most 65,536 nodes, pass through the driver. The counts
of words travel the same way.

Before all this, A-Z become lower-case, and white space between words becomes one space. The
model therefore gives a probability to the same sequence of words as the word counts do.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, slices, split_words, string_hashes
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import read_table

DEPTH = 5
SLICE_BYTES = 16 << 20
# Bytes of text, or contexts, worked on at a time inside a task.
BLOCK = 1 << 20
# Groups of contexts, and as many of words.
BUCKETS = 512
# Slices that one copy of a bucket's probabilities answers.
PER_COPY = 2000
# Symbols around a text; neither byte occurs in UTF-8.
START, END = 0xFE, 0xFF
HALF = np.log(0.5)
# A code is a next byte with its context, or (negative) a word's hash. The end of a text is a word too.
WORD_BIT = np.uint64(1 << 63)
END_WORD = -1


# ------------------------------------------------------------------------------ symbols

def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of bytes, each after ``DEPTH`` start symbols and before an end symbol."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    before = np.repeat(starts[:-1, None], DEPTH, axis=1)
    places = np.concatenate([before, starts[1:, None]], axis=1).ravel()
    around = np.tile(np.array([START] * DEPTH + [END], np.uint8), len(texts))
    return np.insert(data, places, around), starts[:-1] + np.arange(len(texts)) * (DEPTH + 1)


def context_codes(stream: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(position, codes) of blocks of a run of symbols.

    A code holds the context, nearest byte first, and in its last eight bits the symbol itself.
    """
    for at in range(DEPTH, len(stream), BLOCK):
        end = min(at + BLOCK, len(stream))
        codes = stream[at:end].astype(np.uint64)
        for back in range(1, DEPTH + 1):
            codes |= stream[at - back:end - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
        yield at, codes


def text_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of all contexts and words of ``texts``, with their counts."""
    found = []
    for _, codes in context_codes(symbols(texts)[0]):
        found.append(np.unique(codes[(codes & np.uint64(255)) != START], return_counts=True))
    words = split_words(texts)
    found.append((string_hashes(words.vocab) | WORD_BIT, np.bincount(words.ids, minlength=len(words.vocab))))
    found.append((np.array([END_WORD]).astype(np.uint64), np.array([len(texts)])))
    return merged(found)


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of codes with the sum of their counts."""
    codes, place = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)


# --------------------------------------------------------------------------------- tree

def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function of positive numbers, by Stirling's series from 8 on."""
    shift = sum(np.where(x < 8, np.log(x + k), 0.0) for k in range(8))
    z = np.where(x < 8, x + 8, x)
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
            + 1 / (1260 * z ** 5) - 1 / (1680 * z ** 7) - shift)


# Values for small counts, which are most of them.
SMALL = {shift: log_gamma(np.arange(4096) + shift) for shift in (0.5, 1.0)}


def log_gamma_after(counts: np.ndarray, shift: float) -> np.ndarray:
    """``log_gamma(counts + shift)`` of whole numbers."""
    table = SMALL[shift]
    out = table[np.minimum(counts, len(table) - 1).astype(np.int64)]
    large = counts >= len(table)
    out[large] = log_gamma(counts[large] + shift)
    return out


def estimate(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under Krichevsky and Trofimov's estimator."""
    return (log_gamma_after(total - ones, 0.5) + log_gamma_after(ones, 0.5) - log_gamma_after(total, 1.0)
            - np.log(np.pi))


def weighted(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node's mixture, and the weight of its own estimate in it."""
    both = np.logaddexp(HALF + own, HALF + below)
    return both, np.exp(HALF + own - both)


def deep_nodes(codes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
    """Mix the estimates of contexts of two and more bytes, one bit of the next byte after another.

    ``codes`` are sorted and hold all contexts with the same last two bytes. Yields, for each bit,
    its number, the mixed probability of that bit in each code, and the sums that the contexts
    of one byte need: (first code of a node, total, ones, log probability).
    """
    # The distinct (context, byte) pairs at each depth, and where the pairs one deeper belong.
    levels, pairs, n = [(codes, counts, None)], codes, counts
    for depth in range(DEPTH - 1, 1, -1):
        cut = np.uint64(8 * (DEPTH - depth + 1))
        pairs, up = np.unique(((pairs >> cut) << cut) | (pairs & np.uint64(255)), return_inverse=True)
        n = np.bincount(up, n, len(pairs))
        levels.append((pairs, n, up))
    for bit in range(8):
        mixed, below, path, firsts = None, None, np.arange(len(codes)), None
        for pairs, n, up in levels:
            # Nodes: equal contexts whose next bytes agree in the bits before this one.
            node = ((pairs >> np.uint64(8)) << np.uint64(8)) | ((pairs & np.uint64(255)) >> np.uint64(8 - bit))
            opens = np.concatenate([[True], node[1:] != node[:-1]])
            of = np.cumsum(opens) - 1
            is_one = (pairs >> np.uint64(7 - bit)) & np.uint64(1) == 1
            total, ones = np.bincount(of, n), np.bincount(of, n * is_one)
            own = estimate(total, ones)
            if up is None:
                both, weight = own, np.ones(len(own))
            else:
                both, weight = weighted(own, np.bincount(of[up[firsts]], below, len(own)))
                path = up[path]
            at = of[path]
            hits = np.where(is_one[path], ones[at], total[at] - ones[at])
            simple = (hits + 0.5) / (total[at] + 1.0)
            mixed = simple if mixed is None else weight[at] * simple + (1 - weight[at]) * mixed
            below, firsts = both, np.flatnonzero(opens)
        yield bit, mixed, (levels[-1][0][firsts], total, ones, below)


def node_number(codes: np.ndarray, bit: int) -> np.ndarray:
    """Last context byte (upper half) and the bits before ``bit`` of the next byte behind a leading 1."""
    taken = (codes & np.uint64(255)) >> np.uint64(8 - bit)
    return (codes >> np.uint64(8 * DEPTH) << np.uint64(8) | np.uint64(1 << bit) | taken).astype(np.int64)


def shallow_nodes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the contexts of no and one byte join a deeper probability.

    ``rows`` has node number, total, ones and log probability from below. Returns (a, b): the final
    probability of decision ``x`` at a node is ``a[x, node] + b[node] * deeper``.
    """
    total, ones, below = np.zeros((3, 256, 256))
    for target, column in ((total, 1), (ones, 2), (below, 3)):
        target.ravel()[rows[:, 0].astype(np.int64)] = rows[:, column]
    both, one_byte = weighted(estimate(total, ones), below)
    all_total, all_ones = total.sum(0), ones.sum(0)
    no_byte = weighted(estimate(all_total, all_ones), both.sum(0))[1]
    a = np.empty((2, 256, 256))
    for x in (0, 1):
        hits, all_hits = (ones, all_ones) if x else (total - ones, all_total - all_ones)
        a[x] = no_byte * (all_hits + 0.5) / (all_total + 1) + (1 - no_byte) * one_byte * (hits + 0.5) / (total + 1)
    return a.reshape(2, -1), ((1 - no_byte) * (1 - one_byte)).ravel()


# ------------------------------------------------------------------------------- corpus

def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches so that each holds rows of one slice and about ``BLOCK`` bytes of text."""
    for batch in slices(batches, "text", BLOCK):
        ids = batch.column("slice").to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            yield int(ids[a]), batch.slice(a, b - a)


def plain_text(text: Column | str) -> Column:
    """Lower-case A-Z, one space between words and none around them; a null text is empty."""
    text = F.coalesce((F.col(text) if isinstance(text, str) else text).cast("string"), F.lit(""))
    spaced = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    return F.translate(F.btrim(spaced), string.ascii_uppercase, string.ascii_lowercase)


def sliced(docs: DataFrame) -> DataFrame:
    """Write (slice, key, text, learns) with texts gathered into slices in the order they are read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, number = 0, None
        for batch in slices(batches, "text", BLOCK):
            if number is None or size > SLICE_BYTES:
                size, number = 0, (batch.column("first")[0].as_py())
            size += batch.column("text").nbytes
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, number))] + [batch.column(c) for c in ("key", "text", "learns")],
                ["slice", "key", "text", "learns"])

    path = scratch_path(docs.sparkSession, "text-slices")
    (docs.withColumn("first", F.monotonically_increasing_id())
     .mapInArrow(run, "slice long, key long, text string, learns boolean")
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


# ------------------------------------------------------------------------------ buckets

def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers of eight bytes each, their first bytes together, then their second ones and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def unpack_codes(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def bucket_rows(codes: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """(bucket, codes, numbers): sorted codes dealt to buckets by their last two context bytes, or by word."""
    is_word = codes >= WORD_BIT
    buckets = mix(np.where(is_word, codes, codes >> np.uint64(8 * (DEPTH - 1)))) % np.uint64(BUCKETS)
    buckets = buckets.astype(np.int32) + BUCKETS * is_word
    order = np.argsort(buckets, kind="stable")
    codes, numbers, buckets = codes[order], numbers[order], buckets[order]
    cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(codes)]
    ranges = list(zip(cuts, cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets[cuts[:-1]], pa.int32()),
         pa.array([pack(np.diff(codes[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary()),
         pa.array([pack(numbers[a:b]) for a, b in ranges], pa.binary())], ["bucket", "codes", "numbers"])


def slice_codes(texts: DataFrame) -> DataFrame:
    """Write (slice, bucket, codes, numbers): the codes in each slice, with their counts in training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, []

        def rows() -> pa.RecordBatch:
            out = bucket_rows(*merged(found))
            return out.add_column(0, "slice", pa.array(np.full(out.num_rows, current)))

        for number, batch in by_slice(batches):
            if number != current and found:
                yield rows()
                found = []
            current = number
            for learns in (True, False):
                own = batch.column("text").filter(pc.equal(batch.column("learns"), learns))
                if len(own):
                    codes, n = text_codes(own)
                    found.append((codes, n if learns else np.zeros(len(n), np.int64)))
            if len(found) > 8:
                found = [merged(found)]
        if found:
            yield rows()

    path = scratch_path(texts.sparkSession, "slice-codes")
    (texts.mapInArrow(run, "slice long, bucket int, codes binary, numbers binary")
     .write.option("compression", "none").parquet(path))
    return texts.sparkSession.read.parquet(path)


def corpus_counts(asked: DataFrame) -> DataFrame:
    """(bucket, codes, numbers): the counts of all slices added up, one row for each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, size = None, [], 0
        for batch in batches:
            for bucket, codes, n in zip(*(batch.column(c).to_pylist() for c in ("bucket", "codes", "numbers"))):
                if bucket != current and found:
                    yield bucket_rows(*merged(found))
                    found, size = [], 0
                current = bucket
                found.append((unpack_codes(codes), unpack(n, np.int64)))
                size += len(found[-1][0])
                if size > BLOCK + 2 * len(found[0][0]):
                    found = [merged(found)]
                    size = len(found[0][0])
        if found:
            yield bucket_rows(*merged(found))

    parts = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(asked.select("bucket", "codes", "numbers").repartition(parts, "bucket")
                       .sortWithinPartitions("bucket").mapInArrow(run, "bucket int, codes binary, numbers binary"))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, counts), sorted, of one or several buckets; those of contexts and words come apart."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for codes, n in zip(batch.column("codes").to_pylist(), batch.column("numbers").to_pylist()):
            table = (unpack_codes(codes), unpack(n, np.int64))
            if found and ((found[0][0][0] ^ table[0][0]) >= WORD_BIT or sum(len(c) for c, _ in found) > BLOCK // 8):
                yield merged(found)
                found = []
            found.append(table)
    if found:
        yield merged(found)


def probabilities(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """(bucket, codes, numbers) with natural log probabilities of symbols after their context, and counts of words.

    Also returns the number of all training tokens and of different ones.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in whole_buckets(batches):
            if codes[0] >= WORD_BIT:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (-1, float(n.sum()), float((n > 0).sum()), 0.0)],
                                                 ["node", "total", "ones", "below"])
                continue
            for bit, _, (firsts, *values) in deep_nodes(codes, n):
                node, at = np.unique(node_number(firsts, bit), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(node)] + [pa.array(np.bincount(at, x)) for x in values],
                                                 ["node", "total", "ones", "below"])

    top = (counts.mapInArrow(sums, "node long, total double, ones double, below double")
           .groupBy("node").agg(F.sum("total"), F.sum("ones"), F.sum("below")).collect())  # at most 65,537 rows
    words = next((r for r in top if r[0] == -1), (-1, 0.0, 0.0, 0.0))
    nodes = np.array([tuple(r) for r in top if r[0] != -1]).reshape(-1, 4)
    shared = counts.sparkSession.sparkContext.broadcast(shallow_nodes(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = shared.value
        for codes, n in whole_buckets(batches):
            value = n.astype(np.float64)
            if codes[0] < WORD_BIT:
                value = np.zeros(len(codes))
                for bit, mixed, _ in deep_nodes(codes, n):
                    node = node_number(codes, bit)
                    decision = (codes >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
                    value += np.log(a[decision, node] + b[node] * mixed)
                value = value.astype(np.float32).astype(np.float64)  # shorter once compressed
            yield bucket_rows(codes, value)

    return counts.mapInArrow(run, "bucket int, codes binary, numbers binary"), int(words[1]), int(words[2])


def answers(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(slice, codes, numbers): what ``known`` says about the codes that each slice asked for.

    With very many slices, copies of a bucket share the work.
    """
    copies = -(-asked.select("slice").distinct().count() // PER_COPY)
    parts = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (known.withColumns({"copy": F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1))),
                               "slice": F.lit(None).cast("long")})
            .unionByName(asked.select("slice", "bucket", "codes", F.lit(None).cast("binary").alias("numbers"),
                                      F.pmod(F.xxhash64("slice"), F.lit(max(copies, 1))).cast("int").alias("copy")))
            .repartition(parts, "bucket", "copy").sortWithinPartitions("bucket", "copy", F.col("slice").asc_nulls_first()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = numbers = None
        for batch in batches:
            out = []
            for number, own, given in zip(*(batch.column(c).to_pylist() for c in ("slice", "codes", "numbers"))):
                if number is None:
                    codes, numbers = unpack_codes(own), unpack(given, np.float64)
                else:
                    out.append((number, own, pack(numbers[np.searchsorted(codes, unpack_codes(own))])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["slice", "codes", "numbers"])

    return rows.select("slice", "codes", "numbers").mapInArrow(run, "slice long, codes binary, numbers binary")


# ------------------------------------------------------------------------------- scores

def text_scores(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score each text by a model of those for which ``learns`` is true.

    Returns, for every row of ``docs``:

    - ``key``
    - ``n_tokens``, its words and one end; ``n_known``, those that the training texts have;
      ``train_tokens``, the number of all training tokens
    - ``base_score``: log10 probability by the counts of single tokens, one added to each
    - ``score``: log10 probability by context-tree weighting, the text's end included
    - ``bits_per_byte``: the code length that the score means, by bytes of the text and its end

    A null text is empty, and an empty text has an end only. A null in ``learns`` is false. Without
    any training text all bits are equally likely. Repeated rows are scored and counted each.
    """
    spark = docs.sparkSession
    texts = sliced(docs.select(F.col(key).cast("long").alias("key"), plain_text(text).alias("text"),
                               F.coalesce(learns, F.lit(False)).alias("learns")))
    asked = slice_codes(texts)
    known, n_tokens, n_distinct = probabilities(corpus_counts(asked))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A slice's answers come before its texts.
    rows = (answers(asked, known).unionByName(texts.select("slice", "key", "text"), allowMissingColumns=True)
            .repartition(parts, "slice").sortWithinPartitions("slice", F.col("text").isNotNull()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, table = None, [], None
        for number, batch in by_slice(batches):
            if number != current:
                current, found, table = number, [], None
            is_text = pc.is_valid(batch.column("text"))
            told = batch.filter(pc.invert(is_text))
            found += [(unpack_codes(c), unpack(n, np.float64)) for c, n in
                      zip(told.column("codes").to_pylist(), told.column("numbers").to_pylist())]
            batch = batch.filter(is_text)
            if batch.num_rows:
                if table is None:
                    codes, numbers = (np.concatenate(x) for x in zip(*found))
                    order = np.argsort(codes)
                    table, found = (codes[order], numbers[order]), []
                yield scored(batch, *table, n_tokens, n_distinct)

    return rows.mapInArrow(run, "key long, n_tokens long, n_known long, train_tokens long, base_score double, "
                                "score double, bits_per_byte double")


def scored(batch: pa.RecordBatch, codes: np.ndarray, values: np.ndarray, n_tokens: int,
           n_distinct: int) -> pa.RecordBatch:
    """The result rows of a batch of texts, from the sorted codes of their slice and what is known of them."""
    first_word = int(np.searchsorted(codes, WORD_BIT))
    word_codes, word_counts = codes[first_word:], values[first_word:]
    context, log_p = codes[:first_word], values[:first_word]
    texts = batch.column("text")

    stream, starts = symbols(texts)
    gained = np.zeros(len(stream), np.float32)
    for at, own in context_codes(stream):
        order = np.argsort(own)  # look-ups in order are many times faster
        order = order[(own[order] & np.uint64(255)) != START]
        gained[at + order] = log_p[np.searchsorted(context, own[order])]
    score = np.add.reduceat(gained, starts, dtype=np.float64) / np.log(10)

    words = split_words(texts)
    seen = word_counts[np.searchsorted(word_codes, string_hashes(words.vocab) | WORD_BIT)]
    ends = word_counts[np.searchsorted(word_codes, np.array([END_WORD]).astype(np.uint64))]
    base = np.log10((np.concatenate([seen, ends]) + 1) / (n_tokens + n_distinct + 1))
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1
    return pa.RecordBatch.from_arrays(
        [batch.column("key"), pa.array(words.counts + 1),
         pa.array(words.total((seen > 0)[words.ids].astype(np.int64)) + int(ends[0] > 0)),
         pa.array(np.full(batch.num_rows, n_tokens)), pa.array(words.total(base[words.ids]) + base[-1]),
         pa.array(score), pa.array(-score * np.log2(10) / lengths)],
        ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])


def held_out(key: Column | str = "doc_id") -> Column:
    """True for the seventh of documents that the model does not learn from."""
    return F.coalesce(F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of all documents but the held-out ones."""
    scores = text_scores(read_table(spark, data_dir, "documents"), ~held_out())
    return scores.select(F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")
