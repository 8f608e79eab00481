"""Token ids in compact files: canonical length-limited Huffman codes with random access.

Ids are counted over the whole corpus, and each id gets a prefix code of at most
``MAX_BITS`` bits, shorter where the id is frequent. A written folder holds

``codebook``  (token, bits): the code lengths, which alone fix the canonical codes;
``blocks``    one row per block of neighbouring documents: their keys and token counts,
              the coded bits, and a bit offset for every ``STRIDE`` tokens of a document.

Documents follow each other in ascending key order, across blocks and files. A block can
be decoded without any other, and decoding starts at all its bit offsets at once, so that
each step is one table look-up for thousands of positions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokenization import encoder, tokenizer_spec
from quarry.llm.words import slices
from quarry.session import scratch_path
from quarry.sources.tables import read_table

MAX_BITS = 18
STRIDE = 256
BLOCK_TOKENS = 1 << 20
TEXT_BYTES = 4 << 20


# ------------------------------------------------------------------------------ codes

def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} different tokens do not fit codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    row, levels = leaves, [np.ones(n, dtype=bool)]
    for _ in range(max_bits - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        place = np.argsort(merged, kind="stable")
        row = merged[place]
        levels.append(place < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * (n - 1)
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: shorter ones first, equal lengths in token order."""

    def __init__(self, tokens: np.ndarray, bits: np.ndarray):
        order = np.lexsort((tokens, bits))
        self.tokens, self.bits = tokens[order].astype(np.int64), bits[order].astype(np.int64)
        self.width = int(self.bits.max(initial=1))
        room = np.int64(1) << (self.width - self.bits)
        self.codes = (np.cumsum(room) - room) >> (self.width - self.bits)
        self.room = room

    def for_encoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length by token id."""
        size = int(self.tokens.max(initial=0)) + 1
        codes, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.tokens], bits[self.tokens] = self.codes, self.bits
        return codes, bits

    def for_decoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Token and length by the next ``width`` bits."""
        tokens, bits = np.zeros(1 << self.width, np.uint32), np.ones(1 << self.width, np.int64)
        used = int(self.room.sum())
        tokens[:used] = np.repeat(self.tokens, self.room)
        bits[:used] = np.repeat(self.bits, self.room)
        return tokens, bits


def pack_bits(ids: np.ndarray, starts: np.ndarray, codes: np.ndarray,
              bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code texts, each from a new 32-bit word on.

    Returns the words, the first word of each text (and the end), and the bit offset of every id.
    """
    length = bits[ids]
    ends = np.concatenate([[0], np.cumsum(length)])
    sizes = (ends[starts[1:]] - ends[starts[:-1]] + 31) // 32
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    at = ends[:-1] + np.repeat(firsts[:-1] * 32 - ends[starts[:-1]], np.diff(starts))
    words = np.zeros(int(firsts[-1]) + 1, np.uint64)
    if len(ids):
        place = at >> 5
        both = codes[ids] << (64 - (at & 31) - length).astype(np.uint64)
        turns = np.flatnonzero(np.diff(place, prepend=-1))
        words[place[turns]] += np.add.reduceat(both >> np.uint64(32), turns)
        words[place[turns] + 1] += np.add.reduceat(both & np.uint64(0xFFFFFFFF), turns)
    return words[:-1].astype(np.uint32), firsts, at


def unpack_bits(data: bytes, offsets: np.ndarray, counts: np.ndarray, table: np.ndarray,
                bits: np.ndarray) -> np.ndarray:
    """Decode ``counts[i]`` ids from each bit offset, one id of every run at a time."""
    width = np.int64(len(table)).item().bit_length() - 1
    words = np.concatenate([np.frombuffer(data, ">u4").astype(np.uint64), np.zeros(2, np.uint64)])
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    out = np.empty(int(counts.sum()), np.uint32)
    order = np.argsort(-counts, kind="stable")
    left, at = counts[order], offsets[order].astype(np.int64)
    to = (np.cumsum(counts) - counts)[order]
    for step in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, side="left"))
        at, to = at[:live], to[:live]
        view = (pairs[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)) & np.uint64(len(table) - 1)
        out[to + step] = table[view]
        at = at + bits[view]
    return out


# ------------------------------------------------------------------------------ writing

def token_ids(docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int | None = 1,
              spec: str | None = None) -> DataFrame:
    """(key, ids): the ids of each text as little-endian 32-bit integers, then ``end_id``."""
    spec = spec or tokenizer_spec()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = b"" if end_id is None else np.uint32(end_id).tobytes()
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, starts = encoder(spec).encode(batch.column("text"))
            data, cuts = ids.tobytes(), (starts * 4).tolist()
            rows = [data[a:b] + tail for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rows, pa.binary())],
                                             ["key", "ids"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "key long, ids binary"))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def count_tokens(ids: DataFrame) -> DataFrame:
    """(token, n) over a table of :func:`token_ids`, counted within tasks first."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            found = np.bincount(_flat(batch.column("ids"))[0])
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    return ids.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_tokens(ids: DataFrame, path: str) -> None:
    """Write a table of :func:`token_ids` as a folder of coded blocks in ascending key order.

    Null keys come first; rows that share a key keep an order fixed by their ids. An empty
    table gives an empty codebook and no blocks. The table is read twice, so pass a stored one.
    """
    spark = ids.sparkSession
    counts = count_tokens(ids).toArrow()  # at most one row per id of the vocabulary
    tokens = counts["token"].to_numpy()
    bits = code_lengths(counts["n"].to_numpy())
    book = Codebook(tokens, bits)
    spark.createDataFrame(pa.table({"token": tokens, "bits": bits})).coalesce(1).write.parquet(f"{path}/codebook")
    codes, sizes = book.for_encoding()

    def code(batches):
        for batch in slices(batches, "ids"):
            flat, starts = _flat(batch.column("ids"))
            words, firsts, at = pack_bits(flat, starts, codes, sizes)
            data, cuts = words.astype(">u4").tobytes(), (firsts * 4).tolist()
            stops = [at[a:b:STRIDE] - f * 32 for a, b, f in zip(starts, starts[1:], firsts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(starts)),
                 pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array(stops, pa.list_(pa.int64()))], ["key", "n_tokens", "bits", "stops"])

    def block(batches):
        part, before, held, number = TaskContext.get().partitionId(), 0, [], 0

        def close():
            rows = pa.Table.from_batches(held)
            data = rows["bits"].to_pylist()
            shifts = np.cumsum([0] + [len(d) * 8 for d in data])[:-1]
            stops = [s.values.to_numpy() + shift for s, shift in zip(rows["stops"], shifts)]
            n = int(pc.sum(rows["n_tokens"]).as_py())
            return n, pa.RecordBatch.from_pydict({
                "part": [part], "block": [number], "before": [before],
                "keys": [rows["key"].to_pylist()], "n_tokens": [rows["n_tokens"].to_pylist()],
                "bits": [b"".join(data)], "stops": [np.concatenate(stops)]}, schema=shape)

        size = 0
        for batch in batches:
            lengths = batch.column("n_tokens").to_numpy()
            first = 0
            for i, n in enumerate(lengths.tolist()):
                if size and size + n > BLOCK_TOKENS:
                    held.append(batch.slice(first, i - first))
                    n_closed, row = close()
                    yield row
                    held, first, size, before, number = [], i, 0, before + n_closed, number + 1
                size += n
            held.append(batch.slice(first))
        if size or sum(b.num_rows for b in held):
            yield close()[1]

    shape = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                       ("keys", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                       ("bits", pa.binary()), ("stops", pa.list_(pa.int64()))])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ids.mapInArrow(code, "key long, n_tokens long, bits binary, stops array<long>")
     .repartitionByRange(parts, F.col("key").asc_nulls_first(), "n_tokens", F.xxhash64("bits"))
     .sortWithinPartitions(F.col("key").asc_nulls_first(), "n_tokens", F.xxhash64("bits"))
     .mapInArrow(block, "part int, block int, before long, keys array<long>, n_tokens array<long>, "
                        "bits binary, stops array<long>")
     .write.parquet(f"{path}/blocks"))


# ------------------------------------------------------------------------------ reading

def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    book = spark.read.parquet(f"{path}/codebook").toArrow()
    table, bits = Codebook(book["token"].to_numpy(), book["bits"].to_numpy()).for_decoding()
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per written partition.
    offsets = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    return blocks.join(offsets, "part"), table, bits


def read_tokens(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """(key, start, n_tokens, ids_crc32, ids) of every document in a written folder.

    ``start`` counts the ids of all documents before it. ``digest_only`` leaves out ``ids``.
    """
    blocks, table, bits = _stored(spark, path)

    def run(batches):
        for batch in slices(batches, "bits"):
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                runs = -(-counts // STRIDE)
                sizes = np.full(int(runs.sum()), STRIDE, np.int64)
                ends = np.cumsum(runs)
                sizes[ends[runs > 0] - 1] = (counts - (runs - 1) * STRIDE)[runs > 0]
                ids = unpack_bits(row["bits"], np.array(row["stops"], np.int64), sizes, table, bits)
                data, cuts = memoryview(ids.tobytes()), np.concatenate([[0], np.cumsum(counts)])
                texts = [data[a * 4:b * 4] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
                columns = [pa.array(row["keys"], pa.int64()), pa.array(cuts[:-1] + row["before"] + row["offset"]),
                           pa.array(counts), pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                if not digest_only:
                    columns.append(pa.array([bytes(t) for t in texts], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "start", "n_tokens", "ids_crc32"] + ([] if digest_only else ["ids"])
    return blocks.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long"
                             + ("" if digest_only else ", ids binary"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents as coded blocks and read every document back from them."""
    ids_path, path = scratch_path(spark, "token-ids"), scratch_path(spark, "token-files")
    token_ids(read_table(spark, data_dir, "documents")).write.option("compression", "zstd").parquet(ids_path)
    write_tokens(spark.read.parquet(ids_path), path)
    return read_tokens(spark, path, digest_only=True).withColumnRenamed("key", "doc_id")
