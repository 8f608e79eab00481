"""Packing documents into fixed-length training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full windows. The remaining pieces
are dealt evenly into groups of bounded size, and each group is packed in one task: the
longest piece first, each into the open window with the least room that still takes it.
A segment tree over the remaining capacities finds that window in a dozen steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokenization import encoder, tokenizer_spec
from quarry.llm.words import slices
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

WINDOW = 4096
# Pieces packed together in one task. The last windows of a group may stay part empty,
# which is a share of about one in some thousand windows.
GROUP_PIECES = 25_000
TEXT_BYTES = 4 << 20


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        count, node = self.count, need + self.size
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there. No piece may exceed ``capacity``."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = free.take_tightest(need)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, window = found
        windows[i], offsets[i] = window, capacity - room
        if room > need:
            free.add(room - need, window)
    return windows, offsets


def document_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", end_id: int | None = 2,
                    window: int = WINDOW, spec: str | None = None) -> DataFrame:
    """Cut each document's ids, with ``end_id`` at their end, at multiples of ``window``.

    Returns (key, start, length, ids_crc32, doc_tokens, serial); ``serial`` numbers the
    pieces of a task. A null text is an empty one. Without ``end_id``, a document that has
    no ids gives no piece.
    """
    spec = spec or tokenizer_spec()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, serial = b"" if end_id is None else np.uint32(end_id).tobytes(), 0
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, starts = encoder(spec).encode(batch.column("text"))
            data, rows = ids.tobytes(), []
            for doc, a, b in zip(batch.column("key").to_pylist(), starts.tolist(), starts[1:].tolist()):
                own = data[4 * a:4 * b] + tail
                total = len(own) // 4
                for at in range(0, total, window):
                    rows.append((doc, at, min(window, total - at),
                                 zlib.crc32(own[4 * at:4 * (at + window)]), total, serial))
                    serial += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)],
                ["key", "start", "length", "ids_crc32", "doc_tokens", "serial"])
        encoder(spec).known.clear()  # the worker process lives on and serves other stages

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "key long, start long, length long, ids_crc32 long, doc_tokens long, serial long"))


def pack(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add (sequence_id, offset) to pieces with a ``length`` of at most ``window``.

    ``sequence_id`` is unique over all groups. Offsets in a sequence start at 0 and leave no gap.
    Groups are dealt by task and serial number, so repeated keys cannot fill one of them.
    """
    pieces = cut_lineage(pieces.withColumn("_part", F.spark_partition_id()))
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("_part", "serial"), F.lit(groups)))
    columns = [c for c in pieces.columns if c not in ("serial", "_part")]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_part", "serial"], kind="stable")
        place, offset = best_fit_decreasing(rows["length"].to_numpy(), window)
        out = rows[columns].copy()
        out["sequence_id"] = place + (int(rows["_group"].iloc[0]) << 32)
        out["offset"] = offset
        return out

    shape = pieces.select(*columns).withColumns({"sequence_id": F.lit(0).cast("long"),
                                                 "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("_group").applyInPandas(run, shape)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack(document_pieces(docs)).withColumnRenamed("key", "doc_id")
