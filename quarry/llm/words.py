"""Columnar word handling for Arrow tasks.

A batch of texts is split once into white-space separated words, and every
distinct word is stored once. Work on a word (hashing, lower-casing, scoring)
is then done per distinct word and spread over the texts with array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time inside a task; a longer text is handled alone.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes`` (or one row) in each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of several texts: ``ids`` index ``vocab``; text i owns ids[starts[i]:starts[i + 1]]."""

    ids: np.ndarray
    starts: np.ndarray
    vocab: pa.StringArray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a per-word value over each text."""
        return segment_sums(per_word, self.starts)


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments, empty ones included."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=running[1:], dtype=kind)
    return running[starts[1:]] - running[starts[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Split texts at spaces, tabs and line ends; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy()
    coded = lists.flatten().dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    vocab = coded.dictionary
    starts = (offsets - offsets[0]).astype(np.int64)
    empty = pc.index(vocab, "").as_py()
    if empty >= 0:
        keep = ids != empty
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        ids = ids[keep]
    return Words(ids, starts, vocab)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    values = strings.to_numpy(zero_copy_only=False)
    if len(values) == 0:
        return np.zeros(0, dtype=np.uint64)
    return pd.util.hash_array(values, categorize=False)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring values, by position of the first."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(0x100000001B3) + mix(hashes[k:k + n], k)
    return mix(out)
