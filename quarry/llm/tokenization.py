"""Token ids of whole texts, computed in Arrow batches with a public tokenizer.

Vocabularies that drop white space encode each word by itself. For those, every
distinct word of a task is encoded once and looked up afterwards, which gives the
same ids as encoding the text and takes a fraction of the time. Other vocabularies
encode the whole text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quarry.llm.words import split_words

# Distinct words remembered by a worker process, about 200 bytes each. Frequent words
# come early; once the store is full, rare ones are encoded again when they recur.
CACHED_WORDS = 500_000

# Symbols that are split off a word's end before look-up.
TAIL = ".,!?;:#$%&*|"

_LOADED: dict[int, "TextEncoder"] = {}


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer's JSON text, so that tasks need no file of their own.

    ``path`` may name the file or be left out, which takes ``word_bpe_49k.json`` from
    the folder in the environment variable TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def encodes_words_alone(spec: dict) -> bool:
    """True if the split rule drops white space and parts letters, digits and symbols."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    names = {step["type"] for step in (spec.get("normalizer") or {}).get("normalizers", [])}
    if not steps or steps[0].get("type") != "Split" or "Lowercase" not in names:
        return False
    pattern = steps[0]["pattern"].get("Regex", "")
    return (steps[0].get("invert") and steps[0].get("behavior") == "Removed"
            and r"[\p{L}]+" in pattern and r"[^\s\p{L}\p{N}]+" in pattern)


class TextEncoder:
    """Encodes arrays of texts; keep one per worker process with :func:`encoder`."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.by_word = encodes_words_alone(json.loads(spec))
        self.known: dict[str, bytes] = {}

    def _encode(self, strings: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32).tobytes() for x in found]

    def _look_up(self, strings: list[str]) -> list[bytes]:
        """The ids of distinct strings, from the store where they are known."""
        rows = [self.known.get(s) for s in strings]
        missing = [i for i, row in enumerate(rows) if row is None]
        for i, row in zip(missing, self._encode([strings[i] for i in missing])):
            rows[i] = row
            if len(self.known) < CACHED_WORDS:
                self.known[strings[i]] = row
        return rows

    def _word_rows(self, vocab: pa.Array) -> list[bytes]:
        """The ids of each word. A word's letters and the symbols after them are separate tokens."""
        low = pc.ascii_lower(vocab)
        stem = pc.utf8_rtrim(low, characters=TAIL)
        stem = pc.if_else(pc.match_substring_regex(stem, r"\p{L}$"), stem, low).dictionary_encode()
        rows = self._look_up(stem.dictionary.to_pylist())
        sizes = pc.utf8_length(stem.dictionary).to_numpy(zero_copy_only=False)
        which = stem.indices.to_numpy(zero_copy_only=False)
        out = [rows[i] for i in which.tolist()]
        longer = np.flatnonzero(pc.utf8_length(low).to_numpy(zero_copy_only=False) > sizes[which])
        tails = [w[n:] for w, n in zip(low.take(pa.array(longer)).to_pylist(), sizes[which[longer]].tolist())]
        distinct = list(dict.fromkeys(tails))
        tail_rows = dict(zip(distinct, self._look_up(distinct)))
        for i, tail in zip(longer.tolist(), tails):
            out[i] += tail_rows[tail]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the offsets of each text; a null text is empty."""
        if not self.by_word:
            rows = self._encode(["" if t is None else t for t in texts.to_pylist()])
            sizes = np.array([len(r) // 4 for r in rows], dtype=np.int64)
            return np.frombuffer(b"".join(rows), np.uint32), np.concatenate([[0], np.cumsum(sizes)])
        words = split_words(texts)
        rows = self._word_rows(words.vocab)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        flat = np.frombuffer(b"".join(rows), np.uint32)
        first = np.cumsum(sizes) - sizes
        lengths = sizes[words.ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = flat[np.repeat(first[words.ids] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[words.starts]


def encoder(spec: str) -> TextEncoder:
    """The worker process's encoder for ``spec``, built at its first use."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED[key] = TextEncoder(spec)
    return _LOADED[key]
