"""Personal data: strict patterns, and a boosted model for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their standard forms are
found by rule and always reported. Generators then propose everything that resembles contact
data, account numbers or credentials, with many overlaps and false alarms. Boosted trees judge
each proposal by its format and the words before it, and thresholds calibrated per kind
decide. The model is trained when it is first needed, on examples composed from the formats
listed in ``EXAMPLES``; no labelled personal data is stored.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.boosting import BoostedTrees
from quarry.llm.words import slices
from quarry.sources.tables import read_table

STRICT_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("address", "number", "secret")
KINDS = STRICT_KINDS + LEARNED_KINDS
MIN_PRECISION = 0.98

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin at the first digit of a run.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long runs cost no more than once."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > free and text[first - 1] in LOCAL:
            first -= 1
        match = DOMAIN.match(text, at + 1) if first < at else None
        if match:
            yield first, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Standard personal data by kind, then position, in code points with an exclusive end."""
    found: list[Span] = [("email", a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = only_digits(m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(only_digits(m.group())) <= 15]
    return found


# ---------------------------------------------------------------------------- proposals

# Tokens and numbers of any length are proposed. Each pattern can begin only once in a run, so that long
# runs cost no more than short ones.
GENERATORS = [
    ("address", re.compile(r"[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,64}"
                           r"(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]{1,24}){0,4}")),
    ("number", re.compile(r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+")),
    ("number", re.compile(r"(?<![0-9])[0-9]{6,}+")),
    ("number", re.compile(r"(?<![0-9.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")),
    ("number", re.compile(r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    ("number", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+")),
    ("secret", re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+={0,2}")),
]
CUES = [re.compile(p, re.I) for p in (
    r"\b(?:phone|tel|call|mobile|fax|cell)\b", r"\b(?:card|account|acct|iban|ssn|passport|insurance)\b",
    r"\b(?:mail|e-mail|contact|write)\b", r"(?:\b|_)(?:token|key|secret|password|pwd|auth|api)(?:\b|_)",
    r"\b(?:version|order|page|item|invoice|part|room|build)\b",
    r"\b(?:commit|revision|merge|sha1|sha256|md5|checksum|digest|hash)\b")]
DATE = re.compile(r"\(?(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2})(?:\D|\Z)")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
CONTEXT = 32


def passes_iban(text: str) -> bool:
    """Whether an account number has a right check number: the rest modulo 97 is 1, letters counting from 10."""
    own = text.replace(" ", "")
    return IBAN.fullmatch(own) is not None and int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1


def proposals(text: str) -> list[Span]:
    return [(kind, *m.span()) for kind, pattern in GENERATORS for m in pattern.finditer(text)]


def describe(text: str, span: Span) -> list[float]:
    """Format and context features of one proposal."""
    kind, a, b = span
    own, before = text[a:b], text[max(0, a - CONTEXT):a]
    digits = only_digits(own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    words = [len(w) for w in re.findall(r"[A-Za-z]+", own)] or [0]
    letters = sum(c.isalpha() for c in own)
    return [LEARNED_KINDS.index(kind), len(own), len(digits), letters, len(groups), max(groups), groups[0], groups[-1],
            min(groups), len(words), max(words), sum(c in "aeiou" for c in own) / max(letters, 1),
            *[own.count(c) for c in ".- (/_"], float("@" in own),
            len(set(own)) / len(own), float(re.fullmatch(r"[0-9a-fA-F]+", own) is not None),
            float(13 <= len(digits) <= 19 and passes_luhn(digits)), float(DATE.match(own) is not None),
            float(passes_iban(own)),
            sum(x.islower() != y.islower() for x, y in zip(own, own[1:])) / len(own),
            float(before[-1:] in ("'", '"', "=", ":")), float(before[-1:] == "+"),
            # A proposal that continues on either side is a piece of something longer.
            float(before[-1:] in tuple("/+-_")), float(text[b:b + 1] in tuple("/+=-_")),
            *[float(cue.search(before) is not None) for cue in CUES]]


# Formats of the examples, all made up: # is a digit, ? a small letter, ! a capital, * any letter or
# digit, ^ a capital or digit, ~ a hexadecimal digit, / any letter, digit, slash or plus if two of them
# come first; % stands for the check digits of an account number. Each line is (personal, words that may
# stand before, formats). Every third format takes no part in training and serves to set the thresholds.
EXAMPLES = [
    (1, "write to|contact|mail|", [
        "?????.???? @ ????.com", "???? (at) ????? (dot) org", "?????[at]????[dot]net", "??????@?????",
        "????? (at) ???????.com", "??????.? [at] ????? [dot] org"]),
    (1, "call|tel|phone|mobile|fax||||", [
        "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "(###)###-####", "### ###-####"]),
    (1, "call|tel|phone|mobile|fax", ["0## #######", "0###/######", "0### ######", "0#### ######", "0## ### ## ##"]),
    (1, "account|ssn|passport|insurance|||", ["###-##-####"]),
    (1, "account|iban|passport|insurance", ["## #### #### #### ####", "##########", "############"]),
    (1, "account|iban|pay to|||", [
        "DE%################", "GB% !!!! #### #### #### ##", "FR% #### #### #### #### #### ###", "NL%!!!!##########",
        "ES% #### #### #### #### ####", "GB%!!!!##############"]),
    (1, "token =|api key:|secret:|password =|auth||||", [
        "~" * 40, "*" * 24, "~" * 32, "/" * 40, "*" * 36, "/" * 64, "??_****" + "*" * 30, "/" * 43 + "=",
        "/" * 86 + "==", "^" * 20, "~" * 64, "*" * 300, "*" * 20, "^" * 24, "/" * 200, "^" * 32]),
    (0, "version|order|page|item|invoice|part|room|on|from|", [
        "####-##-##", "##.##.####", "##/##/####", "#######", "######", "#.#.#####", "##########", "####-####",
        "### ### ###", "################", "#### #### #### ####", "####-##-## ##", "# ## # ### ## # ## ### # ##",
        "#### #### #### #### #### ####", "##-##-##-##-##", "###,###,###", "####/##/##", "####-#### ####-####",
        "###-#-##-######-#", "###-##-#####-##-#", "#-###-#####-#", "#-####-####-#", "###-#-#####-###-#"]),
    (0, "at|see|on|the|", ["??????? @ ##", "? @ ???", "@?????? @ ?????"]),
    (0, "commit|revision|merge|sha1|checksum|digest", ["~" * 40, "~" * 64, "~" * 32]),
    (0, "build|file|see|the|in|", [
        "????????-??????-##", "?????_??????_????_#", "????-????-????-####", "???????????????????#",
        "????/?????/??????_##", "/????/????????/????#/????", "????-##-??????-????????", "?????????/####/##/????-?????",
        "?????+??????+????????+##", "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "/???/????/????????/??????#", "????/???????/????_?#/??????", "/????/???/????##/???/?????",
        "?????-#/???/????/???????/??????/????"]),
]
FILLER = "the of and from with was this that other many people where in to for by on le la und der el los".split()


def compose(pattern: str, rng: random.Random) -> str:
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    both = letters + letters.upper() + digits
    pools = {"#": digits, "?": letters, "!": letters.upper(), "~": digits + "abcdef", "*": both,
             "^": letters.upper() + digits}
    if pattern.startswith("//"):
        pools["/"] = both + "/+"
    own = "".join(rng.choice(pools[c]) if c in pools else c for c in pattern)
    return next(t for t in (own.replace("%", f"{i:02}") for i in range(2, 99)) if passes_iban(t)) if "%" in own else own


def example_rows(calibrating: bool, n: int = 5000, seed: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and labels of the proposals in composed sentences, and the numbers of these sentences."""
    rng, x, y, sentences = random.Random(f"{seed} {calibrating}"), [], [], []
    for sentence in range(n):
        label, cues, formats = rng.choice(EXAMPLES)
        chosen = [f for i, f in enumerate(formats) if (i % 3 == 2) == calibrating]
        if not chosen:
            continue
        own = compose(rng.choice(chosen), rng)
        quote = rng.choice(["", "", '"'])
        words = [rng.choice(FILLER) for _ in range(rng.randint(0, 5))] + [rng.choice(cues.split("|"))]
        head = " ".join(w for w in words if w) + " " + quote
        text = head + own + quote + rng.choice([" ", ". ", ", "]) + rng.choice(FILLER)
        for span in proposals(text):
            overlap = min(span[2], len(head) + len(own)) - max(span[1], len(head))
            if overlap > 0:
                x.append(describe(text, span))
                y.append(float(label and overlap >= 0.97 * max(len(own), span[2] - span[1])))
                sentences.append(sentence)
    return np.array(x), np.array(y), np.array(sentences)


@dataclass
class SpanModel:
    trees: BoostedTrees
    thresholds: np.ndarray  # by learned kind

    def select(self, texts: list[str], strict: list[list[Span]]) -> list[list[Span]]:
        """Accepted proposals of each text: likeliest first, none over an accepted or strict span."""
        rows = [(i, s) for i, t in enumerate(texts) for s in dict.fromkeys(proposals(t))
                if not any(s[1] < b and a < s[2] for _, a, b in strict[i])]
        chosen: list[list[Span]] = [[] for _ in texts]
        if not rows:
            return chosen
        x = np.array([describe(texts[i], s) for i, s in rows])
        p = self.trees.probabilities(x)
        good = np.flatnonzero(p >= self.thresholds[x[:, 0].astype(int)])
        for k in good[np.argsort(-p[good], kind="stable")].tolist():
            i, span = rows[k]
            if not any(span[1] < b and a < span[2] for _, a, b in chosen[i]):
                chosen[i].append(span)
        return [sorted(c, key=lambda s: (KINDS.index(s[0]), s[1])) for c in chosen]


@lru_cache(maxsize=1)
def trained_model(min_precision: float = MIN_PRECISION) -> SpanModel:
    """Fit on two thirds of the formats; the others set the lowest threshold of each kind, from
    one half, at and above which ``min_precision`` of the accepted proposals are personal."""
    x, y, _ = example_rows(calibrating=False)
    trees = BoostedTrees(depth=4).fit(x, y)
    x, y, sentences = example_rows(calibrating=True)
    p, thresholds = trees.probabilities(x), np.ones(len(LEARNED_KINDS))
    # Only the likeliest of overlapping proposals can be accepted.
    order = np.lexsort((-p, sentences))
    best = order[np.unique(sentences[order], return_index=True)[1]]
    p, y, kinds = p[best], y[best], x[best, 0]
    for k in range(len(LEARNED_KINDS)):
        own = np.flatnonzero(kinds == k)
        own = own[np.argsort(-p[own], kind="stable")]
        precise = np.cumsum(y[own]) / np.arange(1, len(own) + 1) >= min_precision
        precise &= np.append(np.diff(p[own]) < 0, True)  # equal scores are accepted together
        if precise.any():
            thresholds[k] = max(0.5, p[own][np.flatnonzero(precise)[-1]])
    return SpanModel(trees, thresholds)


# ------------------------------------------------------------------------------- tables

def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join(out) + text[done:]


def _spans_of(texts: pa.Array, model: SpanModel) -> tuple[np.ndarray, list[str], list[list[Span]], list[list[Span]]]:
    """Rows that may hold personal data, their texts, strict spans and accepted proposals."""
    some = pc.fill_null(pc.match_substring_regex(texts, r"[0-9@]|\(at\)|\[at\]"), False)
    rows = np.flatnonzero(some.to_numpy(zero_copy_only=False))
    own = texts.take(pa.array(rows)).to_pylist()
    strict = [strict_spans(t) for t in own]
    return rows, own, strict, model.select(own, strict)


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every text; null is empty.

    ``spans`` lists ``kind:start:end`` by kind, then start, with the strict kinds first;
    ``base_sha256`` is the digest of the strict part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_model())
    nothing = hashlib.sha256(b"").hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            counts, digests, lists = np.zeros((4, n), np.int64), [nothing] * n, [""] * n
            rows, _, strict, more = _spans_of(batch.column("text"), shared.value)
            for i, base, extra in zip(rows.tolist(), strict, more):
                for kind, _, _ in base:
                    counts[STRICT_KINDS.index(kind), i] += 1
                digests[i] = hashlib.sha256(joined(base).encode()).hexdigest()
                lists[i] = joined(base + extra)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, counts), pa.array(digests),
                                              pa.array(lists)], names)

    names = ["key", *[f"n_{k}" for k in STRICT_KINDS], "base_sha256", "spans"]
    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "key long, " + ", ".join(f"n_{k} long" for k in STRICT_KINDS)
                        + ", base_sha256 string, spans string"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all found spans replaced in ``text``; other columns and null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(trained_model())
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            rows, own, strict, more = _spans_of(batch.column(place), shared.value)
            new = {i: redacted(t, a + b) for i, t, a, b in zip(rows.tolist(), own, strict, more) if a or b}
            if new:
                changed = np.zeros(batch.num_rows, bool)
                changed[list(new)] = True
                texts = pc.replace_with_mask(batch.column(place), pa.array(changed), pa.array(new.values(), pa.string()))
                batch = batch.set_column(place, batch.schema.field(place), texts)
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the standard kinds, and all spans."""
    return find(read_table(spark, data_dir, "documents")).withColumnRenamed("key", "doc_id")
