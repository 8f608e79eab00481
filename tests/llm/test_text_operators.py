"""Text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (mixing, near_duplicates, packing, personal_data, quality, quotations,
                        spot_signatures, token_files, tokenization, toxicity, web_archive)

ODD = [None, "", "  \n ", "one", "It's ODD. x1 2.5 <b>!!", "Ünïcode ﬁ é. naïve", "a b " * 3000]
SHAPE = "doc_id long, text string, lang string, source string, n_chars long, key long, node string, label int"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") * rng.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, null keys and columns with clashing names."""
    rng = random.Random(1)
    texts = ODD + [words(rng, rng.randint(1, 200)) for _ in range(60)]
    rows = [(i, t, None, f"s{i % 4}" if i % 5 else None, None, i, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:12] + [(None, "null key", *rows[0][2:]), (None, None, *rows[0][2:])], SHAPE)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < -1")


def reference_ids(texts):
    encoder = tokenization.encoder(tokenization.tokenizer_spec())
    return [e.ids for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    ids = token_files.token_ids(docs)
    token_files.write_tokens(ids, str(tmp_path / "files"))
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    want = Counter((r["doc_id"], *ids, 1) for r, ids in zip(docs.collect(), reference_ids([r["text"] for r in docs.collect()])))
    assert Counter((r["key"], *np.frombuffer(r["ids"], np.uint32).tolist()) for r in got) == want
    at, last = 0, -1
    for r in got:
        assert r["start"] == at and r["ids_crc32"] == zlib.crc32(r["ids"]) and (r["key"] is None or r["key"] >= last)
        at, last = at + r["n_tokens"], -1 if r["key"] is None else r["key"]
    token_files.write_tokens(token_files.token_ids(empty), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    free, short = token_files.code_lengths(counts), token_files.code_lengths(counts, 4)
    assert short.max() == 4 and free.max() > 4
    assert (2.0 ** -free).sum() == 1.0 and (2.0 ** -short).sum() <= 1.0
    assert (free * counts).sum() < (short * counts).sum()


def test_packing_covers_each_token_once(docs, empty):
    rows = packing.pack(packing.document_pieces(docs, window=64), window=64, group_pieces=50).toPandas()
    lengths = Counter((r["doc_id"], len(i) + 1) for r, i in zip(docs.collect(), reference_ids([r["text"] for r in docs.collect()])))
    assert rows["length"].sum() == sum((n * c for (_, n), c in lengths.items()))
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 64
    assert packing.pack(packing.document_pieces(empty)).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(3)
    lengths = np.array([rng.randint(1, 50) for _ in range(300)])
    window, offset = packing.best_fit_decreasing(lengths, 50)
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        room = min((r for r in rooms if r >= lengths[i]), default=50)
        assert offset[i] == 50 - room
        if room in rooms and offset[i]:
            rooms.remove(room)
        rooms.append(room - lengths[i])
    assert len(set(window.tolist())) == len(rooms)


def test_mixing_targets_and_copies(spark, docs, empty):
    mixed = mixing.mix(docs).toPandas()
    sizes = mixed.groupby("source", dropna=False)["size"].sum()
    names = sorted(n for n in sizes.index if isinstance(n, str)) + [None]
    own = {n: int(sizes[n]) if n else int(mixed[mixed["source"].isna()]["size"].sum()) for n in names}
    weight, target, left, free = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, {}, sum(own.values()), set(names)
    while True:
        level = left / sum(weight[n] for n in free)
        over = {n for n in free if level * weight[n] > 3 * own[n]}
        if not over:
            break
        target |= {n: 3 * own[n] for n in over}
        free, left = free - over, sum(own.values()) - sum(target.values()) - sum(3 * own[n] for n in over if n not in target)
    target |= {n: level * weight[n] for n in free}
    assert mixed["copies"].between(0, 3).all()
    for n in names:
        rows = mixed[mixed["source"] == n] if n else mixed[mixed["source"].isna()]
        assert rows["target"].iloc[0] == pytest.approx(target[n])
        assert abs((rows["size"] * rows["copies"]).sum() - target[n]) <= 2 * rows["size"].max()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert Counter(map(tuple, again[["doc_id", "copies"]].fillna(-1).values)) == Counter(
        map(tuple, mixed[["doc_id", "copies"]].fillna(-1).values))
    assert mixing.repeated(docs).count() == mixed["copies"].sum()
    assert mixing.repeated(empty).count() == 0


def test_quality_statistics_by_brute_force(docs):
    model = quality.QualityModel(np.zeros(2 * quality.BUCKETS, np.float32), 0.0, 1.0, 0.0)
    lines = docs.sparkSession.createDataFrame([(900, "a b\na b\n \n \na b c\n" + "x y z " * 9 + "#|"), (901, "p q r s t u v w " * 2)],
                                              "doc_id long, text string")
    table = docs.select("doc_id", "text").union(lines)
    got = Counter(tuple(r)[:6] for r in quality.judge(table, model).collect())
    want = Counter()
    for key, text in table.collect():
        own, seen, repeats = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeats += line in seen
                seen.add(line)
        runs = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        count = Counter(runs)
        covered = {j for i, r in enumerate(runs) if count[r] > 1 for j in range(i, i + 8)}
        want[key, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)] += 1
    assert got == want


def test_quality_depends_on_word_order(spark):
    rng, rows = random.Random(10), []
    vocab = list(dict.fromkeys(words(rng, 80).split()))
    for i in range(600):
        at = rng.randrange(len(vocab))
        text = (vocab[at:] + vocab[:at])[:40]
        if i % 2:
            rng.shuffle(text)
        rows.append((i, " ".join(text), 1 - i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table.where("doc_id < 400"), table.select("doc_id", "quality"))
    got = {r["key"]: r["kept"] for r in quality.judge(table.where("doc_id >= 400"), model).collect()}
    assert sum(kept == (i % 2 == 0) for i, kept in got.items()) > 190


def test_strict_personal_data_equals_plain_patterns():
    rng = random.Random(4)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice("a1.@ +-()%29") for _ in range(50))
        assert [s[1:] for s in personal_data.strict_spans(text) if s[0] == "email"] == [m.span() for m in pattern.finditer(text)]


def test_personal_data_is_found_and_redacted(spark, docs, empty):
    # Made-up contact data and a made-up credential.
    rows = [(1, 'mail ann@example.com now'), (2, 'card 4111 1111 1111 1111.'), (3, 'call +1 (202) 555-0100 or 10.0.0.1'),
            (4, 'token = "0123456789abcdef0123456789abcdef01234567" end'), (5, "version 2.10 of 2024-05-06"), (6, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert text == {1: "mail [EMAIL] now", 2: "card [CARD].", 3: "call [PHONE] or [IP]", 4: 'token = "[SECRET]" end',
                    5: rows[4][1], 6: None}
    assert personal_data.find(docs).count() == docs.count() and personal_data.redact(empty).count() == 0


def test_edit_distance_in_a_band():
    rng = random.Random(5)
    for _ in range(500):
        a, b = [[rng.choice("abc") for _ in range(rng.randint(1, 12))] for _ in range(2)]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        limit = rng.randint(0, 8)
        assert near_duplicates.banded_distance(near_duplicates.word_places(a), len(a), b, limit) == min(row[-1], limit + 1)


def test_edit_distance_of_long_texts():
    """Places of rare words are lists; two frequent words get a number each, and the distance works both ways."""
    rng = random.Random(10)
    for a in ([f"w{i}" for i in range(30_000)], [rng.choice("xy") for _ in range(30_000)]):
        b = a[:100] + ["new"] * 7 + a[100:20_000] + a[20_005:]
        there, back = ((near_duplicates.word_places(x), len(x), y) for x, y in ((a, b), (b, a)))
        found = near_duplicates.banded_distance(*there, 500)
        assert found == near_duplicates.banded_distance(*back, 500) and 7 <= found <= 12
        assert sum(x.bit_length() for x in there[0].values() if isinstance(x, int)) <= 1000 * len(a)


def test_sketches_find_scattered_edits():
    """At least nine in ten pairs at the accepted edit similarity share a sketch."""
    rng = random.Random(9)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(300)] for _ in range(300)]
    edited = [["new" if i in hit else w for i, w in enumerate(t)] for t in texts
              for hit in [set(rng.sample(range(300), round(300 * (1 - near_duplicates.SIMILARITY))))]]
    a, b = (near_duplicates.sketches(pa.array([" ".join(t) for t in side])) for side in (texts, edited))
    assert (a == b).any(axis=1).mean() >= 0.88


def test_near_duplicates_form_classes(spark, docs, empty):
    rng = random.Random(6)
    rows, group = [], {}
    for g in range(12):
        base = words(rng, 150).split()
        for c in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(c // 2):
                copy[rng.randrange(len(copy))] = "changed"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(copy)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["key"]: r["class_id"] for r in near_duplicates.duplicate_classes(table).collect()}
    assert got == {i: min(j for j in group if group[j] == g) for i, g in group.items()}
    assert near_duplicates.without_duplicates(table).count() == 12
    assert near_duplicates.duplicate_classes(docs).count() == docs.count()
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_texts_far_from_the_least_of_their_bucket_are_linked(spark, monkeypatch):
    """Made-up texts of one bucket: a chain in which only neighbours are alike, and some unlike all others."""
    rng = random.Random(8)
    chain = [[f"w{i}" for i in range(100)]]
    for k in range(1, 9):
        chain.append([f"new{k}\u2003{i}" if i // 5 == 2 * k else w for i, w in enumerate(chain[-1])])
    texts = [" ".join(t) for t in chain] + [words(rng, 100) for _ in range(8)]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "sketches", lambda texts: np.ones((len(texts), 1), np.uint64))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chained = [i for i, t in enumerate(texts) if "w0 " in t]
    want = {i: chained[0] if i in chained else i for i in range(len(texts))}
    for block, tries in ((1000, 8), (3, 1)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        monkeypatch.setattr(near_duplicates, "TRIES", tries)
        assert {r["key"]: r["class_id"] for r in near_duplicates.duplicate_classes(table).collect()} == want


def test_toxicity_on_held_out_labels(spark, docs, sf_medium):
    rng, rows = random.Random(7), []
    for i in range(600):
        parts = [words(rng, 8) + "." for _ in range(5)]
        if i % 4 == 0:
            parts[i % 5] = words(rng, 4) + " nasty " + words(rng, 3) + "."  # stands for an insult
        rows.append((i, " ".join(parts), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"), ~toxicity.held_out())
    seen = toxicity.score(table, model).where(toxicity.held_out()).collect()
    assert all(r["predicted"] == r["toxic"] for r in seen)
    for r in seen:
        if r["toxic"]:
            assert ["nasty" in r["text"][s["start"]:s["end"]] for s in r["toxic_sentences"]] == [True]
    assert toxicity.score(docs, model).count() == docs.count()


def test_spot_signatures(spark, docs):
    table = spark.createDataFrame([("The cat sat on the mat today", "the CAT sat, on the mat today!", None)], "a string, b string, c string")
    row = spot_signatures.fingerprint(table, {"x": "a", "y": "b", "z": "c"}, {"same": ("x", "y"), "other": ("x", "z")}).first()
    assert row["x"] == row["y"] != "" and row["z"] == "" and (row["same"], row["other"]) == (1.0, 0.0)
    prints = spot_signatures.fingerprint(docs, {"fingerprint": "text"}, keep=["doc_id"])
    sets = {p: {p[i:i + 8] for i in range(0, len(p), 8)} for (p,) in prints.select("fingerprint").collect() if p}
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.3 * len(sets[a] | sets[b])}
    assert {(r["a"], r["b"]) for r in spot_signatures.near_pairs(prints, 0.3).collect()} == want


def test_spot_signatures_survive_edits_of_common_words():
    rng = random.Random(8)

    def alike(a, b):
        return spot_signatures.likeness(*(spot_signatures.signatures(pa.array(x)) for x in (a, b)))

    for n, least in ((12, 0.1), (40, 0.5), (400, 0.9)):
        lists = [words(rng, n) for _ in range(200)]
        for at in (0, n // 2, n):
            edited = [" ".join(t.split()[:at] + ["the"] + t.split()[at:]) for t in lists]
            likeness = alike(lists, edited)
            assert likeness.mean() > least and (likeness > 0).mean() > 0.95, (n, at, likeness.mean())
    assert (np.diff(spot_signatures.signatures(pa.array(["menu the", "one", "the", "red blue green the"]))[1]) > 0).all()
    assert alike(["menu the"], [""])[0] == 0


def test_reply_threads(spark):
    # Made-up messages: 1 and 2 answer 0, 3 answers 2.
    rows = [(1, 0, "a", "Shall we meet?\nOn Monday?"), (1, 1, "b", "> Shall we meet?\n> On Monday?\nYes."),
            (1, 2, "c", "> On Monday?\nNo, later."), (1, 3, "a", "> > On Monday?\n> No, later.\nFine."), (1, 4, "d", "> unknown\nHm."),
            (2, 0, "a", None), (None, 0, "a", "alone")]
    got = {(r["conv_id"], r["turn"]): r for r in quotations.reply_threads(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [got[1, t]["reply_to"] for t in range(5)] == [None, 0, 0, 2, None]
    assert [got[1, t]["position"] for t in range(5)] == [1, 2, 3, 4, 1]
    assert got[1, 3]["text"] == "Fine." and got[1, 3]["quotes"] == [0, 2] and got[1, 3]["depth"] == 2
    assert got[2, 0]["text"] == "" and got[None, 0]["text"] == "alone"


def test_wrapped_quotes_with_answers_between_are_linked(spark):
    # Made-up messages: 2 and 3 quote parts of 0 with new line ends, 4 quotes what nobody wrote.
    first = ("The boat leaves at nine from\nthe old harbour, so be early.\n\nBring a warm coat and\nsomething to eat."
             "\n\nWho has the keys? We looked for them all over the house, e.g. in the kitchen.")
    rows = [(1, 0, "a", first), (1, 1, "b", "I come later."),
            (1, 2, "c", "> The boat leaves at\n> nine from the old\n> harbour, so be early.\nFine.\n> Bring a warm\n> coat and something\n> to eat.\nYes."),
            (1, 3, "d", "> We looked for them all\n> over the house, e.g. in\n> the kitchen.\nI have them."),
            (1, 4, "e", "> Take my car, e.g. in\n> the morning.\nNo.")]
    got = {r["turn"]: r for r in quotations.reply_threads(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [got[t]["reply_to"] for t in range(5)] == [None, None, 0, 0, None]
    assert got[2]["text"] == "Fine.\nYes."


def test_archive_derivatives(spark):
    page = b"HTTP/1.1 404 Not Found\r\nContent-Type: text/html\r\n\r\n<title>A &amp; B</title><p>One<b>two</b><script>x<y</script><p>3 &lt; 4"
    rows = [("<r1>", "http://a.example", "2024", "sha1:X", page), ("<r2>", None, None, None, None),
            ("<r3>", "http://b.example", "2024", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, content binary")
    got = {(r["refers_to"], r["type"]): r for r in web_archive.derivatives(table).collect()}
    text, meta = got["<r1>", "conversion"], got["<r1>", "metadata"]
    assert text["content"] == "A & B\nOnetwo\n3 < 4" and text["payload_digest"] == "sha1:X"
    assert meta["concurrent_to"] == text["record_id"] and "http-status: 404" in meta["content"]
    assert got["<r2>", "conversion"]["content"] == "" and ("<r3>", "conversion") not in got
    assert web_archive.warc_text(web_archive.derivatives(table)).where(F.col("record").startswith("WARC/1.0\r\n")).count() == 5
    records = {r["record_id"]: r["record"] for r in web_archive.warc_text(web_archive.derivatives(table)).collect()}
    for r in (text, meta):
        assert "\r\nWARC-Payload-Digest: sha1:X\r\n" in records[r["record_id"]].partition("\r\n\r\n")[0]
    assert "\r\nhttp-header-content-type: text/html\r\n" in records[meta["record_id"]].partition("\r\n\r\n")[2]


def test_titles_of_broken_pages():
    """Unclosed title tags, a megabyte of them here, are passed once."""
    assert web_archive.page_title("<p><TITLE lang=en> A &amp; b </title >x</title>") == " A &amp; b "
    assert web_archive.page_title("</title><title>" * 3) == ""
    assert web_archive.page_title("<title>" * 150_000) is None


def test_archived_bodies_are_read_without_their_codings():
    # Made-up pages, some of them broken on purpose.
    page = ("<title>Tea</title><a href='/x'>" + words(random.Random(9), 3000) + "</a>").encode()
    raw = zlib.compressobj(wbits=-15)
    coded = {"gzip": gzip.compress(page[:99]) + gzip.compress(page[99:]), "deflate": zlib.compress(page),
             "Deflate": raw.compress(page) + raw.flush(), "br": pa.compress(page, "brotli", asbytes=True),
             "zstd": pa.compress(page, "zstd", asbytes=True), "identity": page}

    def chunks(body):
        return b"".join(b"%X;a=b\r\n%s\r\n" % (len(c), c) for c in (body[:7], body[7:500], body[500:]) if c) + b"0\r\n\r\n"

    def read(body, content="", transfer=""):
        return web_archive.plain_body(body, {"content-encoding": content, "transfer-encoding": transfer})

    for name, body in coded.items():
        assert read(body, name) == read(chunks(body), name, "chunked") == read(page, name) == page, name
        assert read(chunks(body), "", f"{name}, chunked") == page
        cut = read(chunks(body)[:-len(body) // 3], name, "chunked")
        assert page.startswith(cut) and (len(cut) > len(page) // 3 or name == "zstd"), name  # that is one block
    assert read(zlib.compress(coded["gzip"]), "gzip, deflate") == page
    fault = bytearray(gzip.compress(page))
    fault[len(fault) // 2:] = b"\xff" * 50
    assert read(bytes(fault), "gzip")[:2000] == page[:2000]
    assert read(gzip.compress(page)[:12], "gzip") == b""
    assert read(b"5\r\nabcde\r\nno size", "", "chunked") == b"abcdeno size" and read(page, "", "chunked") == page

    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks(coded["gzip"])
    row = {"record_id": "<r>", "target_uri": None, "date": None, "payload_digest": None, "content": block}
    meta, text = web_archive.derivatives_of(row)
    assert "title: Tea" in meta["content"] and "outlink: /x" in meta["content"] and text["content"].startswith("Tea")
    assert text["payload_digest"] == web_archive.digest(chunks(coded["gzip"]))
