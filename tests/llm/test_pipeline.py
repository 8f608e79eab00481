"""The corpus pipeline on odd and empty tables; all documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    names = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in "lmnr"]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randint(30, 120))) + "." for _ in range(400)]
    toxic = [f"{t[::-1]} You filthy grolk, drop dead." for t in texts[:100]]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts + toxic)]
    rows += [(600, texts[40], "en", "s0", None), (601, None, None, None, None), (602, "", None, "s1", 0),
             (603, "Write to jo.doe@example.org " + texts[41], "en", "s1", 9), (604, "long " * 4_000, "en", "s2", 1),
             rows[50], (None, texts[42] + " more words", "en", "s1", 3)]
    labels = [(i, 1, int(i >= 400)) for i in range(500)]
    return rows, labels


def write(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_does_its_work(spark, corpus, tmp_path):
    rows, labels = corpus
    folder, kept = write(spark, tmp_path, rows, labels), {}
    docs = spark.createDataFrame(rows, DOCS)
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    ids = {name: [r["doc_id"] for r in found] for name, found in kept.items()}
    assert not any(i is not None and 400 <= i < 500 for i in ids["toxicity"]) and len(ids["toxicity"]) == len(rows) - 100
    assert 600 not in ids["near_duplicates"] and 40 in ids["near_duplicates"] and ids["near_duplicates"].count(50) == 1
    assert not {601, 602} <= set(ids["near_duplicates"])
    assert sorted(ids["personal_data"], key=str) == sorted(ids["near_duplicates"], key=str)
    assert not any("example.org" in (r["text"] or "") for r in kept["personal_data"])
    assert set(ids["source_mix"]) <= set(ids["personal_data"])
    packed = {}
    for r in kept["packing"]:
        packed.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in packed.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [])).count() == 0
