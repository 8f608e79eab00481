"""Streams give the batch result whatever the order in which files arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from quarry.streaming import jobs


def test_scoring_resumes_with_the_same_filter(spark, sf_small, tmp_path):
    rows = spark.read.parquet(os.path.join(sf_small, "sms_messages.parquet"))
    target, out, state = (str(tmp_path / name) for name in ("sms_messages.parquet", "out", "state"))
    os.symlink(os.path.join(sf_small, "stop_words.parquet"), tmp_path / "stop_words.parquet")
    half = F.col("msg_id") % 2 == 0

    def score() -> dict:
        jobs.spam_stream_scoring(spark, str(tmp_path), out, state)
        scored = spark.read.parquet(out).collect()
        assert len({r["msg_id"] for r in scored}) == len(scored)
        return {r["msg_id"]: r["prob_spam"] for r in scored}

    rows.where(half).coalesce(2).write.parquet(target)
    first = score()
    # Later messages, among them copies of earlier ones, arrive after a stop.
    rows.where(~half).unionByName(rows.where(half).limit(20)).coalesce(1).write.mode("append").parquet(target)
    both = score()
    assert set(both) == {r[0] for r in rows.select("msg_id").distinct().collect()}
    assert {k: both[k] for k in first} == first
    assert len(os.listdir(f"{state}-filter")) == 1


def test_many_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    """Made-up receipts in ten files, each receipt delivered twice."""
    rows = spark.range(200).selectExpr("id % 100 AS basket_id", "'Milk, bread' AS items").repartition(10)
    rows.write.parquet(str(tmp_path / "grocery_baskets.parquet"))
    for size, batches in ((jobs.BATCH_BYTES, 1), (1, 10)):
        monkeypatch.setattr(jobs, "BATCH_BYTES", size)
        out = str(tmp_path / f"out-{size}")
        jobs.item_support_stream(spark, str(tmp_path), out, f"{out}-state")
        assert len([name for name in os.listdir(out) if name.startswith("batch=")]) == batches
        assert {tuple(r) for r in jobs.current_item_support(spark, out).collect()} == {("bread", 100, 1.0), ("milk", 100, 1.0)}
