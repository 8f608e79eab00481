"""Streaming jobs: item supports kept current as receipts arrive, and spam scoring of arriving messages.

Both read their table as a file stream and de-duplicate by key. Files may come in any order of
arrival time, so there is no watermark that would drop late rows; the state holds one entry per key,
on disk rather than in memory. A micro-batch takes files up to ``BATCH_BYTES``, so many small files do not
make many batches.
Each micro-batch is written by ``foreachBatch`` to its own folder named by the
batch id, replacing what a re-run of that batch wrote before, so a restart from
the checkpoint neither loses nor duplicates output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import letter_tokens, split_items
from quarry.models.naive_bayes import BernoulliNaiveBayesModel
from quarry.session import is_folder, scratch_path, written_once
from quarry.sources.tables import SCHEMAS, table_path

BATCH_BYTES = 1 << 30
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    folder = is_folder(spark, path)
    source, pattern = (path, None) if folder else os.path.split(path)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def _run(query_df: DataFrame, sink, checkpoint: str) -> None:
    conf = query_df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        query = (query_df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def item_support_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> None:
    """Maintain per-batch item and basket counts under ``out_dir``; restartable from ``checkpoint``."""
    receipts = (_stream(spark, data_dir, "grocery_baskets")
                .dropDuplicates(["basket_id"]))
    baskets = receipts.select("basket_id", split_items("items").alias("items"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Each basket also counts once under no item, which gives the number of baskets.
        entries = F.explode(F.concat("items", F.array(F.lit(None).cast("string"))))
        (batch.select(entries.alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))

    _run(baskets, sink, checkpoint)


def current_item_support(spark: SparkSession, out_dir: str) -> DataFrame:
    """Item supports from everything the stream has written so far."""
    parts = spark.read.schema("item string, baskets bigint, batch long").parquet(out_dir)
    totals = parts.groupBy("item").agg(F.sum("baskets").alias("baskets"))
    n = totals.filter(F.col("item").isNull()).select(F.col("baskets").alias("_N"))
    return (totals.filter(F.col("item").isNotNull()).crossJoin(F.broadcast(n))
            .select("item", F.col("baskets").cast("long").alias("baskets"),
                    (F.col("baskets") / F.col("_N")).alias("support")))


def grocery_item_support_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "item-support-stream")
    item_support_stream(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    return current_item_support(spark, f"{base}/out")


def spam_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> None:
    """Fit the spam filter once, then score each arriving message exactly once.

    The filter is kept beside ``checkpoint``, so a restart goes on with the same one.
    """
    from quarry.plans import sms

    saved = written_once(lambda: sms.fit_spam_filter(sms.spam_data(spark, data_dir), 1.0).table(), spark,
                         f"{checkpoint}-filter")
    model = BernoulliNaiveBayesModel.from_table(saved, "spam", "ham")
    messages = (_stream(spark, data_dir, "sms_messages")
                .dropDuplicates(["msg_id"])
                .select("msg_id", "received_at", "text"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = model.score_words(batch, F.array_distinct(letter_tokens("text")), ["msg_id", "received_at"], "prob_spam")
        (scored.select("msg_id", "received_at",
                       F.when(F.col("prob_spam") > 0.5, "spam").otherwise("ham").alias("predicted"),
                       "prob_spam")
         .write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}"))

    _run(messages, sink, checkpoint)


def sms_spam_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "spam-stream")
    spam_stream_scoring(spark, data_dir, f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema("msg_id bigint, received_at timestamp, predicted string, prob_spam double, "
                             "batch long").parquet(f"{base}/out").drop("batch")
