"""Reply structure from quoted text.

Messages quote what they answer in lines that begin with ">", and quotes within quotes with
more of them. Each quoted line, paragraph and longer sentence, and all that a message quotes at
one level, is normalised and hashed, and the latest earlier message of the same conversation with
that text is its source. Paragraphs and sentences are found again where a mail program has
wrapped the quoted lines anew, also if only some of them are quoted, with answers in between.
The source of most text at the lowest level is the message replied to. Following replies
upwards gives threads, which are returned in reply order without any quotes.

All steps are DataFrame functions. Sources are found with a running window over (conversation,
hash), which reads every passage once; a line that recurs in many messages makes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

MARKS = r"^((?:\s{0,3}>)+)"

SENTENCE_END = r"[.!?…]+[^\p{L}\p{N}]+|[。！？]+"
SENTENCE = 20  # characters from which a sentence is told apart from phrases such as "e.g."


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _lines(text: Column) -> Column:
    """Array of (level, body, norm) for each line; the level counts its quote marks."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 1)
        level = F.length(F.regexp_replace(marks, "[^>]", ""))
        body = F.when(level > 0, F.regexp_replace(line, MARKS + r"\s?", "")).otherwise(line)
        return F.struct(level.alias("level"), body.alias("body"), _normal(body).alias("norm"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parse)


def _paragraphs(lines: Column) -> Column:
    """Array of arrays: neighbouring lines of one level, without those that have no letters."""
    def opens(at: Column) -> Column:
        line, last = F.get(lines, at - 1), F.get(lines, at - 2)
        return (line["norm"] != "") & ((at == 1) | (line["level"] != last["level"]) | (last["norm"] == ""))

    def closes(at: Column) -> Column:
        line, then = F.get(lines, at - 1), F.get(lines, at)
        return (line["norm"] != "") & ((at == F.size(lines)) | (line["level"] != then["level"]) | (then["norm"] == ""))

    places = F.sequence(F.lit(1), F.size(lines))
    return F.zip_with(F.filter(places, opens), F.filter(places, closes), lambda a, b: F.slice(lines, a, b - a + 1))


def _passages(lines: Column) -> Column:
    """Array of (level, hash, size): lines with letters, paragraphs, sentences, and each level's lines as one."""
    def parts(block: Column) -> Column:
        sentences = F.split(F.array_join(F.transform(block, lambda x: x["body"]), " "), SENTENCE_END)
        norms = F.concat(F.array(F.array_join(F.transform(block, lambda x: x["norm"]), " ")),
                         F.filter(F.transform(sentences, _normal), lambda x: F.length(x) >= SENTENCE))
        return F.transform(norms, lambda x: F.struct(F.get(block, F.lit(0))["level"].alias("level"), x.alias("norm")))

    real = F.filter(lines, lambda x: x["norm"] != "")
    levels = F.array_distinct(F.transform(real, lambda x: x["level"]))
    whole = F.transform(levels, lambda level: F.struct(level.alias("level"), F.array_join(F.transform(
        F.filter(real, lambda x: x["level"] == level), lambda x: x["norm"]), " ").alias("norm")))
    single = F.transform(real, lambda x: F.struct(x["level"].alias("level"), x["norm"].alias("norm")))
    blocks = F.flatten(F.transform(_paragraphs(lines), parts))
    return F.transform(F.array_distinct(F.concat(single, whole, blocks)), lambda x: F.struct(
        x["level"].alias("level"), F.xxhash64(x["norm"]).alias("hash"), F.length(x["norm"]).alias("size")))


def quoted_sources(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, source, size): earlier messages that a message quotes, by level.

    ``size`` counts the characters found there. Quotes of unknown text give no row.
    """
    items = (messages.select("conv_id", "turn", F.explode(_passages(F.col("_lines"))).alias("p"))
             .select("conv_id", "turn", "p.*").distinct())
    # Quotes sort before originals of the same turn: a message is not its own source.
    order = (Window.partitionBy("conv_id", "hash").orderBy("turn", (F.col("level") == 0).asc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = items.withColumn("source", F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(order))
    return (found.where("level > 0 and source is not null").groupBy("conv_id", "turn", "level", "source")
            .agg(F.sum("size").alias("size")))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) with their place in a thread, quotes removed.

    Adds ``reply_to`` (the turn answered, null if none is quoted), ``thread`` (the turn of the
    thread's first message), ``depth`` (replies above it), ``position`` (1-based, a message after
    the one it answers) and ``quotes`` (the earlier turns quoted). Rows with a null conv_id or
    turn are threads of their own; rows that share both share their links. Null text is empty.
    """
    rows = cut_lineage(messages.select("conv_id", "turn", "role", _lines(F.col("text")).alias("_lines")))
    links = cut_lineage(quoted_sources(rows.where("conv_id is not null and turn is not null")))
    chosen = links.groupBy("conv_id", "turn").agg(
        F.max(F.struct(-F.col("level"), "size", "source"))["source"].alias("reply_to"),
        F.array_sort(F.collect_set("source")).alias("quotes"))
    nodes = rows.select("conv_id", "turn").where("conv_id is not null and turn is not null").distinct()
    above = cut_lineage(nodes.join(chosen, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "reply_to", "quotes", F.coalesce("reply_to", "turn").alias("thread"),
        F.col("reply_to").isNotNull().cast("long").alias("depth"), F.col("reply_to").isNull().alias("_done")))
    # Each round doubles the distance looked upwards, for messages that have not met their root.
    while not above.where("not _done").isEmpty():
        up = above.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_next"),
                          F.col("depth").alias("_more"), F.col("_done").alias("_end"))
        moved = above.where("not _done").drop("_done").join(up, ["conv_id", "thread"]).select(
            "conv_id", "turn", "reply_to", "quotes", F.col("_next").alias("thread"),
            (F.col("depth") + F.col("_more")).alias("depth"), F.col("_end").alias("_done"))
        above = cut_lineage(above.where("_done").unionByName(moved))
    above = above.drop("_done")
    text = F.trim(F.array_join(F.transform(F.filter("_lines", lambda x: x["level"] == 0), lambda x: x["body"]), "\n"))
    placed = rows.select("conv_id", "turn", "role", text.alias("text")).join(above, ["conv_id", "turn"], "left")
    order = Window.partitionBy("conv_id", "thread", "turn_missing").orderBy("depth", "turn", "role", F.xxhash64("text"))
    return (placed.withColumn("turn_missing", F.when(F.col("thread").isNull(), F.monotonically_increasing_id()))
            .withColumn("position", F.row_number().over(order))
            .select("conv_id", "thread", "position", "turn", "reply_to", F.coalesce("depth", F.lit(0)).alias("depth"),
                    "role", "text", F.coalesce("quotes", F.array().cast("array<long>")).alias("quotes")))
