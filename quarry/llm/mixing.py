"""Mixing sources to target weights by systematic sampling.

Every source gets a target size, and every document an expected number of copies: its
source's target over its source's size. The expected copies are summed up along the
source's documents, shifted by one random offset, and a document is emitted once for each
whole number that the running sum crosses. Documents are lined up by size, so that
neighbours stand for each other and the words taken come near the target.

Running sums are kept in whole millionths of a copy. They do not depend on how rows are
partitioned, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.keys import uniform
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

MAX_REPEATS = 3
UNIT = 1_000_000
SEED = 17
# Weights of the sources in code point order, repeating.
CYCLE = (5.0, 2.0, 1.0)


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), one per source.

    The total size is shared out by weight. A target stops at ``max_repeats`` times its
    source's size, and the excess is shared out again among the others by weight. So all
    targets below their limit are one common level times their weight; sources reach their
    limit in the order of limit over weight, and running sums in this order give the level.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source that stays below its limit sets the level of all that follow.
    below = F.when(level * F.col("weight") < limit, level)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("_level", below)
            .withColumn("_level", F.first("_level", ignorenulls=True).over(whole))
            .withColumn("target", F.least(limit, F.coalesce(F.col("_level") * F.col("weight"), limit)))
            .drop("_level"))


def copies(docs: DataFrame, expected: str, strata: str, order: list[str], name: str = "copies",
           seed: int = SEED) -> DataFrame:
    """Add how often systematic sampling emits each row.

    ``expected`` is the row's expected copies, ``strata`` the group with its own running sum
    (null is a group), ``order`` the order in it. Rows that tie in ``order`` are interchangeable.
    A large group is spread over many tasks: rows are range-partitioned, summed up within
    partitions, and shifted by the totals of the partitions before.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in (strata, *order)]
    units = F.round(F.coalesce(F.col(expected), F.lit(0.0)) * UNIT).cast("long")
    # The sums are taken in a second pass over a layout that must not change.
    rows = cut_lineage(docs.withColumn("_units", units).repartitionByRange(parts, *keys)
                       .withColumn("_part", F.spark_partition_id()))
    same = F.coalesce(F.col(strata).cast("string"), F.lit("")), F.col(strata).isNull()
    rows = rows.withColumns({"_name": same[0], "_null": same[1]})
    group = ["_name", "_null"]
    totals = rows.groupBy(*group, "_part").agg(F.sum("_units").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*group, "_part").orderBy(*keys[1:])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shift = F.floor(uniform(seed, "_name", "_null") * UNIT)
    end = F.col("_before") + F.sum("_units").over(within) + shift
    crossed = F.floor(end / UNIT) - F.floor((end - F.col("_units")) / UNIT)
    return (rows.join(offsets, [*group, "_part"]).withColumn(name, crossed.cast("long"))
            .drop("_units", "_part", "_before", *group))


def mix(docs: DataFrame, text: str = "text", source: str = "source", keys: tuple[str, ...] = ("doc_id",),
        weights: tuple[float, ...] = CYCLE, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """(*keys, source, size, source_size, target, copies) of every document, texts left out.

    A null text has size 0; null is a source of its own and comes last. A source without any
    words has target 0. No document is emitted more than ``max_repeats`` times.
    """
    sized = docs.select(*keys, F.col(source).alias("source"), word_count(text).alias("size"))
    sized = cut_lineage(sized)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sizes = sizes.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))
    targets = source_targets(sizes, max_repeats).withColumnRenamed("source", "_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    return copies(joined, "_expected", "source", ["size", *keys], seed=seed).drop("_expected", "_source", "weight")


def repeated(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix` takes them, with all columns.

    Copies that fall to rows with equal key, text and source are spread evenly over them.
    """
    marked = docs.withColumns({"_key": F.col(key), "_digest": F.md5(F.coalesce(text, F.lit(""))),
                               "_name": F.col(source)})
    taken = (mix(marked, text, source, ("_key", "_digest")).groupBy("_key", "_digest", "source")
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum("copies").alias("_total")).where("_total > 0")
             .select(F.col("_key").alias("_k"), F.col("_digest").alias("_d"), F.col("source").alias("_s"),
                     "_rows", "_total"))
    same = ((F.col("_digest") == F.col("_d")) & F.col("_key").eqNullSafe(F.col("_k"))
            & F.col("_name").eqNullSafe(F.col("_s")))
    place = F.row_number().over(Window.partitionBy("_digest", "_key", "_name").orderBy("_key"))
    share = F.floor(F.col("_total") * place / F.col("_rows")) - F.floor(F.col("_total") * (place - 1) / F.col("_rows"))
    return (marked.join(taken, same).withColumn("_copies", share.cast("int"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources to their target weights takes from each document."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")
