"""Seeded splits, folds, samples and class rebalancing.

Every random choice is a hash of (seed, key), so results do not depend on how
the input is partitioned. Exact sizes come from distributed row numbers over
the hashed order; nothing is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.keys import uniform
from quarry.operators.common import broadcast_checked
from quarry.operators.ordering import exact_cut, row_number


def random_order(df: DataFrame, key: str, seed: int, partition_cols: Sequence[str] = (),
                 name: str = "_rank") -> DataFrame:
    """Number rows 1.. in a seeded random order (hash, then key), within groups."""
    hashed = df.withColumn("_q_u", uniform(seed, key))
    return row_number(hashed, ["_q_u", key], partition_cols, name).drop("_q_u")


def _with_sizes(numbered: DataFrame, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    sizes = df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_q_size"))
    if partition_cols:
        return numbered.join(broadcast_checked(sizes), list(partition_cols))
    return numbered.crossJoin(F.broadcast(sizes))


def exact_parts(df: DataFrame, key: str, seed: int, cuts: Sequence[tuple[str, int, int]],
                last: str, name: str = "part", partition_cols: Sequence[str] = ()) -> DataFrame:
    """Cut a seeded random order into parts of exact size.

    ``cuts`` lists (label, numerator, denominator): rows with rank up to
    floor(n * numerator / denominator) get the first label not yet passed, and
    the remaining rows get ``last``.
    """
    numbered = _with_sizes(random_order(df, key, seed, partition_cols), df, partition_cols)
    label = F.lit(last)
    for lab, num, den in reversed(list(cuts)):
        label = F.when(F.col("_rank") <= exact_cut(F.col("_q_size"), num, den), F.lit(lab)).otherwise(label)
    return numbered.withColumn(name, label).drop("_rank", "_q_size")


def stratified_folds(df: DataFrame, key: str, strata: str, k: int, seed: int,
                     name: str = "fold") -> DataFrame:
    """Deal each stratum's seeded random order to folds 1..k in turn."""
    numbered = random_order(df, key, seed, [strata])
    return numbered.withColumn(name, (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_rank")


def folds(df: DataFrame, key: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """Folds 1..k of near-equal size (sizes differ by at most one)."""
    numbered = random_order(df, key, seed)
    return numbered.withColumn(name, (((F.col("_rank") - 1) % k) + 1).cast("int")).drop("_rank")


def bernoulli_split(df: DataFrame, key: str, seed: int, p: float, first: str = "train",
                    rest: str = "test", name: str = "split") -> DataFrame:
    """Each row goes to ``first`` with probability ``p``, independently; no shuffle."""
    return df.withColumn(name, F.when(uniform(seed, key) < F.lit(p), F.lit(first)).otherwise(F.lit(rest)))


def bootstrap_counts(df: DataFrame, key: str, replicates: int, seed: int) -> DataFrame:
    """(replicate, key, times): n draws with replacement per replicate.

    The rows are numbered 1..n; draw j of replicate r picks row
    floor(u(seed, r, j) * n) + 1. The draws are generated in parallel by
    ``spark.range`` and counted per (replicate, row) with a map-side combine,
    so per replicate ``times`` sums to n exactly.
    """
    spark = df.sparkSession
    numbered = row_number(df.select(key), [key], name="_q_row")
    n = df.count()
    draws = (spark.range(0, n * replicates)
             .select((F.col("id") / F.lit(n)).cast("long").alias("_r"),
                     (F.col("id") % F.lit(n)).alias("_j")))
    draws = draws.select(
        (F.col("_r") + 1).cast("int").alias("replicate"),
        (F.floor(uniform(seed, F.col("_r"), F.col("_j")) * F.lit(n)) + 1).cast("long").alias("_q_row"))
    counts = draws.groupBy("replicate", "_q_row").agg(F.count(F.lit(1)).cast("int").alias("times"))
    return counts.join(numbered, "_q_row").select("replicate", key, "times")


def downsample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Keep, in each class, the smallest-class count of rows by seeded random order."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    smallest = sizes.agg(F.min("_c")).first()[0]
    numbered = random_order(df, key, seed, [label])
    return numbered.filter(F.col("_rank") <= F.lit(smallest)).drop("_rank")


def upsample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Every row once (copy 0) plus random extra copies so each class reaches the largest count.

    Extra draw j of class c picks the class's row floor(u(seed, c, j) * m_c) + 1;
    repeated picks of one row become copies 1, 2, ...
    """
    spark = df.sparkSession
    sizes = {r[label]: r["_c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("_c")).collect()}
    largest = max(sizes.values())
    numbered = random_order(df, key, seed, [label])
    originals = numbered.select(*df.columns, F.lit(0).alias("copy"))
    extras = None
    for cls, m in sizes.items():
        need = largest - m
        if need <= 0:
            continue
        draws = spark.range(0, need).select(
            F.lit(cls).alias(label),
            (F.floor(uniform(seed, F.lit(str(cls)), F.col("id")) * F.lit(m)) + 1).cast("long").alias("_rank"),
            F.col("id").alias("_draw"))
        extras = draws if extras is None else extras.unionByName(draws)
    if extras is None:
        return originals
    copies = row_number(extras, ["_draw"], [label, "_rank"], "copy")
    picked = numbered.join(copies.select(label, "_rank", "copy"), [label, "_rank"])
    return originals.unionByName(picked.select(*df.columns, F.col("copy").cast("int").alias("copy")))
