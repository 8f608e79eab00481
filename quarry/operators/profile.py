"""Profiling and descriptive statistics as aggregates.

Exact quantiles use the linear interpolation between order statistics (sample
quantile type 7): for n values and probability p, h = (n - 1) p and the result
is x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]) with 0-based ranks.
Values are numbered by a distributed row number within each group, and only
the two order statistics around each h are kept, so no group is gathered into
one task (``percentile`` would hold every distinct value of a group at once).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.common import broadcast_checked
from quarry.operators.ordering import row_number


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide to long: one row per (ids, column, value), nulls kept, values as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def quantiles(long_df: DataFrame, group_cols: Sequence[str], value: str,
              probs: dict[str, float]) -> DataFrame:
    """Exact type-7 quantiles of ``value`` per group; nulls are ignored.

    Returns one row per group with one column per entry of ``probs``.
    """
    groups = list(group_cols)
    vals = long_df.select(*groups, value).filter(F.col(value).isNotNull() & ~F.isnan(value))
    numbered = row_number(vals, [value], groups, "_q_r")
    sizes = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("_q_n"))
    # For each probability the 1-based ranks of the two order statistics needed.
    needed = sizes
    for key, p in probs.items():
        h = (F.col("_q_n") - 1) * F.lit(p)
        needed = needed.withColumn(f"_lo_{key}", F.floor(h) + 1).withColumn(
            f"_fr_{key}", h - F.floor(h))
    pos = numbered.join(broadcast_checked(needed), groups, "inner") if groups else \
        numbered.crossJoin(F.broadcast(needed))
    aggs = []
    for key in probs:
        lo = F.col(f"_lo_{key}")
        v_lo = F.max(F.when(F.col("_q_r") == lo, F.col(value)))
        v_hi = F.max(F.when(F.col("_q_r") == lo + 1, F.col(value)))
        frac = F.first(F.col(f"_fr_{key}"))
        aggs.append(F.when(frac == 0, v_lo).otherwise(v_lo + frac * (v_hi - v_lo)).alias(key))
    keep = F.lit(False)
    for key in probs:
        keep = keep | (F.col("_q_r") == F.col(f"_lo_{key}")) | (F.col("_q_r") == F.col(f"_lo_{key}") + 1)
    return pos.filter(keep).groupBy(*groups).agg(*aggs)


FIVE_NUMBERS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n, n_null, min, q1, median, mean, q3, max over non-null values."""
    long = to_long(df, columns)
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_null"),
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"))
    quarts = quantiles(long, ["column_name"], "value", FIVE_NUMBERS)
    return (basic.join(quarts, "column_name", "left")
            .select("column_name", "n", "n_null", "min", "q1", "median", "mean", "q3", "max"))


def frequency(df: DataFrame, col: str) -> DataFrame:
    """One row per value including null: n, percent of all rows, valid_percent of non-null rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("_all"),
                        F.sum(F.when(F.col(col).isNotNull(), F.col("n"))).alias("_valid"))
    return (counts.crossJoin(F.broadcast(totals))
            .select(col, "n", (F.col("n") / F.col("_all")).alias("percent"),
                    F.when(F.col(col).isNotNull(), F.col("n") / F.col("_valid")).alias("valid_percent")))


def histogram(df: DataFrame, value: str, width: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """Counts per bin [w k, w (k + 1)), and each bin's share of its group."""
    binned = df.filter(F.col(value).isNotNull()).withColumn(
        "bin_start", F.floor(F.col(value) / F.lit(width)) * F.lit(width))
    counts = binned.groupBy(*group_cols, "bin_start").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group_cols)
    return (counts.withColumn("bin_end", F.col("bin_start") + F.lit(width))
            .withColumn("share", F.col("n") / F.sum("n").over(w))
            .select(*group_cols, F.col("bin_start").cast("double").alias("bin_start"),
                    F.col("bin_end").cast("double").alias("bin_end"), "n", "share"))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of columns, in one aggregate."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.sum(F.when(both, 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(F.corr(F.when(both, F.col(a).cast("double")),
                           F.when(both, F.col(b).cast("double"))).alias(f"c{i}"))
    row = df.agg(*aggs).first()
    rows = []
    for i, (a, b) in enumerate(pairs):
        c = row[f"c{i}"]
        c = None if c is None or (isinstance(c, float) and math.isnan(c)) else c
        rows.append((a, b, int(row[f"n{i}"]), c))
        rows.append((b, a, int(row[f"n{i}"]), c))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, corr double")
