"""Row numbering and ordered cuts without gathering rows into one task.

``Window.orderBy`` with no partition key runs in a single task, and a window
partitioned by a two-valued class puts half of the table in one task. Here the
rows are range-partitioned on the ordering, numbered locally, and shifted by
the counts of the partitions before them; only one row per (partition, group)
travels to a small offset table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Offset tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def row_number(df: DataFrame, order_cols: Sequence[str], partition_cols: Sequence[str] = (),
               name: str = "row_number", descending: Sequence[bool] | None = None) -> DataFrame:
    """Add a 1-based row number within ``partition_cols`` ordered by ``order_cols``.

    ``order_cols`` must give a total order within each group (end it with a key).
    """
    parts = list(partition_cols)
    desc = list(descending or [False] * len(order_cols))
    order = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first()
             for c, d in zip(order_cols, desc)]
    keys = [F.col(c).asc_nulls_first() for c in parts] + order
    ranged = df.repartitionByRange(_partitions(df), *keys).sortWithinPartitions(*keys)
    # A stable layout: both the offset table and the numbering read the same partitions.
    ranged = cut_lineage(ranged)
    tagged = (ranged.withColumn("_q_pid", F.spark_partition_id())
              .withColumn("_q_mid", F.monotonically_increasing_id()))
    stats = tagged.groupBy("_q_pid", *parts).agg(
        F.count(F.lit(1)).alias("_q_n"), F.min("_q_mid").alias("_q_first"))
    w = Window.partitionBy(*parts).orderBy("_q_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_q_off", F.coalesce(F.sum("_q_n").over(w), F.lit(0)))
    offsets = offsets.select(F.col("_q_pid").alias("_q_opid"), "_q_first", "_q_off",
                             *[F.col(c).alias(f"_q_g{i}") for i, c in enumerate(parts)])
    if stats.count() <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    cond = [F.col("_q_pid") == F.col("_q_opid")] + [
        F.col(c).eqNullSafe(F.col(f"_q_g{i}")) for i, c in enumerate(parts)]
    joined = tagged.join(offsets, cond, "inner")
    number = F.col("_q_off") + (F.col("_q_mid") - F.col("_q_first")) + F.lit(1)
    out_cols = [F.col(c) for c in df.columns] + [number.cast("long").alias(name)]
    return joined.select(*out_cols)


def ordered_split(df: DataFrame, order_cols: Sequence[str], fraction: float,
                  first: str = "train", rest: str = "test", name: str = "split",
                  partition_cols: Sequence[str] = (), numerator: int | None = None,
                  denominator: int | None = None) -> DataFrame:
    """Label the first ``floor(fraction * n)`` rows of each group ``first``, the rest ``rest``.

    With ``numerator`` and ``denominator`` the cut is ``floor(n * numerator / denominator)``
    in exact integer arithmetic.
    """
    numbered = row_number(df, order_cols, partition_cols, "_q_rn")
    sizes = df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_q_size"))
    if numerator is not None:
        cut = exact_cut(F.col("_q_size"), numerator, denominator)
    else:
        cut = F.floor(F.col("_q_size") * F.lit(fraction))
    sizes = sizes.withColumn("_q_cut", cut.cast("long"))
    if partition_cols:
        joined = numbered.join(F.broadcast(sizes) if _small(sizes) else sizes,
                               list(partition_cols), "inner")
    else:
        joined = numbered.crossJoin(F.broadcast(sizes))
    label = F.when(F.col("_q_rn") <= F.col("_q_cut"), F.lit(first)).otherwise(F.lit(rest))
    return joined.withColumn(name, label).drop("_q_rn", "_q_size", "_q_cut")


def _small(df: DataFrame, limit: int = BROADCAST_ROWS) -> bool:
    return df.count() <= limit


def exact_cut(n_col: Column, numerator: int, denominator: int) -> Column:
    """floor(n * numerator / denominator) computed in integers."""
    return F.call_function("div", n_col.cast("long") * F.lit(numerator), F.lit(denominator))


def prefix_sums(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                suffix: str = "_before") -> DataFrame:
    """Add, for each value column, the sum over all rows strictly before this row.

    ``order_cols`` must order the rows totally. Rows are range-partitioned on the
    order, each partition is summed locally in Arrow batches, and the totals of
    earlier partitions (one number per partition) are added as an offset.
    """
    import pandas as pd
    from pyspark.sql import types as T

    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(_partitions(df), *keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(ranged).withColumn("_q_pid", F.spark_partition_id())
    totals = ranged.groupBy("_q_pid").agg(
        *[F.sum(F.col(v).cast("double")).alias(v) for v in value_cols]).collect()
    running = {v: 0.0 for v in value_cols}
    offsets: dict[int, dict[str, float]] = {}
    for row in sorted(totals, key=lambda r: r["_q_pid"]):
        offsets[row["_q_pid"]] = dict(running)
        for v in value_cols:
            running[v] += row[v] or 0.0
    out_fields = [f for f in ranged.schema.fields if f.name != "_q_pid"] + [
        T.StructField(v + suffix, T.DoubleType(), False) for v in value_cols]
    names = [f.name for f in out_fields]

    def run(batches):
        carried: dict[str, float] | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carried is None:
                carried = dict(offsets.get(int(pdf["_q_pid"].iloc[0]),
                                           {v: 0.0 for v in value_cols}))
            for v in value_cols:
                vals = pdf[v].astype("float64").fillna(0.0)
                pdf[v + suffix] = vals.cumsum() - vals + carried[v]
                carried[v] += float(vals.sum())
            yield pd.DataFrame(pdf[names])

    return ranged.mapInPandas(run, T.StructType(out_fields))
