"""Small shared DataFrame steps: size-checked broadcast, de-duplication, trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default bound, in rows, for a side that may be broadcast.
BROADCAST_ROWS = 200_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the join shuffles.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are identical copies.

    ``dropDuplicates`` aggregates map-side first, so a key repeated many times is
    collapsed before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def trim_space(col: Column | str) -> Column:
    """Strip leading and trailing white space, including tabs and new lines."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def all_level_pairs(df: DataFrame, a: str, b: str, levels_a: DataFrame | None = None,
                    levels_b: DataFrame | None = None) -> DataFrame:
    """Count rows per (a, b) including level pairs that never occur (n = 0).

    The level lists are small, bounded by the number of categories, and the grid
    is their product.
    """
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    la = levels_a if levels_a is not None else df.select(a).distinct()
    lb = levels_b if levels_b is not None else df.select(b).distinct()
    grid = broadcast_checked(la).crossJoin(broadcast_checked(lb))
    return (grid.join(counts, [grid[a].eqNullSafe(counts[a]), grid[b].eqNullSafe(counts[b])], "left")
            .select(grid[a], grid[b], F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n")))
