"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it.

    The large star moves a node's greater neighbours, the small star the others and the node
    itself. Least nodes come from a grouped minimum, so no neighbourhood is gathered.
    """
    if large:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("low"))
    joined = around.join(least, "a")
    moved = (joined.where("b > a") if large else joined).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b): the least node ``b`` of the component of every other node ``a`` in links (a, b).

    Alternates large and small stars until nothing changes, in a number of rounds that grows
    with the logarithm of the longest path.
    """
    links, last = cut_lineage(links.where("a != b").distinct()), None
    while True:
        links = cut_lineage(_star(_star(links, True), False))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            return links
        last = state
