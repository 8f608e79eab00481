"""A fitted tree in the open: the leaf of each row, its nodes as a table, its leaves as rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.models.ensembles import Tree
from quarry.models.tuning import Binning


def with_leaf(df: DataFrame, tree: Tree, binning: Binning, value: str = "value") -> DataFrame:
    """Add ``leaf``, the node that each row ends in, and that node's ``value``."""
    given = df.sparkSession.sparkContext.broadcast((tree, binning))
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, bins = given.value
        for batch in batches:
            leaf = fitted.leaf(bins.codes(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32)),
                                              pa.array(fitted.value[leaf])], [*columns, "leaf", value])

    shape = df.select("*", F.lit(0).alias("leaf"), F.lit(0.0).alias(value)).schema
    return df.mapInArrow(run, shape)


def _number(x: float) -> str:
    """The shortest text that reads back as exactly ``x``."""
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def _known(name: str, allowed: int, binning: Binning) -> list[str]:
    """Tests that a known value meets exactly if its bin is one of the set ``allowed``."""
    if name in binning.levels:
        levels = [v for i, v in enumerate(binning.levels[name]) if allowed >> (i + 1) & 1]
        return [f"{name} = {levels[0]}"] if len(levels) == 1 else [f"{name} in {{{','.join(levels)}}}"]
    cuts = binning.cuts[name]
    inside = [i for i in range(1, len(cuts) + 2) if allowed >> i & 1]
    tests = []
    if inside and inside[0] > 1:
        tests.append(f"{name} > {_number(cuts[inside[0] - 2])}")
    if inside and inside[-1] <= len(cuts):
        tests.append(f"{name} <= {_number(cuts[inside[-1] - 1])}")
    # All known values: the least one is the first cut.
    return tests or [f"{name} > {_number(cuts[0] - 1)}"]


def paths(tree: Tree, binning: Binning) -> dict[int, dict[str, int]]:
    """For each node within reach, the set of bins that its tests allow, by column."""
    found, every = {0: {}}, (1 << 64) - 1
    for node in range(len(tree.feature)):
        if node in found and tree.feature[node] >= 0:
            name, left = binning.names[tree.feature[node]], int(tree.left[node])
            for child, side in ((int(tree.child[node]), left), (int(tree.child[node]) + 1, every & ~left)):
                found[child] = {**found[node], name: found[node].get(name, every) & side}
    return found


def leaf_tests(sets: dict[str, int], binning: Binning) -> list[str]:
    """The tests that rows without missing values meet."""
    return [test for name, allowed in sets.items() for test in _known(name, allowed, binning)]


def node_table(df: DataFrame, tree: Tree, binning: Binning) -> DataFrame:
    """(node_id, parent, is_leaf, split, n, value): ``split`` leads to the first child.

    Missing values go where ``missing_first`` says.
    """
    rows, parent = [], {0: None}
    for node in sorted(paths(tree, binning)):
        inner, split = bool(tree.feature[node] >= 0), None
        if inner:
            parent.update({int(tree.child[node]): node, int(tree.child[node]) + 1: node})
            split = " and ".join(_known(binning.names[tree.feature[node]], int(tree.left[node]), binning))
        rows.append((node, parent[node], not inner, split, bool(tree.left[node] & np.uint64(1)) if inner else None,
                     float(tree.size[node]), float(tree.value[node])))
    return df.sparkSession.createDataFrame(
        rows, "node_id int, parent int, is_leaf boolean, split string, missing_first boolean, n double, value double")


def leaf_rules(df: DataFrame, tree: Tree, binning: Binning, *counts: Column) -> list[tuple[float, list[str], tuple]]:
    """(value, conditions, counts) of each rule, counted over all rows of ``df``.

    A missing value meets only "column is null". A leaf that holds both missing and known values
    of a column gives one rule for each combination found.
    """
    tested = {leaf: sets for leaf, sets in paths(tree, binning).items() if tree.feature[leaf] < 0}
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in binning.names]))
    used = F.create_map(*[x for leaf, sets in tested.items()
                          for x in (F.lit(leaf), F.array(*map(F.lit, sets)).cast("array<string>"))])
    groups = (with_leaf(df, tree, binning).groupBy("leaf", F.array_intersect(missing, used[F.col("leaf")]).alias("nulls"))
              .agg(*counts).orderBy("leaf", "nulls").collect())
    return [(float(tree.value[g["leaf"]]),
             [test for name, allowed in tested[g["leaf"]].items()
              for test in ([f"{name} is null"] if name in g["nulls"] else _known(name, allowed, binning))],
             tuple(g)[2:]) for g in groups]
