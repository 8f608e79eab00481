"""A single tree grown over all rows of a table, from histograms that Spark adds up.

Each level of the tree takes one pass. Tasks place their rows in the open nodes and count them by feature
and bin; only these counts, added up over all tasks, reach the driver, which picks the splits. A node
is left closed if no tree below it could survive pruning, so the number of open nodes, and with it the
size of the counts, depends on the pruning and not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.models.ensembles import BINS, Tree, best_splits, information, prune_classes, prune_numbers, squares
from quarry.models.tuning import Binning
from quarry.session import cut_lineage

SUMS = ["label", "weight", "square"]  # of each cell: labels, rows, squared labels


def _coded(df: DataFrame, binning: Binning, label: Column) -> DataFrame:
    """(codes, label): one byte for the bin of each column; a null label counts as 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = binning.codes(batch)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()),
                                              batch.column("_label")], ["codes", "label"])

    rows = df.select(*binning.names, F.coalesce(label.cast("double"), F.lit(0.0)).alias("_label"))
    return cut_lineage(rows.mapInArrow(run, "codes binary, label double"))


def _histograms(rows: DataFrame, tree: Tree, nodes: np.ndarray, columns: int) -> np.ndarray:
    """Sums by (kind, open node, column, bin) over all rows."""
    given = rows.sparkSession.sparkContext.broadcast((tree, nodes))
    cells = len(nodes) * columns * BINS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, open_ = given.value
        slot = np.full(len(fitted.feature), -1)
        slot[open_] = np.arange(len(open_))
        total = np.zeros((len(SUMS), cells))
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, columns)
            here = slot[fitted.leaf(codes)]
            codes, y, here = codes[here >= 0], batch.column("label").to_numpy()[here >= 0], here[here >= 0]
            cell = ((here[:, None] * columns + np.arange(columns)) * BINS + codes).ravel()
            for sums, values in zip(total, (y, np.ones(len(y)), y * y)):
                sums += np.bincount(cell, np.repeat(values, columns), cells)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(sums[used]) for sums in total], ["cell", *SUMS])

    found = (rows.mapInArrow(run, "cell long, " + ", ".join(f"{s} double" for s in SUMS))
             .groupBy("cell").agg(*[F.sum(s).alias(s) for s in SUMS]).toArrow())  # at most ``cells`` rows
    out = np.zeros((len(SUMS), cells))
    for sums, name in zip(out, SUMS):
        sums[found["cell"].to_numpy()] = found[name].to_numpy()
    return out.reshape(len(SUMS), len(nodes), columns, BINS)


def _grow(df: DataFrame, binning: Binning, label: Column, worth: Callable, cost: Callable, complexity: float,
          min_split: int, min_leaf: int) -> tuple[Tree, float]:
    """The tree before pruning, and the sum of the squared labels."""
    rows, columns = _coded(df, binning, label), len(binning.names)
    feature, left, child = np.array([-1]), np.zeros(1, np.uint64), np.zeros(1, np.int64)
    sums, open_, price = np.zeros((len(SUMS), 1)), np.array([0]), None

    def tree() -> Tree:
        return Tree(feature, left, child, sums[0], sums[1], sums[1], sums[0] / np.maximum(sums[1], 1e-12))

    while len(open_):
        hist = _histograms(rows, tree(), open_, columns)
        if price is None:
            sums = hist[:, :, 0].sum(axis=2)
            price = complexity * float(cost(*sums)[0])
        gain, column, goes_left = best_splits([hist[0], hist[1], hist[1]], binning.categorical, worth, min_leaf)
        split = np.flatnonzero(gain > 1e-9)
        first = len(feature) + 2 * np.arange(len(split))
        feature[open_[split]], left[open_[split]], child[open_[split]] = column[split], goes_left[split], first
        chosen = hist[:, split, column[split]]
        inside = (goes_left[split, None] >> np.arange(BINS, dtype=np.uint64)) & np.uint64(1) == 1
        parts = np.stack([np.where(inside, chosen, 0).sum(2), np.where(inside, 0, chosen).sum(2)], axis=2)
        new = parts.reshape(len(SUMS), -1)
        open_ = len(feature) + np.flatnonzero((new[1] >= max(min_split, 2 * min_leaf)) & (cost(*new) > price))
        feature, left = np.append(feature, np.full(new.shape[1], -1)), np.append(left, np.zeros(new.shape[1], np.uint64))
        child, sums = np.append(child, np.zeros(new.shape[1], np.int64)), np.concatenate([sums, new], axis=1)
    return tree(), float(sums[2, 0])


def classification_tree(df: DataFrame, binning: Binning, positive: Column, complexity: float, min_split: int = 2,
                        min_leaf: int = 1) -> Tree:
    """An entropy tree of a yes/no label, pruned by ``complexity`` (see :func:`prune_classes`)."""
    tree, _ = _grow(df, binning, positive.cast("int"), information, lambda a, b, q: np.minimum(a, b - a), complexity,
                    min_split, min_leaf)
    return prune_classes(tree, complexity)


def regression_tree(df: DataFrame, binning: Binning, target: Column, complexity: float, min_split: int = 2,
                    min_leaf: int = 1) -> Tree:
    """A squared-error tree of a number, pruned by ``complexity`` (see :func:`prune_numbers`)."""
    tree, squared = _grow(df, binning, target, squares, lambda a, b, q: q - squares(a, b), complexity, min_split,
                          min_leaf)
    return prune_numbers(tree, complexity, squared)
