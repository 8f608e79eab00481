"""Multiclass support vector machines trained jointly for all classes and costs.

One-vs-rest linear SVMs with the squared hinge loss (the L2-loss SVM): for each
class k, minimise 1/2 |w_k|^2 + C sum_i max(0, 1 - y_ik (w_k . x_i + b_k))^2.
All classes and costs are optimised side by side by L-BFGS on the driver; every
iteration is one pass in which each task computes the losses and gradients over
its rows with NumPy, and only one partial gradient per partition travels back.
The steps are taken in coordinates in which the loss at zero is equally curved
in all directions, so their number hardly grows with the rows or the cost.

A Gaussian kernel exp(-gamma |x - y|^2) is approximated by random Fourier
features (Rahimi and Recht, 2007): z(x) = sqrt(2 / D) cos(W x + b) with
W ~ N(0, 2 gamma) and b ~ U(0, 2 pi), drawn from a seed. They are computed anew
in each pass and never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.models.descent import minimise_each
from quarry.operators.features import ZScaler
from quarry.session import cut_lineage

# Rows whose features and margins are held at once.
ROWS = 4096


@dataclass
class Inputs:
    """Standardised columns, or Fourier features of them, followed by a constant 1."""

    names: list[str]
    means: np.ndarray
    sds: np.ndarray
    waves: np.ndarray | None = None
    shifts: np.ndarray | None = None

    @classmethod
    def linear(cls, train: DataFrame, names: Sequence[str]) -> "Inputs":
        scaler = ZScaler.fit(train, names)
        return cls(list(names), np.array([scaler.mean[c] for c in names]), np.array([scaler.sd[c] or 1.0 for c in names]))

    @classmethod
    def gaussian(cls, train: DataFrame, names: Sequence[str], dims: int, gamma: float, seed: int) -> "Inputs":
        plain, rng = cls.linear(train, names), np.random.default_rng(seed)
        waves = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dims, len(names)))
        return cls(plain.names, plain.means, plain.sds, waves.astype(np.float32),
                   rng.uniform(0.0, 2 * np.pi, size=dims).astype(np.float32))

    @property
    def width(self) -> int:
        return 1 + len(self.names if self.waves is None else self.waves)

    def scaled(self, columns: Sequence) -> np.ndarray:
        out = np.ones((len(columns[0]), 1 + len(self.names)), np.float32)
        out[:, :-1] = (np.column_stack(columns).astype(np.float64) - self.means) / self.sds
        return out

    def features(self, scaled: np.ndarray) -> np.ndarray:
        if self.waves is None:
            return scaled
        turns = np.zeros((self.width, scaled.shape[1]), np.float32)
        turns[:-1, :-1], turns[:-1, -1] = self.waves, self.shifts
        out = scaled @ turns.T
        np.cos(out, out=out)
        out *= np.float32(np.sqrt(2.0 / len(self.waves)))
        out[:, -1] = 1.0
        return out


@dataclass
class OneVsRestSVM:
    inputs: Inputs
    labels: list[str]
    weights: np.ndarray  # classes x (features + 1), bias last

    def label(self) -> Column:
        """The predicted label of a row with the input columns."""
        inputs, labels, weights = self.inputs, np.array(self.labels, dtype=object), self.weights

        @F.pandas_udf(T.StringType())
        def decide(*columns: pd.Series) -> pd.Series:
            return pd.Series(labels[np.argmax(inputs.features(inputs.scaled(columns)) @ weights.T, axis=1)])

        return decide(*[F.col(c) for c in inputs.names])


def _blocks(train: DataFrame, label: str, labels: list[str], inputs: Inputs) -> DataFrame:
    """(y, x): blocks of rows as bytes, the places of their labels and their scaled inputs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = pd.Index(labels).get_indexer(batch.column(0).to_pylist()).astype(np.int32)
            x = inputs.scaled([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            cuts = range(0, len(y), ROWS)
            yield pa.RecordBatch.from_arrays([pa.array([part[i:i + ROWS].tobytes() for i in cuts], pa.binary())
                                              for part in (y, x)], ["y", "x"])

    # Few enough tasks that their gradients stay small beside the rows, and enough to keep all cores busy.
    parts = 2 * train.sparkSession.sparkContext.defaultParallelism
    return cut_lineage(train.select(label, *inputs.names).mapInArrow(run, "y binary, x binary").repartition(parts))


def _total(blocks: DataFrame, inputs: Inputs, size: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """The sum of what ``add(sums, features, y)`` adds to ``size`` numbers for each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for y, x in zip(*[c.to_pylist() for c in batch.columns]):
                add(sums, inputs.features(np.frombuffer(x, np.float32).reshape(-1, 1 + len(inputs.names))),
                    np.frombuffer(y, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    return sum((np.frombuffer(r["sums"]) for r in blocks.mapInArrow(run, "sums binary").collect()), np.zeros(size))


def fit_one_vs_rest(train: DataFrame, label: str, inputs: Inputs, costs: Sequence[float],
                    max_iter: int = 200, tol: float = 1e-3) -> list[OneVsRestSVM]:
    """One-vs-rest L2-loss SVMs, one for each of ``costs``, from common passes over the rows.

    A class is done when its gradient has shrunk to ``tol`` times its first length.
    """
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    blocks, k, width = _blocks(train, label, labels, inputs), len(labels), inputs.width

    def products(sums: np.ndarray, z: np.ndarray, y: np.ndarray) -> None:
        sums += (z.T @ z).ravel()

    curved = _total(blocks, inputs, width * width, products).reshape(width, width)
    n, free = curved[-1, -1], np.append(np.ones(width - 1), 0.0)  # the bias is not held small
    # Scaled by 1 / (C n) so step sizes do not depend on the data size.
    turns = np.stack([np.linalg.inv(np.linalg.cholesky((np.diag(free / c) + 2 * curved) / n)) for c in costs])
    spark = train.sparkSession

    def turn(rows: np.ndarray, which: np.ndarray, by: np.ndarray) -> np.ndarray:
        """The given rows in or out of the coordinates of their costs; ``which`` ascends."""
        return np.concatenate([rows[which // k == i] @ by[i] for i in range(len(costs))])

    def fun(turned: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cost, w = np.array(costs)[which // k], turn(turned, which, turns)
        given = spark.sparkContext.broadcast((w.astype(np.float32), which % k))

        def slopes(sums: np.ndarray, z: np.ndarray, y: np.ndarray) -> None:
            weights, classes = given.value
            side = np.where(np.arange(k)[:, None] == classes, np.float32(1), np.float32(-1))[y]
            active = z @ weights.T
            active *= side
            np.maximum(np.subtract(1, active, out=active), 0, out=active)
            sums[:len(classes)] += np.einsum("ij,ij->j", active, active)
            active *= side
            sums[len(classes):] -= 2.0 * (active.T @ z).ravel()

        sums = _total(blocks, inputs, len(which) * (1 + width), slopes)
        given.unpersist()
        small = w * free / cost[:, None]
        value = (0.5 * (small * w).sum(axis=1) + sums[:len(which)]) / n
        gradient = (small + sums[len(which):].reshape(-1, width)) / n
        return value, turn(gradient, which, turns.transpose(0, 2, 1))

    found = minimise_each(fun, np.zeros((len(costs) * k, width)), max_iter, tol=tol).reshape(len(costs), k, width)
    return [OneVsRestSVM(inputs, labels, w @ own) for w, own in zip(found, turns)]
