"""Regression by a neural network with one hidden layer, trained on all rows by distributed gradients."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.models.descent import minimise
from quarry.session import cut_lineage


@dataclass
class HiddenLayer:
    """``output = bias + sum of weight * tanh(unit)``, each unit a linear function of the inputs."""

    inputs: list[str]
    units: np.ndarray   # units x (inputs + 1), bias last
    output: np.ndarray  # units + 1, bias last

    def predict(self) -> Column:
        """The prediction as a column of the inputs."""
        total = F.lit(float(self.output[-1]))
        for weights, share in zip(self.units, self.output):
            unit = F.lit(float(weights[-1]))
            for name, w in zip(self.inputs, weights):
                unit = unit + F.col(name) * F.lit(float(w))
            total = total + F.tanh(unit) * F.lit(float(share))
        return total

    def table(self) -> list[tuple[str, int, str, float]]:
        """(layer, unit, input, weight) of every connection."""
        names = [*self.inputs, "bias"]
        return ([("hidden", i, n, float(w)) for i, row in enumerate(self.units, 1) for n, w in zip(names, row)]
                + [("output", 1, f"hidden {i}" if i < len(self.output) else "bias", float(w))
                   for i, w in enumerate(self.output, 1)])


def loss_and_slope(theta: np.ndarray, x: np.ndarray, y: np.ndarray, units: int) -> tuple[float, np.ndarray]:
    """Half the sum of squared errors, and its gradient."""
    x = np.hstack([x, np.ones((len(x), 1))])
    hidden, output = theta[:-units - 1].reshape(units, -1), theta[-units - 1:]
    z = np.tanh(x @ hidden.T)
    error = z @ output[:-1] + output[-1] - y
    inner = (error[:, None] * output[:-1] * (1 - z * z)).T @ x
    return 0.5 * float(error @ error), np.concatenate([inner.ravel(), error @ z, [error.sum()]])


def fit_hidden_layer(train: DataFrame, inputs: Sequence[str], target: str, units: int = 5, decay: float = 1e-5,
                     steps: int = 150, seed: int = 42) -> HiddenLayer:
    """Fit to the rows of ``train`` without missing values; inputs should have similar ranges.

    ``decay`` weighs the squared weights against the mean squared error. Each step is one pass in
    which every partition returns one gradient, and the partial gradients are added up by Spark.
    """
    data = cut_lineage(train.select(*[F.col(c).cast("double") for c in (*inputs, target)]).dropna())
    n = max(data.count(), 1)

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(theta) + 1)
            for batch in batches:
                rows = np.column_stack([c.to_numpy() for c in batch.columns])
                loss, slope = loss_and_slope(theta, rows[:, :-1], rows[:, -1], units)
                total += np.append(slope, loss)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

        parts = data.mapInArrow(run, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        total = np.zeros(len(theta) + 1)
        for r in parts:
            total[r["i"]] = r["v"]
        return total[-1] / n + 0.5 * decay * theta @ theta, total[:-1] / n + decay * theta

    start = np.random.default_rng(seed).normal(0, 0.5, units * (len(inputs) + 1) + units + 1)
    theta = minimise(evaluate, start, max_iter=steps)
    return HiddenLayer(list(inputs), theta[:-units - 1].reshape(units, -1), theta[-units - 1:])
