"""Scoring images in batches with a pretrained network that comes with them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mean blue, green and red of the pictures that the networks were trained on.
CHANNEL_MEANS = np.array([103.939, 116.779, 123.68])
NETWORK = ["labels", "hidden_weights", "hidden_bias", "output_weights", "output_bias"]
# Networks that a worker keeps ready.
KEPT = 8


def inputs(pixels: np.ndarray) -> np.ndarray:
    """Rows of red, green and blue values as blue, green and red, less their means."""
    return (pixels.reshape(len(pixels), -1, 3)[:, :, ::-1] - CHANNEL_MEANS).reshape(len(pixels), -1)


def probabilities(pixels: np.ndarray, network: list) -> np.ndarray:
    """Label probabilities of a network with one hidden layer of rectified units."""
    _, hidden, hidden_bias, output, output_bias = network
    raw = np.maximum(inputs(pixels) @ hidden.T + hidden_bias, 0.0) @ output.T + output_bias
    grown = np.exp(raw - raw.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def top_labels(batches: DataFrame, top: int = 3, key: str = "batch_id") -> DataFrame:
    """(key, image, rank, label, probability): the ``top`` likeliest labels of each image, numbered from 1.

    Equal probabilities rank by the place of the label. An image that is null, cut off or has a null pixel gives one
    row without rank, label and probability. All images of a row are scored at once, and a worker builds each
    network once for all rows that carry it.
    """
    rows = batches.select(F.col(key).cast("long").alias("key"), "images", F.xxhash64(*NETWORK).alias("network"), *NETWORK)

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[int, list] = {}
        for batch in found:
            out = []
            for i, (name, network) in enumerate(zip(batch.column("key").to_pylist(), batch.column("network").to_pylist())):
                if network not in ready:
                    if len(ready) >= KEPT:
                        ready.pop(next(iter(ready)))
                    labels, *weights = (batch.column(c)[i].as_py() for c in NETWORK)
                    ready[network] = [labels, *map(np.array, weights)]
                model, images = ready[network], batch.column("images")[i].as_py() or []
                size = model[1].shape[1]
                usable = [j for j, image in enumerate(images) if image and len(image) == size and None not in image]
                out += [(name, j + 1, None, None, None) for j in sorted(set(range(len(images))) - set(usable))]
                if usable:
                    scores = probabilities(np.array([images[j] for j in usable], np.float64), model)
                    best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
                    out += [(name, j + 1, rank, model[0][k], float(own[k])) for j, own, order in zip(usable, scores, best)
                            for rank, k in enumerate(order.tolist(), 1)]
            yield pa.RecordBatch.from_pylist([dict(zip(shape.names, r)) for r in out], shape)

    shape = pa.schema([("key", pa.int64()), ("image", pa.int32()), ("rank", pa.int32()), ("label", pa.string()),
                       ("probability", pa.float64())])
    return rows.mapInArrow(run, "key long, image int, rank int, label string, probability double").withColumnRenamed("key", key)
