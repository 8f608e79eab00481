"""Support vector machines: all costs reach their minimum in a bounded number of common passes."""

import numpy as np

from quarry.models import svm


def test_costs_share_passes_and_reach_their_minimum(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4)) * [1, 10, 100, 1000]
    label = np.array(["a", "b", "c"])[(x[:, 0] > 0) * 1 + (x[:, 1] + 3 * rng.normal(size=3000) > 5)]
    names = ["p", "q", "r", "s"]
    rows = spark.createDataFrame([(str(y), *map(float, v)) for y, v in zip(label, x)], ["label", *names])
    inputs, costs, passes, total = svm.Inputs.gaussian(rows, names, 60, 0.25, 1), [1.0, 40.0], [], svm._total
    monkeypatch.setattr(svm, "_total", lambda *given: passes.append(1) or total(*given))
    models = svm.fit_one_vs_rest(rows, "label", inputs, costs)
    assert len(passes) < 100
    z = inputs.features(inputs.scaled(list(x.T))).astype(float)
    for model, cost in zip(models, costs):
        for name, w in zip(model.labels, model.weights):
            y = np.where(label == name, 1.0, -1.0)
            small = np.append(w[:-1], 0.0)
            slope = small - 2 * cost * (np.maximum(1 - y * (z @ w), 0) * y) @ z
            assert np.linalg.norm(slope) < 5e-3 * np.linalg.norm(2 * cost * y @ z)
    right = rows.select((rows["label"] == models[0].label()).cast("double").alias("r")).agg({"r": "avg"}).first()[0]
    assert right > 0.85
