"""The hidden layer's gradient, its fit, and its weights as a table."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.models.neural import loss_and_slope
from quarry.plans import concrete


def test_slope_matches_differences():
    rng = np.random.default_rng(1)
    x, y, theta = rng.normal(size=(30, 4)), rng.normal(size=30), rng.normal(size=3 * 5 + 4)
    _, slope = loss_and_slope(theta, x, y, 3)
    for i in range(len(theta)):
        step = np.zeros(len(theta))
        step[i] = 1e-6
        rise = loss_and_slope(theta + step, x, y, 3)[0] - loss_and_slope(theta - step, x, y, 3)[0]
        assert slope[i] == pytest.approx(rise / 2e-6, rel=1e-4, abs=1e-5)


def test_strength_of_every_test_mix_is_predicted(spark, sf_medium):
    scored, network = concrete.strength_network(spark, sf_medium)
    rows = scored.toPandas()
    expected = concrete.split_mixes(spark, sf_medium).where("split = 'test'").count()
    assert rows["mix_id"].is_unique and len(rows) == expected
    assert np.corrcoef(rows["actual"], rows["predicted"])[0, 1] > 0.75
    assert len(network.table()) == 5 * 9 + 6
