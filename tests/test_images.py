"""Image labels against a plain forward pass, one image and one unit at a time."""

from __future__ import annotations

import math

import pytest

from quarry.plans import images
from quarry.sources.tables import read_table


def forward(image, row):
    """Label probabilities, most likely first."""
    x = []
    for i in range(0, len(image), 3):
        red, green, blue = image[i:i + 3]
        x += [blue - 103.939, green - 116.779, red - 123.68]
    hidden = [max(0.0, sum(a * b for a, b in zip(w, x)) + c) for w, c in zip(row["hidden_weights"], row["hidden_bias"])]
    raw = [sum(a * b for a, b in zip(w, hidden)) + c for w, c in zip(row["output_weights"], row["output_bias"])]
    total = sum(math.exp(r - max(raw)) for r in raw)
    return sorted(((-math.exp(r - max(raw)) / total, i) for i, r in enumerate(raw)))


def test_labels_match_a_plain_forward_pass(spark, sf_small):
    got = {}
    for r in images.image_batch_scoring(spark, sf_small).collect():
        got.setdefault((r["batch_id"], r["image"]), []).append((r["rank"], r["label"], r["probability"]))
    rows = read_table(spark, sf_small, "image_batches").collect()
    assert len(got) == sum(len(r["images"] or []) for r in rows)
    checked = 0
    for r in rows:
        for i, image in enumerate(r["images"] or [], 1):
            own = sorted(got[r["batch_id"], i], key=lambda x: x[0] or 0)
            if not image or len(image) != len(r["hidden_weights"][0]) or None in image:
                assert own == [(None, None, None)]
            elif checked < 150:
                want, checked = forward(image, r)[:3], checked + 1
                assert [o[2] for o in own] == pytest.approx([-p for p, _ in want], abs=1e-9)
                assert [o[:2] for o in own] == [(k, r["labels"][j]) for k, (_, j) in enumerate(want, 1)]
    assert checked
