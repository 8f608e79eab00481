"""The sweep of support vector costs fits all of them in common passes."""

import numpy as np

from quarry.models import svm
from quarry.plans import glyphs


def test_sweep_fits_all_costs_together(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 16, (600, len(glyphs.GLYPH_FEATURES)))
    table = [(i, "AB"[int(v[0] + rng.normal() > 7)], *map(int, v)) for i, v in enumerate(x)]
    rows = spark.createDataFrame(table, ["glyph_id", "letter", *glyphs.GLYPH_FEATURES])
    fits, fit = [], svm.fit_one_vs_rest
    monkeypatch.setattr(glyphs, "read_table", lambda *_: rows)
    monkeypatch.setattr(glyphs, "COSTS", [1.0, 5.0, 10.0])
    monkeypatch.setattr(glyphs, "fit_one_vs_rest", lambda *given: fits.append(given[3]) or fit(*given))
    found = glyphs.glyph_svm_cost_sweep(spark, "").collect()
    best = [r for r in found if r["best"]]
    assert fits == [[1.0, 5.0, 10.0], [best[0]["cost"]]] and len(best) == 1
    assert best[0]["validation_accuracy"] == max(r["validation_accuracy"] for r in found)
    assert [r["cost"] for r in found if r["test_accuracy"] is not None] == [best[0]["cost"]]
