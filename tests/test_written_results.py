"""Tables that jobs write beside their result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.ordering import exact_cut
from quarry.plans import churn


def test_churn_scores_of_all_unlabelled_members(spark, sf_small, tmp_path):
    best = churn.churn_logistic_scoring(spark, sf_small, path=str(tmp_path / "scores")).collect()
    written = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert len(written) == churn.members(spark, sf_small).where("churn is null").count()
    ranked = sorted(written, key=lambda r: (-r["prob_churn"], r["member_id"]))
    assert [r["member_id"] for r in best] == [r["member_id"] for r in ranked[:5]]


def test_cuts_are_exact_for_large_counts(spark):
    n = 2 ** 58 + 3
    assert spark.range(1).select(exact_cut(F.lit(n), 3, 4)).first()[0] == n * 3 // 4
