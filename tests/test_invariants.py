"""Laws the jobs must satisfy on the small tables: sizes, partitions of rows, fixed points."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F
from quarry.operators.ordering import prefix_sums, row_number
from quarry.plans import  loans


def test_row_number_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumn("g", F.col("id") % 3).repartition(7)
    rows = row_number(df, ["id"], ["g"], "rn").collect()
    for g in range(3):
        ids = sorted((r["id"], r["rn"]) for r in rows if r["g"] == g)
        assert [rn for _, rn in ids] == list(range(1, len(ids) + 1))


def test_prefix_sums_match_running_totals(spark):
    df = spark.range(0, 500).withColumn("v", (F.col("id") % 7).cast("double")).repartition(5)
    rows = sorted(prefix_sums(df, ["id"], ["v"]).collect(), key=lambda r: r["id"])
    running = 0.0
    for r in rows:
        assert r["v_before"] == running
        running += r["v"]


def test_holdout_parts_have_exact_sizes(spark, sf_small):
    parts = loans.loan_holdout_three_way(spark, sf_small).collect()
    n = len(parts)
    sizes = Counter(r["part"] for r in parts)
    assert sizes["train"] == n // 2
    assert sizes["validation"] == math.floor(0.75 * n) - n // 2
    assert len({r["application_id"] for r in parts}) == n


def test_stratified_split_keeps_class_counts(spark, sf_small):
    rows = loans.loan_stratified_split(spark, sf_small).collect()
    for cls in {r["default"] for r in rows}:
        members = [r for r in rows if r["default"] == cls]
        assert sum(r["split"] == "train" for r in members) == math.floor(0.75 * len(members))


def test_split_does_not_depend_on_partitioning(spark, sf_small):
    a = {r["application_id"]: r["split"] for r in loans.weighted_random_split(spark, sf_small).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["application_id"]: r["split"] for r in loans.weighted_random_split(spark, sf_small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_folds_are_balanced_within_class(spark, sf_small):
    rows = loans.kfold_assignment(spark, sf_small).collect()
    for cls in {r["default"] for r in rows}:
        sizes = Counter(r["fold"] for r in rows if r["default"] == cls)
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_bootstrap_draws_sum_to_n(spark, sf_small):
    rows = loans.bootstrap_replicates(spark, sf_small).collect()
    n = loans.applications(spark, sf_small).count()
    totals = Counter()
    for r in rows:
        totals[r["replicate"]] += r["times"]
    assert set(totals) == set(range(1, 26))
    assert all(v == n for v in totals.values())
