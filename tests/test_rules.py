"""Rules and node tables of fitted trees, recomputed from their own text."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import wine


def meets(rows: pd.DataFrame, test: str) -> pd.Series:
    """Rows that meet one condition, read from its text alone."""
    column, op, value = test.split(" ", 2)
    x = rows[column]
    if op == "is":
        return x.isna()
    if op == "<=":
        return x <= float(value)
    if op == ">":
        return x > float(value)
    return x == value if op == "=" else x.isin(value[1:-1].split(","))


def covered(rows: pd.DataFrame, tests: list[str]) -> pd.DataFrame:
    for test in tests:
        rows = rows[meets(rows, test)]
    return rows


def test_regression_tree_is_written_with_its_predictions(spark, sf_medium, tmp_path):
    scored, tree, binning = wine.regression_tree(spark, sf_medium)
    wine.write_regression_tree(scored, tree, binning, str(tmp_path))
    nodes = {r["node_id"]: r for r in spark.read.parquet(f"{tmp_path}/nodes").collect()}
    root = nodes[0]
    assert root["parent"] is None and root["n"] == sum(r["n"] for r in nodes.values() if r["is_leaf"])
    means = {r["leaf"]: r["m"] for r in scored.where("split = 'train'").groupBy("leaf").agg(
        F.avg("quality").alias("m")).collect()}
    assert means == pytest.approx({i: r["value"] for i, r in nodes.items() if r["is_leaf"]})
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == scored.where("split = 'test'").count()


def test_model_tree_rules_give_the_predictions(spark, sf_medium):
    scored, rules = wine.model_tree(spark, sf_medium)
    rows = scored.toPandas()
    for r in rules.collect():
        own = covered(rows, r["conditions"])
        assert (own["leaf"] == r["leaf"]).all() and len(own)
        if r["intercept"] is not None:
            linear = r["intercept"] + sum(own[c] * r[f"b_{c}"] for c in wine.WINE_MEASURES)
            assert linear.to_numpy() == pytest.approx(own["predicted"].to_numpy())
