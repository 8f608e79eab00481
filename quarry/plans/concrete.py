"""Concrete mix jobs: range scaling learned on training mixes, regression metrics, neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.neural import HiddenLayer, fit_hidden_layer
from quarry.operators import metrics as M
from quarry.operators.features import MinMaxScaler
from quarry.operators.ordering import ordered_split
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import CONCRETE_INPUTS, read_table

# Mixes ordered by mix_id: the first 773 of every 1030 train.
TRAIN_NUM, TRAIN_DEN = 773, 1030
SCALED = CONCRETE_INPUTS + ["strength"]


def mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "concrete_mixes")


def split_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_split(mixes(spark, data_dir), ["mix_id"], 0.0, numerator=TRAIN_NUM,
                         denominator=TRAIN_DEN)


def concrete_min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    df = split_mixes(spark, data_dir)
    scaler = MinMaxScaler.fit(df.filter(F.col("split") == "train"), SCALED)
    return scaler.transform(df, SCALED, keep=("mix_id", "split"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    df = mixes(spark, data_dir)
    by_age = df.groupBy("age").agg(F.avg("strength").alias("predicted"))
    scored = df.join(by_age, "age")
    m = M.regression_summary(scored, "strength", "predicted")
    mean = df.agg(F.avg("strength")).first()[0]
    m["baseline_mae"] = df.agg(F.avg(F.abs(F.col("strength") - F.lit(mean)))).first()[0]
    return M.metric_table(spark, m, ["rmse", "mae", "rsq", "corr", "baseline_mae"])


def strength_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, HiddenLayer]:
    """Test mixes with actual and predicted strength in MPa, and the network fitted to the others."""
    df = cut_lineage(split_mixes(spark, data_dir))
    train = df.filter(F.col("split") == "train")
    scaler = MinMaxScaler.fit(train, SCALED)
    network = fit_hidden_layer(scaler.transform(train, SCALED), CONCRETE_INPUTS, "strength")
    test = df.filter(F.col("split") == "test")
    scaled = scaler.transform(test.withColumn("_actual", F.col("strength").cast("double")), CONCRETE_INPUTS,
                              keep=("mix_id", "_actual"), clip=False)
    return scaled.select("mix_id", F.col("_actual").alias("actual"),
                         scaler.unscale("strength", network.predict()).alias("predicted")), network


def concrete_strength_neural_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted strength of the test mixes; the weights are written beside the checkpoints."""
    scored, network = strength_network(spark, data_dir)
    (spark.createDataFrame(network.table(), "layer string, unit int, input string, weight double")
     .write.parquet(scratch_path(spark, "strength-network")))
    return scored


CONCRETE_MIN_MAX_SCALING_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY mix_id) <= floor(count(*) OVER () * 773 / 1030) AS tr
           FROM concrete_mixes),
m AS (SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALED) + """
      FROM s WHERE tr)
SELECT mix_id, CASE WHEN tr THEN 'train' ELSE 'test' END AS split, """ + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE least(greatest(({c} - lo_{c}) / (hi_{c} - lo_{c}), 0.0), 1.0) END AS {c}"
    for c in SCALED) + """
FROM s, m
"""

REGRESSION_METRICS_SQL = """
WITH p AS (SELECT strength, avg(strength) OVER (PARTITION BY age) AS predicted FROM concrete_mixes),
m AS (SELECT sqrt(avg((predicted - strength) ^ 2)) AS rmse, avg(abs(predicted - strength)) AS mae,
             corr(predicted, strength) AS corr FROM p),
b AS (SELECT avg(abs(strength - (SELECT avg(strength) FROM concrete_mixes))) AS baseline_mae FROM concrete_mixes)
SELECT 'rmse' AS metric, rmse AS estimate FROM m UNION ALL SELECT 'mae', mae FROM m
UNION ALL SELECT 'rsq', corr * corr FROM m UNION ALL SELECT 'corr', corr FROM m
UNION ALL SELECT 'baseline_mae', baseline_mae FROM b
"""
