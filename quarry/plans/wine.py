"""Wine laboratory jobs: scaling, distributions, baselines and quality models."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import spark_trees
from quarry.models.ensembles import Tree
from quarry.models.rules import leaf_tests, node_table, paths, with_leaf
from quarry.models.tuning import Binning
from quarry.operators import metrics as M
from quarry.operators.features import ZScaler
from quarry.operators.ordering import ordered_split
from quarry.operators.profile import histogram, quantiles
from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import WINE_MEASURES, read_table

# Wines of each colour are split by sample_id: the first 3750 of every 4898 train.
TRAIN_NUM, TRAIN_DEN = 3750, 4898


def wines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def wine_z_score_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ordered_split(wines(spark, data_dir), ["sample_id"], 0.75)
    scaler = ZScaler.fit(df.filter(F.col("split") == "train"), WINE_MEASURES)
    return scaler.transform(df, WINE_MEASURES, keep=("sample_id", "split"))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(wines(spark, data_dir), "alcohol", 0.5, ["color"])


def kernel_density_by_group(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    df = wines(spark, data_dir).select("color", F.col("alcohol").alias("x")).filter(F.col("x").isNotNull())
    q = quantiles(df, ["color"], "x", {"q1": 0.25, "q3": 0.75})
    stats = df.groupBy("color").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                                    F.min("x").alias("lo"), F.max("x").alias("hi")).join(q, "color")
    h = F.lit(0.9) * F.when((F.col("q3") - F.col("q1")) > 0,
                            F.least(F.col("s"), (F.col("q3") - F.col("q1")) / 1.34)).otherwise(F.col("s")) \
        * F.pow(F.col("n"), F.lit(-0.2))
    stats = stats.withColumn("bandwidth", h)
    grid = (stats.select("color", "lo", "hi", "bandwidth", "n",
                         F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
            .withColumn("grid_value", F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo"))
                        / F.lit(points - 1)))
    # Measurements repeat (they are rounded), so the kernel sum runs over distinct
    # values with their counts; each meets its colour's 512 grid points in one join.
    values = df.groupBy("color", "x").agg(F.count(F.lit(1)).alias("_w"))
    pairs = values.join(F.broadcast(grid), "color")
    u = (F.col("grid_value") - F.col("x")) / F.col("bandwidth")
    dens = F.col("_w") * F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    return (pairs.groupBy("color", "point", "grid_value", "bandwidth", "n")
            .agg(F.sum(dens).alias("_s"))
            .select("color", F.col("point").cast("int"), "grid_value",
                    (F.col("_s") / F.col("n") / F.col("bandwidth")).alias("density"), "bandwidth"))


def multiclass_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = wines(spark, data_dir)
    pred = F.least(F.greatest(F.floor(F.col("alcohol") - 4.5 + 0.5), F.lit(3)), F.lit(9)).cast("int")
    scored = df.select(F.col("quality").alias("truth"), pred.alias("predicted"))
    levels = sorted({r[0] for r in scored.select("truth").distinct().collect()}
                    | {r[0] for r in scored.select("predicted").distinct().collect()})
    cm = M.confusion(scored, "truth", "predicted", levels, "truth", "predicted")
    cells = {(r["truth"], r["predicted"]): r["n"] for r in cm.collect()}
    n = sum(cells.values())
    acc = sum(v for (a, p), v in cells.items() if a == p) / n
    fs = []
    for lv in levels:
        tp = cells.get((lv, lv), 0)
        fp = sum(v for (a, p), v in cells.items() if p == lv and a != lv)
        fn = sum(v for (a, p), v in cells.items() if a == lv and p != lv)
        denom = 2 * tp + fp + fn
        fs.append(0.0 if denom == 0 or tp == 0 else 2 * tp / denom)
    return cm.select("truth", "predicted", "n", F.lit(acc).alias("accuracy"),
                     F.lit(sum(fs) / len(fs)).alias("macro_f"))


def prediction_distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    df = wines(spark, data_dir)
    key = F.floor(F.col("alcohol") + 0.5)
    means = df.groupBy("color", key.alias("_a")).agg(F.avg("quality").alias("predicted"))
    scored = df.withColumn("_a", key).join(means, ["color", "_a"]).select(
        F.col("quality").cast("double").alias("actual"), "predicted")
    corr = scored.agg(F.corr("actual", "predicted")).first()[0]
    long = scored.unpivot([], ["actual", "predicted"], "series", "value")
    basic = long.groupBy("series").agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                                       F.max("value").alias("max"))
    q = quantiles(long, ["series"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return basic.join(q, "series").select("series", "min", "q1", "median", "mean", "q3", "max",
                                          F.lit(corr).alias("corr"))


def split_by_color(df: DataFrame) -> DataFrame:
    return ordered_split(df, ["sample_id"], 0.0, partition_cols=["color"],
                         numerator=TRAIN_NUM, denominator=TRAIN_DEN)


def wine_mean_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    df = split_by_color(wines(spark, data_dir))
    means = df.filter(F.col("split") == "train").groupBy("color").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg("quality").alias("train_mean"))
    err = F.col("quality") - F.col("train_mean")
    test = df.filter(F.col("split") == "test").join(means, "color").groupBy("color").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
    return means.join(test, "color", "left").select(
        "color", "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "train_mean", "mae", "rmse")


HISTOGRAM_BINS_SQL = """
SELECT color, 0.5 * floor(alcohol / 0.5) AS bin_start, 0.5 * floor(alcohol / 0.5) + 0.5 AS bin_end,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY color) AS share
FROM wine_samples GROUP BY color, 0.5 * floor(alcohol / 0.5)
"""

WINE_MEAN_BASELINE_ERROR_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY color ORDER BY sample_id) AS r,
         count(*) OVER (PARTITION BY color) AS n FROM wine_samples),
t AS (SELECT *, r <= floor(n * 3750 / 4898) AS is_train FROM s),
m AS (SELECT color, count(*) AS n_train, avg(quality) AS train_mean FROM t WHERE is_train GROUP BY color)
SELECT m.color, n_train, count(t.sample_id) AS n_test, train_mean,
       avg(abs(t.quality - train_mean)) AS mae, sqrt(avg((t.quality - train_mean) ^ 2)) AS rmse
FROM m LEFT JOIN t ON t.color = m.color AND NOT t.is_train
GROUP BY m.color, n_train, train_mean
"""

MULTICLASS_CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT quality AS truth,
                  CAST(least(greatest(floor(alcohol - 4.5 + 0.5), 3), 9) AS INTEGER) AS predicted
           FROM wine_samples),
lv AS (SELECT truth AS v FROM s UNION SELECT predicted FROM s),
cells AS (SELECT a.v AS truth, b.v AS predicted,
                 (SELECT count(*) FROM s WHERE s.truth = a.v AND s.predicted = b.v) AS n
          FROM lv a, lv b),
f AS (SELECT v,
        (SELECT n FROM cells WHERE truth = v AND predicted = v) AS tp,
        (SELECT sum(n) FROM cells WHERE predicted = v AND truth <> v) AS fp,
        (SELECT sum(n) FROM cells WHERE truth = v AND predicted <> v) AS fn FROM lv)
SELECT truth, predicted, n,
  (SELECT sum(n) FROM cells WHERE truth = predicted) / (SELECT sum(n) FROM cells) AS accuracy,
  (SELECT avg(CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END) FROM f) AS macro_f
FROM cells
"""


# ---------------------------------------------------------------- quality models

def _color_split(spark: SparkSession, data_dir: str, color: str) -> DataFrame:
    df = wines(spark, data_dir).filter(F.col("color") == color)
    return ordered_split(df, ["sample_id"], 0.0, numerator=TRAIN_NUM, denominator=TRAIN_DEN)


def _quality_report(spark: SparkSession, scored: DataFrame, train_mean: float) -> DataFrame:
    m = M.regression_summary(scored, "quality", "predicted")
    m["baseline_mae"] = scored.agg(F.avg(F.abs(F.col("quality") - F.lit(train_mean)))).first()[0]
    return M.metric_table(spark, m, ["mae", "rmse", "rsq", "baseline_mae"])


def regression_tree(spark: SparkSession, data_dir: str, color: str = "white", min_leaf: int = 7,
                    complexity: float = 0.01) -> tuple[DataFrame, Tree, Binning]:
    """Wines of a color with their split, leaf and predicted quality, and the tree pruned by cost complexity."""
    df = cut_lineage(_color_split(spark, data_dir, color))
    train = df.filter(F.col("split") == "train")
    binning = Binning.fit(train, WINE_MEASURES, [])
    tree = spark_trees.regression_tree(train, binning, F.col("quality"), complexity, max(20, 2 * min_leaf), min_leaf)
    return cut_lineage(with_leaf(df, tree, binning, "predicted")), tree, binning


def write_regression_tree(scored: DataFrame, tree: Tree, binning: Binning, folder: str) -> None:
    """Write the tree as a table of ``nodes`` and the test ``predictions`` to ``folder``."""
    node_table(scored, tree, binning).write.parquet(f"{folder}/nodes")
    (scored.filter(F.col("split") == "test").select("sample_id", "quality", "predicted")
     .write.parquet(f"{folder}/predictions"))


def wine_quality_regression_tree(spark: SparkSession, data_dir: str, color: str = "white") -> DataFrame:
    """Test error of the pruned tree, which is written with its predictions beside the checkpoints."""
    scored, tree, binning = regression_tree(spark, data_dir, color)
    write_regression_tree(scored, tree, binning, scratch_path(spark, "wine-tree"))
    mean = scored.filter(F.col("split") == "train").agg(F.avg("quality")).first()[0]
    return _quality_report(spark, scored.filter(F.col("split") == "test"), mean)


def model_tree(spark: SparkSession, data_dir: str, color: str = "white") -> tuple[DataFrame, DataFrame]:
    """Wines with the quality predicted by a linear model in their leaf, and the rules with coefficients.

    One grouped aggregate gives the products of all measurements in each leaf. They are
    standardised before solving, so that the small ridge term weighs on all alike; a leaf with few
    rows keeps its mean.
    """
    leafed, tree, binning = regression_tree(spark, data_dir, color, min_leaf=100)
    train = leafed.filter(F.col("split") == "train").dropna(subset=WINE_MEASURES)
    names = [*WINE_MEASURES, "quality"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    rows = train.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in names],
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()
    found = []
    for r in rows:
        if r["n"] < 2 * len(names):
            continue
        cov = np.zeros((len(names), len(names)))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        sd = np.sqrt(np.diag(cov)[:-1])
        sd[sd == 0] = 1.0
        slopes = np.linalg.solve(cov[:-1, :-1] / np.outer(sd, sd) + 1e-6 * np.eye(len(sd)), cov[:-1, -1] / sd) / sd
        means = np.array([r[f"m_{c}"] for c in names])
        found.append((r["leaf"], float(means[-1] - slopes @ means[:-1]), *map(float, slopes)))
    models = spark.createDataFrame(found, "leaf int, intercept double, "
                                   + ", ".join(f"b_{c} double" for c in WINE_MEASURES))
    linear = F.col("intercept")
    for c in WINE_MEASURES:
        linear = linear + F.col(c) * F.col(f"b_{c}")
    scored = (leafed.join(F.broadcast(models), "leaf", "left")  # one row per leaf
              .withColumn("predicted", F.coalesce(linear, "predicted")).select(leafed.columns))
    tests = [(leaf, leaf_tests(sets, binning)) for leaf, sets in paths(tree, binning).items() if tree.feature[leaf] < 0]
    rules = spark.createDataFrame(tests, "leaf int, conditions array<string>").join(models, "leaf", "left")
    return scored, rules


def wine_quality_model_tree(spark: SparkSession, data_dir: str, color: str = "white") -> DataFrame:
    """Test error of the model tree, whose rules are written beside the checkpoints."""
    scored, rules = model_tree(spark, data_dir, color)
    rules.write.parquet(scratch_path(spark, "wine-rules"))
    mean = scored.filter(F.col("split") == "train").agg(F.avg("quality")).first()[0]
    return _quality_report(spark, scored.filter(F.col("split") == "test"), mean)
