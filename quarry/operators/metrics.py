"""Model evaluation: confusion tables, binary and multiclass metrics, ROC and AUC.

Counting is a grouped aggregate over the scored rows; the metric formulas then
act on a handful of counts. AUC is exact (ties count one half): rows are
grouped by distinct score, and the negatives below each score come from a
distributed prefix sum, so no task sees more than its share of the scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import all_level_pairs
from quarry.operators.ordering import prefix_sums


def confusion(df: DataFrame, actual: str, predicted: str, levels: Sequence | None = None,
              actual_name: str = "actual", predicted_name: str = "predicted") -> DataFrame:
    """(actual, predicted, n) for every pair of levels, zero cells included."""
    spark = df.sparkSession
    renamed = df.select(F.col(actual).alias(actual_name), F.col(predicted).alias(predicted_name))
    la = lb = None
    if levels is not None:
        dtype = renamed.schema[actual_name].dataType.simpleString()
        la = spark.createDataFrame([(v,) for v in levels], f"{actual_name} {dtype}")
        lb = spark.createDataFrame([(v,) for v in levels], f"{predicted_name} {dtype}")
    return all_level_pairs(renamed, actual_name, predicted_name, la, lb)


def binary_counts(df: DataFrame, actual: str, predicted: str, positive) -> dict[str, int]:
    """tp, fp, tn, fn in one aggregate."""
    a, p = F.col(actual) == F.lit(positive), F.col(predicted) == F.lit(positive)
    row = df.agg(
        F.sum(F.when(a & p, 1).otherwise(0)).alias("tp"),
        F.sum(F.when(~a & p, 1).otherwise(0)).alias("fp"),
        F.sum(F.when(~a & ~p, 1).otherwise(0)).alias("tn"),
        F.sum(F.when(a & ~p, 1).otherwise(0)).alias("fn")).first()
    return {k: int(row[k] or 0) for k in ("tp", "fp", "tn", "fn")}


def _div(a: float, b: float):
    return None if b == 0 else a / b


def binary_metrics(tp: int, fp: int, tn: int, fn: int) -> dict[str, float | None]:
    """The standard binary metrics from four counts; a zero denominator gives None."""
    n = tp + fp + tn + fn
    sens = _div(tp, tp + fn)
    spec = _div(tn, tn + fp)
    prec = _div(tp, tp + fp)
    npv = _div(tn, tn + fn)
    f = None if prec is None or sens is None or prec + sens == 0 else 2 * prec * sens / (prec + sens)
    acc = _div(tp + tn, n)
    expected = None if n == 0 else ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
    kappa = None if acc is None or expected is None or expected == 1 else (acc - expected) / (1 - expected)
    denom = float(tp + fp) * float(tp + fn) * float(tn + fp) * float(tn + fn)
    mcc = None if denom == 0 else (float(tp) * tn - float(fp) * fn) / math.sqrt(denom)
    return {
        "tp": float(tp), "fp": float(fp), "tn": float(tn), "fn": float(fn),
        "accuracy": acc, "error_rate": None if acc is None else 1 - acc,
        "sensitivity": sens, "recall": sens, "specificity": spec, "precision": prec,
        "npv": npv, "f_measure": f,
        "balanced_accuracy": None if sens is None or spec is None else (sens + spec) / 2,
        "j_index": None if sens is None or spec is None else sens + spec - 1,
        "detection_prevalence": _div(tp + fp, n), "kappa": kappa, "mcc": mcc,
    }


def kappa_from_pairs(pairs: dict[tuple, int]) -> float | None:
    """Cohen's kappa of a confusion table given as {(actual, predicted): n}."""
    n = sum(pairs.values())
    if n == 0:
        return None
    levels = {a for a, _ in pairs} | {p for _, p in pairs}
    agree = sum(v for (a, p), v in pairs.items() if a == p) / n
    expected = sum(
        sum(v for (a, _), v in pairs.items() if a == lv) * sum(v for (_, p), v in pairs.items() if p == lv)
        for lv in levels) / (n * n)
    return None if expected == 1 else (agree - expected) / (1 - expected)


def metric_table(spark: SparkSession, metrics: dict[str, float | None],
                 names: Sequence[str] | None = None) -> DataFrame:
    keys = list(names) if names is not None else list(metrics)
    return spark.createDataFrame([(k, metrics[k]) for k in keys], "metric string, estimate double")


def score_groups(df: DataFrame, score: str, is_positive: Column) -> DataFrame:
    """Per distinct score: positives, negatives and the counts of each strictly below."""
    grouped = df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(is_positive, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(is_positive, 0).otherwise(1)).cast("double").alias("neg"))
    return prefix_sums(grouped, ["score"], ["pos", "neg"])


def auc_from_groups(groups: DataFrame) -> float | None:
    """Probability a positive scores above a negative, ties one half."""
    row = groups.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not row["p"] or not row["n"]:
        return None
    return row["u"] / (row["p"] * row["n"])


def auc(df: DataFrame, score: str, is_positive: Column) -> float | None:
    return auc_from_groups(score_groups(df, score, is_positive))


def roc_curve(df: DataFrame, score: str, is_positive: Column) -> DataFrame:
    """(threshold, tpr, fpr, auc): one row per distinct score plus +infinity."""
    groups = score_groups(df, score, is_positive)
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_total, n_total = totals["P"] or 0.0, totals["N"] or 0.0
    area = auc_from_groups(groups)
    spark = df.sparkSession
    points = groups.select(
        F.col("score").alias("threshold"),
        ((F.lit(p_total) - F.col("pos_before")) / F.lit(p_total)).alias("tpr"),
        ((F.lit(n_total) - F.col("neg_before")) / F.lit(n_total)).alias("fpr"))
    top = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, tpr double, fpr double")
    return points.unionByName(top).withColumn("auc", F.lit(area).cast("double"))


def regression_summary(df: DataFrame, actual: str, predicted: str) -> dict[str, float | None]:
    """RMSE, MAE, squared correlation and correlation in one aggregate."""
    err = F.col(predicted) - F.col(actual)
    row = df.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                 F.corr(F.col(predicted), F.col(actual)).alias("corr")).first()
    corr = row["corr"]
    return {"rmse": row["rmse"], "mae": row["mae"],
            "rsq": None if corr is None else corr * corr, "corr": corr}
