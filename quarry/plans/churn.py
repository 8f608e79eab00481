"""Insurance churn jobs: logistic regression of churn and scoring of unlabelled members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.linear import fit_logistic
from quarry.session import scratch_path
from quarry.sources.tables import read_table

PREDICTORS = ["loyalty_years", "vehicles_covered", "premium_plan_ind", "mobile_app_user",
              "home_auto_bundle", "auto_pay_ind", "recent_rate_increase"]


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_members")


def churn_design() -> dict[str, Column]:
    return {c: F.col(c).cast("double") for c in PREDICTORS}


def churn_fit(spark: SparkSession, data_dir: str):
    df = members(spark, data_dir)
    return df, fit_logistic(df.filter(F.col("churn").isNotNull()), churn_design(), F.col("churn"))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of churn for every member still to be scored."""
    df, fit = churn_fit(spark, data_dir)
    return df.filter(F.col("churn").isNull()).select(
        "member_id", fit.probability(churn_design()).alias("prob_churn"))


def churn_logistic_scoring(spark: SparkSession, data_dir: str, top: int = 5, path: str | None = None) -> DataFrame:
    """The members likeliest to churn; the scores of all unlabelled members are written to ``path``."""
    path = path or scratch_path(spark, "churn-scores")
    churn_scores(spark, data_dir).write.parquet(path)
    scores = spark.read.parquet(path)
    best = scores.orderBy(F.col("prob_churn").desc(), F.col("member_id")).limit(top).collect()
    rows = [(r["member_id"], r["prob_churn"], i + 1) for i, r in enumerate(best)]
    return spark.createDataFrame(rows, "member_id bigint, prob_churn double, rank int")


def churn_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = churn_fit(spark, data_dir)
    rows = [r + (fit.null_deviance, fit.deviance, fit.aic) for r in fit.coefficient_rows()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z_value double, "
                                       "p_value double, null_deviance double, residual_deviance double, "
                                       "aic double")


def probability_threshold_classes(spark: SparkSession, data_dir: str,
                                  threshold: float = 0.5) -> DataFrame:
    df = members(spark, data_dir)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("recent_rate_increase") - 0.1 * F.col("loyalty_years") - 1)))
    return (df.select("churn", F.when(p > threshold, 1).otherwise(0).alias("class"))
            .groupBy("churn", "class").agg(F.count(F.lit(1)).alias("n")))


PROBABILITY_THRESHOLD_CLASSES_SQL = """
SELECT churn, CASE WHEN 1 / (1 + exp(-(recent_rate_increase - 0.1 * loyalty_years - 1))) > 0.5
                   THEN 1 ELSE 0 END AS class, count(*) AS n
FROM churn_members GROUP BY ALL
"""
