"""Car-insurance policy jobs: expense regression, encodings and descriptive tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.linear import fit_ols
from quarry.operators.features import dummy_columns, sorted_levels
from quarry.operators.profile import correlation_pairs, quantiles
from quarry.sources.tables import SCHEMAS, read_table

FLAGS = ["college_grad_ind", "speeding_ticket_ind", "hard_braking_ind", "late_driving_ind",
         "clean_driving_ind"]
INTERACTION = "hard_braking_ind_x_late_driving_ind"


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auto_policies")


def expense_design(df: DataFrame) -> dict[str, Column]:
    """The regression design: numeric terms, age squared, flags, interaction, area and vehicle dummies."""
    design: dict[str, Column] = {
        "age": F.col("age").cast("double"),
        "age2": F.col("age").cast("double") ** 2,
        "est_value": F.col("est_value"),
        "miles_driven": F.col("miles_driven"),
    }
    for f in FLAGS:
        design[f] = F.col(f).cast("double")
    design[INTERACTION] = (F.col("hard_braking_ind") * F.col("late_driving_ind")).cast("double")
    for col in ("geo_area", "vehicle_type"):
        for name, expr in dummy_columns(col, sorted_levels(df, col)).items():
            design[name] = expr.cast("double")
    return design


def expense_fit(spark: SparkSession, data_dir: str):
    df = policies(spark, data_dir)
    design = expense_design(df)
    return df, design, fit_ols(df, design, F.col("expenses"))


def auto_expense_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit = expense_fit(spark, data_dir)
    return spark.createDataFrame(fit.coefficient_rows(), "term string, estimate double, "
                                 "std_error double, t_value double, p_value double")


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted expenses and residuals per policy used in the fit."""
    df, design, fit = expense_fit(spark, data_dir)
    pred = fit.predict(design)
    return (df.select("policy_id", "expenses", pred.alias("fitted"))
            .filter(F.col("fitted").isNotNull())
            .withColumn("residual", F.col("expenses") - F.col("fitted")))


def auto_expense_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fit = expense_fit(spark, data_dir)
    s = fit.summary()
    return spark.createDataFrame(
        [(s["n_used"], s["n_terms"], s["r_squared"], s["adj_r_squared"], s["sigma"],
          s["f_statistic"], s["f_p_value"])],
        "n_used bigint, n_terms int, r_squared double, adj_r_squared double, sigma double, "
        "f_statistic double, f_p_value double")


# What-if drivers: all age 30, rural, truck, est_value 25000, no college, tickets,
# hard braking or late driving; they differ in miles driven and clean driving.
SCENARIOS = [(1, 14000.0, 1), (2, 14000.0, 0), (3, 24000.0, 0)]


def auto_expense_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    df, design, fit = expense_fit(spark, data_dir)
    rows = [(s, 30, "rural", "truck", 25000.0, miles, 0, 0, 0, 0, clean, None)
            for s, miles, clean in SCENARIOS]
    fields = [f.simpleString().split(":", 1) for f in SCHEMAS["auto_policies"].fields[1:]]
    schema = "scenario int, " + ", ".join(f"{n} {t}" for n, t in fields)
    what_if = spark.createDataFrame(rows, schema)
    scored = what_if.select("scenario", "miles_driven", "clean_driving_ind",
                            fit.predict(design).alias("predicted_expenses"))
    base = [r for r in scored.collect()]
    first = next(r["predicted_expenses"] for r in base if r["scenario"] == 1)
    return spark.createDataFrame(
        [(r["scenario"], r["miles_driven"], r["clean_driving_ind"], r["predicted_expenses"],
          r["predicted_expenses"] - first) for r in base],
        "scenario int, miles_driven double, clean_driving_ind int, predicted_expenses double, "
        "difference double")


def dummy_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    df = policies(spark, data_dir)
    cols = {}
    for col in ("geo_area", "vehicle_type"):
        cols.update(dummy_columns(col, sorted_levels(df, col)))
    return df.select("policy_id", *[expr.cast("int").alias(n) for n, expr in cols.items()])


def interaction_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies(spark, data_dir).select(
        "policy_id", (F.col("age").cast("long") * F.col("age").cast("long")).alias("age2"),
        (F.col("hard_braking_ind") * F.col("late_driving_ind")).cast("int").alias(INTERACTION))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = policies(spark, data_dir)
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double") and f.name != "policy_id"]
    return correlation_pairs(df, numeric)


def box_statistics(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group."""
    vals = df.select(group, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = quantiles(vals, [group], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = vals.join(F.broadcast(q), group)
    stats = joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    counted = (joined.join(stats.select(group, "lower_whisker", "upper_whisker"), group)
               .groupBy(group).agg(F.sum(F.when((F.col("v") < F.col("lower_whisker"))
                                                 | (F.col("v") > F.col("upper_whisker")), 1)
                                          .otherwise(0)).cast("long").alias("n_outliers")))
    return (stats.join(q, group).join(counted, group)
            .select(group, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    "n_outliers", "min", "max"))


def box_statistics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_statistics(policies(spark, data_dir), "expenses", "vehicle_type")


def joint_bins_two_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    df = policies(spark, data_dir)
    return (df.select((F.floor(F.col("age") / 5) * 5).cast("int").alias("age_bin"),
                      (F.floor(F.col("expenses") / 500) * 500).cast("double").alias("expense_bin"),
                      "expenses")
            .groupBy("age_bin", "expense_bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("expenses").alias("mean_expenses")))


DUMMY_ENCODING_SQL = """
SELECT policy_id,
  CAST(geo_area = 'suburban' AS INTEGER) AS geo_area_suburban,
  CAST(geo_area = 'urban' AS INTEGER) AS geo_area_urban,
  CAST(vehicle_type = 'minivan' AS INTEGER) AS vehicle_type_minivan,
  CAST(vehicle_type = 'suv' AS INTEGER) AS vehicle_type_suv,
  CAST(vehicle_type = 'truck' AS INTEGER) AS vehicle_type_truck
FROM auto_policies
"""

INTERACTION_POLYNOMIAL_FEATURES_SQL = """
SELECT policy_id, CAST(age AS BIGINT) * age AS age2,
       CAST(hard_braking_ind * late_driving_ind AS INTEGER) AS hard_braking_ind_x_late_driving_ind
FROM auto_policies
"""

JOINT_BINS_TWO_NUMERICS_SQL = """
SELECT CAST(5 * floor(age / 5) AS INTEGER) AS age_bin, CAST(500 * floor(expenses / 500) AS DOUBLE) AS expense_bin,
       count(*) AS n, avg(expenses) AS mean_expenses
FROM auto_policies GROUP BY ALL
"""

BOX_STATISTICS_BY_GROUP_SQL = """
WITH q AS (
  SELECT vehicle_type, count(*) AS n,
         quantile_cont(expenses, 0.25) AS q1, quantile_cont(expenses, 0.5) AS median,
         quantile_cont(expenses, 0.75) AS q3, min(expenses) AS mn, max(expenses) AS mx
  FROM auto_policies WHERE expenses IS NOT NULL GROUP BY vehicle_type),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
    (SELECT min(expenses) FROM auto_policies a WHERE a.vehicle_type = q.vehicle_type
       AND expenses >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    (SELECT max(expenses) FROM auto_policies a WHERE a.vehicle_type = q.vehicle_type
       AND expenses <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q)
SELECT vehicle_type, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
  (SELECT count(*) FROM auto_policies a WHERE a.vehicle_type = w.vehicle_type
     AND (expenses < lower_whisker OR expenses > upper_whisker)) AS n_outliers, mn AS min, mx AS max
FROM w
"""
