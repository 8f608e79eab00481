"""Loan application jobs: cleaning, dates, splits, profiles, cross tables and metrics.

An application is one distinct ``application_id``; repeated submissions are
identical rows and count once. ``default`` is the outcome, with 'yes' the
positive class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import distributions as dist
from quarry.functions.dates import fractional_years, parse_mixed_date, parse_typed_date, whole_years
from quarry.functions.keys import uniform_sql
from quarry.operators import metrics as M
from quarry.operators.common import distinct_by_key
from quarry.operators.ordering import row_number
from quarry.operators.sampling import (bernoulli_split, bootstrap_counts, exact_parts,
                                       stratified_folds)
from quarry.session import scratch_path
from quarry.sources.tables import SCHEMAS, read_table

SEED = 42
AS_OF_RECEIPT = "2025-12-31"
AS_OF_AGE = "2026-06-30"
TARGET = "default"
# Columns that are identifiers or bookkeeping, never model features.
NON_FEATURES = ("application_id", "received_at", "applied_on", "default")


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, data_dir, "loan_applications"), ["application_id"])


def feature_columns() -> list[str]:
    return [f.name for f in SCHEMAS["loan_applications"].fields if f.name not in NON_FEATURES]


def string_columns(exclude: tuple[str, ...] = ("applied_on",)) -> list[str]:
    return [f.name for f in SCHEMAS["loan_applications"].fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


# ---------------------------------------------------------------- dates

def loan_application_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = applications(spark, data_dir)
    d = parse_mixed_date("applied_on")
    return apps.select(
        "application_id", "applied_on", d.alias("applied_date"),
        F.datediff(F.to_date("received_at"), d).cast("int").alias("days_to_receipt"),
        (F.datediff(F.lit(AS_OF_RECEIPT).cast("date"), d) / F.lit(365.25)).alias("years_since"))


def loan_date_parse_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signing dates of loans as typed by clerks, with the order of day, month and year in each."""
    signings = read_table(spark, data_dir, "loan_signings").withColumn("read", parse_typed_date("signed_on"))
    return signings.select("signing_id", "signed_on", F.col("read.date").alias("signed_date"), "read.field_order")


def loan_date_calendar_age(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = applications(spark, data_dir).withColumn("applied_date", parse_mixed_date("applied_on"))
    as_of = F.lit(AS_OF_AGE).cast("date")
    return (apps.filter(F.col("applied_date").isNotNull())
            .select("application_id", "applied_date",
                    whole_years(F.col("applied_date"), as_of).cast("int").alias("whole_years"),
                    fractional_years(F.col("applied_date"), as_of).alias("fractional_years")))


# ---------------------------------------------------------------- splits

def loan_holdout_three_way(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    apps = applications(spark, data_dir).select("application_id")
    return exact_parts(apps, "application_id", seed, [("train", 1, 2), ("validation", 3, 4)],
                       "test").select("application_id", "part")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    apps = applications(spark, data_dir).select("application_id", TARGET)
    return exact_parts(apps, "application_id", seed, [("train", 3, 4)], "test", name="split",
                       partition_cols=[TARGET])


def loan_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(spark, data_dir).select("application_id", TARGET, "split")


def class_balance(split: DataFrame, label: str = TARGET) -> DataFrame:
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    overall = split.groupBy(label).agg(F.count(F.lit(1)).alias("n")).withColumn("split", F.lit("all"))
    both = counts.unionByName(overall)
    w = Window.partitionBy("split")
    return both.select("split", label, "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(stratified_split(spark, data_dir))


def write_stratified_split(spark: SparkSession, data_dir: str, split_path: str,
                           balance_path: str) -> None:
    split = stratified_split(spark, data_dir)
    split.write.mode("overwrite").parquet(split_path)
    class_balance(spark.read.parquet(split_path)).write.mode("overwrite").parquet(balance_path)


def kfold_assignment(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    apps = applications(spark, data_dir).select("application_id", TARGET)
    return stratified_folds(apps, "application_id", TARGET, 10, seed)


def bootstrap_replicates(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    apps = applications(spark, data_dir).select("application_id")
    return bootstrap_counts(apps, "application_id", 25, seed)


def weighted_random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    apps = applications(spark, data_dir).select("application_id")
    return bernoulli_split(apps, "application_id", seed, 0.75)


# ---------------------------------------------------------------- profiles

def categorical_level_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = string_columns()
    long = applications(spark, data_dir).select(*cols).unpivot([], cols, "column_name", "level")
    counts = long.filter(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"))
    coded = row_number(counts, ["level"], ["column_name"], "code")
    return coded.select("column_name", "level", F.col("code").cast("int").alias("code"), "n")


def distinct_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = string_columns()
    long = applications(spark, data_dir).select(*cols).unpivot([], cols, "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    n_values = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n_values"))
    return counts.join(F.broadcast(n_values), "column_name").select(
        "column_name", "value", "n", "n_values")


def table_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "loan_applications")
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.sum(F.when(F.col(f.name).isNull(), 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"d{i}"))
    row = raw.agg(*aggs).first()
    rows = [(f.name, i + 1, f.dataType.simpleString(), int(row["_rows"]), int(row[f"n{i}"] or 0),
             int(row[f"d{i}"])) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, "
                                       "n_rows bigint, n_null bigint, n_distinct bigint")


def one_way_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.operators.profile import frequency
    return frequency(applications(spark, data_dir), "savings_balance")


def cross_table(df: DataFrame, row: str, col: str, total: str = "Total") -> DataFrame:
    """Every (row level, column level) cell with margins, shares, expected counts and chi-square parts."""
    inner = M.confusion(df, row, col, actual_name=row, predicted_name=col)
    row_tot = inner.groupBy(row).agg(F.sum("n").alias("_rt"))
    col_tot = inner.groupBy(col).agg(F.sum("n").alias("_ct"))
    grand = inner.agg(F.sum("n").alias("_gt"))
    cells = (inner.join(F.broadcast(row_tot), row).join(F.broadcast(col_tot), col)
             .crossJoin(F.broadcast(grand)))
    row_margin = (row_tot.crossJoin(F.broadcast(grand))
                  .select(row, F.lit(total).alias(col), F.col("_rt").alias("n"),
                          F.col("_rt").alias("_rt"), F.col("_gt").alias("_ct"), "_gt"))
    col_margin = (col_tot.crossJoin(F.broadcast(grand))
                  .select(F.lit(total).alias(row), col, F.col("_ct").alias("n"),
                          F.col("_gt").alias("_rt"), "_ct", "_gt"))
    corner = grand.select(F.lit(total).alias(row), F.lit(total).alias(col), F.col("_gt").alias("n"),
                          F.col("_gt").alias("_rt"), F.col("_gt").alias("_ct"), "_gt")
    inner_rows = cells.select(row, col, "n", "_rt", "_ct", "_gt", F.lit(True).alias("_inner"))
    margins = row_margin.unionByName(col_margin).unionByName(corner).withColumn("_inner", F.lit(False))
    allc = inner_rows.unionByName(margins)
    expected = F.col("_rt") * F.col("_ct") / F.col("_gt")
    return allc.select(
        row, col, F.col("n").cast("long").alias("n"),
        (F.col("n") / F.col("_rt")).alias("row_share"),
        (F.col("n") / F.col("_ct")).alias("col_share"),
        (F.col("n") / F.col("_gt")).alias("total_share"),
        expected.alias("expected"),
        F.when(F.col("_inner"), (F.col("n") - expected) ** 2 / expected).alias("chi_sq"))


def cross_table_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_table(applications(spark, data_dir), "checking_balance", TARGET)


def chi_square_test(df: DataFrame, a: str, b: str) -> tuple[float, int, float, int]:
    """Pearson chi-square of independence over the levels present; Yates on 2 x 2."""
    cells = M.confusion(df.filter(F.col(a).isNotNull() & F.col(b).isNotNull()), a, b,
                        actual_name="a", predicted_name="b").collect()
    rows_l = sorted({c["a"] for c in cells})
    cols_l = sorted({c["b"] for c in cells})
    n = sum(c["n"] for c in cells)
    rt = {r: sum(c["n"] for c in cells if c["a"] == r) for r in rows_l}
    ct = {k: sum(c["n"] for c in cells if c["b"] == k) for k in cols_l}
    yates = len(rows_l) == 2 and len(cols_l) == 2
    stat = 0.0
    for c in cells:
        e = rt[c["a"]] * ct[c["b"]] / n
        diff = abs(c["n"] - e)
        if yates:
            diff = max(0.0, diff - 0.5)
        stat += diff * diff / e
    dof = (len(rows_l) - 1) * (len(cols_l) - 1)
    return stat, dof, dist.chi2_upper(stat, dof), n


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    stat, dof, p, n = chi_square_test(applications(spark, data_dir), "checking_balance", TARGET)
    return spark.createDataFrame([(stat, dof, p, n)], "statistic double, df int, p_value double, n bigint")


def default_share_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = applications(spark, data_dir)
    counts = apps.groupBy("purpose", TARGET).agg(F.count(F.lit(1)).alias("n"))
    totals = apps.groupBy("purpose").agg(
        F.count(F.lit(1)).alias("_t"), F.avg(F.when(F.col(TARGET) == "yes", 1.0).otherwise(0.0)).alias("default_rate"))
    return (counts.join(totals, "purpose")
            .select("purpose", TARGET, "n", (F.col("n") / F.col("_t")).alias("share"), "default_rate"))


def outcome_rate_two_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return (applications(spark, data_dir).groupBy("checking_balance", "credit_history")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.when(F.col(TARGET) == "yes", 1.0).otherwise(0.0)).alias("default_rate")))


def purpose_levels_by_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    means = applications(spark, data_dir).groupBy("purpose").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean_amount"))
    ordered = row_number(means, ["mean_amount", "purpose"], name="level_order")
    return ordered.select("purpose", "n", "mean_amount", F.col("level_order").cast("int").alias("level_order"))


# ---------------------------------------------------------------- metrics on a stand-in prediction

def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return applications(spark, data_dir).select(
        F.col(TARGET).alias("actual"),
        F.when(F.col("months_loan_duration") > 24, "yes").otherwise("no").alias("predicted"),
        "months_loan_duration")


BINARY_METRIC_NAMES = ["tp", "fp", "tn", "fn", "accuracy", "error_rate", "sensitivity", "recall",
                       "specificity", "precision", "npv", "f_measure", "balanced_accuracy",
                       "j_index", "detection_prevalence", "kappa", "mcc"]


def binary_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = M.binary_counts(_stand_in(spark, data_dir), "actual", "predicted", "yes")
    return M.metric_table(spark, M.binary_metrics(**counts), BINARY_METRIC_NAMES)


def confusion_matrix_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _stand_in(spark, data_dir)
    c = M.binary_counts(df, "actual", "predicted", "yes")
    n = sum(c.values())
    correct = c["tp"] + c["tn"]
    acc = correct / n
    lo, hi = dist.clopper_pearson(correct, n)
    nir = max(c["tp"] + c["fn"], c["tn"] + c["fp"]) / n
    p_nir = dist.binom_upper(correct, n, nir)
    off = c["fp"] + c["fn"]
    mcn = None
    if off > 0:
        stat = max(0.0, abs(c["fp"] - c["fn"]) - 1.0) ** 2 / off
        mcn = dist.chi2_upper(stat, 1)
    return spark.createDataFrame([(acc, lo, hi, nir, p_nir, mcn)],
                                 "accuracy double, acc_lower double, acc_upper double, nir double, "
                                 "p_acc_gt_nir double, mcnemar_p double")


def roc_curve_and_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _stand_in(spark, data_dir)
    return M.roc_curve(df, "months_loan_duration", F.col("actual") == "yes")


# ---------------------------------------------------------------- design matrix

def sparse_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = applications(spark, data_dir)
    feats = [c for c in feature_columns()]
    complete = apps.na.drop("any", subset=feats)
    strings = [c for c in feats if c in string_columns()]
    numerics = [c for c in feats if c not in strings]
    # Level lists: one row per (column, level), bounded by the categories.
    levels = (complete.select(*strings).unpivot([], strings, "col", "level").distinct())
    first = levels.groupBy("col").agg(F.min("level").alias("_first"))
    numeric_long = complete.select("application_id", *[F.col(c).cast("double").alias(c) for c in numerics]) \
        .unpivot(["application_id"], numerics, "column_name", "value")
    string_long = (complete.select("application_id", *strings)
                   .unpivot(["application_id"], strings, "col", "level")
                   .join(F.broadcast(first), "col")
                   .filter(F.col("level") != F.col("_first"))
                   .select("application_id", F.concat(F.col("col"), F.col("level")).alias("column_name"),
                           F.lit(1.0).alias("value")))
    return numeric_long.filter(F.col("value") != 0).unionByName(string_long)


# ---------------------------------------------------------------- merge of arriving batches

def merge_batch(target: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert: a row replaces the stored row of its key only when its ``version`` is later.

    Re-applying a batch leaves the target unchanged.
    """
    both = target.unionByName(batch)
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return both.withColumn("_q_rank", F.row_number().over(w)).filter(F.col("_q_rank") == 1).drop("_q_rank")


def loan_application_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Apply the applications in ``batches`` slices of ``received_at`` to a written target table."""
    raw = read_table(spark, data_dir, "loan_applications")
    bounds = raw.agg(F.min("received_at").cast("long").alias("lo"),
                     F.max("received_at").cast("long").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    step = max(1, math.ceil((hi - lo + 1) / batches))
    path = scratch_path(spark, "loan-applications-merged")
    target = spark.createDataFrame([], raw.schema)
    for i in range(batches):
        start, stop = lo + i * step, lo + (i + 1) * step
        batch = raw.filter((F.col("received_at").cast("long") >= start)
                           & (F.col("received_at").cast("long") < stop))
        merged = merge_batch(target, batch, "application_id", "received_at")
        out = f"{path}/v{i}"
        merged.write.mode("overwrite").parquet(out)
        target = spark.read.schema(raw.schema).parquet(out)
    return target


# ---------------------------------------------------------------- SQL cross-checks

_SQL_APPS = """
WITH apps AS (SELECT DISTINCT * FROM loan_applications)
"""

ONE_WAY_FREQUENCY_SQL = _SQL_APPS + """
SELECT savings_balance, count(*) AS n, count(*) / (SELECT count(*) FROM apps) AS percent,
       CASE WHEN savings_balance IS NULL THEN NULL
            ELSE count(*) / (SELECT count(savings_balance) FROM apps) END AS valid_percent
FROM apps GROUP BY savings_balance
"""

DEFAULT_SHARE_BY_PURPOSE_SQL = _SQL_APPS + """
SELECT purpose, "default", count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY purpose) AS share,
       sum(CASE WHEN "default" = 'yes' THEN count(*) ELSE 0 END) OVER (PARTITION BY purpose)
         / sum(count(*)) OVER (PARTITION BY purpose) AS default_rate
FROM apps GROUP BY purpose, "default"
"""

OUTCOME_RATE_TWO_CATEGORIES_SQL = _SQL_APPS + """
SELECT checking_balance, credit_history, count(*) AS n,
       avg(CASE WHEN "default" = 'yes' THEN 1.0 ELSE 0.0 END) AS default_rate
FROM apps GROUP BY ALL
"""

PURPOSE_LEVELS_BY_MEAN_AMOUNT_SQL = _SQL_APPS + """
SELECT purpose, count(*) AS n, avg(amount) AS mean_amount,
       CAST(row_number() OVER (ORDER BY avg(amount), purpose) AS INTEGER) AS level_order
FROM apps GROUP BY purpose
"""

CROSS_TABLE_WITH_MARGINS_SQL = _SQL_APPS + """,
r AS (SELECT DISTINCT checking_balance AS a FROM apps UNION ALL SELECT 'Total'),
c AS (SELECT DISTINCT "default" AS b FROM apps UNION ALL SELECT 'Total'),
cells AS (
  SELECT r.a, c.b,
    (SELECT count(*) FROM apps WHERE (r.a = 'Total' OR checking_balance = r.a)
                               AND (c.b = 'Total' OR "default" = c.b)) AS n,
    (SELECT count(*) FROM apps WHERE (r.a = 'Total' OR checking_balance = r.a)) AS rt,
    (SELECT count(*) FROM apps WHERE (c.b = 'Total' OR "default" = c.b)) AS ct,
    (SELECT count(*) FROM apps) AS gt
  FROM r, c)
SELECT a AS checking_balance, b AS "default", n, n / rt AS row_share, n / ct AS col_share,
       n / gt AS total_share, rt * ct / gt AS expected,
       CASE WHEN a <> 'Total' AND b <> 'Total' THEN (n - rt * ct / gt) ^ 2 / (rt * ct / gt) END AS chi_sq
FROM cells
"""

CATEGORICAL_LEVEL_INDEXING_SQL = _SQL_APPS + """,
long AS (UNPIVOT (SELECT checking_balance, credit_history, purpose, savings_balance,
                         employment_duration, other_credit, housing, job, phone, "default" FROM apps)
         ON COLUMNS(*) INTO NAME column_name VALUE level)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "C") AS INTEGER) AS code,
       count(*) AS n
FROM long WHERE level IS NOT NULL GROUP BY column_name, level
"""

WEIGHTED_RANDOM_SPLIT_SQL = _SQL_APPS + f"""
SELECT application_id, CASE WHEN {uniform_sql(SEED, 'application_id')} < 0.75 THEN 'train' ELSE 'test' END
       AS split FROM apps
"""

LOAN_STRATIFIED_SPLIT_SQL = _SQL_APPS + f"""
SELECT application_id, "default",
       CASE WHEN row_number() OVER (PARTITION BY "default" ORDER BY {uniform_sql(SEED, 'application_id')},
                                    application_id)
                 <= floor(count(*) OVER (PARTITION BY "default") * 3 / 4) THEN 'train' ELSE 'test' END AS split
FROM apps
"""

KFOLD_ASSIGNMENT_SQL = _SQL_APPS + f"""
SELECT application_id, "default",
       CAST((row_number() OVER (PARTITION BY "default" ORDER BY {uniform_sql(SEED, 'application_id')},
                                application_id) - 1) % 10 + 1 AS INTEGER) AS fold
FROM apps
"""

LOAN_APPLICATION_MERGE_SQL = """
SELECT DISTINCT * FROM loan_applications
"""

ROC_CURVE_AND_AUC_SQL = _SQL_APPS + """,
s AS (SELECT months_loan_duration AS score, "default" = 'yes' AS pos FROM apps),
tot AS (SELECT sum(CASE WHEN pos THEN 1 ELSE 0 END) AS P, sum(CASE WHEN pos THEN 0 ELSE 1 END) AS N FROM s),
auc AS (SELECT (sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END))
               / ((SELECT P FROM tot) * (SELECT N FROM tot)) AS auc
        FROM s a, s b WHERE a.pos AND NOT b.pos),
t AS (SELECT DISTINCT CAST(score AS DOUBLE) AS threshold FROM s UNION ALL SELECT 'inf'::DOUBLE)
SELECT threshold,
  (SELECT count(*) FROM s WHERE pos AND score >= threshold) / (SELECT P FROM tot) AS tpr,
  (SELECT count(*) FROM s WHERE NOT pos AND score >= threshold) / (SELECT N FROM tot) AS fpr,
  (SELECT auc FROM auc) AS auc
FROM t
"""

LOAN_DATE_PARSE_FORMATS_SQL = r"""
WITH names(name, month) AS (
  SELECT unnest(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september',
                 'october', 'november', 'december']), unnest(range(1, 13))),
spelled AS (
  SELECT name AS word, month FROM names
  UNION SELECT name[1:3], month FROM names UNION SELECT name[1:3] || '.', month FROM names
  UNION SELECT unnest(['sept', 'sept.']), 9),
t AS (SELECT signing_id, signed_on, lower(regexp_replace(signed_on, '^\s+|\s+$', '', 'g')) AS s FROM loan_signings),
parts AS (
  SELECT *, CASE
    WHEN regexp_full_match(s, '[a-z.]+ \d{1,2},? \d{4}')
      THEN ['mdy', split_part(s, ' ', 3), split_part(s, ' ', 1), rtrim(split_part(s, ' ', 2), ',')]
    WHEN regexp_full_match(s, '\d{1,2}/\d{1,2}/\d{4}')
      THEN ['mdy', split_part(s, '/', 3), split_part(s, '/', 1), split_part(s, '/', 2)]
    WHEN regexp_full_match(s, '\d{1,2} [a-z.]+ \d{4}')
      THEN ['dmy', split_part(s, ' ', 3), split_part(s, ' ', 2), split_part(s, ' ', 1)]
    WHEN regexp_full_match(s, '\d{1,2}[.]\d{1,2}[.]\d{2}')
      THEN ['dmy', '20' || split_part(s, '.', 3), split_part(s, '.', 2), split_part(s, '.', 1)]
    WHEN regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}')
      THEN ['ymd', split_part(s, '-', 1), split_part(s, '-', 2), split_part(s, '-', 3)] END AS p
  FROM t),
dated AS (
  SELECT signing_id, signed_on, p[1] AS field_order,
         TRY_CAST(p[2] || '-' || lpad(coalesce(CAST(month AS VARCHAR), p[3]), 2, '0') || '-' || lpad(p[4], 2, '0') AS DATE) AS d
  FROM parts LEFT JOIN spelled ON word = p[3])
SELECT signing_id, signed_on, d AS signed_date, CASE WHEN d IS NOT NULL THEN field_order END AS field_order FROM dated
"""
