"""Printed-letter recognition jobs: linear and Gaussian-kernel SVMs and a cost sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.models.svm import Inputs, OneVsRestSVM, fit_one_vs_rest
from quarry.operators.ordering import ordered_split, row_number
from quarry.session import cut_lineage
from quarry.sources.tables import GLYPH_FEATURES, read_table

SEED = 42
FOURIER_DIMS = 500
GAMMA = 1.0 / len(GLYPH_FEATURES)
COSTS = [1.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0, 35.0, 40.0]


def glyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glyphs ordered by id: the first 80% train."""
    return ordered_split(read_table(spark, data_dir, "glyph_features"), ["glyph_id"], 0.8)


def linear_inputs(train: DataFrame) -> Inputs:
    return Inputs.linear(train, GLYPH_FEATURES)


def rbf_inputs(train: DataFrame) -> Inputs:
    return Inputs.gaussian(train, GLYPH_FEATURES, FOURIER_DIMS, GAMMA, SEED)


def _fit_and_score(df: DataFrame, cost: float, inputs, tol: float = 1e-3) -> DataFrame:
    df = cut_lineage(df)
    train = df.filter(F.col("split") == "train")
    model = fit_one_vs_rest(train, "letter", inputs(train), [cost], tol=tol)[0]
    return df.filter(F.col("split") == "test").select(
        "glyph_id", F.col("letter").alias("actual"), model.label().alias("predicted"))


def glyph_linear_svm(spark: SparkSession, data_dir: str, cost: float = 1.0) -> DataFrame:
    # Few inputs make light passes, so the minimum can be found more closely.
    return _fit_and_score(glyphs(spark, data_dir), cost, linear_inputs, tol=1e-5)


def glyph_rbf_svm(spark: SparkSession, data_dir: str, cost: float = 1.0) -> DataFrame:
    return _fit_and_score(glyphs(spark, data_dir), cost, rbf_inputs)


def agreement_table(predictions: DataFrame) -> DataFrame:
    """Share of correct and wrong predictions."""
    return (predictions.select((F.col("actual") == F.col("predicted")).alias("agree"))
            .groupBy("agree").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy())))


def _accuracies(df: DataFrame, models: list[OneVsRestSVM]) -> list[float]:
    return list(df.agg(*[F.avg((F.col("letter") == m.label()).cast("double")) for m in models]).first())


def glyph_svm_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cut_lineage(glyphs(spark, data_dir))
    train = df.filter(F.col("split") == "train").drop("split")
    # Within training glyphs the last 20% by id validate; test glyphs never take part.
    fitted = train.count()
    fitted -= fitted // 5
    inner = cut_lineage(row_number(train, ["glyph_id"], name="_row")
                        .withColumn("part", F.when(F.col("_row") <= fitted, "fit").otherwise("validation")).drop("_row"))
    fit = inner.filter(F.col("part") == "fit")
    models = fit_one_vs_rest(fit, "letter", rbf_inputs(fit), COSTS)
    results = list(zip(COSTS, _accuracies(inner.filter(F.col("part") == "validation"), models)))
    best_cost = min(results, key=lambda r: (-r[1], r[0]))[0]
    best = fit_one_vs_rest(train, "letter", rbf_inputs(train), [best_cost])
    test_acc = _accuracies(df.filter(F.col("split") == "test"), best)[0]
    rows = [(c, a, c == best_cost, test_acc if c == best_cost else None) for c, a in results]
    return spark.createDataFrame(rows, "cost double, validation_accuracy double, best boolean, "
                                       "test_accuracy double")
