"""Declared schemas of the tables the jobs read, and a reader that applies them.

Declaring the schema means a scan never infers types, a drifted file fails
loudly instead of silently changing a column's type, and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 36 interest-term columns of the teen profiles, in table order.
TEEN_TERMS = [
    "basketball", "football", "soccer", "softball", "volleyball", "swimming",
    "cheerleading", "baseball", "tennis", "sports", "cute", "sex", "sexy", "hot",
    "kissed", "dance", "band", "marching", "music", "rock", "god", "church",
    "jesus", "bible", "hair", "dress", "blonde", "mall", "shopping", "clothes",
    "hollister", "abercrombie", "die", "death", "drunk", "drugs",
]

# The ten nucleus measurements of the biopsy table; each comes as _mean, _se, _worst.
TISSUE_MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness", "compactness",
    "concavity", "points", "symmetry", "dimension",
]
TISSUE_FEATURES = [f"{m}_{s}" for s in ("mean", "se", "worst") for m in TISSUE_MEASURES]

WINE_MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
]

GLYPH_FEATURES = [
    "xbox", "ybox", "width", "height", "onpix", "xbar", "ybar", "x2bar", "y2bar",
    "xybar", "x2ybar", "xy2bar", "xedge", "xedgey", "yedge", "yedgex",
]

CONCRETE_INPUTS = ["cement", "slag", "ash", "water", "superplastic", "coarseagg",
                   "fineagg", "age"]


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "sms_messages": _schema([("msg_id", L), ("received_at", TS), ("type", S), ("text", S)]),
    "stop_words": _schema([("word", S), ("lexicon", S)]),
    "loan_applications": _schema([
        ("application_id", L), ("received_at", TS), ("applied_on", S),
        ("checking_balance", S), ("months_loan_duration", I), ("credit_history", S),
        ("purpose", S), ("amount", I), ("savings_balance", S), ("employment_duration", S),
        ("percent_of_income", I), ("years_at_residence", I), ("age", I),
        ("other_credit", S), ("housing", S), ("existing_loans_count", I), ("job", S),
        ("dependents", I), ("phone", S), ("default", S)]),
    "teen_profiles": _schema([("profile_id", L), ("gradyear", I), ("gender", S),
                              ("age", D), ("friends", I)] + [(t, I) for t in TEEN_TERMS]),
    "grocery_baskets": _schema([("basket_id", L), ("store_id", I), ("bought_at", TS),
                                ("received_at", TS), ("items", S)]),
    "churn_members": _schema([
        ("member_id", L), ("loyalty_years", I), ("vehicles_covered", I),
        ("premium_plan_ind", I), ("mobile_app_user", I), ("home_auto_bundle", I),
        ("auto_pay_ind", I), ("recent_rate_increase", I), ("churn", I)]),
    "auto_policies": _schema([
        ("policy_id", L), ("age", I), ("geo_area", S), ("vehicle_type", S),
        ("est_value", D), ("miles_driven", D), ("college_grad_ind", I),
        ("speeding_ticket_ind", I), ("hard_braking_ind", I), ("late_driving_ind", I),
        ("clean_driving_ind", I), ("expenses", D)]),
    "wine_samples": _schema([("sample_id", L), ("color", S)]
                            + [(m, D) for m in WINE_MEASURES] + [("quality", I)]),
    "glyph_features": _schema([("glyph_id", L), ("letter", S)]
                              + [(g, I) for g in GLYPH_FEATURES]),
    "passengers": _schema([
        ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S),
        ("age", D), ("sibsp", I), ("parch", I), ("ticket", S), ("fare", D),
        ("cabin", S), ("embarked", S)]),
    "concrete_mixes": _schema([("mix_id", L)] + [(c, D) for c in CONCRETE_INPUTS[:-1]]
                              + [("age", I), ("strength", D)]),
    "tissue_samples": _schema([("sample_id", L), ("diagnosis", S)]
                              + [(f, D) for f in TISSUE_FEATURES]),
    "embeddings": _schema([("vec_id", L), ("embedding", T.ArrayType(T.FloatType())),
                           ("label", I)]),
    "word_vectors": _schema([("word_id", L), ("word", S), ("vector", T.ArrayType(T.FloatType()))]),
    "loan_signings": _schema([("signing_id", L), ("signed_on", S)]),
    "image_batches": _schema([
        ("batch_id", L), ("images", T.ArrayType(T.ArrayType(I))), ("labels", T.ArrayType(S)),
        ("hidden_weights", T.ArrayType(T.ArrayType(D))), ("hidden_bias", T.ArrayType(D)),
        ("output_weights", T.ArrayType(T.ArrayType(D))), ("output_bias", T.ArrayType(D))]),
    "documents": _schema([("doc_id", L), ("text", S), ("lang", S), ("source", S),
                          ("n_chars", L)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema.

    The column order of the declaration is kept whatever the file's order.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
