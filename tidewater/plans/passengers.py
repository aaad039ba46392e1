"""Passenger manifest: cleaning, repeatable split, category indices and a survival MLP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.split import is_training
from tidewater.operators.ml import (
    accuracy,
    as_array,
    binary_quality,
    latest_model_path,
    majority_share,
    mlp_recipe,
    model_load,
    model_save,
    pipeline_fit,
    report,
    string_index,
    train_test_split,
    vector_assemble,
)
from tidewater.operators.prepare import clean_missing, select_cast
from tidewater.session import stable_folder
from tidewater.sources.tables import read_table

NUMBERS = ["Survived", "Pclass", "Age", "Fare"]
CATEGORIES = {"Sex": "Gender", "Embarked": "Boarded"}
FEATURES = ["Pclass", "Age", "Fare", "Gender", "Boarded"]
LAYERS = [5, 12, 2]


def clean_passengers(raw: DataFrame) -> DataFrame:
    """Typed passengers without missing values.

    Numbers are read leniently as floats (``NaN`` stays NaN, other text is
    null); ``?`` in a category is missing; rows with any null or NaN go.
    """
    typed = select_cast(
        raw, {c: "float" for c in NUMBERS}, keep=["passenger_id", "Sex", "Embarked"], allow_nan=True
    )
    cleaned = clean_missing(typed, NUMBERS + list(CATEGORIES))
    return cleaned.select("passenger_id", "Survived", "Pclass", "Sex", "Age", "Fare", "Embarked")


def trainable_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Complete passengers whose categories are real ones: neither blank nor ``NaN``."""
    named = [(F.trim(c) != "") & (F.lower(F.trim(c)) != "nan") for c in CATEGORIES]
    return passenger_clean_rows(spark, root).where(named[0] & named[1])


def passenger_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed, complete passenger rows."""
    return clean_passengers(read_table(spark, root, "passengers"))


def passenger_split(spark: SparkSession, root: str) -> DataFrame:
    """Every passenger tagged 'train' or 'test' by a seeded hash of its id."""
    df = read_table(spark, root, "passengers")
    side = F.when(is_training("passenger_id"), F.lit("train")).otherwise(F.lit("test"))
    return df.select("passenger_id", side.alias("split"))


def passenger_index_features(spark: SparkSession, root: str) -> DataFrame:
    """Category indices learned on training rows and the five-number feature vector."""
    clean = passenger_clean_rows(spark, root)
    train, _ = train_test_split(clean, "passenger_id")
    stages = string_index(CATEGORIES)
    indexed = clean
    for stage in stages:
        indexed = stage.fit(train).transform(indexed)
    assembled = vector_assemble(FEATURES).transform(indexed)
    return assembled.select(
        "passenger_id", F.col("Gender").cast("double"), F.col("Boarded").cast("double"),
        as_array("features").alias("features"),
    )


def passenger_model_folder(spark: SparkSession, root: str) -> str:
    return stable_folder(spark, "models/passenger_mlp", root)


def _scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "passenger_id", F.col("Survived").cast("double").alias("label"),
        F.col("prediction").cast("double"),
    )


def passenger_survival_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit index -> assemble -> MLP on training rows, save it, score the held-out rows."""
    clean = trainable_passengers(spark, root)
    train, test = train_test_split(clean, "passenger_id")
    model = pipeline_fit(train, mlp_recipe(FEATURES, CATEGORIES, "Survived", LAYERS))
    path = model_save(model, passenger_model_folder(spark, root), binary_quality(_scored(model, test)))
    return _scored(model_load(path), test)


def passenger_model_reload(spark: SparkSession, root: str) -> DataFrame:
    """Score the held-out passengers with the newest saved model (trained first if none)."""
    folder = passenger_model_folder(spark, root)
    if latest_model_path(spark, folder) is None:
        passenger_survival_training(spark, root)
    _, test = train_test_split(trainable_passengers(spark, root), "passenger_id")
    scored = _scored(model_load(latest_model_path(spark, folder)), test)
    report("passenger_model_reload", binary_quality(scored))
    return scored


def passenger_holdout_accuracy(spark: SparkSession, root: str) -> tuple[float, float]:
    """(accuracy, majority share) of the saved model on the held-out passengers."""
    scored = passenger_model_reload(spark, root)
    return accuracy(scored, "label"), majority_share(scored, "label")


# --- SQL statements of the same results, used as independent checks -------

_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        "THEN CAST(trim({c}) AS FLOAT) WHEN regexp_full_match(trim({c}), '(?i)[+-]?nan') THEN 'NaN'::FLOAT END")

PASSENGER_CLEAN_ROWS_SQL = """
WITH t AS (
  SELECT passenger_id, """ + ", ".join(_NUM.format(c=c) + f" AS {c}" for c in NUMBERS) + """,
         CASE WHEN Sex <> '?' THEN Sex END AS Sex, CASE WHEN Embarked <> '?' THEN Embarked END AS Embarked
  FROM passengers
)
SELECT passenger_id, Survived, Pclass, Sex, Age, Fare, Embarked FROM t
WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND Fare IS NOT NULL
  AND NOT isnan(Survived) AND NOT isnan(Pclass) AND NOT isnan(Age) AND NOT isnan(Fare)
  AND Sex IS NOT NULL AND Embarked IS NOT NULL
"""

PASSENGER_SPLIT_SQL = """
SELECT passenger_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM passengers
"""


def passenger_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five cleaned passengers by id: a quick look at freshly loaded data."""
    from tidewater.operators.prepare import preview_rows

    return preview_rows(passenger_clean_rows(spark, root), ["passenger_id"], 5)


PASSENGER_PREVIEW_SQL = (
    "SELECT * FROM (" + PASSENGER_CLEAN_ROWS_SQL + ") ORDER BY passenger_id LIMIT 5"
)

_TRAIN = "CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80"

PASSENGER_INDEX_FEATURES_SQL = f"""
WITH c AS ({PASSENGER_CLEAN_ROWS_SQL}),
t AS (SELECT * FROM c WHERE {_TRAIN}),
gs AS (SELECT Sex, row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS idx FROM t GROUP BY Sex),
ge AS (SELECT Embarked, row_number() OVER (ORDER BY count(*) DESC, Embarked) - 1 AS idx FROM t GROUP BY Embarked),
ns AS (SELECT count(*) AS n FROM gs),
ne AS (SELECT count(*) AS n FROM ge),
x AS (
  SELECT c.*, CAST(coalesce(gs.idx, ns.n) AS DOUBLE) AS Gender, CAST(coalesce(ge.idx, ne.n) AS DOUBLE) AS Boarded
  FROM c LEFT JOIN gs USING (Sex) LEFT JOIN ge USING (Embarked), ns, ne
)
SELECT passenger_id, Gender, Boarded,
       [CAST(Pclass AS DOUBLE), CAST(Age AS DOUBLE), CAST(Fare AS DOUBLE), Gender, Boarded] AS features
FROM x
"""
