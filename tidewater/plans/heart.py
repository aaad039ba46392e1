"""Clinical heart readings: typing, scaling, publishing, decoding, SVM training and scoring.

Raw readings keep every cell as text.  Columns are always bound by name,
never by position, so a file whose columns come in another order (or with
an extra column) still feeds each feature its own values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import is_object, text_fields
from tidewater.functions.numbers import lenient_number
from tidewater.operators.ml import (
    accuracy,
    as_array,
    binary_quality,
    latest_model_path,
    majority_share,
    model_load,
    model_quality,
    model_save,
    pipeline_fit,
    report,
    standard_scale,
    svc_recipe,
    train_test_split,
    tune_regularisation,
    vector_assemble,
)
from tidewater.operators.panels import date_histogram
from tidewater.session import run_folder, stable_folder
from tidewater.sources.tables import read_table
from tidewater.sources.topics import envelope, read_published, topic_publish, topic_read, topic_subscribe
from tidewater.streaming.runner import read_batches
from tidewater.streaming.topics import stream_score

# The twelve model features, in model order (thalachh is not one of them).
FEATURES = ["age", "sex", "cp", "trtbps", "chol", "fbs", "restecg", "exng", "oldpeak", "slp", "caa", "thall"]
# The thirteen measurements carried by a cardiology message, in message order.
MESSAGE_FIELDS = ["age", "sex", "cp", "trtbps", "chol", "fbs", "restecg", "thalachh",
                  "exng", "oldpeak", "slp", "caa", "thall"]
LABEL = "output"
TOPIC = "cardiology"
# Regularisations that the tuning of the heart model compares.
REGULARISATIONS = [0.01, 0.1, 1.0]


def typed_readings(raw: DataFrame) -> DataFrame:
    """``reading_id``, the twelve features and the label as floats; bad cells null."""
    return raw.select(
        F.col("reading_id").cast("bigint").alias("reading_id"),
        *[lenient_number(c, "float").alias(c) for c in FEATURES + [LABEL]],
    )


def complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(how="any", subset=cols)


def heart_model_folder(spark: SparkSession, root: str) -> str:
    """Where the SVM trained on the readings under ``root`` is kept."""
    return stable_folder(spark, "models/heart_svm", root)


def train_heart_svm(raw: DataFrame, model_path: str) -> DataFrame:
    """Fit assemble -> standardise -> linear SVM on the training rows, save it
    as a new version under ``model_path``, and return the held-out rows with
    ``reading_id, label, prediction``.
    """
    typed = complete(typed_readings(raw), FEATURES + [LABEL])
    train, test = train_test_split(typed, "reading_id")
    model = pipeline_fit(train, svc_recipe(FEATURES, LABEL, max_iter=100, reg=0.1))
    saved = model_save(model, model_path, binary_quality(_scored(model, test)))
    return _scored(model_load(saved), test)


def _scored(model, typed: DataFrame) -> DataFrame:
    return model.transform(typed).select(
        "reading_id", F.col(LABEL).cast("double").alias("label"), F.col("prediction").cast("double")
    )


def heart_model(spark: SparkSession, root: str):
    """The newest saved heart model for ``root``, trained first if none exists yet."""
    folder = heart_model_folder(spark, root)
    if latest_model_path(spark, folder) is None:
        train_heart_svm(read_table(spark, root, "heart_readings"), folder)
    return model_load(latest_model_path(spark, folder))


def heart_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the twelve features and the label as floats."""
    return typed_readings(read_table(spark, root, "heart_readings"))


def heart_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardised feature vectors of the readings whose twelve features are all present."""
    rows = complete(heart_typed_rows(spark, root), FEATURES)
    assembled = vector_assemble(FEATURES).transform(rows)
    scaler = standard_scale("features", "scaled").fit(assembled)
    return scaler.transform(assembled).select("reading_id", as_array("scaled").alias("scaled"))


def heart_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score every complete reading with the saved SVM, not refitted; held-out accuracy is logged."""
    model = heart_model(spark, root)
    scored = _scored(model, complete(heart_typed_rows(spark, root), FEATURES + [LABEL]))
    report("heart_batch_scoring", binary_quality(train_test_split(scored, "reading_id")[1]))
    return scored


def heart_model_quality(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train a new version of the heart model and list the held-out figures of all versions.

    ``folder`` keeps the versions; without it a new one is taken.
    """
    folder = folder or run_folder(spark, "heart_models")
    train_heart_svm(read_table(spark, root, "heart_readings"), folder)
    return model_quality(spark, folder)


def heart_model_tuning(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Try several regularisations of the heart model by cross-validation; fit and save the best.

    The held-out readings only measure the chosen model.  ``folder`` keeps its
    versions; without it a new one is taken.
    """
    typed = complete(heart_typed_rows(spark, root), FEATURES + [LABEL])
    train, test = train_test_split(typed, "reading_id")
    model, tried = tune_regularisation(train, svc_recipe(FEATURES, LABEL), LABEL, "reading_id", REGULARISATIONS)
    saved = model_save(model, folder or run_folder(spark, "heart_tuning"), binary_quality(_scored(model, test)))
    held_out = accuracy(_scored(model_load(saved), test), "label")
    rows = [(*row, held_out if row[-1] else None) for row in tried]
    return spark.createDataFrame(rows, "regularisation double, cv_accuracy double, chosen boolean, held_out_accuracy double")


def heart_holdout_accuracy(spark: SparkSession, root: str) -> tuple[float, float]:
    """(accuracy, majority share) of the saved model on the held-out readings."""
    scored = heart_batch_scoring(spark, root)
    _, test = train_test_split(scored, "reading_id")
    return accuracy(test, "label"), majority_share(test, "label")


def cardiology_messages(raw: DataFrame) -> DataFrame:
    """One message per reading: key = reading id, value = JSON of the 13 measurements.

    Cells that are not numbers are written as JSON null; the label is left out.
    """
    value = F.to_json(
        F.struct(*[lenient_number(c, "double").alias(c) for c in MESSAGE_FIELDS]),
        {"ignoreNullFields": "false"},
    )
    return raw.select(*envelope(TOPIC, F.col("reading_id").cast("string"), value))


def heart_record_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every reading to the cardiology topic and read the topic back."""
    sink = run_folder(spark, "cardiology_topic")
    topic_publish(cardiology_messages(read_table(spark, root, "heart_readings")), sink)
    return read_published(spark, sink, [TOPIC])


def decode_cardiology(messages: DataFrame) -> DataFrame:
    """Measurements of cardiology messages as floats; non-object payloads in ``corrupt``."""
    value = F.col("value").cast("string")
    d = text_fields(value, MESSAGE_FIELDS)
    ok = is_object(F.col("_d"))
    return messages.select(
        "*", d.alias("_d"),
    ).select(
        *messages.columns,
        F.col("key").cast("string").alias("key_text"),
        *[F.when(ok, lenient_number(F.col(f"_d.{c}"), "float")).alias(c) for c in MESSAGE_FIELDS],
        F.when(~ok, value).alias("corrupt"),
    )


def cardiology_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed cardiology messages, undecodable payloads kept in ``corrupt``."""
    d = decode_cardiology(topic_read(spark, root, "topic_messages", [TOPIC]))
    return d.select("partition", "offset", F.col("key_text").alias("key"), *MESSAGE_FIELDS, "corrupt")


# --- SQL statements of the same results, used as independent checks -------

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN CAST(trim({c}) AS {t}) END"

HEART_TYPED_ROWS_SQL = "SELECT reading_id, " + ", ".join(
    _NUM.format(c=c, t="FLOAT") + f" AS {c}" for c in FEATURES + [LABEL]
) + " FROM heart_readings"

CARDIOLOGY_DECODE_SQL = """
WITH m AS (SELECT partition, "offset", decode(key) AS k, decode(value) AS v FROM topic_messages WHERE topic = 'cardiology'),
j0 AS (SELECT *, coalesce(json_valid(v), false) AS valid FROM m),
j AS (SELECT *, valid AND json_type(CASE WHEN valid THEN v END) = 'OBJECT' AS ok,
             CASE WHEN valid THEN v END AS jv FROM j0)
SELECT partition, "offset", k AS key, """ + ", ".join(
    f"CASE WHEN ok THEN try_cast(trim(jv ->> '{c}') AS FLOAT) END AS {c}" for c in MESSAGE_FIELDS
) + ", CASE WHEN NOT ok THEN v END AS corrupt FROM j"


def score_arrivals(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Score cardiology messages as they arrive; returns (scored records, rejected messages).

    The topic is read as a stream from its earliest message and scored with the
    saved SVM.  Each scored record is stored with its prediction below ``folder``;
    messages that are not JSON objects or lack a feature go to a quarantine there.
    A later call with the same ``folder`` goes on where this one stopped.
    """
    model = heart_model(spark, root)
    decoded = decode_cardiology(topic_subscribe(spark, root, "topic_messages", [TOPIC]))
    good = F.col("corrupt").isNull()
    for c in FEATURES:
        good = good & F.col(c).isNotNull()
    source = ["partition", "offset", F.col("key_text").alias("key"), "timestamp"]
    record, rejected = [*source, *FEATURES], [*source, F.col("value").cast("string").alias("value")]
    stream_score(
        decoded, good, model, keep=record, bad_cols=rejected,
        sink=f"{folder}/predictions", quarantine=f"{folder}/quarantine", checkpoint=f"{folder}/checkpoint",
    )
    scored = decoded.select(*record, F.lit(None).cast("double").alias("prediction")).schema
    return (read_batches(spark, f"{folder}/predictions", scored),
            read_batches(spark, f"{folder}/quarantine", decoded.select(*rejected).schema))


def heart_stream_scoring(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The saved SVM's prediction for every complete cardiology message, scored as a stream.

    A call with the ``folder`` of an earlier one goes on where that one stopped.
    """
    scored, _ = score_arrivals(spark, root, folder or run_folder(spark, "heart_stream_scoring"))
    return scored.select("partition", "offset", "key", "prediction")


def heart_alert_panel(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per day, how many arriving records were scored, rejected and found at risk; empty days kept.

    A call with the ``folder`` of an earlier one goes on where that one stopped.
    """
    scored, rejected = score_arrivals(spark, root, folder or run_folder(spark, "heart_alerts"))
    seen = scored.select("timestamp", "prediction").unionByName(rejected.select("timestamp"), allowMissingColumns=True)
    days = date_histogram(seen, "timestamp", interval="day", metrics={
        "scored": F.count("prediction"), "rejected": F.count_if(F.col("prediction").isNull()),
        "at_risk": F.count_if(F.col("prediction") == 1),
    })
    return days.select(F.col("bucket_start").cast("date").alias("day"), "scored", "rejected", "at_risk")


HEART_SCALED_FEATURES_SQL = (
    "WITH t AS (" + HEART_TYPED_ROWS_SQL + "), c AS (SELECT * FROM t WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES) + "), s AS (SELECT "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}" for c in FEATURES)
    + " FROM c) SELECT reading_id, ["
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END" for c in FEATURES)
    + "] AS scaled FROM c, s"
)
