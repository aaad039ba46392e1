"""One bad record, a failed rename or a half-saved model never stops or spoils a job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json import is_object, text_fields
from tidewater.functions.numbers import lenient_number, whole_number
from tidewater.operators.ml import latest_model_path
from tidewater.plans.heart import MESSAGE_FIELDS, cardiology_decode, decode_cardiology
from tidewater.plans.passengers import trainable_passengers
from tidewater.plans.quotes import quote_message_decode
from tidewater.streaming import runner

# Made-up payloads: the first three are objects, the others are not.
PAYLOADS = ['{"m":"a"}', ' {"m": null, "x": [1]} ', "{}", '{"m":"a"} trailing', '{"m":"a"}{"m":"b"}', "{'m':'x'}", "NaN", '{"m":"a"}]',
            '{"m":"a"', "[]", '[{"m":"a"}]', "null", "1", "", '{"m":"a"},{"m":"b"}']


def test_only_single_objects_count_as_json(spark):
    rows = spark.createDataFrame([(n, p) for n, p in enumerate(PAYLOADS)], "n int, p string")
    decoded = rows.select("n", text_fields(F.col("p"), ["m"]).alias("d")).select("n", is_object(F.col("d")).alias("ok"), "d.*")
    found = {r["n"]: r for r in decoded.collect()}
    assert [n for n in found if found[n]["ok"]] == [0, 1, 2]
    assert found[0]["m"] == "a" and found[3]["m"] is None and found[3]["_corrupt_record"] == PAYLOADS[3]


def test_words_for_infinity_are_no_numbers(spark):
    rows = spark.createDataFrame([("Infinity",), ("-inf",), ("nan",), ("1e400",), (" 2 ",)], "t string")
    found = [r[0] for r in rows.select(lenient_number("t", "double", allow_nan=True)).collect()]
    assert found[:2] == [None, None] and found[2] != found[2] and found[4] == 2.0


def test_numbers_out_of_range_are_null(spark):
    texts = ["12", "1e3", "12.5", "99999999999999999999", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, 1000, None, None, None, None]


def test_words_for_numbers_are_null_in_readings(spark):
    values = ["NaN", "60f", "12d", "1.5"]
    body = "{" + ", ".join(f'"{c}": "{v}"' for c, v in zip(MESSAGE_FIELDS, values, strict=False)) + "}"
    messages = spark.createDataFrame([(b"1", body.encode())], "key binary, value binary")
    row = decode_cardiology(messages).first()
    assert [row[c] for c in MESSAGE_FIELDS[:4]] == [None, None, None, 1.5] and row["corrupt"] is None


def test_failed_rename_is_an_error(spark, scratch, monkeypatch):
    monkeypatch.setattr(runner, "rename", lambda *_: False)
    with pytest.raises(OSError, match="micro-batch 3"):
        runner.write_batch(spark.range(3), f"{scratch}/sink", 3)


def test_trained_on_real_categories_only(spark, scratch):
    # Made-up passengers.
    rows = [(1, "1", "3", "male", "20", "7", "S"), (2, "1", "3", "", "20", "7", "S"), (3, "0", "2", "female", "30", "9", "NaN")]
    names = "passenger_id long, Survived string, Pclass string, Sex string, Age string, Fare string, Embarked string"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/passengers.parquet")
    assert [r["passenger_id"] for r in trainable_passengers(spark, scratch).collect()] == [1]


def test_no_version_before_a_model_is_complete(spark, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    from tidewater.operators.ml import model_quality, model_save

    model = Pipeline(stages=[VectorAssembler(inputCols=["id"], outputCol="v")]).fit(spark.range(2))
    path = model_save(model, f"{scratch}/models", spark.range(1))
    for folder in ("models", "models_pending"):
        spark.range(1).write.parquet(f"{scratch}/{folder}/v99999999999999999999-x/metadata")
    assert [r["version"] for r in model_quality(spark, f"{scratch}/models").collect()] == [path.rsplit("/", 1)[1]]
    assert latest_model_path(spark, f"{scratch}/models").endswith(path.rsplit("/", 1)[1])
