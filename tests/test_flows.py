"""Jobs that go on in their own folder, and figures kept with each model version."""

from pyspark.sql import functions as F

from tidewater.operators.ml import binary_quality
from tidewater.plans import heart, quotes
from tidewater.sources.tables import read_table


def test_landed_responses_are_taken_once(spark, scratch):
    # Made-up responses: an object, text after an object, no body.
    bodies = [(1, '{"message": "hi"}'), (2, '{"message": "a"} b'), (3, None)]
    for _ in range(2):
        spark.createDataFrame(bodies, "response_id long, body string").write.mode("append").json(f"{scratch}/landing")
        events = quotes.ingest_landed_responses(spark, f"{scratch}/landing", scratch)
    assert [(r["response_id"], r["message"]) for r in events.collect()] == [(1, "hi"), (1, "hi")]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4


def test_each_training_run_adds_a_row(spark, sf0001, scratch):
    first = heart.heart_model_quality(spark, sf0001, f"{scratch}/models").collect()
    both = heart.heart_model_quality(spark, sf0001, f"{scratch}/models").orderBy("version").collect()
    assert len(first) == 1 and len(both) == 2 and both[0] == first[0]
    held_out = heart.train_heart_svm(read_table(spark, sf0001, "heart_readings"), f"{scratch}/again")
    assert binary_quality(held_out).first() == both[1][1:]
    assert both[1]["accuracy"] > both[1]["majority_share"]


def test_quality_figures(spark):
    # Made-up labels and predictions.
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)]
    scored = spark.createDataFrame(rows, "label double, prediction double")
    assert tuple(binary_quality(scored).first()) == (5, 2, 0.6, 1, 1, 0.6, 0.5, 0.5)
    assert tuple(binary_quality(scored.limit(0)).first()) == (0, 0, None, 0, 0, None, None, None)


def test_alerts_agree_with_scored_messages(spark, sf0001):
    days = heart.heart_alert_panel(spark, sf0001).agg(F.sum("scored"), F.sum("at_risk"), F.sum(F.col("scored") + F.col("rejected"))).first()
    scored = heart.heart_stream_scoring(spark, sf0001)
    messages = read_table(spark, sf0001, "topic_messages").where("topic = 'cardiology'")
    assert tuple(days) == (scored.count(), scored.where("prediction = 1").count(), messages.count())
