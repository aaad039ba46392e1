import pytest

from oracle import duck
from tidewater.plans import heart


def test_stream_scoring_equals_batch_scoring(spark, sf001):
    streamed = heart.heart_stream_scoring(spark, sf001)
    con = duck(sf001)
    n_ok = con.execute(
        "SELECT count(*) FROM topic_messages WHERE topic = 'cardiology'"
    ).fetchone()[0]
    rows = streamed.collect()
    assert 0 < len(rows) <= n_ok
    decoded = heart.cardiology_decode(spark, sf001).dropna(subset=heart.FEATURES).filter("corrupt IS NULL")
    batch = heart.heart_model(spark, sf001).transform(decoded)
    want = {(r["partition"], r["offset"]): r["prediction"] for r in batch.collect()}
    got = {(r["partition"], r["offset"]): r["prediction"] for r in rows}
    assert got == want
