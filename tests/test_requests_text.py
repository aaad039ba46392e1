import os

import pytest
from pyspark.sql import functions as F

from oracle import duck
from tidewater.plans import requests


def test_daily_unique_ips_within_five_percent(spark, sf001):
    est = {r["day"]: r["approx_unique_ips"] for r in requests.approx_daily_unique_ips(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT ip) FROM access_requests GROUP BY 1"
    ).fetchall()
    assert len(est) == len(exact)
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, sf001):
    got = {r["ip"]: r["approx_count"] for r in requests.approx_top_client_ips(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM access_requests").fetchone()[0]
    counts = dict(con.execute("SELECT ip, count(*) FROM access_requests GROUP BY ip").fetchall())
    for ip, n in counts.items():
        if n >= 0.02 * total:
            assert ip in got
        if n < 0.01 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.005 * total


def test_heavy_hitters_of_a_small_table_keep_the_bound(spark):
    from tidewater.operators.sketches import heavy_hitters
    rows = [("hot",)] * 300 + [("warm",)] * 120 + [(f"cold{i}",) for i in range(580)]
    df = spark.createDataFrame(rows, "ip string").repartition(5)
    got = {r["item"]: r["approx_count"] for r in heavy_hitters(df, "ip", 0.1, 0.05).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 300) <= 50 and abs(got["warm"] - 120) <= 50


def test_log_append_never_rewrites(spark, scratch):
    from tidewater.sources.logs import log_append, read_log
    # Made-up requests for the test.
    df = spark.createDataFrame(
        [("1.1.1.1", "a\tb"), ("2.2.2.2", None), ("3.3.3.3", "x\r\ny"), ("4.4.4.4", "")],
        "ip string, msg string",
    )
    path = os.path.join(scratch, "log")
    log_append(df, F.col("ip"), F.col("msg"), path)
    log_append(df.limit(1), F.col("ip"), F.col("msg"), path)
    got = sorted((r["ip"], r["message"]) for r in read_log(spark, path).collect())
    assert got == sorted([
        ("1.1.1.1", "a\tb"), ("1.1.1.1", "a\tb"), ("2.2.2.2", "not specified."),
        ("3.3.3.3", "x  y"), ("4.4.4.4", ""),
    ])


def test_word_rules_on_small_rows(spark):
    from tidewater.operators.words import word_count
    # Two spaces after Hello give an empty token; "hello," is dropped whole; the
    # first "école" is written decomposed (e + combining accent), so it is dropped.
    df = spark.createDataFrame([("hello hello, Hello  città hello tiny",), ("école école",)], "value string")
    got = {r["word"]: r["count"] for r in word_count(df, "value", 5).collect()}
    assert got == {"hello": 2, "Hello": 1, "città": 1, "école": 1}


def test_sketches_on_odd_rows(spark, odd):
    con = duck(odd)
    est = {r["day"]: r["approx_unique_ips"] for r in requests.approx_daily_unique_ips(spark, odd).collect()}
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT ip) FROM access_requests GROUP BY 1"
    ).fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())
    total = con.execute("SELECT count(*) FROM access_requests").fetchone()[0]
    counts = dict(con.execute("SELECT ip, count(*) FROM access_requests GROUP BY ip").fetchall())
    got = {r["ip"]: r["approx_count"] for r in requests.approx_top_client_ips(spark, odd).collect()}
    assert all(ip in got for ip, n in counts.items() if n >= 0.02 * total)
    assert all(counts[ip] >= 0.01 * total and abs(est_n - counts[ip]) <= 0.005 * total
               for ip, est_n in got.items())
