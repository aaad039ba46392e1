"""Operators against brute-force Python versions on small generated rows."""

import datetime as dt
import math
from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidewater.operators.geo import geo_grid_clusters
from tidewater.operators.prepare import event_retention
from tidewater.operators.ranking import with_rank
from tidewater.operators.words import word_count

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
TERMS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "A", "ä"]))


# Pieces include a decomposed accent (e + combining mark), which is not a letter.
WORDS = st.lists(st.sampled_from(list("abcd\u00e9, \tXYZ1") + ["e\u0301"]), max_size=40).map("".join)


@SETTINGS
@given(lines=st.lists(WORDS, max_size=10))
def test_word_count_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["word"]: r["count"] for r in word_count(df, "value", 5).collect()}
    want = Counter(
        t for line in lines for t in line.split(" ")
        if regex.fullmatch(r"\p{L}+", t) and len(t) >= 5
    )
    assert got == dict(want)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 500), st.integers(0, 40)),
                     max_size=30, unique_by=lambda r: r[1]))
def test_retention_matches_brute_force(spark, rows):
    base = dt.datetime(2024, 3, 31)
    data = [(i, k, base - dt.timedelta(minutes=m * 37), size) for i, (k, m, size) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, k string, ts timestamp, size bigint")
    got = {r["id"] for r in event_retention(df, "k", "ts", "id", "size", "2024-03-31 00:00:00",
                                            max_age="5 HOURS", max_bytes=60, chunk_seconds=1800).collect()}
    want = set()
    for key in ("k1", "k2"):
        mine = [d for d in data if d[1] == key and d[2] >= base - dt.timedelta(hours=5)]
        total = 0
        for d in sorted(mine, key=lambda d: (d[2], d[0]), reverse=True):
            total += d[3]
            if total <= 60:
                want.add(d[0])
    assert got == want


@SETTINGS
@given(points=st.lists(st.tuples(st.floats(-95, 95), st.floats(-185, 185)), max_size=25))
def test_tiles_match_brute_force(spark, points):
    df = spark.createDataFrame(points, "lat double, lon double")
    got = {(r["x"], r["y"]): r["count"] for r in geo_grid_clusters(df, F.col("lat"), F.col("lon"), 3).collect()}
    want = Counter()
    for lat, lon in points:
        if not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        c = min(max(lat, -85.05112878), 85.05112878)
        x = min(max(math.floor((lon + 180) / 360 * 8), 0), 7)
        y = min(max(math.floor((1 - math.asinh(math.tan(math.radians(c))) / math.pi) / 2 * 8), 0), 7)
        want[(x, y)] += 1
    assert got == dict(want)


TEXTS = st.one_of(st.none(), st.lists(st.sampled_from(list("ab cd.") + ["Ab", " x1"]), max_size=20).map("".join))


@SETTINGS
@given(keys=st.lists(st.integers(-1000, 1000), unique=True, max_size=60), parts=st.integers(1, 6))
def test_rank_is_position_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    ranked, cached = with_rank(df, "k", partitions=parts)
    got = {r["k"]: r["idx"] for r in ranked.collect()}
    cached.unpersist()
    assert got == {k: i for i, k in enumerate(sorted(keys))}
