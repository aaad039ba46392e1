"""Event-time streams: stops lose and repeat nothing, state stays small, and batch jobs agree."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from tidewater.streaming.traffic import monitor_traffic, read_traffic

ENVELOPE = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
REQUEST = "log_id long, clientip string, ts timestamp, response int, bytes long, request string"
START = dt.datetime(2024, 3, 1, 22)


def _after(minutes):
    return START + dt.timedelta(minutes=minutes)


class Landing:
    """Files that arrive one after the other, each a micro-batch of its own."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema, self.files = spark, os.path.join(folder, "landing"), schema, 0

    def add(self, rows):
        path = os.path.join(self.folder, f"f{self.files:03d}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + self.files,) * 2)
        self.files += 1

    def stream(self):
        return self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).parquet(f"{self.folder}/*")


# All rows below are made up for the tests.


def _requests(minutes, first=0):
    """Requests of a busy client and two others, every third one sent twice."""
    rows = []
    for n, minute in enumerate(minutes, first):
        row = (n, ["busy", "busy", "calm", None][n % 4], _after(minute), [200, 404, 503][n % 3], None if n % 5 == 0 else n, f"/{n}")
        rows += [row] * (2 if n % 3 == 0 else 1)
    return rows


def _message(topic, offset, minute, value):
    return (topic, 0, offset, _after(minute), b"k", bytearray(value if isinstance(value, bytes) else json.dumps(value).encode()))


@pytest.mark.parametrize("late", [False, True])
def test_hours_equal_the_batch_counts_when_no_row_is_late(spark, scratch, late):
    landing = Landing(spark, scratch, REQUEST)
    parts = [_requests(range(0, 120, 7)), _requests(range(121, 400, 9), 50), _requests([401, 403], 90)]
    for part in parts:
        landing.add(part)
    landing.add(_requests([1, 2] if late else [], 100) + [(None, None, _after(2000), None, None, None)])
    monitor_traffic(landing.stream(), scratch)
    got = {r["hour_start"]: tuple(r)[1:] for r in read_traffic(spark, scratch).collect()}
    hours = spark.createDataFrame(sum(parts, []), REQUEST).groupBy(F.date_trunc("hour", "ts").alias("hour"))
    expected = {r["hour"]: (r["n"], r["errors"], 0) for r in hours.agg(F.count("*").alias("n"), F.count_if(F.col("response") >= 500).alias("errors")).collect()}
    if late:
        requests, errors, _ = expected[START]
        expected[START] = (requests, errors, 2)
    assert got == expected
