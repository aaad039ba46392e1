"""Streams survive stops: restarts resume from the checkpoint without loss or repeats."""

import json
import os

from pyspark.sql import functions as F

from tidewater.operators.documents import doc_upsert
from tidewater.streaming.documents import (
    csv_stream_scan,
    landed_rows,
    merge_change_stream,
    read_documents,
    read_merged,
    stream_index_sink,
)
from tidewater.streaming.quotes import FolderReceiver, decoded_bodies, json_push


def _lines(spark, start, n):
    # Made-up lines with tabs, blanks and empty text.
    return spark.createDataFrame(
        [(i, ["", " lead", "tab\there", "x  y", "Ünïcode"][i % 5] + str(i)) for i in range(start, start + n)],
        "line_id bigint, value string",
    )


def test_csv_documents_ids_per_batch(spark, scratch):
    landing, sink, cp = (os.path.join(scratch, d) for d in ("landing", "docs", "cp"))
    columns = [["reading_id", "age"], ["age", "reading_id"]]
    for k, rows in enumerate([[(5, "63"), (2, " 41.0 ")], [(9, "?"), (7, "")]]):
        spark.createDataFrame(rows, "reading_id int, age string").select(*columns[k]).coalesce(1).write.option(
            "header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(os.path.join(landing, f"b{k}"))
        stream = csv_stream_scan(spark, landing + "/*")
        to_docs = lambda b: landed_rows(b).select(F.col("reading_id").cast("bigint"), F.trim("age").try_cast("float").alias("age"))
        stream_index_sink(stream, to_docs, "reading_id", sink, cp)
    got = sorted((r["_id"], r["reading_id"], r["age"]) for r in read_documents(spark, sink).collect())
    assert got == [("0-0", 2, 41.0), ("0-1", 5, 63.0), ("1-0", 7, None), ("1-1", 9, None)]


def test_change_merge_equals_upsert_for_any_batching(spark, scratch):
    # Made-up documents and changes; id "b" changes twice, out of order.
    base = spark.createDataFrame([("a", "A0"), ("b", "B0"), ("c", "C0")], "doc_id string, name string")
    changes = spark.createDataFrame(
        [("b", 5, "B5"), ("d", 1, "D1"), ("b", 3, "B3"), ("a", 2, "A2")], "doc_id string, seq bigint, name string"
    )
    landing, deltas, cp = (os.path.join(scratch, d) for d in ("landing", "deltas", "cp"))
    changes.repartition(3).write.parquet(landing)
    stream = spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    merge_change_stream(stream, "doc_id", "seq", deltas, cp)
    merged = read_merged(spark, base, deltas, "doc_id", "seq")
    want = doc_upsert(base, changes, "doc_id", "seq").drop("result")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.select(*merged.columns).collect()))


def test_push_is_at_least_once_with_a_flaky_receiver(spark, scratch):
    folder = os.path.join(scratch, "received")

    class Flaky(FolderReceiver):
        calls = 0

        def __call__(self, bodies):
            marker = os.path.join(scratch, "failed-once")
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise ConnectionError("receiver unavailable")
            super().__call__(bodies)

    df = spark.createDataFrame([(1, "hi", None), (2, None, "neutral")], "response_id bigint, message string, polarity string")
    json_push(df.coalesce(1), ["response_id", "message", "polarity"], Flaky(folder), backoff=0.01)
    got = sorted(tuple(r) for r in decoded_bodies(spark, folder, df.schema).collect())
    assert got == [(1, "hi", None), (2, None, "neutral")]


def test_each_group_reads_whole_topic_and_resumes(spark, scratch):
    from tidewater.streaming.runner import stream_resume, write_batch

    landing, apps = os.path.join(scratch, "topic"), os.path.join(scratch, "apps")

    def publish(i, n):
        # Made-up order messages.
        rows = [("orders", i * 100 + j, json.dumps({"order": i * 100 + j})) for j in range(n)]
        spark.createDataFrame(rows, "topic string, offset bigint, v string").select(
            "topic", "offset", F.col("v").cast("binary").alias("value")).write.parquet(f"{landing}/m{i}")

    def consume(group):
        stream = spark.readStream.schema("topic string, offset bigint, value binary").parquet(landing + "/*")
        stream_resume(stream, lambda b, i: write_batch(b.select("offset"), f"{apps}/{group}/out", i), apps, group)
        return sorted(r["offset"] for r in spark.read.parquet(f"{apps}/{group}/out").collect())

    publish(0, 3)
    assert consume("a") == [0, 1, 2]
    publish(1, 2)
    assert consume("a") == [0, 1, 2, 100, 101]
    assert consume("b") == [0, 1, 2, 100, 101]


def test_compaction_keeps_the_current_documents(spark, scratch):
    from tidewater.streaming.documents import compact_change_log, read_current

    # Made-up documents and three waves of changes.
    base = spark.createDataFrame([("a", "A0"), ("b", "B0")], "doc_id string, name string")
    table = os.path.join(scratch, "table")
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    waves = [[("a", 4, "A4"), ("c", 1, "C1")], [("a", 2, "A2"), ("b", 7, "B7")], [("c", 9, "C9")]]
    schema = "doc_id string, seq bigint, name string"
    seen = []
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(os.path.join(landing, f"w{i}"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
        merge_change_stream(stream, "doc_id", "seq", f"{table}/changes", cp)
        seen += wave
        if i == 1:
            assert compact_change_log(spark, base, table, "doc_id", "seq") is not None
        got = sorted(map(tuple, read_current(spark, base, table, "doc_id", "seq").collect()))
        want = doc_upsert(base, spark.createDataFrame(seen, schema), "doc_id", "seq").drop("result")
        assert got == sorted(map(tuple, want.select("doc_id", "seq", "name").collect()))


def test_json_ingest_keeps_provenance_and_store_reads_back(spark, scratch):
    from tidewater.sources.jsonl import json_stream_ingest, jsonl_load, jsonl_store
    from tidewater.streaming.quotes import jsonl_store_append

    landing, store, cp = (os.path.join(scratch, d) for d in ("landing", "store", "cp"))
    schema = "message string"
    assert jsonl_load(spark, store, "message string, fetch struct<source:string>").count() == 0
    os.makedirs(landing)
    # Made-up polled responses.
    with open(os.path.join(landing, "poll-1.json"), "w") as out:
        out.write('{"message": "good day"}\n{"message": null}\n')
    events = json_stream_ingest(spark, landing, schema)
    jsonl_store_append(events.select("message", F.struct(F.col("fetch.source").alias("source")).alias("fetch")),
                       store, cp)
    rows = jsonl_load(spark, store, "message string, fetch struct<source:string>").collect()
    assert sorted((r["message"] or "") for r in rows) == ["", "good day"]
    assert all(r["fetch"]["source"].endswith("poll-1.json") for r in rows)
    batch = os.path.join(scratch, "batch_store")
    jsonl_store(spark.createDataFrame([("x",)], schema), batch)
    jsonl_store(spark.createDataFrame([("y",)], schema), batch)
    assert sorted(r["message"] for r in jsonl_load(spark, batch, schema).collect()) == ["x", "y"]
