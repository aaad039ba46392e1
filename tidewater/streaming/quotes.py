"""Quote responses as a stream: enrich, store as JSON lines, push to a receiver."""

from __future__ import annotations

import re
import time
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.jsonl import jsonl_load
from tidewater.streaming.runner import run_available


def with_fetch_metadata(stream: DataFrame, fields: list[str], target: str = "fetch") -> DataFrame:
    """Keep request/response details of each polled event in one nested field."""
    meta = F.struct(*[F.col(f) for f in fields], F.col("_metadata.file_path").alias("source"))
    return stream.withColumn(target, meta)


def jsonl_store_append(
    stream: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> None:
    """Append every event as one JSON line to the store folder (exactly once)."""
    writer = stream.writeStream.format("json").outputMode("append")
    run_available(writer, checkpoint, store, trigger=trigger)


def jsonl_store_read(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The stored events; a store that does not exist yet reads as an empty table.

    A store written by a stream is read through its commit log, so files of
    unfinished micro-batches are never seen.
    """
    return jsonl_load(spark, store, schema)


class FolderReceiver:
    """A receiving endpoint that stores each delivered request as one file.

    It stands in for an HTTP receiver.  ``folder`` is a path or URI on storage that
    every executor reaches (a shared mount, HDFS, an object store).  Each call writes
    a new file, so a retried delivery may store a body twice but never loses one.
    """

    def __init__(self, folder: str):
        self.folder = re.sub("^file:/+", "file:///", folder)

    def __call__(self, bodies: list[str]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        name = f"delivery-{uuid.uuid4().hex}.jsonl"
        # Readers skip names that start with a dot, so they never see half a file.
        with store.open_output_stream(f"{folder}/.{name}") as out:
            out.write("".join(body + "\n" for body in bodies).encode())
        store.move(f"{folder}/.{name}", f"{folder}/{name}")


def _deliver(send, batch_size: int, attempts: int, backoff: float):
    def push(rows) -> None:
        pending: list[str] = []

        def flush() -> None:
            for attempt in range(attempts):
                try:
                    send(pending)
                    return
                except Exception:
                    if attempt == attempts - 1:
                        raise
                    time.sleep(backoff * (2 ** attempt))

        for row in rows:
            pending.append(row[0])
            if len(pending) >= batch_size:
                flush()
                pending = []
        if pending:
            flush()

    return push


def json_push(df: DataFrame, body: list[str], send, batch_size: int = 500,
              attempts: int = 5, backoff: float = 0.5) -> None:
    """Send each row as one JSON body (nulls kept as JSON null) from the executors.

    ``send`` receives lists of JSON texts; a failed call is retried with
    back-off, and a task that still fails is retried by Spark, so delivery
    is at least once.
    """
    payload = df.select(F.to_json(F.struct(*body), {"ignoreNullFields": "false"}).alias("b"))
    payload.foreachPartition(_deliver(send, batch_size, attempts, backoff))


def json_push_stream(
    stream: DataFrame, body: list[str], send, checkpoint: str, trigger: dict | None = None
) -> None:
    """:func:`json_push` for every micro-batch of a stream."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        json_push(batch, body, send)

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger=trigger)


def decoded_bodies(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Distinct bodies received in ``folder``, decoded by ``schema`` (empty if none arrived)."""
    return jsonl_load(spark, folder, schema).distinct()


__all__ = ["with_fetch_metadata", "jsonl_store_append", "jsonl_store_read", "FolderReceiver",
           "json_push", "json_push_stream", "decoded_bodies"]


def json_push_sink(stream: DataFrame, body: list[str], send, checkpoint: str) -> None:
    """Deliver each event of a stream as one JSON body via ``send``, at least once."""
    json_push_stream(stream, body, send, checkpoint)


def stream_sentiment_pipeline(
    responses: DataFrame, body: str, fetch_fields: list[str], store: str, checkpoint: str,
    lexicon: dict[str, int] | None = None,
) -> StructType:
    """Ingest -> decode message -> lexicon sentiment -> JSON-lines store, continuously.

    Returns the stored event schema, for reading the store back with
    :func:`jsonl_store_read`.
    """
    from tidewater.operators.sentiment import decode_message_body, sentiment_enrich

    events = sentiment_enrich(
        decode_message_body(with_fetch_metadata(responses, fetch_fields), body), "message", lexicon
    )
    keyed = [c for c in responses.columns if c.endswith("_id")]
    events = events.select(*keyed, "fetch", "message", "sentiment")
    jsonl_store_append(events, store, checkpoint)
    return events.schema
