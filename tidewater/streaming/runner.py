"""Running streaming queries to completion and idempotent micro-batch writes.

Jobs in this package are real Structured Streaming queries: they keep their
progress in a checkpoint folder and can be stopped and restarted at any
point.  ``run_available`` processes everything available now (in as many
micro-batches as the source limits allow) and returns when done, which is
how a scheduled job or a test drives a stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.session import has_subfolders, is_local, path_exists, rename

#: How streams write the files of their checkpoints, and the way that starts no shell commands on local disks.
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def light_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Let streams started inside write a checkpoint on a local or mounted disk in a quarter of the time.

    The files are the same, so a stream may restart with or without it.  Other file
    systems, and sessions that chose a way of their own, keep theirs.
    """
    if not is_local(spark, checkpoint) or spark.conf.get(CHECKPOINT_FILES, None):
        yield
        return
    spark.conf.set(CHECKPOINT_FILES, PLAIN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_FILES)


def run_available(
    writer: DataStreamWriter, checkpoint: str, path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    By default it processes everything available now (as many micro-batches
    as the source limits allow) and returns when done.  With ``trigger``
    (e.g. ``{"processingTime": "10 seconds"}``) the query keeps running and
    is returned at once, for continuous deployment.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
        return writer.start(path) if path else writer.start()
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", by: str | None = None, **options) -> None:
    """Commit one micro-batch's rows as ``root/batch_id=<id>``, exactly once.

    The rows are written to a hidden pending folder and then renamed into
    place.  A replayed batch (same id, same input after a restart) finds its
    folder already committed and writes nothing, so retries neither
    duplicate nor lose rows and nothing written earlier is ever deleted.
    Readers see the batch id as a column and skip the hidden folder.  ``by``
    names a column whose values get a folder each; ``options`` are the writer's.
    """
    spark = df.sparkSession
    final = f"{root}/batch_id={batch_id}"
    if path_exists(spark, final):
        return
    pending = f"{root}/_pending/batch_id={batch_id}-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).save(pending, partitionBy=by)
    if not rename(spark, pending, final):
        raise OSError(f"micro-batch {batch_id} could not be moved to {final}")


def stream_resume(
    stream: DataFrame, per_batch, folder: str, group: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a consumer application identified by ``group`` over ``stream``.

    Every group has its own checkpoint under ``folder``, so several
    applications each read the whole source, and each restarts exactly where
    its own last committed micro-batch ended.
    """
    checkpoint = f"{folder}/group={group}/checkpoint"
    return run_available(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger=trigger)


def read_batches(spark, root: str, schema=None) -> DataFrame:
    """All committed per-batch outputs under ``root`` (without the batch id).

    When no batch has been committed yet the result is empty, with
    ``schema`` when it is given.
    """
    if not has_subfolders(spark, root, "batch_id=*"):
        if schema is None:
            raise ValueError(f"no committed batches under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch_id")
