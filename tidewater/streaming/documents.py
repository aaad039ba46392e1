"""Streams into document tables: CSV rows as documents, and change feeds merged by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.documents import latest_by_key
from tidewater.operators.ranking import with_rank
from tidewater.session import has_subfolders
from tidewater.sources.csv import csv_scan_header
from tidewater.streaming.runner import run_available, write_batch


# What Spark's binary file source yields; only the path is read here, never the content.
_ARRIVALS = "path string, modificationTime timestamp, length long, content binary"


def csv_stream_scan(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Newly landed CSV files as a stream of their paths, for :func:`landed_rows`."""
    return (
        spark.readStream.format("binaryFile").schema(_ARRIVALS)
        .option("maxFilesPerTrigger", max_files_per_trigger).load(landing).select("path")
    )


def landed_rows(arrivals: DataFrame) -> DataFrame:
    """Rows of the CSV files of one micro-batch, each file's columns named by its own header."""
    return csv_scan_header(arrivals.sparkSession, [row["path"] for row in arrivals.collect()])


def stream_index_sink(
    stream: DataFrame, to_docs, order_by: str, sink: str, checkpoint: str,
    trigger: dict | None = None,
) -> None:
    """Write each micro-batch as documents with ids ``<batch_id>-<idx>``.

    ``to_docs`` turns the batch into document rows; ``idx`` is the 0-based
    rank by ``order_by`` inside the batch, computed without a global
    window.  Documents are written by the executors, and a replayed batch
    rewrites only its own documents.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ranked, cached = with_rank(to_docs(batch), order_by, "_idx")
        doc_id = F.concat(F.lit(f"{batch_id}-"), F.col("_idx").cast("string"))
        write_batch(ranked.select(doc_id.alias("_id"), *[c for c in ranked.columns if c != "_idx"]),
                    sink, batch_id)
        cached.unpersist()

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger=trigger)


def read_documents(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """Documents written by :func:`stream_index_sink` (empty before the first batch)."""
    from tidewater.streaming.runner import read_batches

    return read_batches(spark, sink, schema)


def merge_change_stream(
    changes: DataFrame, key: str, seq: str, deltas: str, checkpoint: str,
    trigger: dict | None = None,
) -> None:
    """Merge each micro-batch of whole-document changes into the table's change log.

    Per batch only the highest ``seq`` per key survives and is written to
    the batch's own folder; readers merge the log with the base table by
    highest ``seq`` (merge on read), so batch boundaries and replays do not
    change the result.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_by_key(batch, key, seq), deltas, batch_id)

    run_available(changes.writeStream.foreachBatch(per_batch), checkpoint, trigger=trigger)


def read_merged(spark: SparkSession, base: DataFrame, deltas: str, key: str, seq: str) -> DataFrame:
    """The current documents: base rows (no ``seq``) replaced by the latest change per key.

    The logged changes are reduced to one winner per key; base rows are
    kept only for keys without a winner (an anti join, broadcast by
    adaptive execution when the change log is small), so the base table is
    never shuffled as a whole.
    """
    cols = [key, seq] + [c for c in base.columns if c not in (key, seq)]
    start = base.select(key, F.lit(None).cast("bigint").alias(seq), *cols[2:])
    if not has_subfolders(spark, deltas, "batch_id=*"):
        return start
    winners = latest_by_key(spark.read.parquet(deltas).select(*cols), key, seq)
    kept = start.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*cols))


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table}/snapshots/upto=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(int(str(s.getPath().getParent().getName()).split("=", 1)[1]) for s in found)


def _batch_ids(spark: SparkSession, deltas: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{deltas}/batch_id=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(str(s.getPath().getName()).split("=", 1)[1]) for s in (fs.globStatus(pattern) or []))


def read_current(spark: SparkSession, base: DataFrame, table: str, key: str, seq: str) -> DataFrame:
    """Current documents of a change-logged table with snapshots.

    ``table/changes`` holds the per-batch change log written by
    :func:`merge_change_stream`; ``table/snapshots/upto=<id>`` holds merged
    copies written by :func:`compact_change_log`.  The newest snapshot
    replaces ``base`` and only the batches after it are merged on read, so
    the work per read stays bounded by the changes since the last compaction.
    """
    deltas = f"{table}/changes"
    done = _snapshots(spark, table)
    if done:
        upto = done[-1]
        base = spark.read.parquet(f"{table}/snapshots/upto={upto}")
        cols = [key, seq] + [c for c in base.columns if c not in (key, seq)]
        later = [b for b in _batch_ids(spark, deltas) if b > upto]
        if not later:
            return base.select(*cols)
        paths = [f"{deltas}/batch_id={b}" for b in later]
        logged = spark.read.option("basePath", deltas).parquet(*paths).select(*cols)
        winners = latest_by_key(logged, key, seq)
        kept = base.select(*cols).join(winners.select(key), key, "left_anti")
        return kept.unionByName(winners.select(*cols))
    return read_merged(spark, base, deltas, key, seq)


def compact_change_log(spark: SparkSession, base: DataFrame, table: str, key: str, seq: str) -> str | None:
    """Write the current documents as a new snapshot covering every committed batch.

    The snapshot goes to a new folder named after the last batch it covers;
    earlier snapshots and the log are left in place (readers simply start
    from the newest snapshot).  Returns the snapshot folder, or None when
    nothing new was logged since the last one.
    """
    ids = _batch_ids(spark, f"{table}/changes")
    done = _snapshots(spark, table)
    if not ids or (done and ids[-1] <= done[-1]):
        return None
    upto = ids[-1]
    paths = [f"{table}/changes/batch_id={b}" for b in ids if b <= upto and (not done or b > done[-1])]
    current_base = spark.read.parquet(f"{table}/snapshots/upto={done[-1]}") if done else base
    cols = [key, seq] + [c for c in base.columns if c not in (key, seq)]
    if not done:
        current_base = current_base.select(key, F.lit(None).cast("bigint").alias(seq), *cols[2:])
    logged = spark.read.option("basePath", f"{table}/changes").parquet(*paths).select(*cols)
    winners = latest_by_key(logged, key, seq)
    merged = current_base.select(*cols).join(winners.select(key), key, "left_anti").unionByName(
        winners.select(*cols)
    )
    out = f"{table}/snapshots/upto={upto}"
    merged.write.parquet(out)
    return out
