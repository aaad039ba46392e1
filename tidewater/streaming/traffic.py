"""A request log that arrives as a stream: traffic per hour with late rows counted, and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.visits import PAUSE, visits
from tidewater.streaming.runner import read_batches, run_available, write_batch

_CLOSED = "hour_start timestamp, requests bigint, errors bigint"


def monitor_traffic(requests: DataFrame, folder: str, late: str = "2 hours", trigger: dict | None = None) -> None:
    """Close each hour once, when a request ``late`` after its end has arrived, and count all arrivals.

    ``requests`` is a stream with ``log_id``, ``ts`` and ``response``; a row without
    ``log_id`` only moves the clock.  The state holds open hours only.  What comes
    after an hour has closed is the difference between both counts, so no row is lost.
    """
    counted = F.coalesce(F.when(F.col("ts").isNotNull(), F.col("log_id").isNotNull()), F.lit(False))  # stays above the watermark
    hours = requests.withWatermark("ts", late).where(counted).groupBy(F.window("ts", "1 hour").alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("response") >= 500).alias("errors")
    )
    closed = hours.select(F.col("hour.start").alias("hour_start"), "requests", "errors")
    run_available(closed.writeStream.format("parquet"), f"{folder}/closed_checkpoint", f"{folder}/closed", trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where("log_id is not null").groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(F.count("*").alias("rows"))
        write_batch(arrived, f"{folder}/arrived", batch_id)

    run_available(requests.writeStream.foreachBatch(count), f"{folder}/arrived_checkpoint", trigger=trigger)


def read_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """``hour_start, requests, errors, too_late`` of all hours up to the last one closed."""
    closed = spark.read.schema(_CLOSED).parquet(f"{folder}/closed")
    arrived = read_batches(spark, f"{folder}/arrived", "hour_start timestamp, rows bigint").groupBy("hour_start").agg(F.sum("rows").alias("rows"))
    last = closed.agg(F.max("hour_start")).scalar()
    requests = F.coalesce("requests", F.lit(0))
    return arrived.where(F.col("hour_start") <= last).join(closed, "hour_start", "left").select(
        "hour_start", requests.alias("requests"), F.coalesce("errors", F.lit(0)).alias("errors"), (F.col("rows") - requests).alias("too_late")
    )


def follow_visits(requests: DataFrame, folder: str, late: str = "10 minutes", pause: str = PAUSE, trigger: dict | None = None) -> None:
    """Append each visit to ``folder/visits`` once it is over, that is, ``late`` after the pause that ends it.

    ``requests`` is a stream with ``log_id``, ``clientip``, ``ts``, ``response``,
    ``bytes`` and ``request``; rows with the same ``log_id`` and ``ts`` are copies and
    count once, and a row without ``clientip`` only moves the clock.  The state holds
    open visits and the log numbers of the last ``late``.  Requests that come later
    than that stay out; the batch report over the stored log has them.
    """
    once = requests.withWatermark("ts", late).dropDuplicates(["log_id", "ts"])
    run_available(visits(once, pause).writeStream.format("parquet"), f"{folder}/visits_checkpoint", f"{folder}/visits", trigger)
