"""Distributed 0-based rank of rows by a unique key.

A global ``row_number()`` window would pull every row into one task.
Instead rows are range-partitioned by the key and sorted inside each
partition; each row's position within its partition plus the row count of
all earlier partitions (a table with one row per partition) gives its rank.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, key: str, name: str = "idx", partitions: int | None = None):
    """Return ``(ranked, cached)``: ``df`` with a 0-based rank column by ``key``.

    ``key`` must be unique (as a record id is): equal keys would share one
    range partition.

    ``cached`` is the persisted range-partitioned copy both branches read;
    the caller unpersists it once the result is written.  Without a number of
    ``partitions`` Spark merges small ones, which suits small micro-batches.
    """
    parted = (
        df.repartitionByRange(*([partitions] if partitions else []), key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    local = parted.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos")).cast("bigint")
    ).drop("_part", "_pos", "_offset")
    return ranked, parted
