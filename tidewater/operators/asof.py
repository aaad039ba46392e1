"""As-of join: the latest entry of a history at or before each row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, history: DataFrame, key: str, at: str, since: str, entry: str, span: str = "day") -> DataFrame:
    """``rows`` with the history entry that held at ``at``, a struct column named ``entry``.

    ``history`` has ``key``, ``since`` and the struct ``entry``, at most one for each
    key and moment.  Keys match exactly; a row without an earlier entry, key or time
    gets null.  Rows and entries of one key are ordered within each ``span`` of time
    (a unit of ``date_trunc``), so that a frequent key is spread over many tasks; only
    the last entry of each span is carried on to later ones.
    """
    bucket = F.date_trunc(span, F.col("_time"))
    events = rows.withColumns({"_time": F.col(at), "_entry": F.lit(None).cast(history.schema[entry].dataType), "_row": F.lit(True)}).unionByName(
        history.select(key, F.col(since).alias("_time"), F.col(entry).alias("_entry"), F.lit(False).alias("_row")), allowMissingColumns=True
    ).withColumn("_span", bucket)
    inside = Window.partitionBy(key, "_span").orderBy("_time", "_row")  # an entry comes before rows of the same moment
    found = events.withColumn("_entry", F.last("_entry", ignorenulls=True).over(inside)).where("_row")

    changes = history.select(key, F.col(since).alias("_time"), entry).withColumn("_span", bucket)
    last = changes.groupBy(key, "_span").agg(F.max_by(entry, "_time").alias("_carried"))
    spans = rows.select(key, F.col(at).alias("_time")).select(key, bucket.alias("_span")).distinct()
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.join(spans, [key, "_span"], "full").withColumn("_carried", F.last("_carried", ignorenulls=True).over(before))
    carried = carried.select(F.col(key).alias("_key"), F.col("_span").alias("_since"), "_carried").where("_carried is not null")

    joined = found.join(carried, (F.col(key) == F.col("_key")) & (F.col("_span") == F.col("_since")), "left")
    held: Column = F.when(F.col(key).isNotNull() & F.col("_time").isNotNull(), F.coalesce("_entry", "_carried"))
    return joined.select(*rows.columns, held.alias(entry))
