"""Casting, cleaning, time-range limits, retention and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import lenient_number


def select_cast(
    df: DataFrame,
    types: dict[str, str],
    keep: list[str] | tuple[str, ...] = (),
    allow_nan: bool = False,
) -> DataFrame:
    """Keep ``keep`` as they are and read each column of ``types`` leniently.

    Text cells are parsed by :func:`lenient_number`, so a bad number becomes
    null instead of stopping the job; other source types are ``try_cast``.
    """
    cols = [F.col(c) for c in keep]
    for name, dtype in types.items():
        src = df.schema[name].dataType.simpleString()
        if src == "string" and dtype != "string":
            cols.append(lenient_number(name, dtype, allow_nan).alias(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*cols)


def clean_missing(df: DataFrame, columns: list[str], sentinel: str = "?") -> DataFrame:
    """Turn ``sentinel`` text into null, then drop rows with any null or NaN."""
    out = df
    for name in columns:
        if df.schema[name].dataType.simpleString() == "string":
            out = out.withColumn(name, F.when(F.col(name) != F.lit(sentinel), F.col(name)))
    return out.dropna(how="any", subset=columns)


def time_range_filter(df: DataFrame, ts: str, start: str | Column, end: str | Column) -> DataFrame:
    """Rows whose time lies in ``[start, end]``, both ends inclusive.

    The caller supplies both ends; no clock is read.  The predicate reaches
    the Parquet scan as a pushed filter.
    """
    lo = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    hi = end if isinstance(end, Column) else F.lit(end).cast("timestamp")
    return df.filter((F.col(ts) >= lo) & (F.col(ts) <= hi))


def preview_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def event_retention(
    df: DataFrame,
    by: str,
    ts: str,
    id_col: str,
    size: str,
    now: str,
    max_age: str | None = None,
    max_bytes: int | None = None,
    chunk_seconds: int = 60,
    dedupe: bool = True,
) -> DataFrame:
    """Trim an event table by age, by total size per ``by`` key, or both.

    Age: keep rows with ``ts >= now - max_age``; the predicate is applied
    first so it reaches the scan.  Exact copies of a row then count once
    when ``dedupe`` is set (a hash aggregate over the projected columns, so
    callers should project only what they need first).  Size: per key,
    order rows newest first (ties by ``id_col`` descending) and keep a row
    while the running total of the ``size`` column up to and including it
    is at most ``max_bytes``.

    A running total per key is a window over all of the key's rows, so one
    busy key would land in a single task.  Instead each key's rows are cut
    into time chunks of ``chunk_seconds``.  A partial/final aggregate gives
    every chunk's total and a window over those totals (one row per chunk)
    gives each chunk's starting offset.  Sizes are never negative, so a
    chunk that ends within the budget is kept whole, a chunk that starts
    beyond it is dropped whole, and only the one chunk per key that crosses
    the budget needs a row-level running total, inside a (key, chunk)
    window.
    """
    out = df
    if max_age is not None:
        out = out.filter(F.col(ts) >= F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {max_age}"))
    if dedupe:
        out = out.distinct()
    if max_bytes is None:
        return out
    budget = F.lit(max_bytes)
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000))
    out = out.withColumn("_chunk", chunk)
    totals = out.groupBy(by, "_chunk").agg(F.sum(size).alias("_chunk_size"))
    newer = Window.partitionBy(by).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        by, "_chunk", "_chunk_size",
        F.coalesce(F.sum("_chunk_size").over(newer), F.lit(0)).alias("_offset"),
    ).filter(F.col("_offset") <= budget)
    placed = out.join(offsets, [by, "_chunk"], "inner")
    whole = placed.filter(F.col("_offset") + F.col("_chunk_size") <= budget)
    crossing = placed.filter(F.col("_offset") + F.col("_chunk_size") > budget)
    within = Window.partitionBy(by, "_chunk").orderBy(F.desc(ts), F.desc(id_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cut = crossing.withColumn("_running", F.col("_offset") + F.sum(size).over(within)).filter(
        F.col("_running") <= budget
    ).drop("_running")
    return whole.unionByName(cut).drop("_chunk", "_offset", "_chunk_size")
