"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All use Spark's own sketches, which are merged on the way and stay small
however many distinct values a column holds.  Stored sketches answer later
questions about any range of days without reading the events again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of stored sketches: 2**14 registers (0.8 % standard error), and items of a
#: quantile sketch (ranks off by less than 1 %).
SKETCH_BITS = 14
QUANTILE_ITEMS = 800


def approx_distinct_by(df: DataFrame, key, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` count per ``key`` (relative std. error ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("approx_distinct"))


def heavy_hitters(df: DataFrame, col: str, support: float = 0.02, error: float = 0.005) -> DataFrame:
    """Values whose share of non-null rows is at least ``support``, approximately.

    Every value with count >= support * N is reported; no value with count
    < (support - 2 * error) * N is; each reported estimate is off by at most
    ``error * N``.  Output: ``item, approx_count``.
    """
    most, tracked = math.ceil(1 / (support - error)) + 1, math.ceil(8 / error)
    name = f"`{col}`"
    top = df.agg(F.expr(f"approx_top_k({name}, {most}, {tracked})").alias("top"), F.count(col).alias("rows"))
    items = top.select("rows", F.inline("top"))
    return items.where(F.col("count") >= F.lit(support - error) * F.col("rows")).select(
        "item", F.col("count").alias("approx_count")
    )


def store_daily_clients(events: DataFrame, ts: str, client: str, folder: str) -> None:
    """Add one HyperLogLog sketch of the clients for each UTC day of ``events`` to ``folder``.

    Stored days are not touched: pass the events of new days only.
    """
    days = events.groupBy(F.to_date(ts).alias("day")).agg(F.hll_sketch_agg(client, SKETCH_BITS).alias("clients"))
    days.write.mode("append").parquet(folder)


def rolling_clients(stored: DataFrame, ranges: list[int]) -> DataFrame:
    """Estimated distinct clients of the last so many calendar days, for each stored day.

    ``stored`` has ``day`` and ``clients``; column ``clients_{n}d`` covers ``n`` days
    that end with the day itself.  Only sketches are merged, never events.
    """
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("ago")
    moved = stored.select(F.col("day").alias("seen"), "clients", reach).withColumn("day", F.date_add("seen", F.col("ago")))
    sums = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("clients")))), F.lit(0)).alias(f"clients_{n}d")
        for n in ranges
    ]
    return moved.join(stored.select("day").distinct(), "day", "left_semi").groupBy("day").agg(*sums)


def store_quantiles(rows: DataFrame, keys: list[Column], value: Column, folder: str) -> None:
    """Add one quantile sketch of ``value`` for each group of ``keys`` to ``folder``, with the number of its values."""
    groups = rows.select(*keys, value.cast("double").alias("_value")).where("_value is not null and not isnan(_value)")
    names = [name for name in groups.columns if name != "_value"]
    groups.groupBy(*names).agg(
        F.count("*").alias("values"), F.kll_sketch_agg_double("_value", F.lit(QUANTILE_ITEMS)).alias("sketch")
    ).write.mode("append").parquet(folder)


def merged_quantiles(stored: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """``keys``, ``values`` and one column for each quantile, from the merged sketches of each group."""
    merged = stored.groupBy(*keys).agg(F.sum("values").alias("values"), F.kll_merge_agg_double("sketch", F.lit(QUANTILE_ITEMS)).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.select(*keys, "values", *found)
