"""Flight jobs: delays and cancellations at several levels in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def flight_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations and delays per carrier and origin (level 2), per carrier (1) and of all flights (0)."""
    flown = ~F.col("cancelled")
    flights = read_table(spark, root, "flights").select("carrier", "origin", "cancelled", "delay_min")
    report = flights.rollup("carrier", "origin").agg(
        (2 - F.grouping("carrier") - F.grouping("origin")).cast("int").alias("level"),
        F.count("*").alias("flights"), F.count_if("cancelled").alias("cancelled"),
        F.count_if(flown & (F.col("delay_min") > 0)).alias("delayed"), F.avg(F.when(flown, F.col("delay_min"))).alias("avg_delay_min"),
    )
    return report.select("level", "carrier", "origin", "flights", "cancelled", "delayed", "avg_delay_min")


FLIGHT_DELAY_REPORT_SQL = """
SELECT CAST(2 - grouping(carrier) - grouping(origin) AS INT) AS level, carrier, origin, count(*) AS flights,
  count(*) FILTER (cancelled) AS cancelled, count(*) FILTER (NOT cancelled AND delay_min > 0) AS delayed,
  avg(delay_min) FILTER (NOT cancelled) AS avg_delay_min
FROM flights GROUP BY ROLLUP (carrier, origin)
"""
