"""Request log jobs: log files, time histogram, busiest clients, retention, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.panels import date_histogram, terms_share
from tidewater.operators.prepare import event_retention
from tidewater.operators.sketches import approx_distinct_by, heavy_hitters
from tidewater.plans.sql_templates import auto_histogram_sql, terms_share_sql
from tidewater.session import run_folder
from tidewater.sources.logs import log_append, read_log
from tidewater.sources.tables import read_table

# Retention settings: the caller's clock, the age limit and the byte budget per client.
RETENTION_NOW = "2024-04-01 00:00:00"
RETENTION_MAX_AGE = "7 DAYS"
RETENTION_MAX_BYTES = 20_000


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_requests")


def _message():
    return F.try_element_at(F.col("params"), F.lit("message"))


def request_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append one ``ip<TAB>message`` line per logged request, then read the log back.

    Only GET requests to exactly ``/log`` are logged.  The log folder is new
    for each run and lives under the shared work folder.
    """
    logged = _requests(spark, root).filter((F.col("method") == "GET") & (F.col("path") == "/log"))
    folder = run_folder(spark, "request_log")
    log_append(logged, F.col("ip"), _message(), folder)
    return read_log(spark, folder)


def request_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Requests per automatic time bucket over the whole log."""
    return date_histogram(_requests(spark, root), "ts")


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests from the five busiest client addresses, plus Other."""
    return terms_share(_requests(spark, root), "ip", size=5)


def request_retention(spark: SparkSession, root: str) -> DataFrame:
    """Requests kept by the age limit and the per-client byte budget, newest first.

    Exact copies of a request share its ``request_id`` and are counted once.
    The message size is computed before deduplication, so only four narrow
    columns are shuffled.
    """
    size = F.coalesce(F.octet_length(_message()), F.lit(0)).cast("bigint")
    rows = _requests(spark, root).select("request_id", "ip", "ts", size.alias("size"))
    kept = event_retention(
        rows, "ip", "ts", "request_id", "size", RETENTION_NOW,
        max_age=RETENTION_MAX_AGE, max_bytes=RETENTION_MAX_BYTES,
    )
    return kept.select("request_id", "ip", "ts", "size")


def approx_daily_unique_ips(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per UTC day (HyperLogLog++, 1% error)."""
    per_day = approx_distinct_by(_requests(spark, root), F.to_date("ts").alias("day"), "ip")
    return per_day.select("day", F.col("approx_distinct").cast("bigint").alias("approx_unique_ips"))


def approx_top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter client addresses: all above 2% of requests, none below 1.5%."""
    hits = heavy_hitters(_requests(spark, root), "ip", support=0.02, error=0.005)
    return hits.select(F.col("item").alias("ip"), F.col("approx_count").cast("bigint"))


REQUEST_HISTOGRAM_SQL = auto_histogram_sql("access_requests", "ts")

TOP_CLIENT_IPS_SQL = terms_share_sql("access_requests", "ip", 5)

REQUEST_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) request_id, ip, ts, params FROM access_requests),
f AS (
  SELECT request_id, ip, ts, coalesce(strlen(params['message']), 0) AS size FROM d
  WHERE timezone('UTC', ts) >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 7 DAY
),
r AS (
  SELECT *, sum(size) OVER (PARTITION BY ip ORDER BY ts DESC, request_id DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM f
)
SELECT request_id, ip, ts, CAST(size AS BIGINT) AS size FROM r WHERE running <= 20000
"""

REQUEST_LOG_INGEST_SQL = """
SELECT ip,
       CASE WHEN map_contains(params, 'message')
            THEN regexp_replace(params['message'], '[\\r\\n]', ' ', 'g')
            ELSE 'not specified.' END AS message
FROM access_requests WHERE method = 'GET' AND path = '/log'
"""
