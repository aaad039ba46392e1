"""Shop dashboard: the panels and map layers over the web shop's orders.

Each function takes the session and the folder holding the tables and
returns the panel as a DataFrame.  The SQL constants state the same result
in plain SQL (DuckDB dialect, tables as views under their own names) and
serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.geo import (
    geo_choropleth,
    geo_grid_clusters,
    geo_heatmap,
    geo_points_in_view,
)
from tidewater.operators.panels import date_histogram, terms_by_metric, terms_share
from tidewater.operators.prepare import time_range_filter
from tidewater.operators.sketches import merged_quantiles, store_quantiles
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

MAP_PRECISION = 4
# Dashboard time range used by the range-limited views (both ends inclusive).
RANGE_START = "2024-03-08 00:00:00"
RANGE_END = "2024-03-14 23:59:59.999999"
# Map viewport crossing the 180th meridian: south, north, west, east.
VIEWPORT = (-10.0, 70.0, 100.0, -120.0)
# Regions shown on the choropleth besides those present in the data.
EXTRA_REGIONS = ["NZ", "NO"]


def _shop(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def _location(df: DataFrame):
    return F.col("geoip.location.lat"), F.col("geoip.location.lon")


def shop_order_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders per automatic time bucket, empty buckets kept with a null count."""
    return date_histogram(_shop(spark, root), "order_date")


def shop_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders in the five most common categories, plus Other."""
    return terms_share(_shop(spark, root), "category", size=5)


def shop_country_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Average order price of the ten countries with the highest average, plus Other."""
    df = _shop(spark, root).select(
        F.col("geoip.country_iso_code").alias("country"), "taxful_total_price"
    )
    return terms_by_metric(df, "country", "taxful_total_price", size=10)


def shop_map_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One cluster point per map tile with its order count."""
    df = _shop(spark, root)
    lat, lon = _location(df)
    return geo_grid_clusters(df, lat, lon, MAP_PRECISION)


def shop_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Relative order concentration per map tile."""
    df = _shop(spark, root)
    lat, lon = _location(df)
    return geo_heatmap(df, lat, lon, MAP_PRECISION)


def shop_country_choropleth(spark: SparkSession, root: str) -> DataFrame:
    """Order count and average price per country, keeping countries without orders."""
    df = _shop(spark, root)
    country = F.col("geoip.country_iso_code")
    regions = df.select(country.alias("region")).filter(F.col("region").isNotNull()).unionByName(
        spark.createDataFrame([(r,) for r in EXTRA_REGIONS], "region string")
    )
    return geo_choropleth(df, regions, country, "taxful_total_price")


def shop_orders_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Orders inside the dashboard's time range."""
    df = time_range_filter(_shop(spark, root), "order_date", RANGE_START, RANGE_END)
    return df.select("order_id", "order_date", "taxful_total_price")


def shop_orders_in_viewport(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose location lies in a viewport crossing the 180th meridian."""
    df = _shop(spark, root)
    lat, lon = _location(df)
    south, north, west, east = VIEWPORT
    inside = geo_points_in_view(df, lat, lon, south, north, west, east)
    return inside.select("order_id", lat.alias("lat"), lon.alias("lon"))


def shop_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the whole dashboard for the time range in one result.

    The orders are read once: the time range (a filter pushed into the
    Parquet scan) and the four used columns are written to a table in the
    shared work folder, and the four panels (histogram over the range,
    category share, country averages, map clusters) all read that small
    table instead of scanning the orders again.  They are returned as one
    long table with a ``panel`` column.
    """
    selected = time_range_filter(_shop(spark, root), "order_date", RANGE_START, RANGE_END).select(
        "order_date", "category", "taxful_total_price", "geoip"
    )
    snapshot = run_folder(spark, "shop_dashboard")
    selected.write.parquet(snapshot)
    ranged = spark.read.parquet(snapshot)
    hist = date_histogram(ranged, "order_date", start=F.lit(RANGE_START).cast("timestamp"),
                          end=F.lit(RANGE_END).cast("timestamp"))
    share = terms_share(ranged, "category", size=5)
    prices = terms_by_metric(
        ranged.select(F.col("geoip.country_iso_code").alias("country"), "taxful_total_price"),
        "country", "taxful_total_price", size=10,
    )
    lat, lon = _location(ranged)
    clusters = geo_grid_clusters(ranged, lat, lon, MAP_PRECISION)
    empty = {
        "bucket_start": F.lit(None).cast("timestamp"), "term": F.lit(None).cast("string"),
        "is_other": F.lit(None).cast("boolean"), "x": F.lit(None).cast("bigint"),
        "y": F.lit(None).cast("bigint"), "count": F.lit(None).cast("bigint"),
        "value": F.lit(None).cast("double"), "lat": F.lit(None).cast("double"),
        "lon": F.lit(None).cast("double"),
    }

    def panel(name: str, df: DataFrame, **cols) -> DataFrame:
        return df.select(F.lit(name).alias("panel"), *[
            (cols[c] if c in cols else empty[c]).alias(c) for c in empty
        ])

    return (
        panel("order_histogram", hist, bucket_start=F.col("bucket_start"), count=F.col("count"),
              term=F.col("interval"))
        .unionByName(panel("category_share", share, term=F.col("term"), is_other=F.col("is_other"),
                           count=F.col("count"), value=F.col("share")))
        .unionByName(panel("country_avg_price", prices, term=F.col("term"),
                           is_other=F.col("is_other"), count=F.col("orders"),
                           value=F.col("avg_price")))
        .unionByName(panel("map_clusters", clusters, x=F.col("x"), y=F.col("y"),
                           count=F.col("count"), lat=F.col("lat"), lon=F.col("lon")))
    )


# --- SQL statements of the same results, used as independent checks -------

_UTC_ORDERS = "(SELECT *, timezone('UTC', order_date) AS ts FROM shop_orders)"

SHOP_ORDER_HISTOGRAM_SQL = f"""
WITH t AS (SELECT ts FROM {_UTC_ORDERS} WHERE ts IS NOT NULL),
units AS (
  SELECT * FROM (VALUES (1, 'second', INTERVAL 1 SECOND), (2, 'minute', INTERVAL 1 MINUTE),
    (3, 'hour', INTERVAL 1 HOUR), (4, 'day', INTERVAL 1 DAY), (5, 'week', INTERVAL 7 DAY),
    (6, 'month', INTERVAL 1 MONTH), (7, 'quarter', INTERVAL 3 MONTH), (8, 'year', INTERVAL 1 YEAR))
    AS u(ord, unit, step)
),
span AS (
  SELECT u.ord, u.unit, u.step, date_trunc(u.unit, min(t.ts)) AS lo, date_trunc(u.unit, max(t.ts)) AS hi
  FROM t, units u GROUP BY u.ord, u.unit, u.step
),
sized AS (
  SELECT *, CASE WHEN unit IN ('second','minute','hour','day')
                 THEN date_diff(unit, lo, hi) + 1
                 WHEN unit = 'week' THEN date_diff('day', lo, hi) // 7 + 1
                 WHEN unit = 'month' THEN date_diff('month', lo, hi) + 1
                 WHEN unit = 'quarter' THEN date_diff('month', lo, hi) // 3 + 1
                 ELSE date_diff('year', lo, hi) + 1 END AS n
  FROM span
),
chosen AS (
  SELECT * FROM sized WHERE ord = coalesce((SELECT min(ord) FROM sized WHERE n <= 100), 8)
),
buckets AS (SELECT unnest(generate_series(lo, hi, step)) AS bucket_start, unit FROM chosen),
counts AS (
  SELECT date_trunc((SELECT unit FROM chosen), ts) AS bucket_start, count(*) AS c FROM t GROUP BY 1
)
SELECT b.bucket_start, b.unit AS interval, CAST(c.c AS BIGINT) AS count
FROM buckets b LEFT JOIN counts c USING (bucket_start)
"""

SHOP_CATEGORY_SHARE_SQL = """
WITH o AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(category, lambda x: x IS NOT NULL)) AS cats
  FROM shop_orders WHERE category IS NOT NULL
),
o2 AS (SELECT * FROM o WHERE len(cats) > 0),
c AS (SELECT cat AS term, count(*) AS n FROM (SELECT rid, unnest(cats) AS cat FROM o2) GROUP BY cat),
top AS (SELECT term, n FROM c ORDER BY n DESC, term ASC LIMIT 5),
oth AS (
  SELECT count(*) AS n FROM o2
  WHERE NOT list_has_any(cats, (SELECT list(term) FROM top))
),
s AS (
  SELECT term, false AS is_other, n FROM top
  UNION ALL SELECT 'Other', true, n FROM oth WHERE n > 0
)
SELECT term, is_other, CAST(n AS BIGINT) AS count, n * 100.0 / sum(n) OVER () AS share FROM s
"""

SHOP_COUNTRY_AVG_PRICE_SQL = """
WITH p AS (
  SELECT geoip.country_iso_code AS term, count(*) AS rows_, sum(taxful_total_price) AS s,
         count(taxful_total_price) AS n
  FROM shop_orders WHERE geoip.country_iso_code IS NOT NULL GROUP BY 1
),
top AS (SELECT term FROM p ORDER BY s / n DESC NULLS LAST, term ASC LIMIT 10),
l AS (SELECT p.*, p.term IN (SELECT term FROM top) AS in_top FROM p)
SELECT CASE WHEN in_top THEN term ELSE 'Other' END AS term, NOT in_top AS is_other,
       CAST(sum(rows_) AS BIGINT) AS orders, sum(s) / sum(n) AS avg_price
FROM l GROUP BY 1, 2
"""

_TILES_SQL = """
WITH p AS (
  SELECT geoip.location.lat AS lat, geoip.location.lon AS lon FROM shop_orders
  WHERE geoip.location.lat BETWEEN -90 AND 90 AND geoip.location.lon BETWEEN -180 AND 180
),
t AS (
  SELECT lat, lon,
    CAST(least(greatest(floor((lon + 180) / 360 * 16), 0), 15) AS BIGINT) AS x,
    CAST(least(greatest(floor((1 - asinh(tan(radians(least(greatest(lat, -85.05112878), 85.05112878)))) / pi()) / 2 * 16), 0), 15) AS BIGINT) AS y
  FROM p
)
"""

SHOP_MAP_CLUSTERS_SQL = _TILES_SQL + """
SELECT x, y, count(*) AS count, avg(lat) AS lat, avg(lon) AS lon FROM t GROUP BY x, y
"""

SHOP_HEATMAP_SQL = _TILES_SQL + """
, c AS (SELECT x, y, count(*) AS count FROM t GROUP BY x, y)
SELECT x, y, count, count / max(count) OVER () AS heat FROM c
"""

SHOP_COUNTRY_CHOROPLETH_SQL = """
WITH r AS (
  SELECT DISTINCT geoip.country_iso_code AS region FROM shop_orders WHERE geoip.country_iso_code IS NOT NULL
  UNION SELECT 'NZ' UNION SELECT 'NO'
),
a AS (
  SELECT geoip.country_iso_code AS region, count(*) AS orders, avg(taxful_total_price) AS avg_price
  FROM shop_orders WHERE geoip.country_iso_code IS NOT NULL GROUP BY 1
)
SELECT r.region, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders, a.avg_price
FROM r LEFT JOIN a USING (region)
"""

SHOP_ORDERS_IN_RANGE_SQL = f"""
SELECT order_id, order_date, taxful_total_price FROM {_UTC_ORDERS}
WHERE ts BETWEEN TIMESTAMP '2024-03-08 00:00:00' AND TIMESTAMP '2024-03-14 23:59:59.999999'
"""

SHOP_ORDERS_IN_VIEWPORT_SQL = """
SELECT order_id, geoip.location.lat AS lat, geoip.location.lon AS lon FROM shop_orders
WHERE geoip.location.lat BETWEEN -90 AND 90 AND geoip.location.lon BETWEEN -180 AND 180
  AND geoip.location.lat BETWEEN -10 AND 70
  AND (geoip.location.lon >= 100 OR geoip.location.lon <= -120)
"""


def shop_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of order prices per country: for each day, and with day null for all days.

    One sketch per country and day is stored; the whole period is made of those.
    """
    folder = run_folder(spark, "price_sketches")
    orders = read_table(spark, root, "shop_orders").where("geoip.country_iso_code is not null")
    keys = [F.col("geoip.country_iso_code").alias("country"), F.to_date("order_date").alias("day")]
    store_quantiles(orders, keys, F.col("taxful_total_price"), folder)
    stored, wanted = spark.read.parquet(folder), {"median": 0.5, "p95": 0.95}
    whole = merged_quantiles(stored, ["country"], wanted).withColumn("day", F.lit(None).cast("date"))
    return merged_quantiles(stored, ["country", "day"], wanted).unionByName(whole).withColumnRenamed("values", "prices")
