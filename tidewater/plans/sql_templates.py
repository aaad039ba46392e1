"""Plain-SQL statements of the panel results, shared by several tables.

They are written for DuckDB with each table registered as a view under its
own name, and state the same answer as the DataFrame jobs independently.
"""

from __future__ import annotations


def auto_histogram_sql(table: str, ts: str, count_sql: str = "CAST(c.c AS BIGINT) AS count",
                       extra_aggs: str = "") -> str:
    """Rows per automatic time bucket from the first non-empty bucket to the last."""
    return f"""
WITH t AS (SELECT timezone('UTC', {ts}) AS ts, * EXCLUDE ({ts}) FROM {table} WHERE {ts} IS NOT NULL),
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
  SELECT date_trunc((SELECT unit FROM chosen), ts) AS bucket_start, count(*) AS c {extra_aggs}
  FROM t GROUP BY 1
)
SELECT b.bucket_start, b.unit AS interval, {count_sql}
FROM buckets b LEFT JOIN counts c USING (bucket_start)
"""


def terms_share_sql(table: str, term_expr: str, size: int = 5, where: str = "TRUE") -> str:
    """Top ``size`` values by row count plus an Other slice, as percentages."""
    return f"""
WITH c AS (
  SELECT {term_expr} AS term, count(*) AS n FROM {table}
  WHERE ({where}) AND {term_expr} IS NOT NULL GROUP BY 1
),
top AS (SELECT term, n FROM c ORDER BY n DESC, term ASC LIMIT {size}),
s AS (
  SELECT term, false AS is_other, n FROM top
  UNION ALL
  SELECT 'Other', true, sum(n) FROM c WHERE term NOT IN (SELECT term FROM top) HAVING sum(n) > 0
)
SELECT term, is_other, CAST(n AS BIGINT) AS count, n * 100.0 / sum(n) OVER () AS share FROM s
"""
