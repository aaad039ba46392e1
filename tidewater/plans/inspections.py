"""Food-safety inspection documents: search, document writes and panels.

Inspections are documents keyed by ``doc_id``.  The search jobs score them
with BM25; the write jobs keep the document table append-only or write a
merged copy to a new folder; the panels chart risk categories, inspection
months and business locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import iso_timestamp
from tidewater.operators.documents import doc_get, doc_insert, doc_upsert, geo_point
from tidewater.operators.geo import geo_grid_clusters
from tidewater.operators.panels import date_histogram, terms_share
from tidewater.operators.search import (
    match,
    phrase,
    search_all,
    search_bool,
    search_match,
    search_must_not,
    search_phrase,
    search_top_hits,
)
from tidewater.plans.sql_templates import terms_share_sql
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

DOC_FIELDS = [
    "business", "business_city", "risk_category", "violation_description",
    "business_latitude", "business_longitude", "business_location", "inspection_date",
]
SHOWN_FIELDS = ["business", "business_city", "risk_category", "violation_description", "inspection_date"]
# Ids looked up besides those ending in 3: one unknown, one with a leading blank.
EXTRA_LOOKUP_IDS = ["B99999999999", " B00000000003"]
MAP_PRECISION = 12


def _inspections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inspections")


def inspection_risk_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of documents per risk category, top five plus Other."""
    return terms_share(_inspections(spark, root), "risk_category", size=5)


def inspection_date_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Inspections per calendar month of the parsed inspection date, empty months kept."""
    dated = _inspections(spark, root).select(iso_timestamp("inspection_date").alias("inspected_at"))
    hist = date_histogram(dated, "inspected_at", interval="month", bucket_name="month_start")
    return hist.select("month_start", "count")


def inspection_map_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One cluster per map tile (zoom 12) of the business locations."""
    point = geo_point(F.col("business_location.coordinates"), order="latlon")
    located = _inspections(spark, root).select(point.alias("p"))
    return geo_grid_clusters(located, F.col("p.lat"), F.col("p.lon"), MAP_PRECISION)


def inspection_risk_map(spark: SparkSession, root: str) -> DataFrame:
    """Map clusters of the businesses whose latest inspection speaks of a high risk.

    The change feed is merged into the documents, which are written with their
    location as a geo point to a new folder and searched there.
    """
    changes = read_table(spark, root, "inspection_changes")
    current = doc_upsert(_inspections(spark, root).select("doc_id", *DOC_FIELDS), changes, "doc_id", "seq")
    point = geo_point(F.col("business_location.coordinates"), order="latlon")
    out = run_folder(spark, "inspection_risk_map")
    current.select("doc_id", *DOC_FIELDS, point.alias("location")).write.parquet(out)
    docs = spark.read.parquet(out)
    hits = search_phrase(docs, "doc_id", "risk_category", "High Risk").select(F.col("_id").alias("doc_id"))
    found = docs.join(hits, "doc_id", "left_semi")
    return geo_grid_clusters(found, F.col("location.lat"), F.col("location.lon"), MAP_PRECISION)


def inspection_doc_insert(spark: SparkSession, root: str) -> DataFrame:
    """Insert the inspections twice into a new document table and read it back."""
    docs = _inspections(spark, root).select("doc_id", *SHOWN_FIELDS)
    table = run_folder(spark, "inspection_documents")
    doc_insert(docs, table)
    doc_insert(docs, table)
    return spark.read.parquet(table)


def inspection_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the documents, writing the result to a new folder."""
    current = _inspections(spark, root).select("doc_id", *DOC_FIELDS)
    changes = read_table(spark, root, "inspection_changes").select("doc_id", "seq", *DOC_FIELDS)
    merged = doc_upsert(current, changes, "doc_id", "seq")
    out = run_folder(spark, "inspection_upsert")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def inspection_get_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Documents for a list of ids: every id ending in 3 plus two others."""
    docs = _inspections(spark, root)
    ids = docs.select("doc_id").filter(F.col("doc_id").endswith("3")).unionByName(
        spark.createDataFrame([(i,) for i in EXTRA_LOOKUP_IDS], "doc_id string")
    )
    return doc_get(docs, ids, "doc_id").select("doc_id", *SHOWN_FIELDS)


def inspection_search_all(spark: SparkSession, root: str) -> DataFrame:
    """Every document with score 1.0 and the total."""
    return search_all(_inspections(spark, root), "doc_id")


def inspection_match(spark: SparkSession, root: str) -> DataFrame:
    """Word search for 'mensa' in business names."""
    return search_match(_inspections(spark, root), "doc_id", "business", "mensa")


def inspection_phrase(spark: SparkSession, root: str) -> DataFrame:
    """Phrase search for 'High Risk' in risk categories."""
    return search_phrase(_inspections(spark, root), "doc_id", "risk_category", "High Risk")


def inspection_bool_must(spark: SparkSession, root: str) -> DataFrame:
    """'mensa' in the name (boost 3) and the phrase 'High Risk' in the risk category."""
    return search_bool(
        _inspections(spark, root), "doc_id",
        must=[match("business", "mensa", 3.0), phrase("risk_category", "High Risk", 1.0)],
    )


def inspection_must_not(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose business name does not match 'mensa'."""
    return search_must_not(_inspections(spark, root), "doc_id", [match("business", "mensa")])


def inspection_top_hits(spark: SparkSession, root: str) -> DataFrame:
    """The ten best descriptions for 'vermin spoiled', with total hits and best score."""
    hits = search_match(_inspections(spark, root), "doc_id", "violation_description", "vermin spoiled")
    return search_top_hits(hits, 10)


# --- SQL statements of the same results, used as independent checks -------

_TOKENS = "regexp_extract_all(lower({f}), '[\\p{{L}}\\p{{N}}]+')"


def _stats_sql(field: str, terms: list[str]) -> str:
    tok = _TOKENS.format(f=field)
    ns = ", ".join(
        f"count(*) FILTER (WHERE list_contains(tok, '{t}')) AS n_{t}" for t in terms
    )
    return f"""
    d AS (SELECT doc_id, {tok} AS tok FROM inspections),
    s AS (SELECT count(*) FILTER (WHERE len(tok) > 0) AS N,
                 avg(len(tok)) FILTER (WHERE len(tok) > 0) AS avgdl, {ns} FROM d)"""


def _idf_sql(t: str) -> str:
    return f"ln(1 + (N - n_{t} + 0.5) / (n_{t} + 0.5))"


def _bm25_sql(tf: str, idf: str) -> str:
    return f"{idf} * {tf} * 2.2 / ({tf} + 1.2 * (0.25 + 0.75 * len(tok) / avgdl))"


def _match_score_sql(terms: list[str]) -> str:
    parts = []
    for t in terms:
        tf = f"len(list_filter(tok, lambda x: x = '{t}'))"
        parts.append(f"CASE WHEN {tf} > 0 THEN {_bm25_sql(tf, _idf_sql(t))} ELSE 0 END")
    return " + ".join(parts)


_PHRASE_TF = "len(list_filter(range(1, len(tok)), lambda i: tok[i] = 'high' AND tok[i + 1] = 'risk'))"

INSPECTION_MATCH_SQL = f"""
WITH {_stats_sql('business', ['mensa'])}
SELECT doc_id AS _id, round({_match_score_sql(['mensa'])}, 6) AS _score
FROM d, s WHERE list_contains(tok, 'mensa')
"""

INSPECTION_PHRASE_SQL = f"""
WITH {_stats_sql('risk_category', ['high', 'risk'])}
SELECT doc_id AS _id, round({_bm25_sql(_PHRASE_TF, _idf_sql('high') + ' + ' + _idf_sql('risk'))}, 6) AS _score
FROM d, s WHERE {_PHRASE_TF} > 0
"""

INSPECTION_BOOL_MUST_SQL = f"""
WITH m AS (
  WITH {_stats_sql('business', ['mensa'])}
  SELECT doc_id AS _id, {_match_score_sql(['mensa'])} AS s FROM d, s WHERE list_contains(tok, 'mensa')
),
p AS (
  WITH {_stats_sql('risk_category', ['high', 'risk'])}
  SELECT doc_id AS _id, {_bm25_sql(_PHRASE_TF, _idf_sql('high') + ' + ' + _idf_sql('risk'))} AS s
  FROM d, s WHERE {_PHRASE_TF} > 0
)
SELECT m._id, round(3 * m.s + p.s, 6) AS _score FROM m JOIN p USING (_id)
"""

INSPECTION_MUST_NOT_SQL = f"""
WITH d AS (SELECT doc_id, {_TOKENS.format(f='business')} AS tok FROM inspections)
SELECT doc_id AS _id, CAST(0.0 AS DOUBLE) AS _score FROM d WHERE NOT coalesce(list_contains(tok, 'mensa'), false)
"""

INSPECTION_TOP_HITS_SQL = f"""
WITH {_stats_sql('violation_description', ['vermin', 'spoiled'])},
h AS (
  SELECT doc_id AS _id, round({_match_score_sql(['vermin', 'spoiled'])}, 6) AS _score
  FROM d, s WHERE list_contains(tok, 'vermin') OR list_contains(tok, 'spoiled')
)
SELECT CAST(row_number() OVER (ORDER BY _score DESC, _id ASC) AS INTEGER) AS rank, _id, _score,
       (SELECT count(*) FROM h) AS total, (SELECT max(_score) FROM h) AS max_score
FROM h ORDER BY _score DESC, _id ASC LIMIT 10
"""

INSPECTION_SEARCH_ALL_SQL = """
SELECT doc_id AS _id, CAST(1.0 AS DOUBLE) AS _score, count(*) OVER () AS total FROM inspections
"""

INSPECTION_GET_BY_ID_SQL = """
SELECT doc_id, business, business_city, risk_category, violation_description, inspection_date
FROM inspections
WHERE doc_id IN (SELECT doc_id FROM inspections WHERE doc_id LIKE '%3'
                 UNION ALL SELECT 'B99999999999' UNION ALL SELECT ' B00000000003')
"""

INSPECTION_RISK_SHARE_SQL = terms_share_sql("inspections", "risk_category", 5)

INSPECTION_DATE_HISTOGRAM_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(inspection_date,
                  '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?)?')
              THEN try_cast(replace(inspection_date, 'T', ' ') AS TIMESTAMP) END AS ts
  FROM inspections
),
m AS (SELECT date_trunc('month', ts) AS month_start, count(*) AS c FROM t WHERE ts IS NOT NULL GROUP BY 1),
b AS (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start FROM m)
SELECT CAST(b.month_start AS TIMESTAMP) AS month_start, CAST(m.c AS BIGINT) AS count
FROM b LEFT JOIN m USING (month_start)
"""

INSPECTION_MAP_CLUSTERS_SQL = """
WITH p AS (
  SELECT business_location.coordinates[1] AS lat, business_location.coordinates[2] AS lon
  FROM inspections WHERE len(business_location.coordinates) = 2
),
q AS (SELECT * FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
t AS (
  SELECT lat, lon,
    CAST(least(greatest(floor((lon + 180) / 360 * 4096), 0), 4095) AS BIGINT) AS x,
    CAST(least(greatest(floor((1 - asinh(tan(radians(least(greatest(lat, -85.05112878), 85.05112878)))) / pi()) / 2 * 4096), 0), 4095) AS BIGINT) AS y
  FROM q
)
SELECT x, y, count(*) AS count, avg(lat) AS lat, avg(lon) AS lon FROM t GROUP BY x, y
"""

INSPECTION_UPSERT_SQL = """
WITH w AS (
  SELECT * EXCLUDE (changed_at) FROM inspection_changes
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
)
SELECT coalesce(w.doc_id, c.doc_id) AS doc_id, w.seq,
       CASE WHEN w.doc_id IS NULL THEN 'unchanged' WHEN c.doc_id IS NULL THEN 'created' ELSE 'updated' END AS result,
       CASE WHEN w.doc_id IS NULL THEN c.business ELSE w.business END AS business,
       CASE WHEN w.doc_id IS NULL THEN c.business_city ELSE w.business_city END AS business_city,
       CASE WHEN w.doc_id IS NULL THEN c.risk_category ELSE w.risk_category END AS risk_category,
       CASE WHEN w.doc_id IS NULL THEN c.violation_description ELSE w.violation_description END AS violation_description,
       CASE WHEN w.doc_id IS NULL THEN c.business_latitude ELSE w.business_latitude END AS business_latitude,
       CASE WHEN w.doc_id IS NULL THEN c.business_longitude ELSE w.business_longitude END AS business_longitude,
       CASE WHEN w.doc_id IS NULL THEN c.business_location ELSE w.business_location END AS business_location,
       CASE WHEN w.doc_id IS NULL THEN c.inspection_date ELSE w.inspection_date END AS inspection_date
FROM inspections c FULL OUTER JOIN w ON c.doc_id = w.doc_id
"""

INSPECTION_RISK_MAP_SQL = INSPECTION_MAP_CLUSTERS_SQL.replace(
    "FROM inspections WHERE", f"""FROM ({INSPECTION_UPSERT_SQL})
  WHERE ' ' || array_to_string({_TOKENS.format(f="risk_category")}, ' ') || ' ' LIKE '% high risk %' AND"""
)


def inspection_change_stream_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply the change feed as a stream, batch by batch, and read the current documents.

    Each micro-batch keeps its highest change per id in the table's change
    log; reading merges the log with the starting documents by highest
    ``seq``, so the result is the same for any batch split or replay.  A call with
    the ``folder`` of an earlier one goes on where that one stopped.
    """
    from tidewater.sources.tables import stream_table
    from tidewater.streaming.documents import merge_change_stream, read_current

    folder = folder or run_folder(spark, "inspection_change_stream")
    changes = stream_table(spark, root, "inspection_changes").select("doc_id", "seq", *DOC_FIELDS)
    merge_change_stream(changes, "doc_id", "seq", f"{folder}/changes", f"{folder}/checkpoint")
    base = _inspections(spark, root).select("doc_id", *DOC_FIELDS)
    return read_current(spark, base, folder, "doc_id", "seq")


INSPECTION_CHANGE_STREAM_MERGE_SQL = (
    "SELECT * EXCLUDE (result) FROM (" + INSPECTION_UPSERT_SQL + ")"
)


def inspection_model_folder(spark: SparkSession, root: str) -> str:
    from tidewater.session import stable_folder

    return stable_folder(spark, "models/inspection_risk", root)


def inspection_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train a risk-category classifier on violation descriptions and score held-out documents.

    Words (lower-cased, split on white space) -> hashed term counts ->
    multinomial logistic regression, fitted on the training split only and
    saved with its held-out accuracy; the result lists each held-out document's true and predicted
    category.
    """
    from tidewater.operators.ml import (
        index_to_label,
        label_quality,
        model_load,
        model_save,
        pipeline_fit,
        text_recipe,
        train_test_split,
    )

    labelled = _inspections(spark, root).filter(F.col("risk_category").isNotNull()).select(
        "doc_id", "violation_description", "risk_category"
    )
    train, test = train_test_split(labelled, "doc_id")
    model = pipeline_fit(train, text_recipe("violation_description", "risk_category"))
    figures = label_quality(index_to_label(model, model.transform(test)), "risk_category", "predicted_label")
    saved = model_load(model_save(model, inspection_model_folder(spark, root), figures))
    scored = index_to_label(saved, saved.transform(test))
    return scored.select("doc_id", "risk_category", F.col("predicted_label").alias("prediction"))
