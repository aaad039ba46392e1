import pytest
from pyspark.sql import functions as F

from oracle import compare, duck
from tidewater.operators import search
from tidewater.plans import inspections as insp

CASES = [
    (insp.inspection_match, insp.INSPECTION_MATCH_SQL),
    (insp.inspection_phrase, insp.INSPECTION_PHRASE_SQL),
    (insp.inspection_bool_must, insp.INSPECTION_BOOL_MUST_SQL),
    (insp.inspection_must_not, insp.INSPECTION_MUST_NOT_SQL),
    (insp.inspection_top_hits, insp.INSPECTION_TOP_HITS_SQL),
    (insp.inspection_search_all, insp.INSPECTION_SEARCH_ALL_SQL),
    (insp.inspection_get_by_id, insp.INSPECTION_GET_BY_ID_SQL),
    (insp.inspection_risk_share, insp.INSPECTION_RISK_SHARE_SQL),
    (insp.inspection_date_histogram, insp.INSPECTION_DATE_HISTOGRAM_SQL),
    (insp.inspection_map_clusters, insp.INSPECTION_MAP_CLUSTERS_SQL),
    (insp.inspection_upsert, insp.INSPECTION_UPSERT_SQL),
    (insp.inspection_risk_map, insp.INSPECTION_RISK_MAP_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, query, sql):
    compare(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    compare(query(spark, odd), duck(odd), sql)


def _two_inspections(spark):
    # Two made-up inspection documents.
    return spark.createDataFrame(
        [("1", "kiosk Bluebird", "Low Risk"), ("2", "Mensa Northgate", "High Risk")],
        "_id string, business string, risk_category string",
    )


def test_worked_scores(spark):
    docs = _two_inspections(spark)
    m = search.search_match(docs, "_id", "business", "mensa").collect()
    assert [(r["_id"], r["_score"]) for r in m] == [("2", 0.693147)]
    p = search.search_phrase(docs, "_id", "risk_category", "High Risk").collect()
    assert [(r["_id"], r["_score"]) for r in p] == [("2", 0.875469)]
    both = search.search_bool(docs, "_id", must=[search.match("business", "mensa", 3.0),
                                                 search.phrase("risk_category", "High Risk")]).collect()
    assert [(r["_id"], r["_score"]) for r in both] == [("2", 2.95491)]
    nm = search.search_must_not(docs, "_id", [search.match("business", "mensa")]).collect()
    assert [(r["_id"], r["_score"]) for r in nm] == [("1", 0.0)]


def test_match_and_must_not_partition_the_table(spark, sf001):
    n = insp._inspections(spark, sf001).count()
    hits = {r["_id"] for r in insp.inspection_match(spark, sf001).collect()}
    rest = {r["_id"] for r in insp.inspection_must_not(spark, sf001).collect()}
    assert not hits & rest and len(hits) + len(rest) == n


def test_phrase_hits_are_match_hits(spark, sf001):
    docs = insp._inspections(spark, sf001)
    ph = {r["_id"] for r in search.search_phrase(docs, "doc_id", "risk_category", "High Risk").collect()}
    mt = {r["_id"] for r in search.search_match(docs, "doc_id", "risk_category", "High Risk").collect()}
    assert ph <= mt


def test_phrase_overlaps_and_short_fields(spark):
    # Made-up texts: overlapping starts count twice; a one-word text cannot hold the phrase.
    docs = spark.createDataFrame([("a", "go go go"), ("b", "go"), ("c", None)], "_id string, t string")
    got = {r["_id"] for r in search.search_phrase(docs, "_id", "t", "go go").collect()}
    assert got == {"a"}


def test_doc_insert_laws(spark, sf001):
    out = insp.inspection_doc_insert(spark, sf001)
    src = insp._inspections(spark, sf001).select("doc_id", *insp.SHOWN_FIELDS)
    assert out.count() == 2 * src.count()
    assert out.select("_id").distinct().count() == out.count()
    assert out.filter(F.col("_id").isNull()).count() == 0
    assert out.drop("_id").exceptAll(src.unionAll(src)).count() == 0
    assert src.unionAll(src).exceptAll(out.drop("_id")).count() == 0


def test_risk_classifier_beats_majority(spark, sf001):
    from tidewater.operators.ml import majority_share
    out = insp.inspection_risk_classifier(spark, sf001)
    acc = out.selectExpr("avg(CAST(risk_category = prediction AS DOUBLE))").first()[0]
    assert acc >= majority_share(out, "risk_category") + 0.05
    held = {r["doc_id"] for r in out.collect()}
    from tidewater.functions.split import is_training
    train_ids = {r["doc_id"] for r in insp._inspections(spark, sf001).filter(is_training("doc_id")).collect()}
    assert not held & train_ids
