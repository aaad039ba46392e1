"""Document-table operators on small hand-made files and rows."""

import json
import os

from pyspark.sql import functions as F

from tidewater.functions.dates import iso_timestamp
from tidewater.operators.documents import mapping_apply, mapping_infer
from tidewater.sources.documents import doc_bulk_load
from tidewater.sources.views import data_view_union


def _bulk(path, pairs, newline="\n"):
    with open(path, "w", newline="") as out:
        for doc_id, doc in pairs:
            out.write(json.dumps({"index": {"_id": doc_id}}) + newline)
            out.write(json.dumps(doc) + newline)
        out.write(newline)


def test_bulk_load_pairs_lines_and_keeps_last_write(spark, scratch):
    folder = os.path.join(scratch, "bulk")
    os.makedirs(folder)
    # Made-up businesses; "b" is written in both files and twice in the second one.
    _bulk(os.path.join(folder, "part-0.ndjson"), [("a", {"name": "A1"}), ("b", {"name": "B1"})])
    _bulk(os.path.join(folder, "part-1.ndjson"), [("b", {"name": "B2"}), ("c", {}), ("b", {"name": "B3"})],
          newline="\r\n")
    got = {r["_id"]: r["name"] for r in doc_bulk_load(spark, folder, "name string").collect()}
    assert got == {"a": "A1", "b": "B3", "c": None}


def test_mapping_keywords_dates_and_points(spark):
    long_text = "x" * 257
    # Made-up inspection documents.
    df = spark.createDataFrame(
        [("1", "Cafe", [40.5, 14.2], "2023-05-17T00:00:00.000"),
         ("2", long_text, None, "2022-02-04 12:30"),
         ("3", "Bar", [1.0], "2023-01-17")],
        "id string, business string, coords array<double>, day string",
    )
    out = {r["_id"]: r for r in mapping_apply(
        df, "id", ["business"], date_fields=["day"], geo_fields={"location": ("coords", "latlon")}
    ).collect()}
    assert out["1"]["business_keyword"] == "Cafe" and out["2"]["business_keyword"] is None
    assert (out["1"]["location"]["lat"], out["1"]["location"]["lon"]) == (40.5, 14.2)
    assert out["2"]["location"] is None and out["3"]["location"] is None
    assert out["1"]["day"] is not None and out["2"]["day"] is None and out["3"]["day"] is not None


def test_iso_dates(spark):
    texts = ["2022-02-04", "2022-02-04T10:20", "2022-02-04T10:20:30.5", "2022-02-30", "unknown", None,
             "2022-02-04 10:20"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] is not None for r in df.select(iso_timestamp("t").alias("d")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_mapping_infer_flattens_nested_fields(spark, scratch):
    path = os.path.join(scratch, "docs.json")
    with open(path, "w") as out:
        out.write('{"name": "A", "loc": {"type": "Point", "coordinates": [1.5, 2.5]}}\n')
        out.write('{"name": "B", "when": "2023-05-17T00:00:00.000", "score": 3}\n')
    got = dict((r["field"], r["type"]) for r in mapping_infer(spark, path).collect())
    assert got == {"name": "string", "loc.type": "string", "loc.coordinates": "array<double>",
                   "when": "string", "score": "bigint"}


def test_data_view_reads_only_matching_tables(spark, scratch):
    root = os.path.join(scratch, "tables")
    for name, n in (("shop-2024.03.01", 2), ("shop-2024.03.02", 3), ("archive-2024.03", 5)):
        spark.range(n).withColumn("v", F.lit(name)).write.parquet(os.path.join(root, name))
    got = data_view_union(spark, root, "shop-*").groupBy("_index").count().collect()
    assert {r["_index"]: r["count"] for r in got} == {"shop-2024.03.01": 2, "shop-2024.03.02": 3}
