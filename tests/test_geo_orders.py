"""Map layers and the menu lookup on small hand-made rows."""

from pyspark.sql import functions as F
from tidewater.operators.geo import geo_choropleth, geo_heatmap, geo_points_in_view


def _points(spark):
    # Made-up order locations, one outside the valid range and one missing.
    return spark.createDataFrame(
        [(1, "NZ", -41.3, 174.8, 10.0), (2, "NZ", -41.2, 174.7, None), (3, "US", 40.7, -74.0, 30.0),
         (4, "JP", 35.7, 139.7, 20.0), (5, None, 95.0, 10.0, 5.0), (6, "US", None, None, 1.0)],
        "id int, country string, lat double, lon double, price double",
    )


def test_viewport_crossing_the_antimeridian(spark):
    df = _points(spark)
    inside = geo_points_in_view(df, F.col("lat"), F.col("lon"), -50.0, 50.0, 130.0, -170.0)
    assert sorted(r["id"] for r in inside.collect()) == [1, 2, 4]
    plain = geo_points_in_view(df, F.col("lat"), F.col("lon"), 30.0, 50.0, -80.0, -70.0)
    assert [r["id"] for r in plain.collect()] == [3]


def test_heatmap_peak_is_one(spark):
    heat = geo_heatmap(_points(spark), F.col("lat"), F.col("lon"), 2).collect()
    assert max(r["heat"] for r in heat) == 1.0
    assert sum(r["count"] for r in heat) == 4


def test_choropleth_keeps_empty_regions(spark):
    df = _points(spark)
    regions = spark.createDataFrame([("NZ",), ("US",), ("NO",)], "region string")
    got = {r["region"]: (r["orders"], r["avg_price"]) for r in
           geo_choropleth(df, regions, F.col("country"), "price").collect()}
    assert got == {"NZ": (2, 10.0), "US": (2, 15.5), "NO": (0, None)}
