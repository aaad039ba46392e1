"""Small hand-built rows for the tricky corners of cleaning, decoding and indexing."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.ml import string_index, train_test_split
from tidewater.operators.documents import geo_point
from tidewater.plans.heart import FEATURES
from tidewater.plans.passengers import clean_passengers


def test_passenger_cleaning_markers(spark):
    # Made-up manifest rows: '?' in a number and in a category, NaN, blanks, odd case.
    rows = [
        (1, "1", "3", "male", " 22 ", "7.25", "S"),
        (2, "0", "1", "?", "38", "71.3", "C"),
        (3, "1", "2", "Female", "NaN", "8.05", "Q"),
        (4, "0", "3", "male", "?", "8.0", "S"),
        (5, "1", "1", "female", "35", "?", "S"),
        (6, "0", "3", "male", "", "8.4", "?"),
        (7, "1", "2", "female", "4", "16.7", None),
        (8, "0", "3", "male", "63.0", "9.5", "X"),
    ]
    raw = spark.createDataFrame(rows, "passenger_id bigint, Survived string, Pclass string, Sex string, "
                                      "Age string, Fare string, Embarked string")
    got = {r["passenger_id"]: (r["Sex"], r["Age"], r["Embarked"]) for r in clean_passengers(raw).collect()}
    assert got == {1: ("male", 22.0, "S"), 8: ("male", 63.0, "X")}


def test_indices_by_frequency_ties_alphabetical_unseen_last(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = string_index({"v": "i"})[0].fit(train)
    test = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "v string")
    got = {r["v"]: r["i"] for r in model.transform(test).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0, "z": 3.0, None: 3.0}


def test_split_depends_only_on_the_key(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a, _ = train_test_split(df, "k")
    b, _ = train_test_split(df.repartition(7).orderBy(F.rand(1)), "k")
    assert sorted(r["k"] for r in a.collect()) == sorted(r["k"] for r in b.collect())


def test_geo_point_orders(spark):
    df = spark.createDataFrame([([40.6, 14.4],), ([1.0],), (None,)], "c array<double>")
    latlon = [r["p"] for r in df.select(geo_point(F.col("c"), "latlon").alias("p")).collect()]
    lonlat = [r["p"] for r in df.select(geo_point(F.col("c"), "lonlat").alias("p")).collect()]
    assert (latlon[0]["lat"], latlon[0]["lon"]) == (40.6, 14.4)
    assert (lonlat[0]["lat"], lonlat[0]["lon"]) == (14.4, 40.6)
    assert latlon[1] is None and latlon[2] is None


def test_package_is_shipped_to_executors(spark, sf001):
    from tidewater.sources.tables import read_table

    read_table(spark, sf001, "menu_prices")
    assert any(path.endswith("tidewater.zip") for path in spark.sparkContext.listFiles)


def test_text_classifier_scores_unseen_categories(spark):
    from tidewater.operators.ml import text_classify

    # Made-up descriptions; the held-out row has a category absent from training.
    train = spark.createDataFrame(
        [("rats in kitchen", "High Risk"), ("dirty floor", "Low Risk"), ("rats everywhere", "High Risk"),
         ("dusty shelf", "Low Risk")], "text string, label string")
    test = spark.createDataFrame([("rats again", "Moderate Risk")], "text string, label string")
    out = text_classify(train, test, "text", "label").collect()
    assert out[0]["predicted_label"] in {"High Risk", "Low Risk"}


def test_top_words_break_ties_in_code_point_order(spark):
    from tidewater.operators.words import top_words, word_count

    # Made-up lines: three words tie on count; upper case sorts before lower case,
    # and accented letters after both.
    df = spark.createDataFrame([("éclat apple Zebra",), ("éclat apple Zebra mango",)], "value string")
    got = [(r["rank"], r["word"], r["count"]) for r in top_words(word_count(df, "value", 5), 10).collect()]
    assert got == [(1, "Zebra", 2), (2, "apple", 2), (3, "éclat", 2), (4, "mango", 1)]
