"""Held-out accuracy of the trained operators, and their answers for odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.llm import language, licenses, quality, url_filter


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 0


def test_language_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(known, "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows) > 0


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (5, 1), (1, 0), (1, None), (None, 1), (2, 0)], "doc_id long, quality int")
    for model in (quality.train_quality(odd_docs, labels), quality.train_quality(no_docs, labels.limit(0))):
        scores = quality.score_quality(odd_docs, model).collect()
        assert len(scores) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in scores)
        assert quality.keep_good(odd_docs, model, 0.0).count() == odd_docs.count()
        assert quality.score_quality(no_docs, model).count() == 0


def test_language_of_odd_rows(spark, odd_docs, no_docs):
    taught = spark.createDataFrame([(1, "the cat", "en"), (2, "die katze", "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    model = language.train_languages(taught)
    assert sorted(set(model.languages)) == ["de", "en"]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd_docs, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[6] in ("de", "en")
    assert language.identify_languages(no_docs, model).count() == 0
    untaught = language.train_languages(taught.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd_docs, untaught).collect()} == {"und"}


def test_license_families(spark, no_docs):
    model = licenses.train_licenses(spark)
    # Made-up documents around usual notices.
    docs = spark.createDataFrame(
        [
            (1, "Some text.\nReleased under the MIT License.\nMore text."), (2, "Licensed under the Apache License, Version 2.0."),
            (3, "LICENSED UNDER CC BY-NC 4.0"), (4, "He drove under a bridge without a license."), (5, None), (6, ""),
            (7, "This work is licensed under the GNU General Public License, version 3."), (None, "Released under the BSD License"),
        ],
        "doc_id long, text string",
    )
    found = {(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.scan_licenses(docs, model).collect()}
    assert found == {(1, 1, "mit"), (2, 0, "apache"), (3, 0, "creative-commons"), (7, 0, "gpl"), (None, 0, "bsd")}
    assert licenses.scan_licenses(no_docs, model).count() == 0
    # Made-up notices that grant nothing or name no known licence.
    others = ["All rights reserved.", "Licensed under the Harbour Community License 7", "Copyright 2022 Harbour Books", "The harbour was calm."]
    docs = spark.createDataFrame(list(enumerate(others)), "doc_id long, text string")
    found = {(r["doc_id"], r["family"]) for r in licenses.scan_licenses(docs, model).collect()}
    assert found == {(0, "reserved-rights"), (1, "unknown"), (2, "unknown")}


def test_wrapped_and_translated_notices(spark):
    model = licenses.train_licenses(spark)
    texts = [
        "Some text.\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files, to deal in it.\nThe end.",
        "# Licensed under the Apache License,\n# version 2.0 (the license).\nimport os",
        "Lizenziert unter der Apache-Lizenz, Version 2.0.",
        "Redistribution and use in source and binary forms, with or without\r\nmodification, are permitted.",
        "The boat left the harbour,\nand nobody had a plan for the night.",
        "word " * 200_000 + "\nReleased under the MIT License",
    ]
    docs = spark.createDataFrame([(n, text, 0.0, "x") for n, text in enumerate(texts)] * 2, "doc_id long, text string, probability double, words string")
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licenses.scan_licenses(docs, model).collect())
    assert found == sorted([(0, 1, "mit"), (1, 0, "apache"), (2, 0, "apache"), (3, 0, "bsd"), (5, 1, "mit")] * 2)


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = [
        "http://a.net/x", "http://EXAMPLE.net/en/1", "http://www.example.net/en", "https://example.com/de/2?x=1", "http://b.org/fr/", "http://network/",
        "https://cheap-pills.shop/buy", "http://morning-news.info/en/1", None, "no url", "http://x.net?q=/y", "http://notexample.com/de/2",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.train_url_filter(url_filter.labelled_urls(spark))
    assert url_filter.filter_urls(pages.limit(0), model).count() == 0
    return {r["page_id"]: r for r in url_filter.filter_urls(pages, model).collect()}


def test_longest_rule_decides(verdicts):
    rules = [verdicts[n]["rule"] for n in range(12)]
    assert rules == ["net/", "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, None, None]
    assert [verdicts[n]["verdict"] for n in range(5)] == ["block", "allow", "block", "block", "allow"]


def test_learned_verdicts_and_parts(verdicts):
    assert (verdicts[6]["verdict"], verdicts[7]["verdict"]) == ("block", "allow")
    assert (verdicts[1]["host"], verdicts[1]["path"]) == ("example.net", "/en/1")
    assert all((verdicts[n]["host"], verdicts[n]["path"]) == ("", "") for n in (8, 9))
    assert verdicts[10]["host"] == "x.net"


def test_scores_do_not_depend_on_other_columns(spark, odd_docs):
    model = quality.AdditiveModel(intercept=0.0)
    extra = odd_docs.withColumn("score", F.lit("clash"))
    assert quality.score_quality(extra, model).columns == ["doc_id", "score"]
