"""Every pipeline stage works on odd and on empty tables and keeps the columns of documents."""

from __future__ import annotations

import corpus_pipeline


def run_stages(spark, docs, root):
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    return counts, corpus_pipeline.STAGES[-1][1](spark, docs, root)


def test_stages_on_small_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, packed = run_stages(spark, docs, sf001)
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_on_odd_and_empty_tables(spark, odd_docs, no_docs, sf001):
    run_stages(spark, odd_docs, sf001)
    counts, packed = run_stages(spark, no_docs, sf001)
    assert counts == [0] * 5 and packed.count() == 0
