"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, and returns those it keeps; the last returns packed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontaminate import drop_contaminated
from tidewater.llm.exact_dedup import keep_one_of_equals
from tidewater.llm.near_duplicates import keep_one_of_similar
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import held_out, keep_good, train_quality
from tidewater.llm.tokens import tokenizer_path
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return keep_good(docs, train_quality(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return keep_one_of_equals(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share at least 80 % of their five-word shingles."""
    return keep_one_of_similar(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or slightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark").select("item_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, in sequences whose lengths are powers of two."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; what each keeps stays in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
