"""Exact deduplication with composable polynomial fingerprints.

A text's bytes are the digits of a number taken modulo a prime.  Chunks are
hashed on their own and combined by shifting with the length of what follows,
so huge texts need no pass in one piece.  Texts with equal fingerprints are then
compared byte by byte, chunk by chunk: for each chunk of a group, the smallest
and the largest version are the same exactly when all are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.prefilter import likely_matches
from tidewater.llm.rows import numbered
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

#: A prime below 2**31 keeps every product within 64 bits; three bases give about 93 bits.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 754_974_721, 1_540_483_477)
CHUNK = 1 << 16


def _powers(base: int) -> np.ndarray:
    """base**(CHUNK-1) ... base**0 modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < CHUNK:
        out = np.concatenate([out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME), out])
    return out


POWERS = np.stack([_powers(base) for base in BASES])


def chunk_hash(data: np.ndarray) -> list[int]:
    """Hash of at most CHUNK bytes under every base; digits are the bytes plus one."""
    digits = data.astype(np.uint64) + np.uint64(1)
    return [int((row[CHUNK - len(data) :] * digits).sum() % np.uint64(PRIME)) for row in POWERS]


def combine(left: list[int], right: list[int], right_length: int) -> list[int]:
    """Hash of two stretches joined: the left one shifted by the length of the right."""
    return [(a * pow(base, right_length, PRIME) + b) % PRIME for a, b, base in zip(left, right, BASES, strict=True)]


def fingerprint(data: bytes) -> list[int]:
    whole, view = [0] * len(BASES), np.frombuffer(data, np.uint8)
    for start in range(0, len(view), CHUNK):
        chunk = view[start : start + CHUNK]
        whole = combine(whole, chunk_hash(chunk), len(chunk))
    return whole


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(value.as_buffer()) for value in batch.column(1).cast(pa.binary())]
        columns = [batch.column(0), batch.column(2), batch.column(3)]
        columns += [pa.array([p[i] for p in prints], pa.int64()) for i in range(len(BASES))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sha", "size", "f0", "f1", "f2"])


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256.

    Texts are equal when their bytes are; null counts as empty.  Of equal
    texts the largest id is ``keep_id`` (a null id is below all others).  When
    rows repeat an id and a text, each such row is reported as kept.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_dedup")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    # The text goes through once; the small table of fingerprints serves all later steps.
    texts.select("doc_id", "text", F.sha2("text", 256).alias("sha"), F.octet_length("text").cast("long").alias("size")).mapInArrow(
        _fingerprints, f"doc_id {id_type}, sha string, size long, f0 long, f1 long, f2 long"
    ).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")

    key = ["size", "f0", "f1", "f2"]
    groups = prints.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups.where("group_size > 1").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    prints.join(groups, key).select("doc_id", *key).distinct().write.parquet(f"{folder}/members")
    clashing = _clashing(texts, spark.read.parquet(f"{folder}/members"), key)
    clashing.write.parquet(f"{folder}/clashing")
    clashing = spark.read.parquet(f"{folder}/clashing")
    if not clashing.isEmpty():
        # Unequal texts under one fingerprint: tell the members of those groups apart by SHA-256.
        apart = prints.join(clashing, key, "left_semi").groupBy(*key, "sha")
        apart = apart.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        plain = prints.join(clashing, key, "left_anti").join(groups, key, "left")
        matched = plain.unionByName(prints.join(apart, [*key, "sha"]))
    else:
        matched = prints.join(groups, key, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return matched.select(
        F.col("doc_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _clashing(texts: DataFrame, members: DataFrame, key: list[str]) -> DataFrame:
    """Fingerprints under which the texts differ in some chunk."""
    # Texts that no other has the fingerprint of are dropped before the join, which would move them all.
    # The members grow with the texts, so they are merged and never broadcast.
    chosen = likely_matches(texts, members, "doc_id").join(members.hint("merge"), "doc_id")
    chunks = chosen.select(*key, F.posexplode(_chunks("text")).alias("n", "chunk"))
    spread = chunks.groupBy(*key, "n").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return spread.where("low <> high").select(*key).distinct()


def _chunks(column: str) -> F.Column:
    """The text cut into runs of CHUNK characters."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(column) - 1, F.lit(0)), F.lit(CHUNK))
    return F.transform(starts, lambda start: F.col(column).substr(start + 1, F.lit(CHUNK)))


def keep_one_of_equals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without those whose text another one with a larger id has.

    Of rows that repeat id and text one stays.
    """
    rows, row = numbered(docs)
    keys = rows.select(F.struct(id_col, row).alias("key"), text_col)
    dropped = duplicate_groups(keys, "key", text_col).where("not kept").select(F.col(f"key.{row}").alias(row))
    return rows.join(dropped, row, "left_anti").drop(row)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, and the one of each group that stays."""
    return duplicate_groups(read_table(spark, root, "documents"))
