"""Exact comparison of documents that some cheaper test has put into one cluster.

Documents are compared on their full shingle sets, in blocks of bounded size: first
every block of a cluster with one of them, which joins up a family of copies, then
only the documents still outside the cluster's largest family with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.prefilter import likely_matches
from tidewater.llm.shingles import shingle_set

#: Documents and shingles in a block; two blocks are compared at once.  A longer document is a block of its own.
BLOCK = 512
BLOCK_SHINGLES = 1 << 21
#: Columns of the table of shared shingles that are multiplied at once.
_COLUMNS = 4096


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first one it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        present = np.zeros((len(sets), _COLUMNS), np.float32)
        present[owner[part], column[part] - start] = 1
        overlap += (present @ present.T).astype(np.int64)
    links = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        if first[i] < 0:
            reached = links[i] & (first < 0)
            reached[i] = True
            while True:
                more = links[reached].any(axis=0) & (first < 0) | reached
                if (more == reached).all():
                    break
                reached = more
            first[reached] = i
    return first


def _share(blocks: str) -> Column:
    """The block, of so many, that a document belongs to."""
    return F.pmod(F.xxhash64("id"), F.col(blocks))


def _blocks(documents: Column, shingles: Column) -> Column:
    """Blocks needed for so many documents with so many shingles in all."""
    return F.ceil(F.greatest(documents / BLOCK, shingles / BLOCK_SHINGLES))


def all_with_one(members: DataFrame) -> DataFrame:
    """Blocks of each cluster's documents: the first meets all, the others meet the first only."""
    sizes = members.groupBy("cluster").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("own", _share("blocks"))
    return placed.withColumn("reach", F.when(F.col("own") == 0, F.col("blocks")).otherwise(1))


def strays_with_all(placed: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks for what the first comparison left open.

    Documents outside the largest component of their cluster come first and meet
    all blocks; those inside are linked already and meet only the former.
    """
    known = placed.where("blocks > 1").join(components.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("id", "cluster", "size", F.coalesce("component", "id").alias("component"))
    sizes = known.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    largest = sizes.groupBy("cluster").agg(
        F.max_by(F.struct("component", "n", "size"), F.struct("n", "component")).alias("most"), F.sum("n").alias("n"), F.sum("size").alias("size")
    ).select(
        "cluster",
        F.col("most.component").alias("largest"),
        _blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("outside"),
        _blocks(F.col("most.n"), F.col("most.size")).alias("inside"),
    )
    inner, outside = F.col("component") == F.col("largest"), F.col("outside")
    return known.join(largest.where("outside > 0"), "cluster").select(
        "id",
        "cluster",
        F.when(inner, outside + _share("inside")).otherwise(_share("outside")).alias("own"),
        F.when(inner, outside).otherwise(outside + F.col("inside")).alias("reach"),
    )


def _links(docs: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links between documents of one cluster, as few as keep the connections.

    A document of block ``own`` is compared with the first ``reach`` blocks.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), width).tobytes() for text in batch.column(4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.binary())], ["id", "cluster", "own", "reach", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block in groupby(rows, key=lambda row: (row["cluster"], row["i"], row["j"])):
            block = sorted(block, key=lambda row: row["id"])
            first = linked([np.frombuffer(row["shingles"], np.uint64) for row in block], percent)
            pairs = [(block[f]["id"], row["id"]) for f, row in zip(first, block, strict=True) if block[f] is not row]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    chosen = likely_matches(docs, placed, "id").join(placed, "id")
    chosen = chosen.select("id", "cluster", F.col("own").cast("long"), F.col("reach").cast("long"), "text")
    found = chosen.mapInArrow(sets, "id long, cluster long, own long, reach long, shingles binary")
    routed = found.withColumn("other", F.explode(F.expr("sequence(0L, reach - 1)")))
    routed = routed.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "shingles")
    dealt = routed.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
    return dealt.mapInArrow(compare, "a long, b long")


def linked_members(docs: DataFrame, members: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """``node`` and ``component`` of the documents that are linked inside their clusters.

    ``docs`` has ``id`` and ``text``; ``members`` has ``id``, ``cluster`` and the
    ``size`` of the document's set.  Documents linked with none are left out.
    """
    spark = docs.sparkSession
    # Written first, so that Spark knows how small the table is before it moves any text.
    all_with_one(members).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    _links(docs, placed, width, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links)
    strays_with_all(placed, components).write.parquet(f"{folder}/strays")
    strays = spark.read.parquet(f"{folder}/strays")
    return components if strays.isEmpty() else connected_components(links.unionByName(_links(docs, strays, width, percent)))


def with_components(signed: DataFrame, classes: DataFrame, components: DataFrame, folder: str) -> DataFrame:
    """``id``, ``size`` and ``component`` of every signed document.

    ``classes`` names one document (``id``) and the number of ``copies`` of each set
    (``same``); equal sets share the component of that document.
    """
    merged = classes.join(components.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 or component is not null")
    merged.select("same", F.coalesce("component", "id").alias("component")).write.parquet(f"{folder}/merged")
    merged = signed.sparkSession.read.parquet(f"{folder}/merged")
    return signed.select("id", "size", "same").join(merged, "same", "left").select("id", "size", F.coalesce("component", "id").alias("component"))
