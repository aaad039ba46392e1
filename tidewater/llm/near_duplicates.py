"""Near-duplicate documents: an exact Jaccard join on word shingles, by grouped prefixes.

Two sets that are alike enough share an element among the first few of each, in
any order that all sets follow; here shingles that are common in the corpus come
last.  Documents with the same first few elements and the same size form a group,
and groups are compared instead of documents:

1. A counter of fixed size finds the common shingles.
2. Each group's first elements are dealt out by value.  Groups that meet there and
   whose sizes and positions allow enough overlap are candidates; so are all that
   meet at a common shingle, but those are only chained, never paired off.
3. Paired candidates whose counts of elements in 256 classes rule out enough overlap go.
4. What is still connected forms a cluster.  Its groups are expanded to documents,
   and these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.clusters import linked_members, with_components
from tidewater.llm.components import connected_components
from tidewater.llm.rows import numbered
from tidewater.llm.shingles import mix, shingle_set
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

#: Counters for common shingles, a power of two: 8 MB in all, however large the corpus.
COUNTERS = 1 << 20
_COUNTER_BLOCK = 1 << 16
#: A shingle met by more groups than this is chained instead of paired.
PAIRED = 512
CLASSES = 256

_ELEMENT = np.dtype([("value", "<u8"), ("group", "<i8"), ("size", "<u4"), ("at", "<u4")])
_COMMON = np.uint32(0xFFFFFFFF)
_BATCH = 500_000


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _identity(shingles: np.ndarray, size: int) -> int:
    """64-bit name of a set of shingles and a size."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(size)])).view(np.int64)[0])


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """A flag for each counter: whether it holds a shingle far more frequent than others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(COUNTERS, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_counter(shingle_set(text.as_py(), width)))
                size += len(held[-1])
                if size > _BATCH:
                    counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
                    held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
        blocks = counts.astype(np.uint32).reshape(-1, _COUNTER_BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "counts"]
        )

    parts = docs.select("text").mapInArrow(count, "block int, counts binary")
    rows = parts.repartition(COUNTERS // _COUNTER_BLOCK, "block").mapInArrow(add, "block int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["block"])] or [np.zeros(COUNTERS)])
    return counts > counts.mean() + 8 * np.sqrt(counts.mean()) + 32


def signatures(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, identity, group, first elements and class counts of every document's set."""
    flags = np.packbits(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(flags).astype(bool)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                size = len(shingles)
                first = size - -(-percent * size // 100) + 1 if size else 0
                late = often[_counter(shingles)]
                rare = shingles[~late][:first]
                rest = shingles[late][: first - len(rare)]
                classes = np.minimum(np.bincount((shingles & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES), 255)
                group = _identity(np.concatenate([rare, rest]), size)
                rows.append((size, _identity(shingles, size), group, rare.tobytes(), rest.tobytes(), classes.astype(np.uint8).tobytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()] * 3
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "size", "same", "group", "rare", "rest", "classes"])

    return docs.mapInArrow(sign, "id long, size long, same long, group long, rare binary, rest binary, classes binary")


def _met(elements: np.ndarray, percent: int, paired: int) -> np.ndarray:
    """Columns ``a``, ``b`` and ``chained`` of groups that meet at an element.

    Groups at a common element, or at one that more than ``paired`` share, form a
    chain by size; others are paired off if they may overlap enough.
    """
    elements = elements[np.lexsort((elements["size"], elements["value"]))]
    value, size = elements["value"], elements["size"].astype(np.int64)
    starts = np.concatenate([[0], np.nonzero(value[1:] != value[:-1])[0] + 1]) if len(value) else np.zeros(0, np.int64)
    runs = np.diff(np.concatenate([starts, [len(value)]]))
    chained = np.repeat(runs > paired, runs) | (elements["at"] == _COMMON)
    found = []
    for gap in range(1, paired):
        i = np.nonzero(value[gap:] == value[:-gap])[0]
        if not len(i):
            break
        j = i + gap
        near = 100 * size[i] >= percent * size[j]
        need = -(-percent * (size[i] + size[j]) // (100 + percent))
        left = np.minimum(size[i] - elements["at"][i], size[j] - elements["at"][j])
        keep = near & np.where(chained[i], gap == 1, left >= need)
        a, b = elements["group"][i[keep]], elements["group"][j[keep]]
        found.append(np.stack([np.minimum(a, b), np.maximum(a, b), chained[i[keep]]]))
    return np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((3, 0), np.int64)


def candidate_groups(signed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of groups that may hold documents alike enough; ``chained`` is 1 for links of a chain."""
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def dealt() -> pa.RecordBatch:
            elements = np.concatenate(held) if held else np.zeros(0, _ELEMENT)
            part = (elements["value"] % np.uint64(parts)).astype(np.int64)
            elements, bounds = elements[np.argsort(part, kind="stable")], np.cumsum(np.bincount(part, minlength=parts))
            pieces = [(n, piece.tobytes()) for n, piece in enumerate(np.split(elements, bounds[:-1])) if len(piece)]
            return pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in pieces], pa.int32()), pa.array([p for _, p in pieces], pa.binary())], ["part", "elements"]
            )

        for batch in batches:
            for row in batch.to_pylist():
                rare, rest = (np.frombuffer(row[c], np.uint64) for c in ("rare", "rest"))
                own = np.empty(len(rare) + len(rest), _ELEMENT)
                own["value"], own["group"], own["size"] = np.concatenate([rare, rest]), row["group"], row["size"]
                own["at"] = np.concatenate([np.arange(len(rare), dtype=np.uint32), np.full(len(rest), _COMMON)])
                held.append(own)
                size += len(own)
                if size > _BATCH:
                    yield dealt()
                    held, size = [], 0
        yield dealt()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(piece.as_buffer(), _ELEMENT) for batch in batches for piece in batch.column(1)]
        pairs = _met(np.concatenate(held) if held else np.zeros(0, _ELEMENT), percent, PAIRED)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in pairs], ["a", "b", "chained"])

    firsts = signed.where("size > 0").groupBy("group").agg(*(F.first(c).alias(c) for c in ("size", "rare", "rest")))
    dealt = firsts.mapInArrow(deal, "part int, elements binary").repartition(parts, "part")
    return dealt.mapInArrow(meet, "a long, b long, chained long").distinct()


def _may_overlap(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose class counts show too small an overlap.

    Groups of several sets always stay, and so do chains: their neighbours need
    not be alike, but they hold together groups that may be.
    """
    same = F.min("same") == F.max("same")
    groups = signed.groupBy("group").agg(F.first("size").alias("size"), F.when(same, F.first("classes")).alias("classes"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.filter(pa.compute.and_(batch.column(3).is_valid(), batch.column(5).is_valid()))
            sizes = known.column(2).to_numpy() + known.column(4).to_numpy()
            x, y = (np.frombuffer(b"".join(known.column(c).to_pylist()), np.uint8).reshape(-1, CLASSES) for c in (3, 5))
            both = np.minimum(x, y)
            most = np.where(both == 255, 1 << 40, both.astype(np.int64)).sum(axis=1)
            known = known.filter(pa.array(most >= -(-percent * sizes // (100 + percent))))
            for part in (known, batch.filter(pa.compute.or_(batch.column(3).is_null(), batch.column(5).is_null()))):
                yield part.select(["a", "b"])

    tested = pairs.where("chained = 0").select("a", "b")
    for side in "ab":
        tested = tested.join(groups.select(F.col("group").alias(side), F.col("size").alias(f"size_{side}"), F.col("classes").alias(f"classes_{side}")), side)
    tested = tested.select("a", "b", "size_a", "classes_a", "size_b", "classes_b").mapInArrow(test, "a long, b long")
    return tested.unionByName(pairs.where("chained = 1").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id linked with the document, for every row.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths, and so are the
    documents linked with them.  Texts without words are linked with nothing.
    Ids are whole numbers; rows that repeat an id count as one document.  A row
    with a null id gets the component of the documents with the same set, null if
    there are none.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signatures(docs, width, percent, common_shingles(docs, width)).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    filled = signed.where("size > 0")
    classes = filled.groupBy("same").agg(
        F.min("id").alias("id"), F.first("group").alias("group"), F.first("size").alias("size"), F.count("*").alias("copies")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    candidate_groups(signed, percent).write.parquet(f"{folder}/candidates")
    clusters = connected_components(_may_overlap(spark.read.parquet(f"{folder}/candidates"), filled, percent))
    several = classes.groupBy("group").count().where("count > 1").select(F.col("group").alias("node"))
    alone = several.join(clusters, "node", "left_anti").select("node", F.col("node").alias("component"))
    placed = clusters.unionByName(alone).select(F.col("node").alias("group"), F.col("component").alias("cluster"))
    classes.where("id is not null").join(placed, "group").groupBy("id", "cluster").agg(F.max("size").alias("size")).write.parquet(f"{folder}/members")
    components = linked_members(docs, spark.read.parquet(f"{folder}/members"), width, percent, folder)
    found = with_components(signed, classes, components, folder)
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, with one left of each group of near copies."""
    rows, row = numbered(docs)
    groups = near_duplicate_groups(rows, width, percent, row, text_col)
    return rows.join(groups.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").drop(row)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to: four-word shingles, at least 85 % alike."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=4, percent=85)
