"""Near-duplicate documents found by HyperMinHash sketches and confirmed on full sets.

A sketch deals the elements of a shingle set into buckets and keeps of each bucket's
smallest hash only the number of leading zeros and a few bits after them: 16 bits
instead of 64.

1. Documents with equal sets are taken together.
2. Sketches are cut into bands.  Documents with the same registers in a band meet.
3. Those that meet are compared by whole sketches: the share of equal registers, less
   what is equal by chance, estimates their similarity.
4. What is connected by estimates well up to the wanted similarity forms a cluster,
   whose documents are compared exactly.

A pair of documents exactly as similar as wanted is missed by the bands with a
probability of 3 in a million at 80 %, and by the estimate with less.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.clusters import linked_members, with_components
from tidewater.llm.components import connected_components
from tidewater.llm.prefilter import likely_matches
from tidewater.llm.shingles import mix, shingle_set
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

#: Buckets of a sketch, bits of a register after its leading zeros, and registers in a band.
BUCKETS = 256
MANTISSA_BITS = 10
BAND = 6
#: Hashes that a set gives at least, so that hardly any bucket stays empty.
HASHES = 1024
#: Standard deviations by which an estimate may fall short of the wanted similarity.
SLACK = 5.0
#: Documents that meet and are compared by their sketches; if more meet in one band, they are taken for one family at once.
MEETING = 2048

_EMPTY = np.uint16(0xFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BOUNDS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)


def repeats(size: int) -> int:
    """How many hashes each element of a set of this size gives: a power of 8."""
    times = 1
    while size * times < HASHES:
        times *= 8
    return times


def registers(shingles: np.ndarray, times: int) -> np.ndarray:
    """The sketch of a set whose elements give ``times`` hashes each."""
    steps = (np.arange(1, times + 1, dtype=np.uint64) * _STEP)[:, None]
    hashes = np.sort(mix(shingles[None, :] ^ mix(steps)).ravel())
    first = np.searchsorted(hashes, _BOUNDS)
    least = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (least >> np.uint64(56) == np.arange(BUCKETS, dtype=np.uint64))
    fraction, exponent = np.frexp(((least & np.uint64((1 << 56) - 1)) >> np.uint64(3)).astype(np.float64))
    bits = np.where(fraction > 0, fraction * (2 << MANTISSA_BITS) - (1 << MANTISSA_BITS), 0).astype(np.int64)
    return np.where(filled, ((53 - exponent.astype(np.int64)) << MANTISSA_BITS) + bits, _EMPTY).astype(np.uint16)


def sketches(shingles: np.ndarray, percent: int) -> list[tuple[int, bytes]]:
    """Repeats and registers of a set: usually one sketch, two if similar but smaller sets repeat more.

    Sets too small to be similar to any other than themselves have none.
    """
    size = len(shingles)
    if size * (100 - percent) < percent:
        return []
    return [(times, registers(shingles, times).tobytes()) for times in sorted({repeats(size), repeats(-(-percent * size // 100))})]


def by_chance(size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Registers expected to be equal though the smallest hashes differ, for two set sizes."""
    ratio = size / other
    return 0.169919487159739 * BUCKETS / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2


def alike(one: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches may belong to sets with the wanted similarity."""
    a, b = one[:, None, :], others[None, :, :]
    used = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=2)
    equal = ((a == b) & (a != _EMPTY)).sum(axis=2) - by_chance(sizes[:, None], other_sizes[None, :])
    wanted = percent / 100
    return equal >= wanted * used - SLACK * np.sqrt(wanted * (1 - wanted) * used)


def families(found: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each sketch the position of the first one it is connected with by estimates."""
    first, left = np.full(len(found), -1), np.arange(len(found))
    while len(left):
        start, left = left[0], left[1:]
        first[start], edge = start, np.array([start])
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for n in range(0, len(edge), 16):
                part = edge[n : n + 16]
                near[~near] = alike(found[part], sizes[part], found[left[~near]], sizes[left[~near]], percent).any(axis=0)
            edge, left = left[near], left[~near]
            first[edge] = start
    return first


def sign(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, ``size``, ``same`` (a name of the set) and ``sketches`` of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("times", pa.int32()), ("registers", pa.binary())]))
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column(1)]
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([[{"times": t, "registers": r} for t, r in sketches(s, percent)] for s in sets], kind),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "size", "same", "sketches"])

    return docs.mapInArrow(work, "id long, size long, same binary, sketches array<struct<times: int, registers: binary>>")


def bands(sketched: DataFrame) -> DataFrame:
    """``band``, a hash of a band's place, repeats and registers, with ``id`` and ``times`` for each band of ``id, times, registers``."""
    count = BUCKETS // BAND

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, BUCKETS)
            keys = np.arange(count, dtype=np.uint64)[None, :] + (batch.column(1).to_numpy().astype(np.uint64) << np.uint64(16))[:, None]
            for n in range(BAND):
                keys = mix(keys * _STEP + found[:, n : count * BAND : BAND])
            ids, times = (pa.array(np.repeat(batch.column(n).to_numpy(), count)) for n in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), ids, times], ["band", "id", "times"])

    return sketched.mapInArrow(work, "band long, id long, times int")


def meetings(members: DataFrame) -> DataFrame:
    """``meeting``, ``id`` and ``times`` of the sketches to compare, from ``band, id, times, least``.

    A family of copies meets in most of its bands, each time without some of its
    documents.  Bands with the same ``least`` document are put together, so that each
    sketch is compared once with all it met there, unless more than ``MEETING`` would meet.
    """
    met = members.select("least", "times", "id").distinct().groupBy("least", "times").agg(F.count("*").alias("together"))
    place = F.when(F.col("together") <= MEETING, F.xxhash64("least", "times")).otherwise(F.col("band"))
    return members.join(met, ["least", "times"]).select(place.alias("meeting"), "id", "times").distinct()


def candidate_links(sketched: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that hold together all documents alike enough by their sketches.

    Many bands bring the same documents together; one of them is enough.  If more
    than ``MEETING`` do, they are linked untested: the exact comparison sorts them out.
    """
    spark = sketched.sparkSession
    band = Window.partitionBy("band")
    bands(sketched.select("id", "times", "registers")).select(
        "*", F.count("*").over(band).alias("n"), F.min("id").over(band).alias("least"), F.bit_xor(F.xxhash64("id")).over(band).alias("who")
    ).where("n > 1").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    once = met.groupBy("n", "least", "who").agg(F.min("band").alias("band")).select("band")
    met.join(once, "band").write.parquet(f"{folder}/meeting")
    members = spark.read.parquet(f"{folder}/meeting")
    crowd = members.where(F.col("n") > MEETING).select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, ids, sizes, found = zip(*group, strict=True)
            ids = np.array(ids)
            first = ids[families(np.frombuffer(b"".join(found), np.uint16).reshape(-1, BUCKETS), np.array(sizes), percent)]
            kept = first != ids
            yield pa.RecordBatch.from_arrays([pa.array(first[kept]), pa.array(ids[kept])], ["a", "b"])

    tried = members.where(F.col("n") <= MEETING)
    # Most documents meet no other: their sketches stay where they are.
    few = meetings(tried).join(likely_matches(sketched, tried, "id"), ["id", "times"]).select("meeting", "id", "size", "registers")
    tested = few.repartition("meeting").sortWithinPartitions("meeting", "id").mapInArrow(compare, "a long, b long")
    return tested.unionByName(crowd.where("a <> b"))


def sketched_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id that links lead to; documents are linked when
    their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths.  Texts without words are linked with nothing.  ``kept``
    marks the document that stands for its group.  Ids are whole numbers; rows that
    repeat an id count as one document.  A row with a null id gets the component of
    the documents with the same set, null if there are none, and is not kept.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "hyperminhash")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sign(docs, width, percent).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    classes = signed.where("size > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.count("*").alias("copies"), F.first("sketches").alias("sketches")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    sketched = classes.where("id is not null").select("id", "size", F.inline("sketches"))
    candidate_links(sketched, percent, folder).write.parquet(f"{folder}/candidates")
    clusters = connected_components(spark.read.parquet(f"{folder}/candidates"))
    members = classes.join(clusters.withColumnRenamed("node", "id"), "id").groupBy("id", F.col("component").alias("cluster"))
    members.agg(F.max("size").alias("size")).write.parquet(f"{folder}/members")
    components = linked_members(docs, spark.read.parquet(f"{folder}/members"), width, percent, folder)
    return with_components(signed, classes.drop("sketches"), components, folder).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )


def sketched_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to: four-word shingles, at least 80 % alike."""
    return sketched_groups(read_table(spark, root, "documents"), width=4, percent=80)
