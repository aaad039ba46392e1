"""Token-id files with constant-time access by document key.

A store is a folder of shards in rising key order.  A shard is two files: the
raw ids of its documents, one after the other as little-endian unsigned integers
of 16 bits if the whole vocabulary fits, else of 32, and an index (an ``npz`` archive) with each document's key and
offset and a minimal perfect hash from keys to documents.  The manifest, a
Parquet table, names the shards that count; files that a lost or repeated task
left behind are in no manifest and are never read.
"""

from __future__ import annotations

import io
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import perfect_hash
from tidewater.llm.tokens import ID_BYTES, encode_column, encoder, tokenizer_path
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

_MANIFEST = "shard long, file string, first_key long, last_key long, documents long, ids long"
_READ_BYTES = 16 << 20
_HEADER_BYTES = 256


def _index(keys: list[int | None], ends: list[int], width: int) -> bytes:
    """Index of one shard; keys come sorted, nulls first, and may repeat."""
    nulls = sum(key is None for key in keys)
    known = np.array(keys[nulls:], np.int64)
    distinct, first, rows = np.unique(known, return_index=True, return_counts=True)
    out = io.BytesIO()
    np.savez(
        out, width=np.int64(width), nulls=np.int64(nulls), keys=known, offsets=np.array([0, *ends], np.int64),
        first=first + nulls, rows=rows, **perfect_hash.build(distinct),
    )
    return out.getvalue()


def write_store(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, close it with ``end_id`` and store the ids in rising key order.

    ``folder`` must be new and on storage that all executors reach.  A null or
    empty text stores ``end_id`` alone.  Rows with a null key come first and
    are read by scans only; repeated keys are kept side by side.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(encoder(tokenizer).size - 1, end_id) < 1 << 16 else ID_BYTES
        shard = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, keys, ends, size = f"{shard:08d}-{uuid.uuid4().hex}", [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                keys += batch.column(0).to_pylist()
                for _, ids in encode_column(tokenizer, batch.column(1)):
                    whole = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    out.write(whole.astype(f"<u{width}").tobytes())
                    size += len(ids) // ID_BYTES + 1
                    ends.append(size)
        with store.open_output_stream(f"{path}/{name}.npz") as out:
            out.write(_index(keys, ends, width))
        known = [key for key in (keys[-1:] + keys) if key is not None]
        row = [shard, name, min(known, default=None), max(known, default=None), len(keys), size]
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)],
            ["shard", "file", "first_key", "last_key", "documents", "ids"],
        )

    chosen = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ordered = chosen.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def _load(store: fs.FileSystem, path: str, name: str) -> dict[str, np.ndarray]:
    with store.open_input_file(f"{path}/{name}.npz") as file:
        return dict(np.load(io.BytesIO(file.read())))


class StoredArray:
    """An array of an index file, of which only the entries asked for are read."""

    def __init__(self, file: pa.NativeFile, start: int):
        """``start`` is the place of the array's own header, in NumPy's format."""
        head = io.BytesIO(file.read_at(_HEADER_BYTES, start))
        np.lib.format.read_magic(head)
        shape, _, self._kind = np.lib.format.read_array_header_1_0(head)
        self._file, self._start, self._length = file, start + head.tell(), int(np.prod(shape))

    def __getitem__(self, at: np.ndarray | int) -> np.ndarray:
        size = self._kind.itemsize
        entries = b"".join(self._file.read_at(size, self._start + n * size) for n in np.ravel(at).tolist())
        return np.frombuffer(entries, self._kind).reshape(np.shape(at))

    def tolist(self) -> list:
        return self[np.arange(self._length)].tolist()


def open_index(file: pa.NativeFile) -> dict[str, StoredArray]:
    """The arrays of an index, left in the file: a lookup reads some hundred bytes of each, however many keys there are."""
    arrays = {}
    for entry in zipfile.ZipFile(file).infolist():
        # The archive is not compressed; an array follows its entry's name and extra field.
        skipped = np.frombuffer(file.read_at(4, entry.header_offset + 26), "<u2").sum(dtype=int)
        arrays[entry.filename.removesuffix(".npy")] = StoredArray(file, entry.header_offset + 30 + int(skipped))
    return arrays


def find_documents(spark: SparkSession, folder: str, key: int) -> list[np.ndarray]:
    """The ids stored under one key: an array for each document that has it, none for an unknown key."""
    store, path = fs.FileSystem.from_uri(folder)
    shards = spark.read.parquet(f"{folder}/manifest").where(F.lit(key).between(F.col("first_key"), F.col("last_key")))
    found = []
    for shard in shards.orderBy("shard").toLocalIterator():
        with store.open_input_file(f"{path}/{shard['file']}.npz") as file, store.open_input_file(f"{path}/{shard['file']}.ids") as payload:
            index = open_index(file)
            at = int(perfect_hash.find(index, np.array([key]))[0])
            if at < 0:
                continue
            width, first = int(index["width"][0]), int(index["first"][at])
            for row in range(first, first + int(index["rows"][at])):
                start, end = (index["offsets"][np.array([row, row + 1])] * width).tolist()
                found.append(np.frombuffer(payload.read_at(end - start, start), f"<u{width}").astype("<u4"))
    return found


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back through the index: key, place in the whole store, length and checksum.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            index = _load(store, path, shard["file"])
            width = int(index["width"])
            distinct = index["keys"][index["first"] - index["nulls"]]
            at = perfect_hash.find(index, distinct)
            nulls = np.arange(index["nulls"])
            rows = np.concatenate([nulls, np.repeat(index["first"][at], index["rows"][at])])
            rows[len(nulls) :] += np.concatenate([np.arange(n) for n in index["rows"][at]] or [nulls[:0]])
            starts, ends = index["offsets"][rows], index["offsets"][rows + 1]
            sums = []
            with store.open_input_stream(f"{path}/{shard['file']}.ids", buffer_size=1 << 20) as payload:
                for length in (ends - starts).tolist():
                    left, crc = length * width, 0
                    while left:
                        data = payload.read(min(left, _READ_BYTES))
                        crc = zlib.crc32(np.frombuffer(data, f"<u{width}").astype("<u4"), crc)
                        left -= len(data)
                    sums.append(crc)
            keys = [None] * len(nulls) + np.repeat(distinct, index["rows"][at]).tolist()
            columns = [keys, starts + shard["base"], ends - starts, sums]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    shards = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    spread = placed.repartition(max(1, spark.sparkContext.defaultParallelism * 4))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and read each one's place, length and checksum back from the files."""
    folder = run_folder(spark, "token_store")
    write_store(read_table(spark, root, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_digests(spark, folder)
