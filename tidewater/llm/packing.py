"""Sequence packing by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two, the
longest first.  Every piece is a training sequence of its own, so no sequence
crosses documents and none needs padding; sequences of one length form a
bucket from which batches of equal shape are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tokens import ID_BYTES, encode_column, tokenizer_path
from tidewater.sources.tables import read_table

LONGEST = 2048
#: Pieces sent to Spark at once, counted in ids.
BATCH_IDS = 1_000_000


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none above ``longest``, in falling order, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    longest: int = LONGEST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: id, start and length in the document, the ids, and the sequence it fills.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``tokenizer`` is a
    file every executor can read; ``end_id`` closes each document.  A null or
    empty text is one piece that holds ``end_id`` alone; repeated rows are
    packed once each; a null id stays null.  Other columns are not carried.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, doc_tokens long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, totals, pieces, held = [], [], [], [], [], 0

            def made(batch=batch):
                columns = [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                    pa.array(pieces, pa.binary()),
                ]
                return pa.RecordBatch.from_arrays(columns, [id_col, "start", "length", "doc_tokens", "ids"])

            for row, ids in encode_column(tokenizer, batch.column(1)):
                ids, start = ids + end, 0
                total = len(ids) // ID_BYTES
                for length in piece_lengths(total, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    pieces.append(ids[start * ID_BYTES : (start + length) * ID_BYTES])
                    start += length
                    held += length
                    if held >= BATCH_IDS:
                        yield made()
                        rows, starts, lengths, totals, pieces, held = [], [], [], [], [], 0
            yield made()

    packed = docs.select(id_col, text_col).mapInArrow(cut, schema)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Store the sequences with one subfolder per length, ready to be batched."""
    packed.write.partitionBy("length").parquet(folder)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 ids, with a checksum of each piece."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
