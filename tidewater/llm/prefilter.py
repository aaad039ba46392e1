"""A filter of bounded size that drops most rows of a large table before a join moves them.

Spark adds such a filter by itself only if the smaller side is a scan with a selective
condition, which tables of ids found by earlier steps are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that keys are hashed to.  They are sent to all tasks 64 in a row, so in 262,144 rows at most, however many keys there are.
BITS = 1 << 24


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and a few others: an exact join has to follow.

    Of the others one in ten passes at 1.7 million keys and two in three at 17 million.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = wanted.select(word.alias("_word"), one.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    return rows.join(F.broadcast(words), word == F.col("_word")).where(F.getbit("_bits", place) == 1).drop("_word", "_bits")
