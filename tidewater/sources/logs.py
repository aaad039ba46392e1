"""Text log folders of ``ip<TAB>message`` lines.

Appending writes new files next to the existing ones from the executors, so
earlier lines are never rewritten; reading splits each line at its first
tab, since a message may itself hold tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_SPECIFIED = "not specified."


def log_line(ip: Column, message: Column, default: str = NOT_SPECIFIED) -> Column:
    """``ip<TAB>message``; a missing message is ``default``; CR and LF become spaces."""
    text = F.regexp_replace(F.coalesce(message, F.lit(default)), r"[\r\n]", " ")
    return F.concat(ip, F.lit("\t"), text)


def log_append(df: DataFrame, ip: Column, message: Column, path: str) -> None:
    """Append one log line per row to the text folder at ``path``."""
    df.select(log_line(ip, message).alias("value")).write.mode("append").text(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The folder's lines as ``ip, message`` split at the first tab."""
    lines = spark.read.text(path)
    cut = F.instr("value", "\t")
    return lines.select(
        F.when(cut > 0, F.substring_index("value", "\t", 1)).otherwise(F.col("value")).alias("ip"),
        F.when(cut > 0, F.expr("substring(value, instr(value, '\t') + 1)")).alias("message"),
    )
