"""Row numbers that stay the same however often a table is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a unique whole number each, stored once in the shared folder, and that column's name.

    Spark numbers rows by partition, and partitions change when executors come
    or go, so the numbers must be written before anything refers to them.
    """
    name = "row"
    while name in {column.lower() for column in docs.columns}:
        name = f"_{name}"
    folder = run_folder(docs.sparkSession, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), name
