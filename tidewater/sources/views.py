"""Data views: many tables read as one time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import configure


def data_view_union(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Every Parquet table folder under ``root`` whose name matches ``pattern``.

    Tables are unioned by column name (schemas merged) and each row carries
    ``_index``, the name of the table it came from.  Tables whose names do
    not match are never listed, so their files are not read.
    """
    configure(spark)
    df = spark.read.option("mergeSchema", True).parquet(f"{root.rstrip('/')}/{pattern}")
    index = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
    return df.select(index.alias("_index"), *df.columns)
