"""Readers for the Parquet tables a job starts from.

A table named ``name`` lives at ``{root}/{name}.parquet`` (a file or a
folder).  Batch reads go through :func:`read_table`; streaming reads of the
same table go through :func:`stream_table`, which streams the folder that
holds it and filters on the file name, because a file stream source needs a
folder to watch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import configure

# Upper bound on new files per micro-batch when a job streams a stored
# table, so a large backlog is consumed in bounded batches.
FILES_PER_TRIGGER = 1000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the scan."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> DataFrame:
    """Streaming read of one table's files, with the table's own schema.

    Each micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    configure(spark)
    schema = spark.read.parquet(table_path(root, name)).schema
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()
