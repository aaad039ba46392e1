"""JSON-lines stores: append events, read them back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import path_exists


def jsonl_store(df: DataFrame, path: str) -> None:
    """Append rows as JSON lines to the store folder (new files; old lines untouched)."""
    df.write.mode("append").json(path)


def jsonl_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a JSON-lines store; a store that does not exist reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def json_stream_ingest(
    spark: SparkSession, path: str, schema: StructType | str, target: str = "fetch",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed JSON responses as a stream, with their provenance in a nested field.

    ``target`` holds the source file, its size and modification time, taken
    from the file source's ``_metadata`` column.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(path)
    meta = F.struct(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return stream.withColumn(target, meta)
