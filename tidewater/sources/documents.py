"""Bulk document files: alternating action and document lines.

Each file holds ``{"index": {"_id": ...}}`` lines, each followed by the
document's JSON.  A file is read whole by one task and its lines are paired
by position inside that task, so pairing needs no shuffle; only the final
"last write wins per id" step is a keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.documents import latest_by_key
from tidewater.session import configure

ACTION_SCHEMA = "index struct<_id string>"


def doc_bulk_load(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Documents of the bulk files under ``path``: ``_id`` plus the fields of ``schema``.

    ``schema`` is a ``StructType`` or a DDL string.  When an id repeats,
    the occurrence in the last file (by name), then on the last line, wins.
    """
    configure(spark)
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"), "value"
    )
    lines = files.select(
        "_file",
        F.filter(F.split("value", r"\r?\n"), lambda line: F.length(F.trim(line)) > 0).alias("_lines"),
    )
    pairs = lines.select(
        "_file",
        F.explode(F.transform(
            F.when(F.size("_lines") >= 2,
                   F.sequence(F.lit(0), F.floor(F.size("_lines") / 2).cast("int") - 1)),
            lambda i: F.struct(
                i.alias("_pair"),
                F.col("_lines")[i * 2].alias("_action"),
                F.col("_lines")[i * 2 + 1].alias("_source"),
            ),
        )).alias("p"),
    ).filter(F.col("p").isNotNull())
    docs = pairs.select(
        F.from_json("p._action", ACTION_SCHEMA)["index"]["_id"].alias("_id"),
        F.struct(F.col("_file"), F.col("p._pair")).alias("_seq"),
        F.from_json("p._source", schema).alias("_doc"),
    ).filter(F.col("_id").isNotNull())
    latest = latest_by_key(docs, "_id", "_seq")
    return latest.select("_id", *[F.col(f"_doc.{f.name}").alias(f.name) for f in schema.fields])
