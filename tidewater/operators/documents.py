"""Document tables: insert, upsert, lookup by id, field mappings.

A document table is a Parquet folder with a string ``_id`` column and one
column per field.  Writes go to folders a job has not read from, so a retry
can always start again from unchanged inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import iso_timestamp

KEYWORD_LIMIT = 256


def doc_insert(df: DataFrame, path: str) -> None:
    """Append rows as new documents under generated ids.

    The first write creates the table.  Ids are random UUIDs drawn on the
    executors, so equal rows stay separate documents and nothing is merged.
    """
    df.select(F.expr("uuid()").alias("_id"), *df.columns).write.mode("append").parquet(path)


def doc_get(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Documents whose id is in ``ids`` (first column); each document once.

    The id list is deduplicated first (a partial aggregate), so an id
    listed many times costs one row in the semi join.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("_wanted")).distinct()
    return docs.join(wanted, docs[id_col] == wanted["_wanted"], "left_semi")


def latest_by_key(df: DataFrame, key: str, seq: str) -> DataFrame:
    """The row with the highest ``seq`` per ``key``.

    ``max_by`` is a partial aggregate, so a key that changes very often is
    reduced on the map side before the shuffle instead of being ranked
    whole in one task.
    """
    fields = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*fields), F.col(seq)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in fields])


def doc_upsert(current: DataFrame, changes: DataFrame, key: str, seq: str) -> DataFrame:
    """Merge whole-document changes into the current documents.

    Per key the change with the highest ``seq`` replaces the whole document
    (no field-level merge).  ``result`` is ``created`` for keys new to
    ``current``, ``updated`` for changed keys and ``unchanged`` for keys
    without a change, which keep their document and a null ``seq``.

    The plan never pushes the whole current table through a full outer
    join: the winning changes (one row per changed key) are matched against
    the current keys with semi and anti joins, which adaptive execution
    turns into broadcast joins whenever the changes are small, leaving the
    large table where it is.
    """
    fields = [c for c in current.columns if c != key]
    winners = latest_by_key(changes.select(key, seq, *fields), key, seq)
    changed_keys = winners.select(key)
    existed = current.select(key).join(changed_keys, key, "left_semi").withColumn("_existed", F.lit(True))
    unchanged = current.join(changed_keys, key, "left_anti").select(
        key, F.lit(None).cast("bigint").alias(seq), F.lit("unchanged").alias("result"), *fields
    )
    changed = winners.join(existed, key, "left").select(
        key, seq,
        F.when(F.col("_existed"), F.lit("updated")).otherwise(F.lit("created")).alias("result"),
        *fields,
    )
    return unchanged.unionByName(changed)


def _leaf_types(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    out = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out += _leaf_types(field.dataType, path + ".")
        else:
            out.append((path, field.dataType.simpleString().lower()))
    return out


def mapping_infer(spark: SparkSession, path: str) -> DataFrame:
    """Field paths and inferred types of raw JSON-lines documents.

    Inference is Spark's distributed JSON schema pass over every document
    (strings stay strings; no date guessing); only the resulting schema, a
    small tree, reaches the driver, where it is flattened to dotted paths.
    """
    schema = spark.read.option("samplingRatio", 1.0).option("prefersDecimal", False).json(path).schema
    rows = [(name, dtype) for name, dtype in _leaf_types(schema) if name != "_corrupt_record"]
    return spark.createDataFrame(rows, "field string, type string")


def keyword(text: Column, limit: int = KEYWORD_LIMIT) -> Column:
    """The exact-value twin of a text field: the text itself up to ``limit`` characters."""
    return F.when(F.length(text) <= F.lit(limit), text)


def geo_point(coordinates: Column, order: str = "lonlat") -> Column:
    """``struct<lat, lon>`` from a two-number list; anything else gives null."""
    first, second = F.try_element_at(coordinates, F.lit(1)), F.try_element_at(coordinates, F.lit(2))
    ok = (F.size(coordinates) == 2) & first.isNotNull() & second.isNotNull()
    lat, lon = (first, second) if order == "latlon" else (second, first)
    return F.when(ok, F.struct(lat.cast("double").alias("lat"), lon.cast("double").alias("lon")))


def mapping_apply(
    df: DataFrame,
    id_col: str,
    text_fields: list[str],
    date_fields: list[str] = (),
    geo_fields: dict[str, tuple[str, str]] | None = None,
    keyword_limit: int = KEYWORD_LIMIT,
) -> DataFrame:
    """Rebuild documents under a declared mapping.

    Each text field keeps its text and gains ``<field>_keyword`` (null above
    ``keyword_limit`` characters); each geo field ``name -> (source column,
    order)`` becomes a ``struct<lat, lon>`` point; each date field becomes a
    UTC timestamp from ISO-8601 text, other text giving null.
    """
    cols = [F.col(id_col).alias("_id")]
    for f in text_fields:
        cols += [F.col(f), keyword(F.col(f), keyword_limit).alias(f"{f}_keyword")]
    for name, (source, order) in (geo_fields or {}).items():
        cols.append(geo_point(F.col(source), order).alias(name))
    for f in date_fields:
        cols.append(iso_timestamp(F.col(f)).alias(f))
    return df.select(*cols)
