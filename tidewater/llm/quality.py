"""Text quality: an additive model over measures of each whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import additive_model
from tidewater.llm.additive_model import AdditiveModel
from tidewater.sources.tables import read_table

#: Labelled rows the model is fitted on at most, taken in the order of a hash of their id.
TRAINING_ROWS = 20_000
#: Documents that score below are rejected.
ACCEPT_FROM = 0.3

_BYTES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "blank": (9, 10, 13, 32),
    "stop": b".,;:",
    "shout": b"!?",
    "bar": b"|<>{}[]\\/_=",
    "symbol": b"#$%&*+@^~",
    "other": range(128, 256),
}
_GROUPS = np.array([[byte in group for byte in range(256)] for group in _BYTES.values()], np.float64)
WIDTH = len(_BYTES) + 7


def measures(text: str | None) -> np.ndarray:
    """Length, repetition, word and line shape, and shares of byte groups of the whole text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    shares = _GROUPS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    distinct = set(words)
    return np.array([
        *shares,
        np.log1p(len(data)),
        len(data) / (len(words) + 1),
        len(distinct) / (len(words) + 1),
        sum(map(len, distinct)) / (len(distinct) + 1),
        len(set(lines)) / len(lines),
        len(words) / len(lines),
        shares[0] / (shares[0] + shares[1] + 1e-6),
    ])


def _measured(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(text.as_py()).tolist() for text in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(rows, pa.list_(pa.float64()))], [*keep, "measures"]
            )

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text_col).mapInArrow(measure, f"{kinds}, measures array<double>")


def train_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
    text_col: str = "text", training_rows: int = TRAINING_ROWS,
) -> AdditiveModel:
    """Fit on at most ``training_rows`` labelled documents.

    Rows without id or label are left out; an id labelled both ways counts as
    good.  Without labelled documents, or with one class only, the model gives
    every text the same score.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(training_rows)
    # At most training_rows rows of two numbers: small enough for every executor.
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(sample), "_id")
    rows = _measured(chosen, "_text", ["_id", "_label"]).dropDuplicates(["_id"]).orderBy("_id").toPandas()
    features = np.array(rows["measures"].tolist(), np.float64).reshape(len(rows), WIDTH)
    return additive_model.fit(features, rows["_label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is better) of every row; null counts as empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([measures(text.as_py()) for text in batch.column(1)]).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(features))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, accept_from: float = ACCEPT_FROM, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least ``accept_from``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            features = np.array([measures(text.as_py()) for text in texts]).reshape(-1, WIDTH)
            yield batch.filter(pa.array(model.score(features) >= accept_from))

    return docs.mapInArrow(good, docs.schema)


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for a fixed fifth of the ids, which no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
