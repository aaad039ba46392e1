"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter n-grams.  Each
language has several centroids, found by clustering its training vectors, and a
text gets the language of the centroid with the highest cosine.  A text that
lies farther from that centroid than nearly all training texts is an outlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.quality import held_out
from tidewater.session import run_folder
from tidewater.sources.tables import read_table

SLOTS = 4096
CENTROIDS = 4
#: Texts of each language the centroids are fitted on at most, in the order of a hash.
TRAINING_ROWS = 500
#: Share of training texts that may lie outside a centroid's reach.
OUTSIDE = 0.01
UNKNOWN = "und"

_BLANK = 32
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else _BLANK for b in range(256)], np.uint8)


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of all runs of one to three bytes of the lower-cased letters of a text."""
    data = _LETTERS[np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)]
    data = data[(data != _BLANK) | (np.roll(data, 1) != _BLANK)].astype(np.uint32)
    counts, runs = np.zeros(SLOTS, np.float32), data
    for n in range(3):
        if n:
            runs = runs[:-1] << np.uint32(8) | data[n:]
        if len(runs):
            slots = (runs + np.uint32(n + 1)) * np.uint32(2654435761) >> np.uint32(20)
            counts += np.bincount(slots, minlength=SLOTS).astype(np.float32)
    return counts


def _normal(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _stacked(counts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(counts.to_pylist()), np.float32).reshape(-1, SLOTS)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _normal(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's closest centroid and the cosine to it."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, cosines[np.arange(len(best)), best]


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; starts from the vectors that lie farthest apart."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(10):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = _normal(np.stack([vectors[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres


def train_languages(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
    training_rows: int = TRAINING_ROWS, centroids: int = CENTROIDS,
) -> LanguageModel:
    """Fit on at most ``training_rows`` texts of each language; rows without language or text are left out.

    Each language is clustered in a task of its own; only its centroids reach the driver.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = known.where("lang is not null and text is not null")
    spark = docs.sparkSession
    folder = run_folder(spark, "languages")
    # Written first, so that Spark knows how small the table is before it moves any text.
    known.groupBy("lang").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    # Rows with the lowest hashes are taken.  A share that holds about twice as many is
    # cut out before the shuffle, which so stays small however large the corpus.
    low = known.withColumn("hash", F.xxhash64("id", "text")).join(sizes, "lang").where(
        (F.col("hash") / 2.0**64 + 0.5) * F.col("rows") <= 2 * training_rows
    )
    order = Window.partitionBy("lang").orderBy("hash", "id")
    sample = low.withColumn("n", F.row_number().over(order)).where(F.col("n") <= training_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(text.as_py()).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.binary())], ["lang", "n", "counts"])

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(SLOTS, np.int64)
        for batch in batches:
            rows += len(batch)
            held += (_stacked(batch.column(0)) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([rows], pa.int64()), pa.array([held.tobytes()], pa.binary())], ["rows", "held"])

    sample.select("lang", "n", "text").mapInArrow(count, "lang string, n int, counts binary").write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    parts = sample.select("counts").mapInArrow(documents_with, "rows long, held binary").collect()
    rows = sum(part["rows"] for part in parts)
    held = sum((np.frombuffer(part["held"], np.int64) for part in parts), np.zeros(SLOTS, np.int64))
    idf = np.log((1 + rows) / (1 + held)).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, SLOTS), np.float32), np.zeros(0), idf)

    def cluster(table: pa.Table) -> pa.Table:
        own = model.vectors(_stacked(table.sort_by("n").column("counts")))
        centres = _cluster(own, centroids)
        reach = np.quantile((own @ centres.T).max(axis=1), OUTSIDE)
        return pa.table({
            "lang": table.column("lang")[: len(centres)],
            "centroid": pa.array([centre.astype(np.float32).tobytes() for centre in centres], pa.binary()),
            "reach": pa.array([float(reach)] * len(centres)),
        })

    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary, reach double").collect()
    found.sort(key=lambda row: (row["lang"], row["centroid"]))
    centres = [np.frombuffer(row["centroid"], np.float32) for row in found]
    return LanguageModel(
        [row["lang"] for row in found], np.array(centres, np.float32).reshape(-1, SLOTS), np.array([row["reach"] for row in found]), idf
    )


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Nearest language, cosine and ``outlier`` flag of every whole text.

    A null text, or one without letters, is ``und`` with score 0 and an outlier.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 1000) for start in range(0, len(batch), 1000)):
                texts = part.column(1).to_pylist()
                best, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                if model.languages:
                    best, cosine = model.nearest(np.stack([ngram_counts(text) for text in texts]))
                lettered = [bool(model.languages) and any(map(str.isalpha, text or "")) for text in texts]
                langs = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
                scores = np.where(lettered, np.clip(cosine, 0, 1), 0).astype(np.float64)
                far = [not ok or s < model.reach[b] for b, s, ok in zip(best, scores, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores), pa.array(far, pa.bool_())],
                    [id_col, "lang_pred", "score", "outlier"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        identify, f"`{id_col}` {kind}, lang_pred string, score double, outlier boolean"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = train_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "outlier"
    )
