"""Fill-in-the-middle texts, cut from a store of seekable compressed documents.

A document is stored once as independent zstandard frames, each with the number
of code points up to its end.  Every pass over the corpus draws new cuts: the
frames that a cut falls into are unpacked, all others are moved as they are.
Texts of any length are read frame by frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder
from tidewater.sources.tables import read_table

#: Code points a full frame holds.
FRAME_CHARS = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The marks in the order in which each form of text has them.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAME = pa.struct([("end", pa.int64()), ("data", pa.binary())])
_FRAMES = "array<struct<end: bigint, data: binary>>"


class FramedText:
    """A text as compressed frames; ``ends`` counts the code points up to the end of each."""

    def __init__(self, frames: list[dict]):
        self.ends = [frame["end"] for frame in frames]
        self._data = [frame["data"] for frame in frames]
        self._open = (-1, "")

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def _unpacked(self, frame: int) -> str:
        if self._open[0] != frame:
            self._open = (frame, zstandard.ZstdDecompressor().decompress(self._data[frame]).decode("utf-8"))
        return self._open[1]

    def parts(self, start: int, stop: int) -> Iterator[tuple[int, bytes | None, Callable[[], str]]]:
        """The stretch from ``start`` to ``stop``: code points, the frame's bytes if it lies wholly inside, and a reader."""
        frame = bisect_right(self.ends, start)
        while start < stop:
            first, end = self.ends[frame - 1] if frame else 0, min(self.ends[frame], stop)
            whole = self._data[frame] if (start, end) == (first, self.ends[frame]) else None
            yield end - start, whole, lambda a=start - first, b=end - first, f=frame: self._unpacked(f)[a:b]
            start, frame = end, frame + 1

    def read(self, start: int, stop: int) -> Iterator[str]:
        """The text from ``start`` to ``stop``, a frame at a time."""
        return (text() for _, _, text in self.parts(start, stop))


class FrameWriter:
    """Collects texts and whole frames; short texts that follow each other share a frame."""

    def __init__(self, frame_chars: int = FRAME_CHARS) -> None:
        self._full = frame_chars
        self._frames: list[dict] = []
        self._held: list[str] = []
        self._size = self._end = 0

    def text(self, text: str) -> None:
        for start in range(0, len(text), self._full):
            part = text[start : start + self._full]
            if self._size + len(part) > self._full:
                self._close()
            self._held.append(part)
            self._size += len(part)

    def stretch(self, source: FramedText, start: int, stop: int) -> None:
        """Append part of another text; frames well filled and wholly inside are not unpacked."""
        for size, whole, text in source.parts(start, stop):
            if whole is None or size < self._full // 2:
                self.text(text())
            else:
                self._close()
                self._add(size, whole)

    def _add(self, size: int, data: bytes) -> None:
        self._end += size
        self._frames.append({"end": self._end, "data": data})

    def _close(self) -> None:
        if self._size:
            self._add(self._size, zstandard.ZstdCompressor().compress("".join(self._held).encode("utf-8")))
            self._held, self._size = [], 0

    def frames(self) -> list[dict]:
        self._close()
        return self._frames


def store_texts(
    docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", frame_chars: int = FRAME_CHARS
) -> DataFrame:
    """Write every text as frames to ``folder`` and return that table.

    It has ``id_col``, ``chars`` (code points), ``marked`` (whether the text holds
    one of the marks) and ``frames``.  A null text counts as empty and has no
    frames.  Repeated rows are stored once each; other columns are not.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marked, frames = [], [], []
            for value in batch.column(1):
                text, writer = value.as_py() or "", FrameWriter(frame_chars)
                writer.text(text)
                sizes.append(len(text))
                marked.append(any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)))
                frames.append(writer.frames())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, pa.list_(_FRAME))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "chars", "marked", "frames"])

    docs.select(id_col, text_col).mapInArrow(pack, f"`{id_col}` {kind}, chars long, marked boolean, frames {_FRAMES}").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _draws(seed: int, key: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on nothing but the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)]


def fill_in_middle(
    stored: DataFrame, seed: int, id_col: str = "doc_id", plain: int = 10, suffix_first: int = 20, frame_chars: int = FRAME_CHARS
) -> DataFrame:
    """Cut each stored text at two places drawn from ``seed`` and its id, and put the middle last.

    ``plain`` percent of the texts stay as they are, and so do empty ones and
    those that hold a mark; of the rest ``suffix_first`` percent begin with the
    suffix (form ``spm``, the others are ``psm``).  Returns ``id_col``, ``chars``,
    ``form``, ``prefix_chars`` and ``middle_chars`` (null for plain texts) and
    ``output``, the new text as frames.  Rows with a null id are all cut at the
    same draws.
    """
    one, two, form, order = _draws(seed, F.col(id_col))
    first, last = (F.pmod(draw, F.col("chars") + 1) for draw in (one, two))
    keep = (F.col("chars") == 0) | F.col("marked") | (F.pmod(form, F.lit(100)) >= 100 - plain)
    drawn = stored.select(
        id_col, "chars",
        F.when(keep, "plain").when(F.pmod(order, F.lit(100)) < suffix_first, "spm").otherwise("psm").alias("form"),
        F.when(~keep, F.least(first, last)).alias("prefix_chars"),
        F.when(~keep, F.abs(first - last)).alias("middle_chars"),
        "frames",
    )

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = []
            for form, prefix, middle, frames in zip(*(batch.column(n) for n in range(2, 6)), strict=True):
                frames = frames.as_py()
                if form.as_py() != "plain":
                    source, writer, a = FramedText(frames), FrameWriter(frame_chars), prefix.as_py()
                    b = a + middle.as_py()
                    stretches = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(source))}
                    for mark in FORMS[form.as_py()]:
                        writer.text(mark)
                        writer.stretch(source, *stretches[mark])
                    frames = writer.frames()
                outputs.append(frames)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(outputs, pa.list_(_FRAME))], [*batch.schema.names[:5], "output"])

    kind = stored.schema[id_col].dataType.simpleString()
    return drawn.mapInArrow(move, f"`{id_col}` {kind}, chars long, form string, prefix_chars long, middle_chars long, output {_FRAMES}")


def _marks(output: FramedText, marks: tuple[str, ...]) -> list[int]:
    """Where the marks stand, read frame by frame; one may lie across two frames."""
    places, before, end = [], "", 0
    for part in output.read(0, len(output)):
        text, end = before + part, end + len(part)
        at = 0
        while len(places) < len(marks) and (at := text.find(marks[len(places)], at)) >= 0:
            places.append(end - len(text) + at)
            at += len(marks[0])
        before = text[max(at, len(text) - len(marks[0]) + 1) :]
    return places


def restored(frames: list[dict], form: str) -> Iterator[str]:
    """The original text, a part at a time, from an output and its form alone."""
    output = FramedText(frames)
    if form == "plain":
        return output.read(0, len(output))
    marks = FORMS[form]
    places = _marks(output, marks)
    stops = dict(zip(marks, [*places[1:], len(output)], strict=True))
    starts = {mark: place + len(mark) for mark, place in zip(marks, places, strict=True)}
    return (part for mark in (PREFIX, MIDDLE, SUFFIX) for part in output.read(starts[mark], stops[mark]))


def _each(table: DataFrame, made: dict[str, tuple[str, pa.DataType, Callable]], drop: str) -> DataFrame:
    """``table`` with new columns, each a function of ``output`` and ``form``, and without ``drop``."""
    output, form = table.columns.index("output"), table.columns.index("form")
    kept = [n for n, name in enumerate(table.columns) if name != drop]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[work(f.as_py(), k.as_py()) for _, _, work in made.values()] for f, k in zip(batch.column(output), batch.column(form), strict=True)]
            new = [pa.array([row[n] for row in rows], kind) for n, (_, kind, _) in enumerate(made.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *new], [*(batch.schema.names[n] for n in kept), *made])

    fields = [f"`{table.columns[n]}` {table.schema[n].dataType.simpleString()}" for n in kept]
    return table.mapInArrow(add, ", ".join(fields + [f"{name} {kind}" for name, (kind, _, _) in made.items()]))


def output_texts(cut: DataFrame) -> DataFrame:
    """The result of :func:`fill_in_middle` with the new texts as strings in a column ``text``."""
    def whole(frames: list[dict], form: str) -> str:
        output = FramedText(frames)
        return "".join(output.read(0, len(output)))

    return _each(cut, {"text": ("string", pa.string(), whole)}, "output")


def output_digests(cut: DataFrame) -> DataFrame:
    """SHA-256 of each output and of the text restored from it, in place of the output."""
    def digest(parts: Iterator[str]) -> str:
        state = hashlib.sha256()
        for part in parts:
            state.update(part.encode("utf-8"))
        return state.hexdigest()

    return _each(cut, {
        "output_sha256": ("string", pa.string(), lambda frames, form: digest(restored(frames, "plain"))),
        "restored_sha256": ("string", pa.string(), lambda frames, form: digest(restored(frames, form))),
    }, "output")


def middles_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every document stored as frames and cut for fill-in-the-middle training, with checksums of both texts."""
    stored = store_texts(read_table(spark, root, "documents"), run_folder(spark, "framed_texts"))
    return output_digests(fill_in_middle(stored, seed=1)).withColumnRenamed("chars", "n")
