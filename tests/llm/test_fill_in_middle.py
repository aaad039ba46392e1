"""Fill-in-the-middle outputs against plain string slicing."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidewater.llm import fill_in_middle as fim
from tidewater.session import run_folder


def expected(doc_id, text, seed):
    """Form, both lengths and the output, from the whole text in memory."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[n : n + 8], 16) for n in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if four % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [4, 50, 1 << 16])
def test_outputs_are_those_of_whole_texts(spark, odd_docs, frame):
    rng = random.Random(frame)
    # Made-up texts, some with marks or parts of them inside.
    made_up = ["".join(rng.choices(["a", "é", "\U0001f600", "\n", "<", "P>", "<P", "M>"], k=rng.randint(0, 60))) for _ in range(150)]
    rows = [(r["doc_id"], (r["text"] or "")[:3000]) for r in odd_docs.collect()] + [(n + 100, text) for n, text in enumerate(made_up)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    stored = fim.store_texts(docs, run_folder(spark, "framed_texts"), frame_chars=frame)
    cut = fim.fill_in_middle(stored, seed=3, frame_chars=frame)
    got = sorted(map(repr, ((r["doc_id"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in fim.output_texts(cut).collect())))
    assert got == sorted(repr((doc_id, *expected(doc_id, text, 3))) for doc_id, text in rows)
    digests = fim.output_digests(cut).collect()
    assert sorted(r["restored_sha256"] for r in digests) == sorted(hashlib.sha256(text.encode()).hexdigest() for _, text in rows)
    forms = {r["form"] for r in digests}
    assert forms == {"plain", "psm", "spm"}


def test_whole_frames_are_moved_without_unpacking():
    writer = fim.FrameWriter(10)
    writer.text("0123456789" * 5)
    source = fim.FramedText(writer.frames())
    moved = fim.FrameWriter(10)
    moved.text("<P>")
    moved.stretch(source, 5, 45)
    frames = moved.frames()
    assert [f["data"] for f in frames[1:4]] == source._data[1:4]
    assert "".join(fim.FramedText(frames).read(0, 43)) == "<P>" + ("0123456789" * 5)[5:45]
    assert list(source.read(7, 7)) == []


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    stored = fim.store_texts(odd_docs, run_folder(spark, "framed_texts"))
    assert stored.count() == odd_docs.count()
    assert fim.output_digests(fim.fill_in_middle(stored, seed=1)).where("output_sha256 is null").isEmpty()
    assert fim.output_digests(fim.fill_in_middle(fim.store_texts(no_docs, run_folder(spark, "framed_texts")), seed=1)).count() == 0
