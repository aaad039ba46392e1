"""Reply trees become chats that can be read back."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyarrow.parquet import read_metadata
from pyspark.sql import functions as F

from tidewater.llm import chat
from tidewater.llm.chat import best_branches, chat_digests, format_chats, read_turns, reply_chain

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_branch_of_each_tree(spark):
    # Made-up replies: a tree, a tie, a missing parent, and a circle.
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 2, "user", "more", 0.5),
        (2, 1, None, "user", "q", None), (2, 9, 1, "assistant", "b", 1.0), (2, 8, 1, "assistant", "a", 1.0),
        (3, 5, 77, "user", "orphan", 0.0), (4, 1, 2, "user", "x", 0.0), (4, 2, 1, "user", "y", 0.0), (None, 1, None, "user", "z", 0.0),
    ]
    found = {r["tree_id"]: r["branch"] for r in best_branches(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: [1, 3], 2: [1, 8], 3: [5], None: [1]}


def test_marks_in_texts_come_back(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<s>user\n</s>\n", r"<\s> <\\/s> \n $1", "", None, "é文\U0001f600<", "/s>"]
    turns = [(1, n, role, text) for n, (role, text) in enumerate(zip(["user", "assistant", "a b\n<s>", None] * 2, texts, strict=False))]
    chats = format_chats(reply_chain(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    back = chats.select(read_turns(chats["formatted"]).alias("turns")).first()["turns"]
    assert [(t["role"], t["text"]) for t in back] == [(role or "", text or "") for _, _, role, text in turns]
    learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    row = chat_digests(chats).first()
    assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(turns), len(learned), digest(learned))
    assert row["turns_sha256"] == digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns))


def test_long_chats_and_empty_tables(spark):
    turns = spark.range(300).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text")
    assert chat_digests(format_chats(reply_chain(turns))).first()["n_turns"] == 300
    assert format_chats(reply_chain(turns.limit(0))).count() == 0


def test_what_is_stored_does_not_grow_with_the_square_of_a_chat(spark, scratch, monkeypatch):
    monkeypatch.setattr(chat, "run_folder", lambda *_: scratch)
    turns = spark.range(1000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text")
    assert best_branches(reply_chain(turns)).first()["branch"] == list(range(1, 1001))
    groups = [found.row_group(n) for found in map(read_metadata, Path(scratch).rglob("*.parquet")) for n in range(found.num_row_groups)]
    assert sum(group.column(n).num_values for group in groups for n in range(group.num_columns)) < 100 * 1000


def test_spans_of_a_long_chat_and_columns_with_clashing_names(spark):
    # Made-up turns; extra columns are named like those the operator makes itself.
    rows = [(1, n, ["user", "assistant"][n % 2], f"t\u00e9xt {n} </s>", n, "x", n) for n in range(5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int, head string, span int")
    chain = reply_chain(turns).withColumns({"at": F.lit(1), "head": F.lit("x"), "span": F.lit(2), "_tree": F.lit(3), "learned": F.lit(4)})
    chats = format_chats(chain).cache()
    chat = chats.first()
    found = [chat["formatted"][s["start"] : s["start"] + s["length"]] for s in chat["learned"]]
    assert found == [f"t\u00e9xt {n} <\\/s>" for n in range(1, 5000, 2)]
    digest = chat_digests(chats).first()
    assert digest["loss_chars"] == sum(len(r[3]) for r in rows[1::2]) and digest["n_turns"] == 5000
