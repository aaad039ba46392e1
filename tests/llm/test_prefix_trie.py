"""The conversation trie against one built from whole conversations in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidewater.llm import prefix_trie
from tidewater.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(conversations):
    """Every prefix with all totals, from lists of (role, text) by id."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, count=300):
    """Made-up conversations that share their beginnings; a third are all the same."""
    rng = random.Random(seed)
    common = [("user", "hello"), ("assistant", "é\U0001f600 hi"), ("user", "")]
    found = {}
    for conv in rng.sample(range(-50, 5000), count):
        length = 0 if rng.random() < 0.05 else rng.randint(1, 6)
        own = [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "", "ccc"])) for _ in range(length)]
        found[conv] = common if rng.random() < 0.33 else own
    return found


@pytest.mark.parametrize(("seed", "turns", "block"), [(1, 64, 1 << 20), (2, 2, 60), (3, 0, 20)])
def test_nodes_are_those_of_all_prefixes(spark, monkeypatch, seed, turns, block):
    monkeypatch.setattr(prefix_trie, "SPLITTER_TURNS", turns)
    monkeypatch.setattr(prefix_trie, "BLOCK_CHARS", block)
    found = made_up(seed)
    rows = [(conv, n, *turn) for conv, turns in found.items() for n, turn in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in found], "conv_id long")
    got = [tuple(row) for row in conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(found)


def test_ids_in_blocks_of_several_ranges():
    numbers = {b"": 0}
    rows = [row for shard in (0, 1) for row in prefix_trie.trie_nodes(((b"", n) for n in range(3)), shard, numbers)]
    assert [(row[0], row[9], row[10]) for row in rows if row[9]] == [(0, "0,1,2", 1), (0, "0,1,2", (1 << 32) + 1)]


def test_odd_rows_and_a_long_conversation(spark):
    long = [("user", str(n % 7)) for n in range(20_000)]
    # Made-up turns: nulls, repeated numbers, a turn without number and one without conversation.
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (None, 0, "user", "x")]
    rows += [(conv, n, *turn) for conv in (3, 4) for n, turn in enumerate(long)]
    turns = spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], SCHEMA + ", node int")
    got = {(r["conv_id"], r["depth"]): r for r in conversation_trie(turns).collect()}
    assert len(got) == 1 + 2 + len(long)
    assert (got[1, 0]["n_convs"], got[1, 0]["n_children"], got[1, 0]["n_leaves"], got[1, 1]["n_convs"], got[1, 2]["parent_conv_id"]) == (4, 2, 2, 2, 1)
    assert got[3, len(long)]["n_convs"] == 2 and got[1, 0]["saved_tokens"] == len(long) + 5
    assert conversation_trie(turns.limit(0)).count() == 0
    same = spark.createDataFrame([(1, 0, "a", "x"), (1, 0, "a", "x")], SCHEMA)
    assert conversation_trie(same).count() == 3
