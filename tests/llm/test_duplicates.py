"""Exact copies, near copies and benchmark leaks against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tidewater.llm import clusters, exact_dedup, hyperminhash, near_duplicates
from tidewater.llm.components import connected_components
from tidewater.llm.decontaminate import Searcher, contaminated, drop_contaminated, normalize
from tidewater.llm.prefilter import likely_matches


def grouped(links, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def similar(docs, width, percent):
    """Sizes and components by comparing every pair."""
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        runs = range(max(1, len(words) - width + 1)) if words else ()
        sets[doc_id] = {tuple(words[i : i + width]) for i in runs}
    links = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = grouped(links, sets)
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_fingerprints_of_joined_stretches(monkeypatch):
    data = random.Random(1).randbytes(200_000)
    whole = exact_dedup.fingerprint(data)
    for cut in (0, 1, 70_000, len(data)):
        left, right = exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])
        assert exact_dedup.combine(left, right, len(data) - cut) == whole


def test_largest_id_of_equal_texts_stays(odd_docs, no_docs):
    rows = exact_dedup.duplicate_groups(odd_docs).collect()
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in rows)
    assert got == [
        (0, 6, 3, False), (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 5, 1, True),
        (6, 6, 3, True), (6, 6, 3, True), (7, 7, 1, True), (8, 8, 1, True), (9, 9, 1, True),
    ]
    assert exact_dedup.duplicate_groups(no_docs).count() == 0
    kept = exact_dedup.keep_one_of_equals(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8, 9]


def test_unequal_texts_under_one_fingerprint_stay_apart(spark, monkeypatch):
    def weak(batches):
        import pyarrow as pa

        for batch in batches:
            same = pa.array([0] * len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), same, same, same], ["doc_id", "sha", "size", "f0", "f1", "f2"]
            )

    monkeypatch.setattr(exact_dedup, "_fingerprints", weak)
    docs = spark.createDataFrame([(1, "ab"), (2, "ba"), (3, "ab"), (4, "abc")], "doc_id long, text string")
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == [(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)]


def test_only_texts_of_equal_fingerprints_are_moved_and_compared(spark):
    texts = spark.createDataFrame([(1, "ab"), (2, "ba"), (3, "c"), (4, "c"), (5, "d"), (None, "e")], "doc_id long, text string")
    members = texts.where("doc_id < 5").selectExpr("doc_id", "length(text) AS size")
    clashing = exact_dedup._clashing(texts, members, ["size"])
    plan = clashing._jdf.queryExecution().executedPlan().toString()
    assert "getbit" in plan and "SortMergeJoin [doc_id" in plan
    assert [r["size"] for r in clashing.collect()] == [2]


def copies(seed):
    """Texts with a few edited copies each, one large family and a passage that many share."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(300)]
    passage, base, docs = rng.choices(words, k=30), rng.choices(words, k=60), []
    for _ in range(40):
        text = rng.choices(words, k=rng.randint(3, 80))
        docs.append(text + passage * rng.randint(0, 1))
        for _ in range(rng.randint(0, 3)):
            docs.append([rng.choice(words) if rng.random() < 0.02 else word for word in docs[-1]])
    docs += [[rng.choice(words) if rng.random() < 0.03 else word for word in base] for _ in range(120)]
    rng.shuffle(docs)
    return [(n, " ".join(text)) for n, text in enumerate(docs)]


@pytest.mark.parametrize(("width", "percent", "paired", "block"), [(4, 85, 512, 512), (5, 80, 4, 16)])
def test_near_copies_are_those_of_all_pairs(spark, monkeypatch, width, percent, paired, block):
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    monkeypatch.setattr(clusters, "BLOCK", block)
    docs = copies(width)
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), width, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows.collect()} == similar(docs, width, percent)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == odd_docs.count()
    assert got.pop(None) == (1, 6)
    assert got == similar([(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"]], 5, 80)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    kept = near_duplicates.keep_one_of_similar(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 7


def test_components_of_chains_and_stars(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (300, 299)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    root = grouped([e for e in edges if e[0] != e[1]], {n for e in edges for n in e})
    assert {r["node"]: r["component"] for r in found} == root


def edit_distance(item, text):
    """Smallest distance between the item and any stretch of whole words, by a table for each beginning."""
    cuts = [n for n in range(len(text) + 1) if " " in (" " + text + " ")[n : n + 2]]
    best = len(item)
    for start in cuts:
        row = list(range(len(text) - start + 1))
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text[start:], 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        best = min([best, *(row[end - start] for end in cuts if end >= start)])
    return best


def test_edited_items_are_found_with_their_distance():
    rng, hits = random.Random(4), 0
    for n in range(1500):
        item = normalize("".join(rng.choices("abc ", k=rng.randint(1, 25))))
        text = normalize("".join(rng.choices("abc ", k=rng.randint(0, 40))))
        if n % 2:  # an edited copy of the item, at times inside a longer word
            edited = "".join(rng.choice(["", c, "a" + c]) if rng.random() < 0.1 else c for c in item)
            text = normalize(text + rng.choice([" ", "", " b"]) + edited + rng.choice([" ", ""]) + text)
        if item:
            distance = edit_distance(item, text)
            expected = {0: distance} if text and distance <= int(len(item) * 0.2) else {}
            assert Searcher((item,), 0.2).find(text) == expected
            hits += len(expected)
    assert hits > 300


def test_items_inside_longer_words_are_not_found():
    search = Searcher(("cat", "\u732b\u304c", "he is a good man who said so"), 0.05)
    assert search.find("Education matters") == search.find("concatenate, cats and a tomcat") == {}
    assert search.find('A "cat"!') == search.find("cat") == search.find("tomcat.cat") == {0: 0}
    assert search.find("\u9ed2\u732b\u304c\u3044\u308b") == {1: 0}
    assert search.find("She is a good man who said so.") == {2: 1}


def test_leaks_of_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame(
        [(1, "ONE two three"), (2, None), (3, " "), (4, " ".join(f"word{n}" for n in range(50, 70)) + "x"), (None, "c d e f")],
        "item_id long, text string",
    )
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in contaminated(odd_docs, items).collect()}
    assert found == {(6, 1, 0), (7, 1, 0), (None, 1, 0), (4, 4, 1), (5, 4, 1), (8, None, 0)}
    kept = drop_contaminated(odd_docs, items)
    assert kept.columns == odd_docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 9]
    assert contaminated(no_docs, items).count() == 0 and contaminated(odd_docs, items.limit(0)).count() == 0


def test_sets_are_linked_through_others():
    sets = [np.arange(n, n + 100, dtype=np.uint64) for n in (0, 5, 10, 500)] + [np.arange(500, 600, dtype=np.uint64)]
    assert clusters.linked(sets, 90).tolist() == [0, 0, 0, 3, 3]


def test_only_strays_meet_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK", 4)
    placed = clusters.all_with_one(spark.range(12).selectExpr("id", "0L AS cluster", "9L AS size"))
    assert {(r["own"] == 0, r["reach"]) for r in placed.collect()} == {(True, 3), (False, 1)}
    family = spark.range(12).selectExpr("id AS node", "0L AS component")
    assert clusters.strays_with_all(placed, family).isEmpty()
    rows = clusters.strays_with_all(placed, family.where("node < 11")).collect()
    assert {(r["id"] == 11, r["own"] == 0, r["reach"]) for r in rows} == {(True, True, 4), (False, False, 1)}


@pytest.mark.parametrize(("width", "percent", "meeting", "block"), [(4, 80, 2048, 512), (5, 90, 3, 16)])
def test_sketches_find_the_near_copies_of_all_pairs(spark, monkeypatch, width, percent, meeting, block):
    monkeypatch.setattr(hyperminhash, "MEETING", meeting)
    monkeypatch.setattr(clusters, "BLOCK", block)
    docs = copies(width + 7)
    rows = hyperminhash.sketched_groups(spark.createDataFrame(docs, "doc_id long, text string"), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == similar(docs, width, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_sketches_of_a_family_are_compared_once(spark, monkeypatch):
    met = [(band, n, 8, 0) for band in range(40) for n in range(20) if n in (0, band % 20) or (band + n) % 3]
    members = spark.createDataFrame(met, "band long, id long, times int, least long")
    assert sorted(r["id"] for r in hyperminhash.meetings(members).collect()) == list(range(20))
    monkeypatch.setattr(hyperminhash, "MEETING", 19)
    assert {(r["meeting"], r["id"]) for r in hyperminhash.meetings(members).collect()} == {row[:2] for row in met}


def test_sketches_of_odd_rows(odd_docs, no_docs):
    rows = hyperminhash.sketched_groups(odd_docs).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == odd_docs.count() and got.pop(None) == (1, 6)
    assert got == similar([(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"]], 5, 80)
    assert hyperminhash.sketched_groups(no_docs).count() == 0


def test_filter_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(200_000).selectExpr("if(id = 9, null, id) AS id", "'text' AS text")
    rows = rows.unionByName(rows.where("id % 1000 = 0"))
    wanted = spark.range(0, 200_000, 50).union(spark.range(0, 200_000, 100))
    kept = likely_matches(rows, wanted, "id")
    assert kept.columns == rows.columns
    assert kept.where("id % 50 = 0").count() == 4000 + 200
    assert kept.where("id % 50 <> 0 or id is null").count() < 400
    assert likely_matches(rows, wanted.limit(0), "id").count() == 0


def test_only_sketches_and_texts_that_may_match_are_joined(spark, scratch):
    docs = spark.range(3).selectExpr("id", "'a b c d e f g h i' AS text")
    sketched = hyperminhash.sign(docs, 4, 80).selectExpr("id", "size", "inline(sketches)")
    placed = spark.range(2).selectExpr("id", "0L AS cluster", "0L AS own", "1L AS reach")
    for links in (hyperminhash.candidate_links(sketched, 80, scratch), clusters._links(docs, placed, 4, 80)):
        assert "getbit" in links._jdf.queryExecution().executedPlan().toString()
        assert {(r["a"], r["b"]) for r in links.collect()} >= {(0, 1)}


def test_estimates_are_near_the_similarity_of_sets():
    rng = np.random.default_rng(3)
    for size, common in ((10, 8), (100, 90), (900, 700), (1100, 1000), (20_000, 15_000)):
        estimates = []
        for _ in range(40):
            elements = rng.integers(0, 1 << 63, 2 * size - common, dtype=np.uint64)
            a, b = (hyperminhash.registers(s, hyperminhash.repeats(size)) for s in (elements[:size], elements[size - common :]))
            estimates.append((a == b).sum() - hyperminhash.by_chance(np.array([size]), np.array([size]))[0])
        assert abs(np.mean(estimates) / hyperminhash.BUCKETS - common / (2 * size - common)) < 0.02


def test_blocks_are_bounded_by_shingles(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_SHINGLES", 100)
    placed = clusters.all_with_one(spark.range(8).selectExpr("id", "0L AS cluster", "50L AS size"))
    assert {r["blocks"] for r in placed.collect()} == {4}
