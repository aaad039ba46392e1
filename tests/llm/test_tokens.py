"""Packing and token files give back exactly the tokenizer's ids."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewater.llm import perfect_hash
from tidewater.llm.packing import pack_documents, piece_lengths, write_buckets
from tidewater.llm.token_store import _index, find_documents, open_index, read_digests, write_store
from tidewater.llm.tokens import PieceEncoder, encoder, tokenizer_path
from tidewater.session import run_folder

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@lru_cache
def whole_text_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def ids_of(name, text):
    return whole_text_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("ab.,'s \n\té́ΣσİA1<|endoftext|>", max_size=40), min_size=1, max_size=5))
def test_pieces_give_the_ids_of_the_whole_text(texts):
    for name in FILES:
        got = encoder(tokenizer_path(name)).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [ids_of(name, text) for text in texts]


def test_new_words_reach_the_tokenizer_many_to_a_string(monkeypatch):
    # A made-up text of 2,000 different words.
    text, sent = " ".join(f"w{n}x" for n in range(2000)), []
    found = PieceEncoder(tokenizer_path("byte_bpe_50k.json"))
    plain = found._ids
    monkeypatch.setattr(found, "_ids", lambda texts: sent.extend(texts) or plain(texts))
    assert np.frombuffer(found.encode([text])[0], "<u4").tolist() == ids_of("byte_bpe_50k.json", text)
    assert len(sent) < 10


def test_marks_after_letters_that_normalise_to_a_combining_mark():
    # Made-up texts: a Turkish and a Hindi word, each before a mark.
    texts = ["x TAKS\u0130. y", "x TAKS\u0130, y", "x \u092a\u095c, y", "x \u092a\u095c. y"]
    for name in FILES:
        got = encoder(tokenizer_path(name)).encode(texts)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [ids_of(name, text) for text in texts]


def test_texts_without_spaces_and_a_full_cache(monkeypatch, odd_docs):
    from tidewater.llm import tokens

    monkeypatch.setattr(tokens, "CACHED_CHARS", 1000)
    texts = ["\u5929\u5730" * 700, "x" * 3000, "\u0149a \u00aa, \u00ba. \u0130. na\u00efve, \u00c9T\u00c9.\nIt's 3.5, ok", "a\x1cb\x85c\u00a0d\u2028e\tf", "e\u0301. e \u0301,"]
    texts += [row["text"] for row in odd_docs.collect()]
    for name in FILES:
        encode = tokens.encoder(tokenizer_path(name)).encode
        for _ in range(2):
            assert [np.frombuffer(encode([text])[0], "<u4").tolist() for text in texts] == [ids_of(name, text) for text in texts]


def test_lengths_are_falling_powers_of_two():
    for n in range(1, 5000):
        lengths = piece_lengths(n, 2048)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(x & (x - 1) == 0 and x <= 2048 for x in lengths)


def test_packed_pieces_join_to_each_document(spark, odd_docs, no_docs):
    packed = pack_documents(odd_docs, tokenizer_path(FILES[0]), end_id=1, longest=64).collect()
    assert len({row["sequence_id"] for row in packed}) == len(packed)
    for doc_id, copies in ((1, 1), (4, 1), (6, 2), (9, 1), (None, 1)):
        rows = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["start"])
        text = next(r["text"] for r in odd_docs.collect() if r["doc_id"] == doc_id)
        whole = [i for r in rows[::copies] for i in np.frombuffer(r["ids"], "<u4").tolist()]
        assert whole == [*ids_of(FILES[0], text), 1]
    assert pack_documents(no_docs, tokenizer_path(FILES[0]), end_id=1).count() == 0
    folder = run_folder(spark, "buckets")
    write_buckets(pack_documents(odd_docs, tokenizer_path(FILES[0]), end_id=1, longest=64), folder)
    assert spark.read.parquet(folder).where("length * 4 <> octet_length(ids)").count() == 0


def test_every_key_has_its_own_slot_and_others_have_none():
    keys = np.random.default_rng(5).choice(10**12, 20_000, replace=False)
    index = perfect_hash.build(keys[:10_000])
    assert (perfect_hash.find(index, keys[:10_000]) == np.arange(10_000)).all()
    assert (perfect_hash.find(index, keys[10_000:]) >= 0).sum() <= 1
    assert perfect_hash.find(perfect_hash.build(keys[:0]), keys[:3]).tolist() == [-1, -1, -1]


def test_store_returns_ids_by_key_and_places_in_order(spark, odd_docs, no_docs):
    folder = run_folder(spark, "store")
    write_store(odd_docs, folder, tokenizer_path(FILES[1]), end_id=2)
    for doc_id, text in ((1, None), (4, odd_docs.where("doc_id = 4").first()["text"]), (9, "é文 \U0001f600 </s>")):
        assert [ids.tolist() for ids in find_documents(spark, folder, doc_id)] == [[*ids_of(FILES[1], text), 2]]
    assert len(find_documents(spark, folder, 6)) == 2 and find_documents(spark, folder, 77) == []
    rows = sorted(read_digests(spark, folder).collect(), key=lambda r: r["start"])
    ids = [row["doc_id"] for row in rows]
    assert ids == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9]
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:n]) for n in range(len(rows))]
    empty = run_folder(spark, "store")
    write_store(no_docs, empty, tokenizer_path(FILES[1]), end_id=2)
    assert read_digests(spark, empty).count() == 0


def test_a_lookup_reads_as_little_of_a_large_index_as_of_a_small_one(tmp_path):
    class Counted:
        def __init__(self, file):
            self.file, self.read_bytes = file, 0

        def read_at(self, size, start):
            self.read_bytes += size
            return self.file.read_at(size, start)

        def __getattr__(self, name):
            return getattr(self.file, name)

    for count in (1000, 300_000):
        keys = list(range(0, 7 * count, 7))
        (tmp_path / "index").write_bytes(_index(keys, list(range(1, count + 1)), 2))
        with pa.OSFile(str(tmp_path / "index")) as file:
            counted = Counted(file)
            index = open_index(counted)
            assert [int(perfect_hash.find(index, np.array([key]))[0]) for key in (0, 700, keys[-1])] == [0, 100, count - 1]
            assert counted.read_bytes < 6000
