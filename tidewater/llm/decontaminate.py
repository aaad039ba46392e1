"""Find benchmark items inside documents, up to a share of edited characters.

An item that allows k edits is split into k + 1 pieces.  Whatever the edits, one
piece stays whole, so every occurrence shows up as an exact hit of some piece.
All pieces are searched at once; around the hits, Myers' bit-parallel algorithm
finds the smallest edit distance to a stretch that begins and ends between words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import read_table

#: Edited characters allowed for each character of an item.
ERROR_RATE = 0.05
#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Two characters of one word.  Scripts written without blanks have no words to cut.
WITHIN_WORD = regex.compile(
    r"[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]{2}", regex.V1
)


def between_words(text: str, at: int) -> bool:
    """Whether a stretch can begin or end before the character at ``at`` without cutting a word."""
    return at <= 0 or not WITHIN_WORD.match(text, at - 1)


def distances(masks: dict[str, int], length: int, chars: Iterable[str], anchored: bool) -> Iterator[int]:
    """After each character, the edit distance between a pattern and the best stretch that ends there.

    ``masks`` has the pattern's places of each character as bits.  Anchored
    stretches begin at the first character, others anywhere.
    """
    full, top = (1 << length) - 1, 1 << length - 1
    up, down, score = full, 0, length
    for char in chars:
        same = masks.get(char, 0)
        cross = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(cross | up) & full, up & cross
        score += bool(more & top) - bool(less & top)
        yield score
        more, less = (more << 1 | anchored) & full, less << 1 & full
        up, down = less | ~((same | down) | more) & full, more & (same | down)


def places(item: str) -> dict[str, int]:
    """The places of each character of the item, as bits."""
    masks: dict[str, int] = defaultdict(int)
    for n, char in enumerate(item):
        masks[char] |= 1 << n
    return dict(masks)


def normalize(text: str | None) -> str:
    """Lower case, with every run of white space as one blank."""
    return " ".join((text or "").lower().split())


class Searcher:
    """Approximate search for a block of normalised items."""

    def __init__(self, items: tuple[str, ...], error_rate: float):
        self._items = [(item, int(len(item) * error_rate)) for item in items]
        self._masks: dict[int, tuple[dict[str, int], dict[str, int]]] = {}
        pieces = defaultdict(list)
        for i, (item, budget) in enumerate(self._items):
            for n in range(budget + 1):
                start, end = (len(item) * m // (budget + 1) for m in (n, n + 1))
                pieces[item[start:end]].append((i, end))
        self._automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._automaton.add_word(piece, places)
        self._automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Items (by position in the block) that occur in the text, with their smallest edit distance."""
        text, starts = normalize(text), defaultdict(set)
        if text:
            for last, places in self._automaton.iter(text):
                for i, end in places:
                    starts[i].add(last + 1 - end)
        found = {i: self._distance(i, text, sorted(at)) for i, at in starts.items()}
        return {i: distance for i, distance in found.items() if distance <= self._items[i][1]}

    def _distance(self, i: int, text: str, starts: list[int]) -> int:
        """Smallest distance around the hits; more than the item's budget if it doesn't occur."""
        item, budget = self._items[i]
        for start in starts:
            if start >= 0 and text.startswith(item, start) and between_words(text, start) and between_words(text, start + len(item)):
                return 0
        if not budget:
            return 1
        windows: list[list[int]] = []
        for start in starts:
            low, high = max(0, start - budget), start + len(item) + budget
            if windows and low <= windows[-1][1]:
                windows[-1][1] = high
            else:
                windows.append([low, high])
        return min(self._best(i, text, low, high) for low, high in windows)

    def _best(self, i: int, text: str, low: int, high: int) -> int:
        """Smallest distance between the item and a stretch of whole words that ends in the window.

        Ends within the budget are followed back to their possible beginnings.
        """
        item, budget = self._items[i]
        if i not in self._masks:
            self._masks[i] = places(item), places(item[::-1])
        forward, backward = self._masks[i]
        best = budget + 1
        for end, score in enumerate(distances(forward, len(item), text[low:high], False), low + 1):
            if score < best and between_words(text, end):
                back = text[max(0, end - len(item) - budget) : end][::-1]
                for n, exact in enumerate(distances(backward, len(item), back, True), 1):
                    if exact < best and between_words(text, end - n):
                        best = exact
        return best


@lru_cache(maxsize=2)
def _searcher(items: tuple[str, ...], error_rate: float) -> Searcher:
    return Searcher(items, error_rate)


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, tuple[str, ...]]]:
    """The items' ids and normalised texts, a bounded number of characters at a time; blank items are left out."""
    ids, texts, size = [], [], 0
    for row in items.select(id_col, text_col).toLocalIterator():
        if text := normalize(row[1]):
            ids.append(row[0])
            texts.append(text)
            size += len(text)
        if size >= BLOCK_CHARS:
            yield ids, tuple(texts)
            ids, texts, size = [], [], 0
    if texts:
        yield ids, tuple(texts)


def contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, id_col: str = "doc_id",
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it, with the edit distance and the item's length.

    Case and white space don't count, and an item inside a longer word isn't one.  Null or blank texts on either side match
    nothing; repeated documents and items are reported once each.  The items are
    the stated query set: they travel to the executors in bounded blocks, one
    pass over the documents for each.
    """
    doc_kind, item_kind = docs.schema[id_col].dataType, items.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {doc_kind.simpleString()}, `{item_col}` {item_kind}, distance long, item_chars long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _blocks(items, item_col, item_text_col):

        def search(batches: Iterable[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            kind, searcher = items_type(ids), _searcher(texts, error_rate)
            for batch in batches:
                hits = [(n, i, d) for n, text in enumerate(batch.column(1)) for i, d in searcher.find(text.as_py()).items()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([n for n, _, _ in hits], pa.int64())),
                        pa.array([ids[i] for _, i, _ in hits], kind),
                        pa.array([d for _, _, d in hits], pa.int64()),
                        pa.array([len(texts[i]) for _, i, _ in hits], pa.int64()),
                    ],
                    [id_col, item_col, "distance", "item_chars"],
                )

        found = found.unionByName(docs.select(id_col, text_col).mapInArrow(search, schema))
    return found


def items_type(ids: list) -> pa.DataType:
    """Arrow type of item ids; a list of nulls counts as whole numbers."""
    kind = pa.array(ids).type
    return pa.int64() if pa.types.is_null(kind) else kind


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, in which no item occurs."""
    for _, texts in _blocks(items, items.columns[0], text_col):

        def clean(batches: Iterable[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            searcher = _searcher(texts, error_rate)
            for batch in batches:
                column = batch.column(batch.schema.get_field_index(text_col))
                yield batch.filter(pa.array([not searcher.find(text.as_py()) for text in column], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or with a few edits."""
    items = read_table(spark, root, "benchmark")
    return contaminated(read_table(spark, root, "documents"), items)
