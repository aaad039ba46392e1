"""Token ids of whole texts from a tokenizer file, as little-endian 32-bit integers.

Byte-pair tokenizers split a text into words first and never look across the
split, so a text may be cut in front of any single space between two visible
characters.  Each worker keeps the ids of the pieces it has met; most words of
a corpus repeat, and only new ones reach the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Pieces, and characters in them, kept by a worker before it starts afresh; about 250 MB.
CACHED_PIECES = 1_200_000
CACHED_CHARS = 20_000_000
#: Words joined to one string for the tokenizer.
JOINED_WORDS = 500
#: Characters of text split into pieces at once.
BATCH_CHARS = 2_000_000

_CUT = re.compile(r"(?<=\S) (?=\S)")
ID_BYTES = 4


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ragged(piece: str) -> bool:
    """Whether white space at an edge makes a cut at this piece unsafe."""
    return not piece or piece[0].isspace() or piece[-1].isspace()


class PieceEncoder:
    """Encodes texts piece by piece; special tokens inside a text are ordinary text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._known: dict[str, bytes] = {}
        self._chars = 0
        # In byte-level vocabularies this letter stands for a blank.
        self._starts = np.zeros(self.size, bool)
        self._starts[[number for token, number in self._tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self._marks = dict(zip(".,", self._ids([".", ","]), strict=True))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in encoded]

    def _ids_after_blank(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a blank before it.

        Many pieces go to the tokenizer as one string where the blanks tell them apart.
        """
        if not self._starts.any():
            return self._ids([" " + piece for piece in pieces])
        found = []
        for start in range(0, len(pieces), JOINED_WORDS * 100):
            part = pieces[start : start + JOINED_WORDS * 100]
            ids = b"".join(self._ids([" " + " ".join(part[n : n + JOINED_WORDS]) for n in range(0, len(part), JOINED_WORDS)]))
            places = (np.nonzero(self._starts[np.frombuffer(ids, "<u4")])[0] * ID_BYTES).tolist()
            if len(places) == len(part):
                found += [ids[a:b] for a, b in zip(places, [*places[1:], len(ids)], strict=True)]
            else:
                found += self._ids([" " + piece for piece in part])
        return found

    def _keep(self, pieces: list[str], ids: list[bytes]) -> None:
        self._known.update(zip(pieces, ids, strict=True))
        self._chars += sum(map(len, pieces))

    def _make_room(self) -> None:
        if len(self._known) > CACHED_PIECES or self._chars > CACHED_CHARS:
            self._known.clear()
            self._chars = 0

    def _learn(self, new: set[str]) -> None:
        """Add pieces; a word followed by a mark is the word's ids and the mark's.

        Only after an ASCII letter: others may be normalised to a letter and a
        combining mark, which the tokenizer joins with the mark that follows.
        """
        marked = {piece for piece in new if piece[-1] in self._marks and piece[:-1].isalpha() and piece[-2].isascii()}
        whole = list((new - marked).union(piece[:-1] for piece in marked).difference(self._known))
        self._keep(whole, self._ids_after_blank(whole))
        self._keep(list(marked), [self._known[piece[:-1]] + self._marks[piece[-1]] for piece in marked])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        self._make_room()
        split = [(text or "").split(" ") for text in texts]
        new = set(chain.from_iterable(pieces[1:] for pieces in split)).difference(self._known)
        ragged = {piece for piece in new if _ragged(piece)}
        self._learn(new - ragged)
        firsts = self._ids([pieces[0] for pieces in split])
        return [
            first + b"".join(map(self._known.__getitem__, pieces[1:]))
            if not _ragged(pieces[0]) and ragged.isdisjoint(pieces)
            else self._spaced(text or "")
            for text, pieces, first in zip(texts, split, firsts, strict=True)
        ]

    def _spaced(self, text: str) -> bytes:
        """Ids of a text with longer runs of white space, cut only at single spaces."""
        first, *later = _CUT.split(text)
        new = list({piece for piece in later if piece not in self._known})
        own = dict(zip(new, self._ids([" " + piece for piece in new]), strict=True))
        return self._ids([first])[0] + b"".join(own[piece] if piece in own else self._known[piece] for piece in later)


def _plain(piece: str) -> bool:
    """Latin letters only, none of which is normalised to several characters."""
    return piece.isalpha() and max(piece) < "\u0180" and "\u0130" not in piece


class WordEncoder(PieceEncoder):
    """For tokenizers that drop white space and mark the last id of each word.

    Texts are cut at every blank and line break.  Many new words go to the tokenizer
    as one string, and the marks tell where each of them ends.
    """

    def __init__(self, path: str, suffix: str):
        super().__init__(path)
        self._ends = np.zeros(self.size, bool)
        self._ends[[number for token, number in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _learn(self, new: set[str]) -> None:
        marked = {piece for piece in new if piece[-1:] in self._marks and _plain(piece[:-1])}
        words = {piece for piece in new - marked if _plain(piece)}.union(piece[:-1] for piece in marked).difference(self._known)
        self._learn_words(list(words))
        self._keep(list(marked), [self._known[piece[:-1]] + self._marks[piece[-1]] for piece in marked])
        other = list(new - marked - words)
        self._keep(other, self._ids(other))

    def _learn_words(self, words: list[str]) -> None:
        for start in range(0, len(words), JOINED_WORDS * 100):
            part = words[start : start + JOINED_WORDS * 100]
            ids = b"".join(self._ids([" ".join(part[n : n + JOINED_WORDS]) for n in range(0, len(part), JOINED_WORDS)]))
            stops = (np.nonzero(self._ends[np.frombuffer(ids, "<u4")])[0] + 1) * ID_BYTES
            if len(stops) == len(part):
                self._keep(part, [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)])
            else:
                self._keep(part, self._ids(part))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        self._make_room()
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self._known))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    found = PieceEncoder(path)
    with open(path, encoding="utf-8") as file:
        suffix = json.load(file)["model"].get("end_of_word_suffix")
    return WordEncoder(path, suffix) if suffix and not any(found._ids([" ", "\n", " \n\n "])) else found


def encode_column(path: str, texts) -> Iterator[tuple[int, bytes]]:
    """(row number, ids) for an Arrow column of texts, a bounded share of the column at a time."""
    encode, row, held, size = encoder(path).encode, 0, [], 0
    for value in texts:
        held.append(value.as_py())
        size += len(held[-1] or "")
        if size >= BATCH_CHARS:
            yield from enumerate(encode(held), row)
            row, held, size = row + len(held), [], 0
    yield from enumerate(encode(held), row)
