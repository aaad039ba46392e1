"""Hashed word shingles of whole texts.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A text's set holds the 64-bit hashes of its distinct runs of ``width`` words;
a text with fewer words has one element, its whole word sequence; a text
without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    width = min(len(words), width)
    runs = len(words) - width + 1
    total = np.full(runs, width, np.uint64)
    for i in range(width):
        total = total * _STEP + hashes[i : i + runs]
    return distinct(mix(total))
