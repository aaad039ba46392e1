"""Minimal perfect hash over 64-bit keys, built and asked with whole arrays.

Keys are thrown into a bit array twice their number; those that land alone
keep their bit, the others go on to the next, smaller array.  A key's slot is
the number of bits set before its own, so n keys fill slots 0 to n-1.  Each
slot keeps a fingerprint, by which nearly all keys that were never stored are
told apart.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.shingles import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINT_SEED = np.uint64(0xA0761D6478BD642F)
_BLOCK = 64


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + _STEP * np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ _FINGERPRINT_SEED).astype(np.uint32)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The index of distinct int64 ``keys`` as plain arrays; ``slot_row`` maps a slot to the key's position."""
    left, sizes, bits = keys.astype(np.int64).view(np.uint64), [], []
    while len(left):
        size = -(-2 * len(left) // _BLOCK) * _BLOCK
        at = _place(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[at]]
    flat = np.concatenate(bits) if bits else np.zeros(0, bool)
    per_block = flat.reshape(-1, _BLOCK).sum(axis=1)
    index = {
        "sizes": np.array(sizes, np.int64),
        "bits": np.packbits(flat),
        "ranks": np.concatenate([[0], np.cumsum(per_block)]).astype(np.int64),
    }
    slots = _slots(index, keys)
    index["slot_row"] = np.empty(len(keys), np.int64)
    index["slot_row"][slots] = np.arange(len(keys))
    index["fingerprints"] = np.empty(len(keys), np.uint32)
    index["fingerprints"][slots] = _fingerprint(keys.astype(np.int64).view(np.uint64))
    return index


def _slots(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 where no array holds a bit for it."""
    keys = keys.astype(np.int64).view(np.uint64)
    slots, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"].tolist()):
        at = _place(keys[open_], level, size) + base
        found = index["bits"][at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1
        here = at[found]
        first = here // _BLOCK * _BLOCK
        within = np.unpackbits(index["bits"][(first[:, None] >> 3) + np.arange(_BLOCK // 8)], axis=1)
        before = (within * (np.arange(_BLOCK) < (here - first)[:, None])).sum(axis=1)
        slots[open_[found]] = index["ranks"][here // _BLOCK] + before
        open_, base = open_[~found], base + size
    return slots


def find(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Position of each key among those the index was built from; -1 for keys it does not hold."""
    slots = _slots(index, keys)
    rows = np.full(len(keys), -1, np.int64)
    hit = np.nonzero(slots >= 0)[0]
    same = index["fingerprints"][slots[hit]] == _fingerprint(keys.astype(np.int64).view(np.uint64))[hit]
    rows[hit[same]] = index["slot_row"][slots[hit[same]]]
    return rows
