"""A minimal perfect hash over 64-bit keys, built and probed with numpy.

Level by level, each key still without a place tries one bit of a fresh bit
set; bits that exactly one key hits are taken, the other keys go on. A key's
slot is the rank of its bit over all levels, so n keys get the slots 0 to
n - 1 at about three bits a key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidecast.llm.words import mix

SPARE = 2.0  # bits tried per key and level


class MinimalHash(NamedTuple):
    sizes: np.ndarray  # 64-bit words of each level
    bits: np.ndarray  # the levels' words, one after another

    @classmethod
    def build(cls, keys: np.ndarray) -> MinimalHash:
        """Index distinct ``keys``."""
        sizes, words = [], []
        while len(keys):
            size = int(len(keys) * SPARE) // 64 + 1
            place = mix(keys + np.uint64(len(sizes) * 7919)) % np.uint64(size * 64)
            hits = np.bincount(place.astype(np.int64), minlength=size * 64)
            words.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[hits[place.astype(np.int64)] != 1]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate(words) if words else np.zeros(0, dtype=np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not indexed gets -1 or any slot."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        ranks = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))
        left, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = mix(keys[left] + np.uint64(level * 7919)) % np.uint64(size * 64)
            word, bit = (place >> np.uint64(6)).astype(np.int64) + first, place & np.uint64(63)
            value = self.bits[word]
            hit = (value >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(value & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[left[hit]] = ranks[word[hit]] + below[hit]
            left, first = left[~hit], first + size
        return slots
