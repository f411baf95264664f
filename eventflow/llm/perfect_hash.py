"""A minimal perfect hash over 64-bit keys: n keys get the slots 0 to n-1, in about three bits a key.

Each level throws the keys at a bit array of about their number. Keys that are alone in their cell
set its bit and are placed; the others go on to the next level. A key's slot is the number of bits
set before its own.
"""

from __future__ import annotations

import numpy as np

from eventflow.llm.byte_arrays import mix


def cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x632BE59BD9B4E019 * (level + 1) & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray, spare: float = 1.3) -> dict[str, np.ndarray]:
    """The hash of distinct ``keys`` as arrays: cells per level, their bits, and bits set before each word."""
    sizes, levels = [], []
    while len(keys):
        size = 64 * max(1, int(np.ceil(len(keys) * spare / 64)))
        cell = cells(keys, len(sizes), size)
        alone = np.bincount(cell, minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        keys = keys[~alone[cell]]
    words = np.packbits(np.concatenate(levels) if levels else np.zeros(0, bool), bitorder="little").view("<u8")
    before = np.zeros(len(words), np.uint32)
    before[1:] = np.cumsum(np.bitwise_count(words[:-1]), dtype=np.uint32)
    return {"sizes": np.array(sizes, np.int64), "bits": words, "before": before}


def slots(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key. A key that isn't in the table gets -1 or the slot of another."""
    found, open_keys, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(table["sizes"]):
        cell = cells(keys[open_keys], level, size) + first
        word, bit = table["bits"][cell >> 6], (cell & 63).astype(np.uint64)
        hit = (word >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        found[open_keys[hit]] = (table["before"][cell >> 6] + below)[hit]
        open_keys, first = open_keys[~hit], first + int(size)
    return found
