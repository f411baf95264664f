"""Elias-Fano coding of non-decreasing numbers: the low byte as it is, the rest as gaps in unary.

Takes little more than one byte a number, and any number can be read without decoding the others.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays ``low``, ``high`` and ``ones`` (set bits before each word of ``high``)."""
    values = np.asarray(values, np.int64)
    at = (values >> 8) + np.arange(len(values))
    bits = np.zeros(64 * (int(at[-1]) // 64 + 1) if len(at) else 64, bool)
    bits[at] = True
    high = np.packbits(bits, bitorder="little").view("<u8")
    ones = np.zeros(len(high), np.int64)
    np.cumsum(np.bitwise_count(high[:-1]), out=ones[1:])
    return {"low": (values & 255).astype(np.uint8), "high": high, "ones": ones}


def read(coded: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """The numbers at positions ``k``: finds the k-th set bit by halving its word."""
    at = np.searchsorted(coded["ones"], k, side="right") - 1
    word, rest, bit = coded["high"][at], k - coded["ones"][at], np.zeros(len(k), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(word & np.uint64((1 << half) - 1))
        upper = rest >= below
        rest = rest - below * upper
        bit += half * upper
        word = np.where(upper, word >> np.uint64(half), word)
    return (64 * at + bit - k << 8) + coded["low"][k]
