"""Whole columns of text as numpy arrays: word and line spans, and hashes of any span.

Texts are handled as UTF-8 bytes. The white space that separates words is ASCII, so spans of
bytes are spans of characters. A span's hash is a polynomial in random values of its bytes modulo
2**64; prefix sums give the hash of every span with one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space, other control characters and ASCII punctuation.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_values() -> np.ndarray:
    """A random value for each byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = byte_values()
POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(POWERS[0]) < n:
        for k, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), factor, np.uint64)
            steps[0] = 1
            POWERS[k] = np.multiply.accumulate(steps)
    return POWERS[0][:n], POWERS[1][:n]


class Chunk:
    """Some consecutive texts of a batch: their bytes, and where each text begins and ends."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.n = len(bounds) - 1
        self.space = SPACE[data]
        ahead, self.back = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * ahead[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans, with A-Z as a-z."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def words(self, marks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every run of bytes that aren't ``marks``."""
        apart = marks[self.data]
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = ~apart
        step = np.diff(inside)
        start, end = np.flatnonzero(step[:-1] == 1), np.flatnonzero(step == -1)
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        edges = np.unique(edges[~apart[edges - 1] & ~apart[edges]]) if len(edges) else edges
        if len(edges):  # words of neighbouring texts that touch
            start, end = np.sort(np.concatenate([start, edges])), np.sort(np.concatenate([end, edges]))
        return start, end, np.searchsorted(self.bounds, start, side="right") - 1


    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]))
        end = np.sort(np.concatenate([self.bounds[1:], breaks]))
        inner = np.diff(np.searchsorted(breaks, self.bounds))
        return start, end, np.repeat(np.arange(self.n), inner + 1)

    def stripped(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans without white space at both ends; blank spans become empty."""
        solid = np.flatnonzero(~self.space)
        first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
        blank = first >= last
        solid = np.append(solid, 0)
        return np.where(blank, start, solid[first]), np.where(blank, start, solid[last - 1] + 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def distinct_in_text(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, value) pairs, in that order."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a column (null: empty) in chunks of about ``most`` bytes; texts stay whole."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
