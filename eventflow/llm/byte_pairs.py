"""Byte-pair encoding with a public vocabulary file: fast encoding, and token counts of every prefix."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import regex
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern's ``\s`` has it.
SPACES = "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Text units with their leading white space. Every token lies inside one unit.
UNIT = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
KEPT_UNITS = 600_000
KEPT_UNIT_CHARS = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE vocabulary in ``tokenizers`` JSON format.

    Token ids of such files follow the order of merges, which makes them the merge ranks.
    """
    with open(path, encoding="utf-8") as f:
        saved = json.load(f)
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class PrefixCounts(dict):
    """For a text unit, the change of the token count with each further character.

    The count of a prefix comes from shorter prefixes: its last token is the one vocabulary entry
    that ends there and that merging leaves apart from the last token before it. So
    count(i) = count(i - length of the last token) + 1, for all prefixes in one pass.
    Changes are bytes (one per character, with 128 as zero), so those of a text are joined and
    summed. Short units and pieces are remembered, up to a fixed number.
    """

    def __init__(self, path: str):
        super().__init__()
        saved = encoding(path)
        self.encode = saved._encode_single_piece
        self.bytes_of = saved.decode_single_token_bytes
        self.ranks = saved._mergeable_ranks
        self.special = regex.compile("|".join(map(regex.escape, sorted(saved.special_tokens_set, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT)
        self.longest = max(map(len, self.ranks))
        self.apart: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}

    def __missing__(self, unit: str) -> bytes:
        changes = self.changes(unit)
        if len(unit) <= KEPT_UNIT_CHARS:
            if len(self) >= KEPT_UNITS:
                self.clear()
            self[unit] = changes
        return changes

    def ends_in(self, left: int, token: int) -> bool:
        """Whether merging leaves the two tokens apart (``left`` -1: the token in one)."""
        if len(self.apart) >= 4 * KEPT_UNITS:
            self.apart.clear()
        known = self.encode(self.bytes_of(left) + self.bytes_of(token)) == [left, token] if left >= 0 else self.encode(self.bytes_of(token)) == [token]
        self.apart[left << 32 | token] = known
        return known

    def piece_counts(self, data: bytes) -> list[int]:
        """Token counts of all byte prefixes of a piece that the split pattern leaves whole."""
        token_of, known = self.ranks.get, self.apart.get
        counts, last, longest, before = [0], [-1], self.longest, 0
        for end in range(1, len(data) + 1):
            # Most often the last token grows, or a short one begins; but it may start anywhere.
            for start in (before, *range(end - 1, max(-1, end - longest - 1), -1)):
                token = token_of(data[start:end])
                if token is not None:
                    left = last[start]
                    apart = known(left << 32 | token)
                    if apart or apart is None and self.ends_in(left, token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        before = start
                        break
        return counts

    def by_character(self, piece: str) -> list[int]:
        """Token counts of all character prefixes of a piece."""
        counts = self.pieces.get(piece)
        if counts is None:
            data = piece.encode()
            counts = self.piece_counts(data)
            if len(data) == len(piece):
                del counts[0]
            else:  # a character ends where the next byte starts another
                counts = [c for c, b in zip(counts[1:], data[1:] + b" ", strict=True) if b & 0xC0 != 0x80]
            if piece in ("'re", "'ve", "'ll"):  # without its last letter it isn't a contraction
                counts[1] = 2
            if len(piece) <= KEPT_UNIT_CHARS:
                if len(self.pieces) >= KEPT_UNITS:
                    self.pieces.clear()
                self.pieces[piece] = counts
        return counts

    def ordinary(self, unit: str) -> list[int]:
        """Token counts of all character prefixes of a unit without special tokens."""
        space = len(unit) - len(unit.lstrip(SPACES))
        # A prefix that ends within the leading white space has that in one piece.
        counts = self.by_character(unit[:space])[:] if space else []
        at = done = 0
        for piece in self.split.findall(unit):
            own = self.by_character(piece)
            counts += [done + c for c in own[max(0, space - at) :]]
            at += len(piece)
            done += own[-1]
        return counts

    def changes(self, unit: str) -> bytes:
        if "<" not in unit or not self.special.search(unit):
            counts = self.ordinary(unit)
        else:
            counts, at, done = [], 0, 0
            for mark in self.special.finditer(unit):
                counts += [done + c for c in self.ordinary(unit[at : mark.end()])]
                done = (counts[mark.start() - 1] if mark.start() else 0) + 1
                counts[-1], at = done, mark.end()
            counts += [done + c for c in self.ordinary(unit[at:])]
        return bytes([128 + b - a for a, b in zip([0, *counts], counts, strict=False)])

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> Callable[[str], bytes]:
    """The function from a text to its changes of the token count, one set of remembered units per process."""
    return PrefixCounts(path).of
