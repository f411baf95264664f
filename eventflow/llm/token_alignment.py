"""Which tokens of two tokenizers stand for the same text, and how often in the whole corpus.

The tokens of a text are rows of a sparse matrix whose columns are its bytes, one matrix for each
tokenizer. Their product links tokens that share bytes. Runs of such links fall into groups, which
end where tokens of both tokenizers end. Token ids are then rows of matrices whose columns are the
groups, and their product links all ids that share a group, with the number of linked occurrences.

The number of id pairs is bounded by the two vocabularies. Their corpus-wide counts lie in a fixed
number of sorted, memory-mapped files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.llm.byte_pairs import SPLIT, encoding
from eventflow.llm.shared import open_arrays, shared_folder, write_arrays, written
from eventflow.llm.text import whole
from eventflow.llm.token_counts import vocabulary_path
from eventflow.sources.tables import read_table

CHUNK_BYTES = 1 << 20
COUNT_FILES = 64
PAIRS_AT_ONCE = 1 << 22
#: Longer texts are split piece by piece, as the encoder's own splitting recurses on long runs.
LONG_TEXT = 1 << 17


@dataclass
class Rows:
    """A sparse matrix by rows: entry k lies in ``column[k]``; row r has the entries from ``start[r]`` to ``start[r + 1]``."""

    start: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, other: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of each entry of the product with ``other``, which has ``width`` columns.

        Works by rows (Gustavson): an entry of a row adds its multiple of one row of ``other``.
        """
        many = np.diff(other.start)[self.column]
        first = np.cumsum(many) - many
        at = np.arange(many.sum()) + np.repeat(other.start[self.column] - first, many)
        row = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        return summed(np.repeat(row, many) * width + other.column[at], np.repeat(self.value, many) * other.value[at], width)


def summed(key: np.ndarray, value: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries with equal ``key`` (row * width + column) added up, in order."""
    order = np.argsort(key, kind="stable")
    key, value = key[order], value[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    return key[first] // width, key[first] % width, np.add.reduceat(value, first) if len(key) else value


def by_row(row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int) -> Rows:
    """A matrix from entries in the order of their rows."""
    return Rows(np.searchsorted(row, np.arange(rows + 1)), column, value)


class Tokenizers:
    """Both tokenizers, with the bytes of every token; special strings in a text are plain text."""

    def __init__(self, vocabulary: str, model: str):
        saved = encoding(vocabulary)
        self.short, self.piece, self.split = saved.encode_ordinary, saved._encode_single_piece, regex.compile(SPLIT)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self.bytes_a = [b""] * saved.n_vocab
        for token, number in (saved._mergeable_ranks | {k.encode(): v for k, v in saved._special_tokens.items()}).items():
            self.bytes_a[number] = token
        self.bytes_b = [self.piece_bytes(k) for k in range(self.pieces.get_piece_size())]
        self.length_a, self.length_b = (np.fromiter(map(len, t), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Each token as text, once with another of its kind behind it and once as its kind's last in a group.
        self.names = [f"{k}{mark}" for tokens, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for k in range(len(tokens)) for mark in marks]

    def piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of a space and the text by either; none if their bytes aren't those of the text."""
        if not text:
            return [], []
        spaced = " " + text
        a = self.short(spaced) if len(text) < LONG_TEXT else [k for piece in self.split.findall(spaced) for k in self.piece(piece.encode())]
        b = self.pieces.encode(text)
        data = spaced.encode()
        same = all(b"".join(map(known.__getitem__, ids)) == data for known, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else ([], [])


@lru_cache(maxsize=2)
def tokenizers(vocabulary: str, model: str) -> Tokenizers:
    return Tokenizers(vocabulary, model)


def token_groups(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two token sequences over the same bytes, by their overlaps."""
    many, size = len(length_b), int(length_b.sum())
    tokens = Rows(np.append(0, np.cumsum(length_a)), np.arange(size), np.ones(size, np.int32))
    covering = Rows(np.arange(size + 1), np.repeat(np.arange(many), length_b), np.ones(size, np.int32))
    a, b, _ = tokens.times(covering, many)
    # From one overlap to the next either one token changes or both, which begins a group.
    new = np.append(True, (np.diff(a) > 0) & (np.diff(b) > 0))[: len(a)]
    group = np.cumsum(new) - 1
    return group[np.searchsorted(a, np.arange(len(length_a)))], group[np.unique(b, return_index=True)[1]]


def align(texts: list[str], tools: Tokenizers) -> dict[str, list]:
    """For each text its numbers of tokens, groups and links, its groups as text, and its linked id pairs."""
    ids = [tools.encode(t) for t in texts]
    counts = [np.array([len(x[k]) for x in ids]) for k in (0, 1)]
    a, b = (np.fromiter((i for x in ids for i in x[k]), np.int64) for k in (0, 1))
    group_a, group_b = token_groups(tools.length_a[a], tools.length_b[b])
    text_a, text_b = (np.repeat(np.arange(len(texts)), c) for c in counts)
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    width = len(tools.bytes_b)
    # Rows are the ids of one text, columns the groups, values how often the id is in the group.
    keys_a, row_a = np.unique(text_a * len(tools.bytes_a) + a, return_inverse=True)
    keys_b, row_b = np.unique(text_b * width + b, return_inverse=True)
    of_ids = by_row(*summed(row_a * max(groups, 1) + group_a, np.ones(len(a), np.int64), max(groups, 1)), len(keys_a))
    of_groups = by_row(*summed(group_b * max(len(keys_b), 1) + row_b, np.ones(len(b), np.int64), max(len(keys_b), 1)), groups)
    row, column, times = of_ids.times(of_groups, max(len(keys_b), 1))
    pairs = keys_a[row] % len(tools.bytes_a) * width + keys_b[column] % width
    bounds = np.searchsorted(keys_a[row] // len(tools.bytes_a), np.arange(len(texts) + 1))

    last = [np.append(np.diff(g) > 0, True)[: len(g)] for g in (group_a, group_b)]
    names = np.concatenate([2 * a + last[0], 2 * (b + len(tools.bytes_a)) + last[1]])
    names = names[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
    ends = np.append(0, np.cumsum(counts[0] + counts[1]))
    cut = lambda values: [values[i:j].tobytes() for i, j in zip(bounds, bounds[1:], strict=False)]
    sums = np.append(0, np.cumsum(times))
    return {
        "n_a": counts[0], "n_b": counts[1],
        "n_groups": np.bincount(text_a, weights=np.append(True, np.diff(group_a) > 0)[: len(a)], minlength=len(texts)).astype(np.int64),
        "n_links": sums[bounds[1:]] - sums[bounds[:-1]],
        "groups": ["".join(map(tools.names.__getitem__, names[i:j]))[:-1] for i, j in zip(ends, ends[1:], strict=False)],
        "pairs": cut(pairs.astype(pair_type(tools))), "times": cut(times.astype(np.uint32)),
    }


def pair_type(tools: Tokenizers) -> type:
    return np.uint32 if len(tools.bytes_a) * len(tools.bytes_b) <= 1 << 32 else np.uint64


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def aligned_tokens(docs: DataFrame, vocabulary: str, model: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, and with its tokens by a byte-level vocabulary (A) and a SentencePiece model (B) aligned.

    Adds n_a, n_b (tokens), n_groups, n_links (pairs of an A and a B token in one group), groups
    (``a1,a2|b1;a3|b2``: ids in order), and pairs and times (packed: the distinct linked id pairs
    and their links). Input columns of these names are replaced. A text that is null or empty, or
    that a tokenizer can't give back byte by byte, has no tokens: zeros and ''.
    """
    names = [f.split()[0] for f in ALIGNED.split(", ")]
    own = [c for c in docs.columns if c.lower() not in (*names, text.lower())]
    rows = docs.select(whole(F.col(text)).alias("_text"), *own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = tokenizers(vocabulary, model)
        for batch in batches:
            texts, first, size = [], 0, 0
            for k, value in enumerate(batch.column(0)):
                texts.append(value.as_py())
                size += len(texts[-1])
                if size >= CHUNK_BYTES or k + 1 == len(batch):
                    found = align(texts, tools)
                    yield pa.record_batch([*batch.slice(first, len(texts)).columns[1:], *map(pa.array, found.values())], names=[*own, *found])
                    texts, first, size = [], k + 1, 0

    return rows.mapInArrow(run, StructType(rows.schema.fields[1:] + StructType.fromDDL(ALIGNED).fields))


def unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and where each row's begin."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype), np.append(0, np.cumsum([len(r) for r in rows], dtype=np.int64)) // np.dtype(dtype).itemsize


def count_pairs(aligned: DataFrame, vocabulary: str, model: str) -> str:
    """Write for each linked id pair how many rows hold it, and the most of its A id; returns the folder.

    A file has the pairs of one range of A ids, so its size is bounded by the vocabularies.
    """
    tools = tokenizers(vocabulary, model)
    kind, width, step = pair_type(tools), len(tools.bytes_b), -(-len(tools.bytes_a) // COUNT_FILES)
    folder = shared_folder(aligned.sparkSession, "pair-counts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(unpacked(batch.column(0), kind)[0])
            size += len(held[-1])
            if size >= PAIRS_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pair, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(pair.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        pair, n = (np.concatenate([b.column(k).to_numpy() for b in rows]) for k in (0, 1))
        order = np.argsort(pair)
        pair, n = pair[order], n[order]
        file = pair // width // step
        for number in np.unique(file):
            own = slice(*np.searchsorted(file, [number, number + 1]))
            first = np.flatnonzero(np.diff(pair[own] // width, prepend=-1))
            most = np.repeat(np.maximum.reduceat(n[own], first), np.diff(np.append(first, len(n[own]))))
            write_arrays(folder, f"{number}.arrow", {"pair": pair[own].astype(kind), "n": n[own], "most": most})
        yield pa.record_batch([pa.array([len(pair)])], names=["pairs"])

    pairs = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    dealt = pairs.repartition(COUNT_FILES, F.floor(F.col("pair") / width / step))
    written(dealt.mapInArrow(store, "pairs long"), "pair-files")
    return folder


@lru_cache(maxsize=COUNT_FILES)
def count_file(folder: str, number: int) -> dict[str, np.ndarray]:
    return open_arrays(folder, f"{number}.arrow")


def with_link_counts(aligned: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Aligned rows with n_best and count_sum instead of their pairs; ``aligned`` is read twice.

    A link's count is the number of rows that hold its id pair linked. ``n_best`` counts the links
    with the highest count of their A id, ties included; ``count_sum`` adds up the counts of all.
    """
    folder = count_pairs(aligned, vocabulary, model)
    tools = tokenizers(vocabulary, model)
    kind, per_file = pair_type(tools), len(tools.bytes_b) * -(-len(tools.bytes_a) // COUNT_FILES)

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        (pair, bounds), (many, _) = unpacked(pairs, kind), unpacked(times, np.uint32)
        distinct, place = np.unique(pair, return_inverse=True)
        n, most = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        edges = np.searchsorted(distinct, np.arange(COUNT_FILES + 1, dtype=np.uint64) * np.uint64(per_file))
        for number, (i, j) in enumerate(zip(edges, edges[1:], strict=False)):
            if i < j:
                stored = count_file(folder, number)
                at = np.searchsorted(stored["pair"], distinct[i:j])
                n[i:j], most[i:j] = stored["n"][at], stored["most"][at]
        best, total = (np.append(0, np.cumsum(v)) for v in ((n == most)[place] * many.astype(np.int64), n[place] * many))
        return pa.StructArray.from_arrays([pa.array(s[bounds[1:]] - s[bounds[:-1]]) for s in (best, total)], ["n_best", "count_sum"])

    own = [c for c in aligned.columns if c.lower() not in ("n_best", "count_sum", "pairs", "times")]
    return aligned.select(*own, look_up("pairs", "times").alias("_counts")).select(*own, "_counts.*")


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document, with a digest of the groups."""
    files = vocabulary_path(), vocabulary_path("piece_bpe_32k.model")
    aligned = aligned_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"), *files)
