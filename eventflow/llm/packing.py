"""Packing documents into training sequences by minimum bin slack.

Each task tokenises its documents, so token ids never move between executors. Full windows of long
documents become sequences at once. The remaining pieces gather in a pool; a sequence starts with
the longest piece, and a subset-sum search over the lengths in the pool fills what is left as
closely as possible. What remains at a task's end is cut into full sequences and powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.byte_pairs import encoding
from eventflow.llm.text import whole
from eventflow.llm.token_counts import vocabulary_path
from eventflow.session import bound_batches
from eventflow.sources.tables import read_table

POOL_PIECES = 4096
BATCH_ROWS = 2048


def closest_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most ``counts[length]`` times, whose sum comes closest to ``room`` from below.

    Bit s of ``sums`` says that some choice adds up to s. A length with n copies enters as 1, 2,
    4, ... copies, so few shifts cover all choices; walking back through the shifts finds one.
    """
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & mask
            left -= copies
            copies *= 2
    total, chosen = sums.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


class Packer:
    """Fills sequences from pieces (document, start, ids, document's tokens)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.pieces = 0
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self.next, at))
            at += len(ids)
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.capacity):
            piece = (doc, start, ids[start : start + self.capacity], len(ids))
            if len(piece[2]) == self.capacity:
                self.emit([piece])
            else:
                self.pool[len(piece[2])].append(piece)
                self.pieces += 1
        if self.pieces >= POOL_PIECES:
            self.pack(POOL_PIECES // 2)

    def take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.pieces -= 1
        return piece

    def pack(self, keep: int) -> None:
        """Fill sequences until ``keep`` pieces are left, or no full sequence can be made at the end."""
        while self.pieces > keep:
            first = self.take(max(self.pool))
            room = self.capacity - len(first[2])
            chosen = closest_fill({k: len(v) for k, v in self.pool.items()}, room)
            if not keep and sum(chosen) < room:
                self.pool[len(first[2])].append(first)
                self.pieces += 1
                return
            self.emit([first, *map(self.take, chosen)])

    def finish(self) -> None:
        """Cut the last pieces so that no padding is left: full sequences, then powers of two."""
        self.pack(0)
        rest = [p for length in sorted(self.pool, reverse=True) for p in self.pool[length]]
        left = sum(len(p[2]) for p in rest)
        self.pool.clear()
        self.pieces = 0
        while left:
            room = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
            left -= room
            sequence = []
            while room:
                doc, start, ids, total = rest.pop(0)
                sequence.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], total))
                room -= len(sequence[-1][2])
            self.emit(sequence)


def packed_sequences(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset). ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit numbers; every document ends with
    ``end_id``, so a null or empty text is that one token. Repeated rows are separate documents.
    An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("doc_id", kind), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved, packer, types = encoding(vocabulary), Packer(capacity, TaskContext.get().partitionId() << 40), None

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            while len(packer.rows) >= least:
                part, packer.rows = packer.rows[:BATCH_ROWS], packer.rows[BATCH_ROWS:]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names=schema.names)

        for batch in batches:
            types = [batch.schema.types[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, body in zip(batch.column(0), batch.column(1), strict=True):
                ids = saved.encode_to_numpy(body.as_py(), allowed_special="all")
                packer.add(doc.as_py(), np.append(ids, np.uint32(end_id)).astype("<u4"))
                yield from ready(BATCH_ROWS)
        packer.finish()
        yield from ready(1)

    return docs.select(F.col(doc_id), whole(F.col(text)).alias("_text")).mapInArrow(pack, schema)


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place and the checksum of its token ids."""
    pieces = packed_sequences(read_table(spark, base_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
