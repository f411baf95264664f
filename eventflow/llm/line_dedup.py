"""Removing lines that many documents share.

A first pass counts, for each distinct line, the documents that hold it. The frequent lines go
into shards of a minimal perfect hash with an array of fingerprints and one of counts, kept as
memory-mapped files in the shared folder. A second pass looks every line up in these arrays: no
lines are joined, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import perfect_hash
from eventflow.llm.byte_arrays import Chunk, chunks, distinct_in_text
from eventflow.llm.shared import open_arrays, shared_folder, write_arrays, written
from eventflow.llm.text import whole
from eventflow.session import bound_batches
from eventflow.sources.tables import read_table

MIN_DOCUMENTS = 10
SHARD_LINES = 1 << 20


def line_keys(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number, key hash and non-blank mark of every line.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    start, end, text = chunk.lines()
    first, last = chunk.stripped(start, end)
    return start, end, text, chunk.hashes(first, last), last > first


def line_counts(docs: DataFrame, text: str) -> DataFrame:
    """(line, n): documents that hold each distinct non-blank line, counted once per document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in chunks(batch.column(0)):
                _, _, owner, key, solid = line_keys(chunk)
                found.append(distinct_in_text(owner[solid], key[solid])[1])
            lines, n = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            yield pa.record_batch([pa.array(lines.view(np.int64)), pa.array(n.astype(np.int64))], names=["line", "n"])

    return docs.select(whole(F.col(text)).alias("text")).mapInArrow(count, "line long, n long").groupBy("line").agg(F.sum("n").alias("n"))


def build_line_index(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES) -> tuple[str, int]:
    """Write the index of lines found in at least ``min_documents`` documents; returns its folder and shards."""
    spark = docs.sparkSession
    frequent = written(line_counts(docs, text).where(F.col("n") >= min_documents), "frequent-lines")
    folder, shards = shared_folder(spark, "line-index"), max(1, -(-frequent.count() // shard_lines))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        lines = np.concatenate([r[0] for r in rows] or [np.empty(0, np.int64)])
        n = np.concatenate([r[1] for r in rows] or [np.empty(0, np.int64)])
        for shard in np.unique(lines % shards):
            own = lines % shards == shard
            keys = lines[own].view(np.uint64)
            table = perfect_hash.build(keys)
            order = np.argsort(perfect_hash.slots(table, keys))
            write_arrays(folder, f"{shard}.arrow", table | {"fingerprint": keys[order], "n": n[own][order].astype(np.uint32)})
            yield pa.record_batch([pa.array([int(shard)]), pa.array([len(keys)])], names=["shard", "lines"])

    shard = F.pmod("line", F.lit(shards))
    made = frequent.repartition(shards, shard).mapInArrow(build, "shard long, lines long")
    written(made, "line-index-shards")
    return folder, shards


@lru_cache(maxsize=256)
def line_shard(folder: str, shard: int) -> dict[str, np.ndarray]:
    try:
        return open_arrays(folder, f"{shard}.arrow")
    except FileNotFoundError:  # no frequent line fell into this shard
        return perfect_hash.build(np.empty(0, np.uint64)) | {"fingerprint": np.empty(0, np.uint64), "n": np.empty(0, np.uint32)}


def documents_with(folder: str, shards: int, keys: np.ndarray) -> np.ndarray:
    """The stored document count of each line key, 0 for lines that aren't frequent."""
    found = np.zeros(len(keys), np.uint32)
    owner = keys.view(np.int64) % shards
    for shard in np.unique(owner):
        own, table = np.flatnonzero(owner == shard), line_shard(folder, int(shard))
        slot = perfect_hash.slots(table, keys[own])
        hit = slot >= 0
        own, slot = own[hit], slot[hit]
        same = table["fingerprint"][slot] == keys[own]
        found[own[same]] = table["n"][slot[same]]
    return found


def without_frequent_lines(
    docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Such lines go from every document, the first included; the others stay in order. Adds
    ``n_lines`` (before) and ``n_dropped``, in place of input columns of these names. Blank lines
    always stay. A null text is one empty line and stays null; a text whose lines all go becomes
    empty. Repeated rows are separate documents; an empty table stays empty.
    """
    bound_batches(docs.sparkSession)
    folder, shards = build_line_index(docs, text, min_documents, shard_lines)

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def kept(texts: pa.Array) -> pa.Array:
        out, n_lines, n_dropped = [], [], []
        for chunk in chunks(texts):
            start, end, owner, key, solid = line_keys(chunk)
            drop = (documents_with(folder, shards, key) > 0) & solid
            dropped = np.bincount(owner[drop], minlength=chunk.n)
            n_lines.append(np.bincount(owner, minlength=chunk.n))
            n_dropped.append(dropped)
            last = np.searchsorted(owner, np.arange(chunk.n + 1))
            data = chunk.data.tobytes()
            for k in np.flatnonzero(dropped):
                lines = np.flatnonzero(~drop[last[k] : last[k + 1]]) + last[k]
                out.append((chunk.first + k, b"\n".join([data[a:b] for a, b in zip(start[lines], end[lines], strict=True)]).decode()))
        changed = np.zeros(len(texts), bool)
        changed[[k for k, _ in out]] = True
        new = pc.replace_with_mask(texts.cast(pa.string()), pa.array(changed), pa.array([t for _, t in out], pa.string()))
        whole_column = [np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64) for x in (n_lines, n_dropped)]
        return pa.StructArray.from_arrays([new, *map(pa.array, whole_column)], ["text", "n_lines", "n_dropped"])

    own = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "_kept")]
    found = docs.select(*own, kept(F.col(text).cast("string")).alias("_kept"))
    return found.select(*[F.col("_kept.text").alias(c) if c == text else F.col(c) for c in own], "_kept.n_lines", "_kept.n_dropped")


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and the digest of the text that is left."""
    left = without_frequent_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(whole(F.col("text")), 256).alias("kept_sha256"))
