"""Exact deduplication over an extendible-hash index kept in shared files.

Every document is reduced to a 64-bit hash that addresses it, and the length and SHA-256 digest of
its text. Copies are merged before the shuffle, so the index has one entry per distinct text even
if a third of all documents are copies of one. The directory starts with one bucket and doubles
while a bucket is overfull; only overfull buckets split. The owner task of a bucket chains entries
with equal hashes and writes them. Documents find their bucket through the directory, the chain of
their hash in it, and their entry in the chain by its digest bytes and length. Texts with very many
copies are looked up in a small broadcast table, so that their documents are not shuffled to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import written
from eventflow.llm.text import ascii_lower, whole
from eventflow.sources.tables import read_table

MAX_DEPTH = 16
BUCKET_ENTRIES = 20_000
#: A text is common if more than one in so many documents has it; so there are fewer common texts than this.
COMMON_ONE_IN = 4096


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int, int]]:
    """Grow the directory over entry counts by the first ``max_depth`` hash bits.

    Returns one (first cell, last cell, local depth) per bucket, in cell order. The number of
    cells is at most ``2 ** max_depth``, whatever the size of the data.
    """
    sums = [0]
    for cell in range(1 << max_depth):
        sums.append(sums[-1] + counts.get(cell, 0))
    done, growing = [], [(0, 0)]
    while growing:
        doubled = []
        for prefix, local in growing:
            width = 1 << (max_depth - local)
            first = prefix * width
            if sums[first + width] - sums[first] > capacity and local < max_depth:
                doubled += [(2 * prefix, local + 1), (2 * prefix + 1, local + 1)]
            else:
                done.append((first, first + width - 1, local))
        growing = doubled
    return sorted(done)


def build_index(keys: DataFrame, bucket_entries: int) -> tuple[DataFrame, DataFrame]:
    """The index (bucket, hash, chain of entries), written by bucket, and its directory (cell, bucket).

    An entry is (digest, n_bytes, keep_id, group_size). The directory has ``2 ** MAX_DEPTH`` cells.
    """
    entries = written(
        keys.groupBy("cell", "hash", "digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "dedup-entries",
    )
    counts = {r.cell: r["count"] for r in entries.groupBy("cell").count().toLocalIterator()}
    buckets = split_buckets(counts, bucket_entries)
    directory = keys.sparkSession.createDataFrame(
        [(cell, k) for k, (first, last, _) in enumerate(buckets) for cell in range(first, last + 1)], "cell long, bucket int"
    )
    owned = entries.join(F.broadcast(directory), "cell").repartitionById(len(buckets), "bucket")
    chains = owned.groupBy("bucket", "hash").agg(F.collect_list(F.struct("digest", "n_bytes", "keep_id", "group_size")).alias("chain"))
    return written(chains, "dedup-index"), directory


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For each document, the document that stands for its text.

    Texts are equal when they are the same after lower-casing A-Z; null counts as the empty text.
    Of equal texts the row with the largest ``doc_id`` stays. Returns (doc_id, keep_id, group_size,
    kept, digest), one row per input row; other columns of ``docs`` are ignored. Rows that repeat a
    ``doc_id`` and text all count towards ``group_size`` and share one verdict. An empty table
    gives an empty result.
    """
    norm = ascii_lower(whole(F.col(text)))
    keys = docs.select(F.col(doc_id).alias("doc_id"), norm.alias("norm")).select(
        "doc_id", F.xxhash64("norm").alias("hash"), F.unhex(F.sha2("norm", 256)).alias("digest"), F.octet_length("norm").alias("n_bytes")
    )
    keys = written(keys.withColumn("cell", F.shiftrightunsigned("hash", 64 - MAX_DEPTH)), "dedup-keys")
    index, directory = build_index(keys, bucket_entries)
    placed = keys.join(F.broadcast(directory), "cell")
    common_size = keys.count() // COMMON_ONE_IN
    common = index.where(F.exists("chain", lambda e: e["group_size"] > common_size))
    entry = F.filter("chain", lambda e: (e["digest"] == F.col("digest")) & (e["n_bytes"] == F.col("n_bytes")))[0]
    looked_up = [
        placed.join(F.broadcast(common), ["bucket", "hash"]),
        placed.join(F.broadcast(common.select("bucket", "hash")), ["bucket", "hash"], "left_anti").join(index, ["bucket", "hash"]),
    ]
    found = looked_up[0].unionByName(looked_up[1]).select("doc_id", "digest", entry.alias("entry"))
    kept = F.col("doc_id").eqNullSafe(F.col("entry.keep_id"))
    return found.select("doc_id", "entry.keep_id", "entry.group_size", kept.alias("kept"), "digest")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that is kept, its group size and the digest of its text."""
    found = exact_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
