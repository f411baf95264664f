"""Exact token counts of documents and of each of their prefixes.

Counting stores one byte per character: how the token count changes when the character is added.
Sums of these bytes answer later questions (how many tokens has this prefix, which prefix fits a
budget) without encoding the text again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.byte_pairs import prefix_counts
from eventflow.llm.text import whole
from eventflow.sources.tables import read_table

ZERO = 128


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_changes`` of each whole text.

    Counts are those of the ``tokenizers`` library without added begin or end tokens; special
    strings inside a text count as one token. ``token_changes`` has one byte per character (128
    for no change). A null text counts as empty: 0 tokens and no bytes. Input columns of these two
    names are replaced; rows may repeat, and an empty table stays empty.
    """
    @F.arrow_udf("struct<n_tokens: bigint, token_changes: binary>")
    def count(texts: pa.Array) -> pa.Array:
        changes = [prefix_counts(vocabulary)(t.as_py()) for t in texts]
        totals = [int(np.frombuffer(c, np.uint8).sum(dtype=np.int64)) - ZERO * len(c) for c in changes]
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(changes, pa.binary())], ["n_tokens", "token_changes"])

    own = [c for c in docs.columns if c.lower() not in ("n_tokens", "token_changes", "_counted")]
    counted = docs.select(*own, count(whole(F.col(text))).alias("_counted"))
    return counted.select(*own, "_counted.n_tokens", "_counted.token_changes")


def fitting_characters(changes: bytes, max_tokens: int) -> int:
    """Length of the longest prefix with at most ``max_tokens`` tokens, from its stored changes."""
    counts = np.cumsum(np.frombuffer(changes, np.uint8).astype(np.int64) - ZERO)
    fits = np.flatnonzero(counts <= max_tokens)
    return int(fits[-1]) + 1 if fits.size and max_tokens >= 0 else 0


def truncated(counted: DataFrame, max_tokens: int, text: str = "text") -> DataFrame:
    """Counted documents with each text cut to its longest prefix of at most ``max_tokens`` tokens."""
    @F.arrow_udf("int")
    def fitting(changes: pa.Array) -> pa.Array:
        return pa.array([fitting_characters(c.as_py(), max_tokens) for c in changes], pa.int32())

    return counted.withColumn(text, F.substring(F.col(text), F.lit(1), fitting("token_changes"))).drop("n_tokens", "token_changes")


def document_tokens(spark: SparkSession, base_dir: str, max_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs.withColumn("n_bytes", F.octet_length(whole(F.col("text"))).cast("long")), vocabulary_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
