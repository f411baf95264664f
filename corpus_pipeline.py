"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is written as Parquet
and read again, so a stage can be repeated by itself. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.line_dedup import without_frequent_lines
from eventflow.llm.mixing import mix_sources, mixed_texts
from eventflow.llm.packing import packed_sequences
from eventflow.llm.quality_rules import accepted_documents
from eventflow.llm.shared import written
from eventflow.llm.similar_sets import without_similar
from eventflow.llm.token_counts import vocabulary_path
from eventflow.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """Documents whose texts have changed, with their lengths brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return accepted_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; a text may become empty."""
    return measured(without_frequent_lines(docs).drop("n_lines", "n_dropped"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar documents."""
    return without_similar(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as far, as the mix takes them."""
    return measured(mixed_texts(mix_sources(docs)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packed_sequences(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
