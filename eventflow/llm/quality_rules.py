"""Quality rules for documents and their hosts.

Each document gets rule counts from its whole text. Failures are then summed by host (the
``source`` column), and each host's failure rate is shrunk towards the rates of all hosts with a
beta prior fitted to them, so a host with three documents isn't judged on three documents. The
host's verdict is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.shared import written
from eventflow.llm.text import WORD, let, whole
from eventflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.5


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more among ``words``.

    Windows are compared by 64-bit hash. The hashes are sorted with their positions, so equal
    windows are neighbours, and each repeated window adds the words that the one before it
    hasn't covered.
    """
    def covered(positions: Column) -> Column:
        return F.aggregate(
            positions, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        )["n"]

    def positions(pairs: Column) -> Column:
        same = lambda i, j: F.get(pairs, i)["h"] == F.get(pairs, j)["h"]
        marked = F.filter(pairs, lambda p, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return F.sort_array(F.transform(marked, lambda p: p["i"]))

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(pairs, lambda p: covered(positions(p))))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), x))

    return F.coalesce(let(words, lambda w: let(windows(w), count)), F.lit(0)).cast("long")


def rule_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    body = whole(F.col(text))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD))
    return docs.select(
        "*",
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the empirical beta prior.

    The prior's mean and spread are those of the hosts' own rates (method of moments). Hosts that
    differ no more than chance would have them all take the common rate.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n_docs")).alias("noise")
    )
    mean, bound = F.col("mean"), F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - bound * F.col("noise"), F.lit(1e-9))
    prior = prior.select(mean, F.greatest(bound / between - 1, F.lit(2.0)).alias("weight"))
    shrunk = (F.col("n_failed") + mean * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", "n_failed", shrunk.alias("host_rate"))


def document_failed() -> Column:
    """Whether a document fails by its own counts."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def quality_verdicts(docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """One row per document with its rule counts, its host's shrunken failure rate and the verdict.

    A document fails by itself with fewer than 50 words, or with more than half of its words in
    repeated three-word windows. A host is rejected, with all its documents, when its shrunken
    failure rate exceeds one half. A null text has no words and fails; documents with a null host
    form one host. An empty table gives an empty result; repeated rows are judged one by one.
    """
    base = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    judged = written(rule_counts(base).drop("text").withColumn("failed", document_failed()), "quality-rules")
    rates = host_rates(judged).select(F.col("host").alias("_host"), "host_rate")
    return (
        judged.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("failed") & (F.col("host_rate") <= MAX_HOST_RATE))
        .drop("_host")
    )


def accepted_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with their columns.

    Rules are worked out once: rows that pass by themselves are written with their host, others as
    their host alone.
    """
    counted = docs.select(F.struct(*docs.columns).alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    judged = rule_counts(counted).select("row", "host", document_failed().alias("failed"))
    judged = written(judged.withColumn("row", F.when(~F.col("failed"), F.col("row"))), "judged-documents")
    rates = host_rates(judged.select("host", "failed"))
    # The rejected hosts are written first: Spark then knows their size, and leaves the texts in place if it can.
    rejected = written(rates.where(F.col("host_rate") > MAX_HOST_RATE).select(F.col("host").alias("_host")), "rejected-hosts")
    good = judged.where(~F.col("failed"))
    return good.join(rejected, F.col("host").eqNullSafe(F.col("_host")), "left_anti").select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the verdict of every document."""
    found = quality_verdicts(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), "kept", "host_rate",
    )
