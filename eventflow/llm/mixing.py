"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix has as many words as the documents. Sources share them by weight, but none is repeated
more than ``max_repeats`` times; what a small source can't take is shared by the others. The words
are handed out as blocks of equal size: blocks go to sources by highest quotient (Sainte-Lague),
then a source's blocks go to its shards in the same way. Words that a shard can't take without too
many repeats go to the source's other shards one by one. A shard takes its quota of words from
its documents in seeded order, starting at a seeded block, so that at most two documents are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.shared import written
from eventflow.llm.text import WORD, whole
from eventflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_DOCS = 8192
PLAN = ("size", "source_size", "target", "taken", "passes", "head_words", "cut_from", "cut_words")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): words that the mix takes from each source.

    Sources in code-point order, null last, take the ``weights`` in turn. Filling sources in the
    order of their limit per weight gives the level at which the rest share what is left.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = F.lit(max_repeats) * F.col("source_size")
    ranked = ranked.withColumn("limit_level", limit / F.col("weight"))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    shared = F.coalesce(F.max(F.when(F.col("limit_level") > F.col("level"), F.col("level"))).over(everything), F.lit(0.0))
    return ranked.select("source", "source_size", F.least(limit.cast("double"), shared * F.col("weight")).alias("target"))


def apportion(parties: DataFrame, group: list[str], name: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group, given to its parties by highest quotient votes / (2 k + 1).

    A first divisor gives every party seats that it gets in any case. It leaves at most one open
    seat per party, so only the next few quotients of each party are ranked.
    """
    within = Window.partitionBy(*group)
    total, n = F.sum(votes).over(within), F.count(F.lit(1)).over(within)

    def at(shift: Column) -> Column:
        share = F.when(total > 0, F.col(votes) * F.greatest(F.col(seats) + shift, F.lit(0)) / total).otherwise(0.0)
        return F.floor(share + 0.5).cast("long")

    sure = parties.withColumn("_low", at(-n / 2)).withColumn("_high", at(n / 2) + 1)
    sure = sure.withColumn("_open", F.col(seats) - F.sum("_low").over(within))
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.col(name).asc_nulls_last())
    rivals = (
        sure.withColumn("_k", F.explode(F.sequence("_low", "_high")))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_k") + 1))
        .withColumn("_won", ((F.row_number().over(ranked) <= F.col("_open")) & (F.col(votes) > 0)).cast("long"))
    )
    return rivals.groupBy(*parties.columns, "_low").agg(F.sum("_won").alias("_more")).select(*parties.columns, (F.col("_low") + F.col("_more")).alias("quota"))


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_docs: int = SHARD_DOCS,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with the words that the mix takes from each document.

    Adds size (words), source_size, target (of the source), taken, and how ``taken`` is made up:
    ``passes`` times the whole text, its first ``head_words`` words, and ``cut_words`` words after
    its first ``cut_from``. These columns replace input columns of the same names. A null text has
    no words and takes none; a null source is a source of its own. Rows that repeat a ``doc_id``
    are separate documents. An empty table gives an empty result; the same rows and seed always
    give the same mix.
    """
    # The small sides of both joins are written first: Spark then knows their size, and leaves the texts in place if it can.
    shards = written(docs.groupBy(F.col(source).alias("_of")).agg(F.ceil(F.count(F.lit(1)) / shard_docs).alias("_shards")), "mix-shards")
    own = [c for c in docs.columns if c.lower() not in (*PLAN, "_source", "_shard", "_order", "_of", "_shards", "_size")]
    # Words are counted before documents meet their shards, so that texts only move where the result holds them.
    counted = docs.withColumn("_size", F.regexp_count(whole(F.col(text)), F.lit(WORD)).cast("long"))
    sized = counted.join(shards, F.col(source).eqNullSafe(F.col("_of"))).select(
        *own,
        F.col("_size").alias("size"),
        F.col(source).alias("_source"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.col("_shards")).alias("_shard"),
        F.xxhash64(F.lit(seed + 1), F.col(doc_id)).alias("_order"),
    )
    shard_sizes = sized.groupBy(F.col("_source").alias("source"), F.col("_shard").alias("shard")).agg(F.sum("size").alias("size"))
    targets = source_targets(shard_sizes, weights, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    by_source = apportion(targets.withColumn("_blocks", blocks), [], "source", "target", "_blocks").drop("_blocks")
    by_source = by_source.withColumnRenamed("quota", "_blocks").withColumnRenamed("source", "_s")
    shares = shard_sizes.join(by_source, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    quotas = apportion(shares, ["source"], "shard", "size", "_blocks")
    within = Window.partitionBy("source")
    room = F.col("size") * max_repeats - F.col("quota") * block_words
    quotas = quotas.withColumn("_room", F.greatest(room, F.lit(0))).withColumn("_over", F.sum(F.greatest(-room, F.lit(0))).over(within))
    filled = F.sum("_room").over(within.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_room")
    more = F.least(F.col("_room"), F.greatest(F.col("_over") - filled, F.lit(0)))
    quotas = quotas.withColumn("_words", F.least(F.col("quota") * block_words, F.col("size") * max_repeats) + more)
    words = F.col("_words")
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.greatest(F.ceil(F.col("size") / block_words), F.lit(1))) * block_words
    quotas = quotas.select(
        F.col("source").alias("_qs"), F.col("shard").alias("_qn"), "source_size", "target", F.col("size").alias("_all"),
        F.when(F.col("size") > 0, F.floor(words / F.col("size"))).otherwise(0).cast("long").alias("passes"),
        F.when(F.col("size") > 0, words % F.col("size")).otherwise(0).alias("_rest"), first.alias("_first"),
    )
    quotas = written(quotas, "mix-quotas")
    running = Window.partitionBy("_source", "_shard").orderBy("_order", doc_id).rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_end", F.sum("size").over(running)).withColumn("_start", F.col("_end") - F.col("size"))
    placed = placed.join(quotas, F.col("_source").eqNullSafe(F.col("_qs")) & (F.col("_shard") == F.col("_qn")))
    stop = F.col("_first") + F.col("_rest")
    head = F.least(F.col("size"), F.greatest(stop - F.col("_all") - F.col("_start"), F.lit(0)))
    cut_from = F.least(F.col("size"), F.greatest(F.col("_first") - F.col("_start"), F.lit(0)))
    cut = F.greatest(F.least(stop, F.col("_end")) - F.col("_start") - cut_from, F.lit(0))
    return placed.select(
        *own, "size", "source_size", "target", (F.col("passes") * F.col("size") + head + cut).alias("taken"),
        "passes", head.alias("head_words"), cut_from.alias("cut_from"), cut.alias("cut_words"),
    )


def mixed_texts(mix: DataFrame, text: str = "text") -> DataFrame:
    """The mix as documents: a row for each pass over a text, and one for each part that is taken besides.

    Parts keep the white space between their words. Documents of which nothing is taken are gone.
    """
    pieces = F.regexp_extract_all(whole(F.col(text)), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))

    def part(start: Column, n: Column) -> Column:
        whole_text = (n == F.col("size")) & (n > 0)
        words = F.array_join(F.slice(pieces, (start + 1).cast("int"), n.cast("int")), "")
        return F.when(whole_text, F.array(F.col(text))).when(n > 0, F.array(words)).otherwise(F.array().cast("array<string>"))

    passes = F.array_repeat(F.col(text), F.when(F.col("size") > 0, F.col("passes")).otherwise(0).cast("int"))
    texts = F.concat(passes, part(F.lit(0), F.col("head_words")), part(F.col("cut_from"), F.col("cut_words")))
    rows = mix.withColumn("_text", F.explode(texts))
    return rows.select(*[F.col("_text").alias(c) if c == text else F.col(c) for c in mix.columns if c not in PLAN])


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's target."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
