"""A quality classifier that needs no labels.

Simple labellers look at one property of a text each and vote good, bad or nothing. How far each
can be trusted is estimated from where they agree (expectation-maximisation over the counts of all
vote patterns, of which there is a fixed number however many documents there are). The resulting
label probabilities of a bounded sample train a linear scorer over hashed words and word shapes,
which then scores every document, also where the labellers had nothing to say.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.byte_arrays import Chunk, chunks, distinct_in_text, mix
from eventflow.llm.text import whole
from eventflow.sources.tables import read_table

BUCKETS = 1 << 18
SAMPLE_DOCS = 4000
KINDS = np.zeros((4, 256), bool)
KINDS[0, 65:91] = KINDS[1, 97:123] = KINDS[2, 48:58] = True
KINDS[3, list(b"#*$%&|<>!{}[]=_^~@\\")] = True

#: Property of a text, then the values from which a labeller votes: bad below, good from, good up to, bad above.
LABELLERS = (
    ("words", 3, 20, np.inf, np.inf),
    ("symbols per word", -1, 0, 0.05, 0.3),
    ("capitals among ASCII letters", -1, 0, 0.2, 0.5),
    ("distinct words per word", 0.35, 0.5, np.inf, np.inf),
    ("bytes per word", 2, 3, 12, 18),
    ("digits per byte", -1, 0, 0.05, 0.4),
    ("repeated lines per line", -1, 0, 0.05, 0.6),
)


#: Shares of bad, no and good votes to expect on good texts, of a labeller on texts with the fault that it
#: looks for, and on texts with another fault. They count as much as ``EXPECTED_DOCS`` documents of each kind.
ON_GOOD, ON_OWN_FAULT, ON_OTHER_FAULT = (0.001, 0.099, 0.9), (0.9, 0.05, 0.05), (0.25, 0.1, 0.65)
EXPECTED_DOCS = 1


def properties(chunk: Chunk) -> np.ndarray:
    """One row per labeller, one column per text."""
    start, end, text = chunk.words()
    many = np.bincount(text, minlength=chunk.n)
    per_word = np.maximum(many, 1)
    kinds = []
    for kind in KINDS:
        sums = np.append(0, np.cumsum(kind[chunk.data]))[chunk.bounds]
        kinds.append(np.diff(sums))
    capitals, small, digits, symbols = kinds
    distinct = np.bincount(distinct_in_text(text, chunk.hashes(start, end))[0], minlength=chunk.n)
    size = np.bincount(text, weights=end - start, minlength=chunk.n)
    first, last, owner = chunk.lines()
    first, last = chunk.stripped(first, last)
    solid = last > first
    lines = np.bincount(owner[solid], minlength=chunk.n)
    different = np.bincount(distinct_in_text(owner[solid], chunk.hashes(first[solid], last[solid]))[0], minlength=chunk.n)
    return np.stack([
        many, symbols / per_word, capitals / np.maximum(capitals + small, 1), distinct / per_word,
        size / per_word, digits / np.maximum(size, 1), (lines - different) / np.maximum(lines, 1),
    ])


def votes(chunk: Chunk) -> np.ndarray:
    """Votes (0 bad, 1 none, 2 good) of the labellers, one row each."""
    out = []
    for value, (_, bad_below, good_from, good_to, bad_above) in zip(properties(chunk), LABELLERS, strict=True):
        out.append(np.where((value < bad_below) | (value > bad_above), 0, np.where((value >= good_from) & (value <= good_to), 2, 1)))
    return np.stack(out)


def pattern(vote: np.ndarray) -> np.ndarray:
    return (vote * 3 ** np.arange(len(LABELLERS))[:, None]).sum(0)


def labeller_rates(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """For each vote pattern the probability that its texts are good, and the labellers' estimated vote rates.

    Expectation-maximisation over kinds of texts: good ones, and one kind for each labeller's own fault.
    (With a single kind of bad texts, the most common fault would stand against everything else.) It
    starts from texts without a bad vote as good. The rates have the shape (kinds, labellers, 3 votes),
    good texts first.
    """
    many = len(LABELLERS)
    vote = patterns[:, None] // 3 ** np.arange(many) % 3
    cast, bad = np.eye(3)[vote], vote == 0
    faulty = bad.any(1)[:, None]
    kinds = np.hstack([np.where(faulty, 0.05, 0.95), np.where(faulty, 0.95 * bad / np.maximum(bad.sum(1), 1)[:, None], 0.05 / many)])
    expected = np.empty((1 + many, many, 3))
    expected[0], expected[1:] = ON_GOOD, ON_OTHER_FAULT
    expected[np.arange(1, 1 + many), np.arange(many)] = ON_OWN_FAULT
    for _ in range(rounds):
        weight = kinds * counts[:, None]
        rates = np.einsum("pk,plv->klv", weight, cast) + EXPECTED_DOCS * expected
        rates /= (weight.sum(0) + EXPECTED_DOCS)[:, None, None]
        log = np.einsum("plv,klv->pk", cast, np.log(rates)) + np.log(weight.sum(0) + 1)
        new = np.exp(log - log.max(1, keepdims=True))
        new /= new.sum(1, keepdims=True)
        settled = np.abs(new - kinds).max(initial=0) < 1e-6
        kinds = new
        if settled:
            break
    return kinds[:, 0], rates


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word, and of its shape: length, kinds of characters, repeated at once or not."""
    start, end, text = chunk.words()
    shape = np.minimum(end - start, 31)
    for k, kind in enumerate(KINDS):
        sums = np.append(0, np.cumsum(kind[chunk.data]))
        inside = sums[end] - sums[start]
        shape = shape | (inside > 0).astype(np.int64) << 5 + 2 * k | (inside == end - start).astype(np.int64) << 6 + 2 * k
    word = chunk.hashes(start, end)
    shape[1:] |= (word[1:] == word[:-1]).astype(np.int64) << 15
    buckets = np.concatenate([word, mix(shape.astype(np.uint64))]) % np.uint64(BUCKETS)
    return np.concatenate([text, text]), buckets.astype(np.int64)


def train(texts: pa.Array, good: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the buckets and, last, the offset, from label probabilities (logistic loss, AdaGrad)."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    parts = [(c.first, *features(c)) for c in chunks(texts)]
    if not parts:
        return weights
    text, bucket = np.concatenate([t + first for first, t, _ in parts]), np.concatenate([b for _, _, b in parts])
    many = np.maximum(np.bincount(text, minlength=len(good)), 1)
    balance = np.where(good >= 0.5, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    for _ in range(rounds):
        score = np.bincount(text, weights=weights[bucket], minlength=len(good)) / many + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) * balance
        slope = np.append(np.bincount(bucket, weights=(error / many)[text], minlength=BUCKETS), error.sum()) + 1e-7 * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def quality_scores(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` with ``label_probability`` (of the labellers alone) and ``quality`` (the scorer), from 0 to 1.

    About ``sample_docs`` documents, chosen by a hash of their ids, train the scorer; vote patterns
    are counted over all. A null or blank text has no words: its quality is 0. Input columns of
    these names are replaced. Repeated rows get the same scores; an empty table stays empty.
    """
    @F.arrow_udf("int")
    def voted(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([pattern(votes(c)) for c in chunks(texts)] or [np.empty(0)]).astype(np.int32))

    body = whole(F.col(text))
    counted = docs.select(voted(body).alias("votes")).groupBy("votes").count().orderBy("votes").toPandas()
    patterns, counts = counted["votes"].to_numpy(np.int64), counted["count"].to_numpy(np.int64)
    good, _ = labeller_rates(patterns, counts)
    known = np.full(3 ** len(LABELLERS), 0.5)
    known[patterns] = good
    share = min(1.0, sample_docs / max(int(counts.sum()), 1))
    chosen = F.pmod(F.xxhash64(F.lit(3), F.col(doc_id)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = docs.where(chosen).select(F.col(doc_id).alias("id"), body.alias("text")).orderBy("id").select("text").toArrow()["text"].combine_chunks()
    labels = np.concatenate([known[pattern(votes(c))] for c in chunks(sample)] or [np.empty(0)])
    weights = train(sample, labels).astype(np.float32)

    @F.arrow_udf("struct<label_probability: double, quality: double>")
    def score(texts: pa.Array) -> pa.Array:
        label, quality = [np.empty(0)], [np.empty(0)]
        for chunk in chunks(texts):
            owner, bucket = features(chunk)
            many = np.bincount(owner, minlength=chunk.n)
            total = np.bincount(owner, weights=weights[bucket], minlength=chunk.n) / np.maximum(many, 1) + weights[-1]
            quality.append(np.where(many > 0, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0))
            label.append(known[pattern(votes(chunk))])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(label)), pa.array(np.concatenate(quality))], ["label_probability", "quality"])

    own = [c for c in docs.columns if c.lower() not in ("label_probability", "quality", "_judged")]
    return docs.select(*own, score(body).alias("_judged")).select(*own, "_judged.*")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    found = quality_scores(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "label_probability", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))
