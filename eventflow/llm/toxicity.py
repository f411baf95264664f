"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of the vectors of its character n-grams, so a misspelt or unseen word has
most of its vectors from words that were seen. The vectors and the softmax are trained together.
Labels are for whole documents, while a few words make a document toxic: training goes back and
forth between choosing the most suspicious word of each document and learning from these words.
A document's score is that of its most suspicious word, scaled on documents kept out of training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.byte_arrays import MARKS, Chunk, chunks, distinct
from eventflow.llm.text import whole
from eventflow.sources.tables import read_table

GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
WIDTH = 16
MAX_TOXIC, MAX_CLEAN = 1200, 2400


@dataclass
class Words:
    """Distinct words of some texts: their n-gram buckets, and the word numbers of each text."""

    gram: np.ndarray
    owner: np.ndarray
    n: int
    word: np.ndarray
    text: np.ndarray


def distinct_words(chunk: Chunk) -> Words:
    start, end, text = chunk.words(MARKS)
    _, first, word = np.unique(chunk.hashes(start, end), return_index=True, return_inverse=True)
    start, end = start[first], end[first]
    grams, owners = [chunk.hashes(start, end) % np.uint64(BUCKETS)], [np.arange(len(first))]
    for size in GRAMS:
        many = np.maximum(end - start - size + 1, 0)
        owner = np.repeat(np.arange(len(first)), many)
        at = start[owner] + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        edge = (at == start[owner]) + 2 * (at + size == end[owner])
        grams.append((chunk.hashes(at, at + size) + edge.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(BUCKETS))
        owners.append(owner)
    return Words(np.concatenate(grams).astype(np.int64), np.concatenate(owners), len(first), word, text)


def word_scores(words: Words, values: np.ndarray) -> np.ndarray:
    """Average of the n-gram ``values`` of each distinct word."""
    total = np.bincount(words.owner, weights=values[words.gram], minlength=words.n)
    return total / np.maximum(np.bincount(words.owner, minlength=words.n), 1)


def highest(score: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text its highest score and where that is; texts without words have -inf and -1."""
    order = np.lexsort((score, text))
    last = np.searchsorted(text[order], np.arange(n), side="right") - 1
    some = (last >= 0) & (np.bincount(text, minlength=n) > 0)
    at = np.where(some, order[last] if len(order) else -1, -1)
    return np.where(some, score[at] if len(score) else -np.inf, -np.inf), at


def gathered(texts: pa.Array) -> Words:
    """The words of a whole training sample, with the n-grams in the order of their words."""
    grams, owners, words, numbers, n = [], [], [], [], 0
    for chunk in chunks(texts):
        own = distinct_words(chunk)
        order = np.argsort(own.owner, kind="stable")
        grams.append(own.gram[order].astype(np.int32))
        owners.append((own.owner[order] + n).astype(np.int32))
        words.append(own.word + n)
        numbers.append(own.text + chunk.first)
        n += own.n
    return Words(np.concatenate(grams), np.concatenate(owners), n, np.concatenate(words), np.concatenate(numbers))


def contrast(words: Words, toxic: np.ndarray) -> np.ndarray:
    """A first value for each n-gram: how much more often toxic texts have words with it than clean ones."""
    pairs = distinct(words.text * words.n + words.word)
    label, word = toxic[pairs // words.n], pairs % words.n
    seen = [np.bincount(words.gram, weights=np.bincount(word[own], minlength=words.n)[words.owner], minlength=BUCKETS) for own in (label, ~label)]
    return np.log((seen[0] + 0.5) / (toxic.sum() + 1)) - np.log((seen[1] + 0.5) / ((~toxic).sum() + 1))


def fit_words(words: Words, chosen: np.ndarray, label: np.ndarray, model: dict, rng: np.random.Generator, epochs: int = 3, rate: float = 0.3) -> None:
    """Train vectors and softmax on the ``chosen`` words, in place (AdaGrad, small batches)."""
    many = np.bincount(words.owner, minlength=words.n)
    first = np.cumsum(many) - many
    vectors, softmax, bias = model["vectors"], model["softmax"], model["bias"]
    for _ in range(epochs):
        turn = rng.permutation(len(chosen))
        for k in range(0, len(turn), 128):
            own, y = chosen[turn[k : k + 128]], label[turn[k : k + 128]]
            reps = many[own]
            row = np.repeat(np.arange(len(own)), reps)
            at = np.repeat(first[own], reps) + np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
            gram = words.gram[at]
            bounds = np.cumsum(reps) - reps
            x = np.add.reduceat(vectors[gram], bounds) / reps[:, None]
            z = x @ softmax + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            into = (p @ softmax.T / reps[:, None])[row]
            cells, where = np.unique(gram, return_inverse=True)
            step = np.zeros((len(cells), vectors.shape[1]), np.float32)
            np.add.at(step, where, into)
            model["seen"][cells] += (step**2).mean(1)
            vectors[cells] -= rate * step / np.sqrt(model["seen"][cells] + 1e-6)[:, None]
            softmax -= rate * 0.1 * (x.T @ p) / len(y)
            bias -= rate * 0.1 * p.mean(0)


def scaled(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through document scores (Newton steps, light ridge)."""
    x = np.stack([score, np.ones_like(score)], 1)
    weight = np.where(label, 0.5 / max(label.sum(), 1), 0.5 / max((~label).sum(), 1)) * len(label)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - label)) + 1e-2 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 5, seed: int = 5) -> dict[str, np.ndarray]:
    """A scorer from labelled texts: one value per n-gram bucket, and the document scale.

    Without both labels every text gets the score of the only label (0 if there is none).
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return {"values": np.zeros(BUCKETS), "scale": np.array([0.0, 30.0 if len(toxic) and toxic.all() else -30.0])}
    rng = np.random.default_rng(seed)
    words, aside = gathered(texts), rng.random(len(toxic)) < 0.2
    used = ~aside[words.text]
    learn = Words(words.gram, words.owner, words.n, words.word[used], words.text[used])
    model = {
        "vectors": rng.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32), "softmax": rng.normal(0, 0.5, (WIDTH, 2)),
        "bias": np.zeros(2), "seen": np.zeros(BUCKETS, np.float32),
    }
    clean = np.bincount(learn.word[~toxic[learn.text]], minlength=words.n) > 0
    values = contrast(learn, toxic)
    for _ in range(rounds):
        score, at = highest(word_scores(words, values)[learn.word], learn.text, len(toxic))
        top, found = learn.word[at], at >= 0
        others = learn.word[rng.integers(0, len(learn.word), len(toxic))]
        others = others[clean[others]]
        # A toxic text whose words all look clean has nothing to teach yet.
        innocent = np.sort(score[found & ~toxic])
        telling = found & toxic & (score > (innocent[int(0.95 * len(innocent))] if len(innocent) else -np.inf))
        worst = np.resize(top[telling if telling.any() else found & toxic], len(toxic))  # as many as of the others
        chosen = np.concatenate([worst, top[found & ~toxic], others])
        label = np.repeat([1, 0], [len(worst), len(chosen) - len(worst)])
        fit_words(words, chosen, label, model, rng)
        values = (model["vectors"] @ (model["softmax"][:, 1] - model["softmax"][:, 0])).astype(np.float64)
    score, at = highest(word_scores(words, values)[words.word], words.text, len(toxic))
    held = (aside if toxic[aside].any() and not toxic[aside].all() else np.ones(len(toxic), bool)) & (at >= 0)
    return {"values": values, "scale": np.array(scaled(score[held], toxic[held]))}


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, max_toxic: int, max_clean: int) -> pa.Table:
    """At most ``max_toxic`` and ``max_clean`` labelled documents, chosen by a hash of their ids."""
    order = F.xxhash64("doc_id")
    rows = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = rows.where("toxic = 1").orderBy(order, "doc_id").limit(max_toxic).unionByName(rows.where("toxic = 0").orderBy(order, "doc_id").limit(max_clean))
    found = docs.select("doc_id", whole(F.col("text")).alias("text")).join(F.broadcast(picked), "doc_id")
    return found.orderBy("doc_id").select("text", "toxic").toArrow()


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, learned from the labels that ``usable`` selects.

    Only ``text`` decides the score. A null or blank text has no words and scores 0. Labels that
    are null or name no document are ignored; an input column ``toxicity`` is replaced.
    """
    sample = training_sample(docs, labels, usable, max_toxic, max_clean)
    model = train(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)
    values, (slope, offset) = model["values"].astype(np.float32), model["scale"]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in chunks(texts):
            words = distinct_words(chunk)
            top, at = highest(word_scores(words, values)[words.word], words.text, chunk.n)
            out.append(np.where(at >= 0, 1 / (1 + np.exp(-np.clip(slope * np.where(at >= 0, top, 0) + offset, -30, 30))), 0.0))
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return docs.withColumn("toxicity", score(whole(F.col("text"))))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is kept out of training."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = toxicity_scores(docs, read_table(spark, base_dir, "labels"), remainder != 0)
    score = F.col("toxicity")
    return found.select("doc_id", (remainder == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
