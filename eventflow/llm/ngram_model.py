"""Language-model scores from a trie of words, word pairs and word triples, built and queried in shards.

Each shard holds the words of one part of the vocabulary (first level), the words that follow them
(second level) and those that follow such a pair (third level). Pointers from level to level are
Elias-Fano coded, probabilities take one byte, and the levels are memory-mapped files in the shared
folder. A word is looked up by a binary search among the followers of its context alone. A frequent
word's followers are split over several shards by their fingerprints, so a shard's size doesn't
depend on how often one word occurs.

The probability of a word after a context is (its count there + m * p) / (count of the context + m),
with ``p`` its probability after the shorter context, and at last its smoothed share of all words.
The trie stores the two terms of that sum apart, so no entry needs the counts of another shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import elias_fano
from eventflow.llm.byte_arrays import CHUNK_BYTES, chunks, distinct
from eventflow.llm.shared import open_arrays, shared_folder, write_arrays, written
from eventflow.llm.text import whole
from eventflow.sources.tables import read_table

END = np.uint64(0x2545F4914F6CDD1D)
PRIOR_WORDS = 100.0
SHARD_BYTES = 12 << 20
COUNTED_TOKENS = 1 << 20
#: Tokens looked up at a time.
SCORED_TOKENS = 1 << 17
HALF = np.uint64(32)
#: Probabilities in 255 steps of equal ratio from 1e-10 to 1; 0 stands for none.
STEP = 10 / 254


def quantised(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.clip(np.round((np.log10(np.maximum(p, 1e-10)) + 10) / STEP), 0, 254) + 1, 0).astype(np.uint8)


PROBABILITY = np.append(0.0, 10 ** (np.arange(255) * STEP - 10))


def token_groups(texts: pa.Array, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Token hashes of consecutive texts, each text's words followed by an end, with their text numbers.

    Yields (tokens, text of each, number of texts), about ``most`` tokens at a time; texts stay whole.
    """
    tokens, owners, n = [], [], 0
    for chunk in chunks(texts, min(CHUNK_BYTES, 6 * most)):
        start, end, text = chunk.words()
        words = np.bincount(text, minlength=chunk.n)
        own = np.repeat(np.arange(chunk.n), words + 1)
        stream = np.full(len(own), END)
        stream[np.arange(len(text)) + text] = chunk.hashes(start, end)
        tokens.append(stream)
        owners.append(own + n)
        n += chunk.n
        if sum(map(len, tokens)) >= most:
            yield np.concatenate(tokens), np.concatenate(owners), n
            tokens, owners, n = [], [], 0
    if n:
        yield np.concatenate(tokens), np.concatenate(owners), n


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; a text begins after an end."""
    return np.append(END, tokens[:-1])


def merged_pairs(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with their counts added up."""
    order = np.lexsort((second, first))
    first, second, n = first[order], second[order], n[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return first[new], second[new], np.add.reduceat(n, np.flatnonzero(new)) if len(n) else n


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) for every distinct token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _, _ in token_groups(batch.column(0), COUNTED_TOKENS):
                word, n = np.unique(tokens, return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    return written(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def frequent_words(counts: DataFrame, tokens: int, shards: int) -> dict[str, np.ndarray]:
    """Words with more than a quarter of a shard's tokens, in order: their counts and over how many shards they are split.

    There are at most four for each shard.
    """
    most = max(1, tokens // (4 * shards))
    rows = counts.where(F.col("n") > most).collect() if shards > 1 else []
    word, n = np.array([r.word for r in rows], np.int64).view(np.uint64), np.array([r.n for r in rows], np.int64)
    order = np.argsort(word)
    return {"word": word[order], "count": n[order], "pieces": np.minimum(-(-n[order] // most), shards)}


def among(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in the ordered ``words``, and where these are."""
    at = np.searchsorted(words, wanted)
    known = at < len(words)
    known[known] = words[at[known]] == wanted[known]
    return known, at[known]


def pair_shards(first: np.ndarray, second: np.ndarray, frequent: dict[str, np.ndarray], shards: int) -> np.ndarray:
    """The shard of each pair of a word and a follower's fingerprint."""
    piece = np.zeros(len(first), np.int64)
    known, at = among(frequent["word"], first)
    piece[known] = second[known].astype(np.int64) % frequent["pieces"][at]
    return (first.view(np.int64) % shards + piece) % shards


def followers(tokens: np.ndarray) -> np.ndarray:
    """Fingerprints of each token and of the one after it in its text (0 after an end), in one number."""
    marks = tokens >> HALF
    return marks << HALF | np.where(tokens == END, np.uint64(0), np.append(marks[1:], np.uint64(0)))


def triple_counts(texts: DataFrame, frequent: dict[str, np.ndarray], shards: int) -> DataFrame:
    """(shard, first, rest, n) for three neighbouring tokens, one shard in a partition; ``rest`` has two fingerprints."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _, _ in token_groups(batch.column(0), COUNTED_TOKENS):
                first, rest, n = merged_pairs(before(tokens), followers(tokens), np.ones(len(tokens), np.int32))
                shard = pair_shards(first, (rest >> HALF).astype(np.uint32), frequent, shards).astype(np.int32)
                columns = [pa.array(shard), pa.array(first.view(np.int64)), pa.array(rest.view(np.int64)), pa.array(n.astype(np.int32))]
                yield pa.record_batch(columns, names=["shard", "first", "rest", "n"])

    dealt = texts.mapInArrow(count, "shard int, first long, rest long, n int").repartitionById(shards, F.col("shard"))
    return dealt.groupBy("shard", "first", "rest").agg(F.sum("n").alias("n"))


def starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    return np.flatnonzero(np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))) if len(keys[0]) else np.empty(0, np.int64)


def build_shard(first: np.ndarray, rest: np.ndarray, n: np.ndarray, prior: float, frequent: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """All levels of one shard from its triple counts; ``frequent`` words have followers in other shards too."""
    first, rest, n = merged_pairs(first, rest, n.astype(np.int64))
    total = lambda values, start: np.add.reduceat(values, start) if len(start) else values[:0]
    second = (rest >> HALF).astype(np.uint32)
    pair = starts(first, second)
    pairs = total(n, pair)
    word = starts(first[pair])
    count = total(pairs, word)
    if frequent is not None:
        known, at = among(frequent["word"], first[pair][word])
        count[known] = frequent["count"][at]
    spread = lambda values, start, size: np.repeat(values, np.diff(np.append(start, size)))
    return {f"{level}_{k}": v for level, start, size in (("word", word, len(pair)), ("pair", pair, len(n)))
            for k, v in elias_fano.encode(np.append(start, size)).items()} | {
        "word": first[pair][word], "count": count, "word_lower": quantised(prior / (count + prior)),
        "second": second[pair], "second_share": quantised(pairs / (spread(count, word, len(pair)) + prior)), "pair_lower": quantised(prior / (pairs + prior)),
        "third": rest.astype(np.uint32), "third_share": quantised(n / (spread(pairs, pair, len(n)) + prior)),
    }


def build_trie(docs: DataFrame, text: str, prior: float = PRIOR_WORDS, shard_bytes: int = SHARD_BYTES) -> dict:
    """Count the documents' tokens and write the trie; returns its folder, shards, frequent words, tokens and vocabulary size."""
    texts = docs.select(whole(F.col(text)).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards, folder = max(1, -(-size // shard_bytes)), shared_folder(docs.sparkSession, "ngram-trie")
    counts = word_counts(texts)
    tokens, words = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    frequent = frequent_words(counts, tokens or 0, shards)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            shard = rows[0].column(0)[0].as_py()
            first, rest, n = (np.concatenate([b.column(k).to_numpy() for b in rows]) for k in (1, 2, 3))
            rows.clear()
            levels = build_shard(first.view(np.uint64), rest.view(np.uint64), n, prior, frequent)
            write_arrays(folder, f"{shard}.arrow", levels)
            yield pa.record_batch([pa.array([shard]), pa.array([len(levels["third"])])], names=["shard", "triples"])

    written(triple_counts(texts, frequent, shards).mapInArrow(build, "shard long, triples long"), "ngram-shards")
    return {"folder": folder, "shards": shards, "frequent": frequent, "prior": prior, "tokens": tokens or 0, "words": words}


@lru_cache(maxsize=1024)
def trie_shard(folder: str, shard: int) -> dict[str, np.ndarray]:
    try:
        return open_arrays(folder, f"{shard}.arrow")
    except FileNotFoundError:  # no word fell into this shard
        nothing = np.empty(0, np.uint64)
        return build_shard(nothing, nothing, nothing.astype(np.int64), 1.0)


def successors(level: dict[str, np.ndarray], context: str, node: np.ndarray, marks: str, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` follow their context's node, and where these are in the next level."""
    pointers = {k: level[f"{context}_{k}"] for k in ("low", "high", "ones")}
    low, end = elias_fano.read(pointers, node), elias_fano.read(pointers, node + 1)
    high, stored = end, level[marks]
    for _ in range(int(np.max(high - low, initial=0)).bit_length()):
        middle = low + high >> 1
        less = stored[np.minimum(middle, end - 1)] < wanted
        open_ends = low < high
        low, high = np.where(open_ends & less, middle + 1, low), np.where(open_ends & ~less, middle, high)
    found = low < end
    found[found] = stored[low[found]] == wanted[found]
    return found, low[found]


def context_terms(model: dict, tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each token's training count, and for one and two words of context its stored share and the weight of the shorter context."""
    words, word = np.unique(tokens, return_inverse=True)
    previous = np.append(np.searchsorted(words, END), word[:-1])
    count, lower = np.zeros(len(words), np.int64), np.ones(len(words))
    # One place more than there are tokens, for what would follow the last.
    share, next_share, next_lower = np.zeros(len(tokens)), np.zeros(len(tokens) + 1), np.ones(len(tokens) + 1)
    owner, marks = words.view(np.int64) % model["shards"], (tokens >> HALF).astype(np.uint32)
    pair_owner = pair_shards(words[previous], marks, model["frequent"], model["shards"])
    by_owner = np.argsort(pair_owner, kind="stable")
    bounds = np.searchsorted(pair_owner[by_owner], np.arange(model["shards"] + 1))
    node = np.zeros(len(words), np.int64)
    for shard in distinct(np.concatenate([owner, pair_owner])):
        level, pairs = trie_shard(model["folder"], int(shard)), by_owner[bounds[shard] : bounds[shard + 1]]
        own = distinct(np.concatenate([np.flatnonzero(owner == shard), previous[pairs]]))
        known, at = among(level["word"], words[own])
        node[own] = -1
        own = own[known]
        node[own], count[own], lower[own] = at, level["count"][at], PROBABILITY[level["word_lower"][at]]
        pairs = pairs[node[previous[pairs]] >= 0]
        found, at = successors(level, "word", node[previous[pairs]], "second", marks[pairs])
        pairs = pairs[found]
        share[pairs] = PROBABILITY[level["second_share"][at]]
        inner = (tokens[pairs] != END) & (pairs + 1 < len(tokens))
        pairs, at = pairs[inner] + 1, at[inner]
        next_lower[pairs] = PROBABILITY[level["pair_lower"][at]]
        found, at = successors(level, "pair", at, "third", marks[pairs])
        next_share[pairs[found]] = PROBABILITY[level["third_share"][at]]
    known, at = among(model["frequent"]["word"], words)  # their own shard may hold none of their followers
    count[known] = model["frequent"]["count"][at]
    lower[known] = PROBABILITY[quantised(model["prior"] / (count[known] + model["prior"]))]
    return count[word], [(share, lower[previous]), (next_share[:-1], next_lower[:-1])]


def language_scores(docs: DataFrame, usable: Column, text: str = "text", prior: float = PRIOR_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with log10 probabilities of each whole text, learned from the rows that ``usable`` selects.

    Adds n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score
    (every word by its own share, half a count added to each) and score (the trie's); input
    columns of these names are replaced. A null text is an end alone. Without training rows all
    tokens are equally unknown. Repeated rows are scored, and counted, one by one.
    """
    model = build_trie(docs.where(usable), text, prior, shard_bytes)
    total = model["tokens"] + 0.5 * (model["words"] + 1)
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, train_tokens: bigint, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for tokens, owner, n in token_groups(texts, SCORED_TOKENS):
            count, contexts = context_terms(model, tokens)
            probability = own = (count + 0.5) / total
            for share, lower in contexts:
                probability = share + lower * probability
            add = lambda values, owner=owner, n=n: np.bincount(owner, weights=values, minlength=n)
            parts.append((np.bincount(owner, minlength=n), add(count > 0).astype(np.int64), np.full(n, model["tokens"]), add(np.log10(own)), add(np.log10(probability))))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, t) for t in (int, int, int, float, float)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    own = [c for c in docs.columns if c.lower() not in (*names, "_scored")]
    return docs.select(*own, score(whole(F.col(text))).alias("_scored")).select(*own, "_scored.*")


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the ids is kept out of training."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = language_scores(docs, remainder != 1)
    return scored.select("doc_id", (remainder == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
