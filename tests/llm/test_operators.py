"""The training-text operators on small, odd tables against plain Python; all texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm import (
    elias_fano, exact_dedup, line_dedup, mixing, ngram_model, packing, perfect_hash, quality_model, quality_rules, similar_sets, token_counts, toxicity,
)
from eventflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, size string, kept int"


def texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(200)]
    base = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 90))) for _ in range(12)]
    near = []
    for text in base[:4]:
        for _ in range(4):
            words = text.split(" ")
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    shared = [f"A shared line \nown text {k} of its own\n\n" for k in range(11)]
    return [None, "", " \n\t", "ÄB c", "äB C", "one two three", "<|endoftext|> it's  we're\n\n x", "x" * 3000, "日本語 😀", *base, *near, *base[:3], *shared,
            base[0].upper(), "w " * 4000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls, blanks, copies, near copies, shared lines, long texts, and columns named like results."""
    return [(k, t, (None, "a", "a", "b", "c")[k % 5], "clash", 7) for k, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, nothing):
    groups: dict[str, list[int]] = {}
    for k, t, *_ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(k)
    for capacity in (1, 1000):  # many buckets, one bucket
        found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, bucket_entries=capacity).collect()}
        assert len(found) == len(rows)
        for text, own in groups.items():
            for k in own:
                r = found[k]
                assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), k == max(own))
                assert bytes(r.digest) == hashlib.sha256(text.encode()).digest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert exact_dedup.split_buckets({0: 3, 1: 3, 3: 1}, capacity=3, max_depth=2) == [(0, 0, 2), (1, 1, 2), (2, 3, 1)]
    assert exact_dedup.split_buckets({2: 50}, capacity=3, max_depth=2)[1:] == [(2, 2, 2), (3, 3, 2)]


def test_quality_rules(docs, rows, nothing):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for k, t, *_ in rows:
        words, marked = WORD.findall(t or ""), set()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        for i in range(len(words) - 2):
            if windows[tuple(words[i : i + 3])] > 1:
                marked |= {i, i + 1, i + 2}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(marked))
        assert r.failed == (len(words) < 50 or 2 * len(marked) > len(words))
    kept = {r.doc_id for r in quality_rules.accepted_documents(docs).collect()}
    assert kept == {k for k, r in found.items() if r.kept}
    assert quality_rules.quality_verdicts(nothing).count() == 0


def test_texts_stay_in_place_when_few_hosts_are_rejected(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.sha2(F.concat_ws(" ", "id", k), 256)), " ")
    docs = spark.range(300).select("id", F.when(F.col("id") % 10 < 8, text).otherwise("short").alias("text"), F.when(F.col("id") % 10 < 8, "good").otherwise("bad").alias("source"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        good = quality_rules.accepted_documents(docs)
        assert "SortMergeJoin" not in good._jdf.queryExecution().executedPlan().toString()
        assert {r.id for r in good.collect()} == {k for k in range(300) if k % 10 < 8}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["n"])

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10_000).alias("text"))
    before = spark.conf.get(limit, None)
    try:
        for operator in (line_dedup.without_frequent_lines, similar_sets.similar_documents, lambda d: packing.packed_sequences(d, token_counts.vocabulary_path())):
            spark.conf.unset(limit)
            operator(docs.where("doc_id < 2"))
            assert docs.select("text").mapInArrow(sizes, "n long").agg(F.max("n")).first()[0] < 5_000_000
        spark.conf.set(limit, "1m")
        line_dedup.without_frequent_lines(docs.where("doc_id < 2"))
        assert spark.conf.get(limit) == "1m"
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)


def test_frequent_lines(docs, rows, nothing):
    key = lambda line: line.translate(LOWER).strip("\t\n\v\f\r ")
    seen = Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    found = {r.doc_id: r for r in line_dedup.without_frequent_lines(docs, shard_lines=1).collect()}
    for k, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < 10]
        assert (found[k].n_lines, found[k].n_dropped, found[k].text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert found[0].text is None and sum(r.n_dropped for r in found.values()) == 11
    assert line_dedup.without_frequent_lines(nothing).count() == 0


def test_similar_documents(docs, rows, nothing):
    sets, root = {}, {}
    for k, t, *_ in rows:
        words = WORD.findall((t or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        root[k] = k
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}
    assert {r.doc_id for r in similar_sets.without_similar(docs).collect()} == set(root.values())
    assert similar_sets.similar_documents(nothing).count() == 0


def test_one_row_of_a_group_stays(spark):
    same, near = " ".join(f"w{k}" for k in range(100)), " ".join(f"w{k}" for k in range(99))
    rows = [(5, same), (5, same), (3, near), (3, "another text of its own"), (None, same), (None, same + " x"), (7, None), (7, None), (8, "twice the same words here"), (8, "twice the same words here")]
    kept = similar_sets.without_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, near), (3, "another text of its own"), (7, None), (7, None), (8, "twice the same words here")], key=str)


def test_shingles_are_held_for_a_bounded_number_of_words():
    words = np.array([20_000] * 40 + [300] * 4000 + [3_000_000, 5, 0, 7])
    cut = list(similar_sets.parts(words))
    assert np.concatenate([words[c] for c in cut]).tolist() == words.tolist()
    assert all(words[c].sum() - words[c].max() <= similar_sets.PART_WORDS for c in cut)
    assert list(similar_sets.parts(words[:0])) == []


def test_sets_of_different_groups_meet_without_pairing_a_group_with_itself(spark):
    group = lambda k: 0 if k < 3000 else k - k % 3
    rows = [(1, k, 50, 0, group(k)) for k in range(3040)] + [(2, k, 50, 0, 0) for k in range(3000)] + [(3, k, 50, 0, k) for k in range(5)]
    lists = spark.createDataFrame(rows, "shingle long, place long, n int, position int, group long")
    cells = similar_sets.list_cells(lists, 100).collect()
    assert len(cells) < 3 * len(rows) and max(Counter(r.cell for r in cells).values()) < 400
    found = {(r.a, r.b) for r in similar_sets.group_pairs(lists, 80, 100).collect()}
    assert found == {(a, b) for b in range(3040) for a in range(b) if (b >= 3000 or b < 5) and (group(a) != group(b) or b < 5)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 130)}


def test_source_mix(docs, rows, nothing):
    mix = mixing.mix_sources(docs, block_words=4)
    found = mix.collect()
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.taken <= 3 * r.size and r.size == len(WORD.findall(r.text or ""))
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 12 and target[s] <= 3 * size[s] for s in size)
    words = mixing.mixed_texts(mix).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(taken.values())
    assert mixing.mix_sources(nothing).count() == 0


def test_source_of_short_texts_reaches_its_target(spark):
    made = [(k, " ".join(["word"] * 10), "b" if k % 20 == 0 else "a") for k in range(4000)]
    mix = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"), weights=(1.0, 1.0), shard_docs=2)
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("taken").alias("most")).collect():
        assert abs(r.taken - r.target) <= 64 and r.most <= 30


def test_token_counts_of_every_prefix(docs, rows, nothing):
    path = token_counts.vocabulary_path()
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in token_counts.with_token_counts(docs, path).collect():
        assert r.n_tokens == count(r.text or "")
        if r.text and len(r.text) < 60:
            changes = np.frombuffer(r.token_changes, np.uint8).astype(int) - token_counts.ZERO
            assert np.cumsum(changes).tolist() == [count(r.text[:k]) for k in range(1, len(r.text) + 1)]
    assert token_counts.with_token_counts(nothing, path).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    path = token_counts.vocabulary_path()
    library, built, sequences = Tokenizer.from_file(path), {}, {}
    for r in packing.packed_sequences(docs, path, capacity=64).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        built.setdefault(r.doc_id, {})[r.start] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, t, *_ in rows:
        ids = np.concatenate([built[k][s] for s in sorted(built[k])]).tolist()
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist() and sum(n for _, n in pieces) <= 64
    assert packing.packed_sequences(nothing, path).count() == 0


def test_closest_fill():
    assert sorted(packing.closest_fill({5: 2, 3: 3}, 14)) == [3, 3, 3, 5]
    assert packing.closest_fill({9: 4}, 8) == []


def test_language_scores(docs, rows, nothing):
    found = ngram_model.language_scores(docs, F.col("doc_id") % 5 != 1, prior=10.0).collect()
    tokens = {k: [*WORD.findall((t or "").translate(LOWER)), None] for k, t, *_ in rows}
    one, two, three = Counter(), Counter(), Counter()
    for k, t in tokens.items():
        if k % 5 != 1:
            one.update(t)
            two.update(zip([None, *t], t, strict=False))
            three.update(zip([None, *t], t, t[1:], strict=False))
    total = sum(one.values())
    own = lambda w: (one[w] + 0.5) / (total + 0.5 * (len(one) + 1))
    for r in found:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(one[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(np.log10(own(w)) for w in t))
        after = lambda a, b: (two[a, b] + 10 * own(b)) / (one[a] + 10)
        exact = np.log10(after(None, t[0])) + sum(np.log10((three[a, b, c] + 10 * after(b, c)) / (two[a, b] + 10)) for a, b, c in zip([None, *t], t, t[1:], strict=False))
        assert abs(r.score - exact) <= 0.04 * len(t)
    assert ngram_model.language_scores(nothing, F.lit(True)).count() == 0


def test_frequent_words_are_split_without_changing_scores(spark):
    rng = random.Random(6)
    made = [(k, " ".join(f"the w{rng.randrange(3000)}" for _ in range(100))) for k in range(200)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    one, many = ({r.doc_id: r for r in ngram_model.language_scores(docs, F.lit(True), shard_bytes=b).collect()} for b in (1 << 30, 8000))
    for k, r in one.items():
        assert many[k][2:6] == r[2:6] and many[k].score == pytest.approx(r.score)
    model = ngram_model.build_trie(docs, "text", shard_bytes=8000)
    pairs = [len(ngram_model.trie_shard(model["folder"], k)["second"]) for k in range(model["shards"])]
    assert max(pairs) < 3 * sum(pairs) / len(pairs)


def test_codes_give_back_what_they_hold():
    numbers = np.sort(np.random.default_rng(1).integers(0, 10**6, 5000))
    assert (elias_fano.read(elias_fano.encode(numbers), np.arange(5000)) == numbers).all()
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64))
    assert sorted(perfect_hash.slots(perfect_hash.build(keys), keys)) == list(range(len(keys)))


def test_toxicity_finds_unseen_spellings():
    rng = random.Random(3)
    plain = lambda: ["".join(rng.choice("aeiourst") for _ in range(rng.randint(2, 8))) for _ in range(40)]
    made = [plain() + (["gromblek" + rng.choice("abcdefgh")] if k % 3 == 0 else []) for k in range(600)]
    toxic = np.array([k % 3 == 0 for k in range(600)])
    model = toxicity.train(pa.array([" ".join(t) for t in made]), toxic)
    seen = pa.array([" ".join([*plain(), "gromblekzz"]), " ".join(plain())])
    words = toxicity.distinct_words(next(toxicity.chunks(seen)))
    score, _ = toxicity.highest(toxicity.word_scores(words, model["values"])[words.word], words.text, 2)
    bad, good = score * model["scale"][0] + model["scale"][1]
    assert bad > 0 > good


def test_votes_give_the_rates_of_labellers():
    """Votes made up from known rates: each labeller finds its own fault to a different degree and is sometimes wrong."""
    rng = np.random.default_rng(8)
    many, n = len(quality_model.LABELLERS), 40_000
    fault = np.where(rng.random(n) < 0.7, -1, rng.integers(0, many, n))
    finds, wrong = np.linspace(0.75, 0.98, many), 0.01
    chance = np.where(fault == np.arange(many)[:, None], finds[:, None], wrong)
    vote = np.where(rng.random((many, n)) < chance, 0, np.where(rng.random((many, n)) < 0.1, 1, 2))
    patterns, place, counts = np.unique(quality_model.pattern(vote), return_inverse=True, return_counts=True)
    good, rates = quality_model.labeller_rates(patterns, counts)
    assert np.abs(rates[0, :, 0] - wrong).max() < 0.02
    assert rates[np.arange(1, many + 1), np.arange(many), 0].min() > 0.7
    found_bad = good[place] < 0.5
    assert found_bad[fault >= 0].mean() > 0.8 and found_bad[fault < 0].mean() < 0.1
    assert np.isfinite(quality_model.labeller_rates(patterns[:0], counts[:0])[1]).all()


def test_scores_of_odd_tables(docs, rows, nothing, spark):
    labels = spark.createDataFrame([(k, k % 2) for k in range(len(rows))] + [(None, 1), (3, None)], "doc_id long, toxic int")
    for table, n in ((docs, len(rows)), (nothing, 0)):
        scored = toxicity.toxicity_scores(table, labels, F.lit(True)).collect()
        judged = quality_model.quality_scores(table).collect()
        assert len(scored) == len(judged) == n
        assert all(0 <= r.toxicity <= 1 for r in scored) and all(0 <= r.quality <= 1 for r in judged)
