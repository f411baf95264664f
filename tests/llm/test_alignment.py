"""Token alignment against plain loops over both libraries' own results; all texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventflow.llm.byte_pairs import byte_alphabet
from eventflow.llm.token_alignment import Rows, aligned_tokens, document_alignment, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """For each text its groups, as the ids of either tokenizer."""
    bpe, pieces, alphabet = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_alphabet()
    bpe.encode_special_tokens = True
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in pieces.encode(text or "")]
        out.append([])
        if not text or any(b"".join(x for _, x in t) != (" " + text).encode() for t in (a, b)):
            continue
        while a:
            (i, x), (j, y) = a.pop(0), b.pop(0)
            left, right = [i], [j]
            while len(x) != len(y):
                if len(x) < len(y):
                    left.append(a[0][0])
                    x += a.pop(0)[1]
                else:
                    right.append(b[0][0])
                    y += b.pop(0)[1]
            out[-1].append((left, right))
    return out


def wanted(texts: list[str | None]) -> list[tuple]:
    groups = plain_groups(texts)
    links = [Counter((a, b) for left, right in own for a in left for b in right) for own in groups]
    held = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    rows = []
    for own, pairs in zip(groups, links, strict=True):
        line = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        best = sum(n for pair, n in pairs.items() if held[pair] == most[pair[0]])
        rows.append((sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), sum(pairs.values()), best, sum(n * held[p] for p, n in pairs.items()), line))
    return rows


def test_product_of_sparse_matrices():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3, (7, 9)), rng.integers(0, 3, (9, 5))
    sparse = lambda m: Rows(np.append(0, np.cumsum((m > 0).sum(1))), np.nonzero(m)[1], m[m > 0])
    out = np.zeros((7, 5), int)
    row, column, value = sparse(left).times(sparse(right), 5)
    out[row, column] = value
    assert (out == left @ right).all()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    signs = "abcdeéßñ 日本語😀\t\n  .,'<|>0123456789▁ "
    made = ["".join(rng.choice(signs[: rng.randint(5, len(signs))]) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    return [None, "", " ", "\n", "<|endoftext|> <s> <unk> <0x41>", "a ▁ b", "it's we're", " " * 3000, "x" * 3000, "ab" * 100_000, *made, *made[:20], "The same words as before. " * 50]


def test_same_groups_and_counts_as_plain_loops(spark, texts):
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], "doc_id long, text string, groups string, n_best int").repartition(3)
    found = {r.doc_id: r for r in with_link_counts(aligned_tokens(docs, *FILES).cache(), *FILES).collect()}
    assert len(found) == len(texts)
    for k, row in enumerate(wanted(texts)):
        r = found[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == row
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(aligned_tokens(nothing, *FILES), *FILES).count() == 0


def test_documents_of_the_tables(spark, root):
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: r for r in document_alignment(spark, f"{root}/sf0.001").collect()}
    for (k, _), row in zip(docs, wanted([t for _, t in docs]), strict=True):
        digest = hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else ""
        assert tuple(found[k][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) == (*row[:-1], digest)
