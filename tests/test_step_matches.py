"""Matches of repeated steps under each skip strategy, by hand and against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventflow.operators.patterns import Step, step_matches


def kind(name: str):
    return F.col("kind") == name


def found(spark, rows: dict[str, str], steps, **options) -> list[tuple]:
    table = spark.createDataFrame([(k, n, c) for k, kinds in rows.items() for n, c in enumerate(kinds, 1)], "key string, pos long, kind string")
    return sorted((r.key, r.start, "".join(m.kind for m in r.rows)) for r in step_matches(table, ["key"], "pos", steps, ["kind"], **options).collect())


def test_strategies_give_different_matches(spark):
    steps = [Step(kind("a"), 1, 2), Step(kind("b"), 0, 1)]  # one or two a, then perhaps a b
    rows = {"k": "aaabca"}
    assert found(spark, rows, steps) == [("k", 1, "aa"), ("k", 3, "ab"), ("k", 6, "a")]
    assert found(spark, rows, steps, skip="next") == [("k", 1, "aa"), ("k", 2, "aab"), ("k", 3, "ab"), ("k", 6, "a")]
    assert found(spark, rows, steps, skip="none") == [
        ("k", 1, "a"), ("k", 1, "aa"), ("k", 2, "a"), ("k", 2, "aa"), ("k", 2, "aab"), ("k", 3, "a"), ("k", 3, "ab"), ("k", 6, "a")]
    assert found(spark, rows, [Step(F.lit(True), 2, 6)], stop=kind("c")) == [("k", 1, "aaab")]
    assert found(spark, rows, [Step(F.lit(True), 2, 6)], related=lambda first, row: first["kind"] == row["kind"]) == [("k", 1, "aaa")]
    with pytest.raises(ValueError, match="strategy"):
        found(spark, rows, steps, skip="other")


def test_matches_do_not_overlap_across_blocks(spark):
    rng = random.Random(5)
    rows = {str(k): "".join(rng.choice("aaaab") for _ in range(rng.choice([1, 7, 60]))) for k in range(30)} | {"same": "a" * 50}
    wanted = []
    for key, kinds in rows.items():
        at = 0
        while at < len(kinds):
            run = len(kinds[at:at + 3]) - len(kinds[at:at + 3].lstrip("a"))
            if run >= 2:
                wanted.append((key, at + 1, kinds[at:at + run]))
            at += run if run >= 2 else 1
    for block in (3, 8, 4096):
        assert found(spark, rows, [Step(kind("a"), 2, 3)], block=block) == sorted(wanted)
