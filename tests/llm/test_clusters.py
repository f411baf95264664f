"""Clusters of vectors against plain Python with every distance worked out."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from eventflow.llm.pivot_clusters import clustered, vector_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows: list[tuple], many: int, rounds: int, width: int) -> list[tuple]:
    """(vec_id, cluster, distance, centroid) by comparing every vector with every centroid."""
    kept = [(k, tuple(math.floor(1024 * x) for x in v)) for k, v, *_ in rows if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in start[:many]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [tuple(sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)) if k in groups else c for k, c in enumerate(centroids)]
    return [(k, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for k, v in kept]


def order(row: tuple) -> tuple:
    return row[0] is not None, row[0] or 0, *row[1:]


@pytest.mark.parametrize("many", [3, 8])
def test_same_clusters_as_all_distances(spark, many):
    rng = random.Random(many)
    middle = [[rng.uniform(-2, 2) for _ in range(5)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, 0.5) for x in rng.choice(middle)], "clash") for k in range(300)]
    rows += [(k, [0.25] * 5, None) for k in range(300, 340)] + rows[:5] + [(None, [1.0] * 5, "")]
    odd = [None, [], [1.0] * 4, [1.0] * 6, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [1.0, 1.0, math.inf, 1.0, 1.0]]
    rows += [(1000 + k, v, "x") for k, v in enumerate(odd)]
    found = clustered(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=many, dimensions=5).collect()
    wanted = plain_clusters(rows, many, 10, 5)
    assert sorted(((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found), key=order) == sorted(wanted, key=order)
    assert {r.inertia for r in found} == {sum(r[2] for r in wanted)}
    for r in found:
        assert r.cluster_inertia == sum(w[2] for w in wanted if w[1] == r.cluster)


def test_no_vectors_and_huge_ones(spark):
    assert clustered(spark.createDataFrame([], SCHEMA)).count() == 0
    far = clustered(spark.createDataFrame([(1, [1e300, -1e300], ""), (2, [0.0, 0.0], "")], SCHEMA), clusters=1, rounds=0, dimensions=2)
    assert sorted(r.distance for r in far.collect()) == [0, 2 * (1 << 27) ** 2]


def test_embeddings_of_the_tables(spark, root):
    for folder in ("sf0.001", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
        wanted = plain_clusters(rows, 8, 10, 64)
        found = vector_clusters(spark, f"{root}/{folder}").collect()
        digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
        assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found), key=order) == sorted(((*w[:3], digest(w[3])) for w in wanted), key=order)
