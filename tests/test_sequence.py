"""The bucketed scans equal plain per-key windows, with buckets and blocks small enough
that every key's sequence is split many times (the path taken at scale)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators.sequence import neighbour_frame, order_bucket, prefix_scan, range_frame, with_positions


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        data.append((key, seq, rnd.randrange(0, 50_000), rnd.choice(["a", "b", None])))
        if rnd.random() < 0.05:  # an exact repeat, sharing the sequence number
            data.append(data[-1])
    return spark.createDataFrame(data, "k string, seq long, ts long, v string")


def collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_positions_and_running_max(rows):
    got = prefix_scan(
        rows, ["k"], ["seq"], order_bucket("seq", 37),
        [("n", "sum", F.lit(1).cast("long")), ("mx", "max", F.col("ts")), ("first", "min", F.struct("seq", "v"))],
    )
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("*", F.count(F.lit(1)).over(w).alias("n"), F.max("ts").over(w).alias("mx"),
                       F.min(F.struct("seq", "v")).over(w).alias("first"))
    assert collect(got, ["k", "seq", "n", "mx", "first"]) == collect(want, ["k", "seq", "n", "mx", "first"])


def test_strictly_smaller_global_max(rows):
    got = prefix_scan(rows, [], ["seq"], order_bucket("seq", 101), [("m", "max", F.col("ts"))], frame="smaller")
    w = Window.orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    want = rows.select("*", F.max("ts").over(w).alias("m"))
    assert collect(got, ["seq", "ts", "m"]) == collect(want, ["seq", "ts", "m"])


def test_later_rows_min_descending(rows):
    got = prefix_scan(rows, ["k"], [F.col("seq").desc()], -order_bucket("seq", 53),
                      [("nxt", "min", F.when(F.col("v") == "a", F.col("ts")))], frame="before")
    w = Window.partitionBy("k").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("*", F.min(F.when(F.col("v") == "a", F.col("ts"))).over(w).alias("nxt"))
    # Exact repeats share seq; compare only rows whose seq is unique.
    uniq = rows.groupBy("seq").count().where("count = 1").select("seq")
    assert collect(got.join(uniq, "seq"), ["k", "seq", "nxt"]) == collect(want.join(uniq, "seq"), ["k", "seq", "nxt"])


def test_neighbour_frame_lag_lead_and_rows(rows):
    pos = with_positions(rows, ["k"], ["seq"], order_bucket("seq", 41))
    laid, w = neighbour_frame(pos, ["k"], "pos", before=9, after=2, block=16)
    got = laid.select("k", "pos", "_own", F.lag("ts").over(w).alias("lg"), F.lead("ts", 2).over(w).alias("ld"),
                      F.sum("ts").over(w.rowsBetween(-9, 0)).alias("s")).where("_own")
    pw = Window.partitionBy("k").orderBy("pos")
    want = pos.select("k", "pos", F.lag("ts").over(pw).alias("lg"), F.lead("ts", 2).over(pw).alias("ld"),
                      F.sum("ts").over(pw.rowsBetween(-9, 0)).alias("s"))
    assert collect(got, ["k", "pos", "lg", "ld", "s"]) == collect(want, ["k", "pos", "lg", "ld", "s"])


def test_range_frame(rows):
    laid, w = range_frame(rows, ["k"], "ts", 3_000, bucket_ms=1_000)
    got = laid.select("k", "seq", "ts", "_own", F.count(F.lit(1)).over(w.rangeBetween(-3_000, 0)).alias("c")).where("_own")
    want = rows.select("k", "seq", "ts", F.count(F.lit(1)).over(
        Window.partitionBy("k").orderBy("ts").rangeBetween(-3_000, 0)).alias("c"))
    assert collect(got, ["k", "seq", "ts", "c"]) == collect(want, ["k", "seq", "ts", "c"])


def test_sessions_go_on_across_buckets(spark):
    from eventflow.operators.windows import sessions

    times = {"a": [0, 5, 10, 14, 25, 26, 40], "b": [9, 9, 10], "c": [-3, 2, 100]}
    rows = spark.createDataFrame([(u, t) for u, ts in times.items() for t in ts], "user string, ts long")
    expected = {("a", 0, 19, 4), ("a", 25, 31, 2), ("a", 40, 45, 1), ("b", 9, 15, 3), ("c", -3, 7, 2), ("c", 100, 105, 1)}
    for width in (1, 3, 10, 1000):
        got = [tuple(r) for r in sessions(rows, ["user"], "ts", 5, bucket_ms=width).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_weighted_average_in_sql(spark):
    from eventflow.plans.clicks import register_weighted_aggregate

    name = register_weighted_aggregate(spark)
    rows = "('a', 9007199254740993, 1), ('a', null, 5), ('b', 10, 1), ('b', 5, -1), ('c', -7, 1), ('c', -8, 1)"
    got = spark.sql(f"SELECT k, {name}(v, w) FROM VALUES {rows} AS t(k, v, w) GROUP BY k").collect()
    assert dict(map(tuple, got)) == {"a": 9007199254740993, "b": None, "c": -7}


def test_running_sum_with_ties(rows):
    got = prefix_scan(rows, ["k"], ["ts"], order_bucket("ts", 900), [("n", "sum", F.lit(1).cast("long"))], frame="ties")
    want = rows.select("*", F.count(F.lit(1)).over(Window.partitionBy("k").orderBy("ts")).alias("n"))
    assert collect(got, ["k", "seq", "ts", "n"]) == collect(want, ["k", "seq", "ts", "n"])


def test_sessions_are_sorted_but_not_grouped(spark):
    """A task holds its rows once, for the sort; groups would come on top of them."""
    from eventflow.operators.windows import sessions

    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", None)], "user string, ts long")
    found = sessions(rows, ["user"], "ts", 5)
    assert [tuple(r) for r in found.collect()] == [("a", 1, 8, 2)]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
