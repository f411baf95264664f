"""Event-time windows on epoch milliseconds: tumbling, sliding, cumulative, sessions, rankings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import hop_starts, window_start
from eventflow.operators.sequence import CURRENT, UNBOUNDED


def tumble(df: DataFrame, ts: str, size_ms: int, name: str = "window_start") -> DataFrame:
    """Assign each row its epoch-aligned window ``[start, start + size)``."""
    return df.withColumn(name, window_start(ts, size_ms))


def hop(df: DataFrame, ts: str, size_ms: int, slide_ms: int, name: str = "window_start") -> DataFrame:
    """One copy of each row per sliding window that holds it."""
    return df.withColumn(name, F.explode(hop_starts(ts, size_ms, slide_ms)))


def distinct_per_group(
    df: DataFrame, group_cols: Sequence[str], distinct_col: str, name: str = "uv"
) -> DataFrame:
    """Exact distinct count per group in two aggregation phases.

    The first phase groups by ``(group, value)`` and collapses a hot value with
    a map-side partial aggregate before any shuffle; the second counts values.
    Nulls are not counted.
    """
    pairs = df.where(F.col(distinct_col).isNotNull()).select(*group_cols, distinct_col).distinct()
    return pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))


def top_n(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_name: str = "rnk",
) -> DataFrame:
    """The first ``n`` rows of each partition by ``order_cols`` (ties must be broken by
    the caller's ordering). Spark plans a per-partition group limit before the shuffle."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= n)


def cumulate(
    df: DataFrame,
    ts: str,
    step_ms: int,
    period_ms: int,
    sums: dict[str, Column] | None = None,
    distinct: dict[str, Column] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Period-to-date aggregates at every step (cumulative windows).

    For a period starting at ``d`` the step ends are ``d + step * k``. A row at
    ``ts`` counts toward every step end after it in its period. Output: one row
    per period and step from the step holding the period's first row to the
    period's end, with ``window_start = d`` and ``window_end``.

    Rows are aggregated per step first (never copied per step), the distinct
    values are counted at their first step only, and the running totals are a
    window over at most ``period / step`` rows per period.
    """
    sums = sums or {}
    distinct = distinct or {}
    t = F.col(ts)
    d = window_start(t, period_ms)
    staged = df.withColumn("_d", d).withColumn("_k", F.floor((t - d) / F.lit(step_ms)).cast("long") + 1)

    step_aggs = []
    for name, expr in sums.items():
        step_aggs += [F.sum(expr).alias(f"_s_{name}"), F.count(expr).alias(f"_n_{name}")]
    step_aggs.append(F.count(F.lit(1)).alias("_rows"))
    per_step = staged.groupBy("_d", "_k").agg(*step_aggs)

    n_steps = period_ms // step_ms
    grid = (
        per_step.groupBy("_d").agg(F.min("_k").alias("_k0"))
        .select("_d", F.explode(F.sequence(F.col("_k0"), F.lit(n_steps).cast("long"))).alias("_k"))
    )
    grid = grid.join(per_step, ["_d", "_k"], "left")
    for name, col in distinct.items():
        firsts = (
            staged.where(col.isNotNull()).groupBy("_d", col.alias("_v")).agg(F.min("_k").alias("_k"))
            .groupBy("_d", "_k").agg(F.count(F.lit(1)).alias(f"_u_{name}"))
        )
        grid = grid.join(firsts, ["_d", "_k"], "left")

    w = Window.partitionBy("_d").orderBy("_k").rowsBetween(UNBOUNDED, CURRENT)
    out = [F.col("_d").alias("window_start"), (F.col("_d") + F.col("_k") * step_ms).alias("window_end")]
    for name in sums:
        running = F.sum(F.coalesce(F.col(f"_s_{name}"), F.lit(0))).over(w)
        seen = F.sum(F.coalesce(F.col(f"_n_{name}"), F.lit(0))).over(w)
        out.append(F.when(seen > 0, running).alias(name))
    if count_name:
        out.append(F.sum(F.coalesce(F.col("_rows"), F.lit(0))).over(w).cast("long").alias(count_name))
    for name in distinct:
        out.append(F.sum(F.coalesce(F.col(f"_u_{name}"), F.lit(0))).over(w).cast("long").alias(name))
    return grid.select(*out)


SESSION_BUCKET_MS = 60_000


def merged_spans(spans: DataFrame, part: Sequence[str], gap_ms: int) -> DataFrame:
    """Sessions of each ``part`` from spans of activity that may overlap: ``part, _start, _end, cnt``.

    A session begins where a span starts more than ``gap_ms`` after all before it have ended. Its end and
    count follow from what the next session's first row has before it, so rows are sorted once and never
    grouped. ``_edge`` marks the first and the last session of each ``part``.
    """
    w = Window.partitionBy(*part).orderBy("_start")
    before, whole = w.rowsBetween(UNBOUNDED, -1), w.rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    begins = spans.select(
        *part, "_start",
        F.max("_end").over(before).alias("_reached"), F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("_counted"),
        F.max("_end").over(whole).alias("_last"), F.sum("cnt").over(whole).alias("_all"),
    ).where(F.col("_reached").isNull() | (F.col("_start") - F.col("_reached") > gap_ms))
    end, counted = F.lead("_reached").over(w), F.lead("_counted").over(w)
    return begins.select(
        *part, "_start", F.coalesce(end, "_last").alias("_end"), (F.coalesce(counted, "_all") - F.col("_counted")).alias("cnt"),
        (F.col("_reached").isNull() | end.isNull()).alias("_edge"),
    )


def joined_sessions(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Whole sessions from spans of activity within single buckets: ``keys, _bkt, _start, _end, cnt``.

    Only the first and the last session of a bucket can go on in another one; these few are
    joined up per key.
    """
    pieces = merged_spans(spans, [*keys, "_bkt"], gap_ms)
    joined = merged_spans(pieces.where("_edge"), keys, gap_ms)
    out = [*keys, F.col("_start").alias("session_start"), (F.col("_end") + gap_ms).alias("session_end"), "cnt"]
    return pieces.where("NOT _edge").select(*out).unionByName(joined.select(*out))


def session_spans(df: DataFrame, keys: Sequence[str], ts: str, bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """Each row as a span of activity in its bucket, as :func:`joined_sessions` takes them."""
    t = F.col(ts)
    return df.where(t.isNotNull()).select(
        *keys, F.floor(t / F.lit(bucket_ms)).alias("_bkt"), t.alias("_start"), t.alias("_end"), F.lit(1).cast("long").alias("cnt")
    )


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_ms: int, bucket_ms: int = SESSION_BUCKET_MS) -> DataFrame:
    """Rows grouped into sessions per key: consecutive rows (by ``ts``) at most ``gap_ms`` apart
    share a session. Returns ``keys, session_start, session_end (last ts + gap), cnt``.

    Sessions are first built inside buckets of ``bucket_ms``, so a key with endless activity is
    spread over many tasks.
    """
    return joined_sessions(session_spans(df, keys, ts, bucket_ms), keys, gap_ms)


def last_group_rows(table: pa.Table, group: Sequence[str]) -> int:
    """How many rows at the end of a sorted table belong to its last group."""
    same = pa.scalar(True)
    for name in group:
        column = table[name]
        last = column[-1]
        same = pc.and_(same, pc.equal(column, last).fill_null(False) if last.is_valid else column.is_null())
    return pc.sum(same).as_py()


def window_apply(
    df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``fn`` over the rows of each key and tumbling window, many groups in one call.

    ``fn`` gets an Arrow table of whole groups, in order of ``keys`` and ``window_start``, with the
    window's bounds in ``window_start`` and ``window_end``; it never gets a part of a group. A task
    holds one batch and one group at a time, and groups are bounded by the window's length.
    """
    group = [*keys, "window_start"]
    start = window_start(ts, size_ms)
    staged = df.withColumn("window_start", start).withColumn("window_end", start + size_ms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([*held, batch])
            whole = len(table) - last_group_rows(table, group)
            if whole:
                yield from fn(table.slice(0, whole)).to_batches()
            held = table.slice(whole).to_batches()
        if held:
            yield from fn(pa.Table.from_batches(held)).to_batches()

    return staged.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, schema)
