"""Ordered per-key sequences that stay balanced when one key holds a large share of rows.

Running aggregates "in arrival order per user" are usually written as
``Window.partitionBy(user).orderBy(seq)``. That puts every row of a key in one
task, so a hot key (an anonymous ``guest`` user, a shared buyer id) serialises
the job. The operators here split each key's sequence into buckets of a
monotone function of the order (``seq div width``, ``ts div width``):

1. a window over ``(key, bucket)`` computes the running value inside each bucket;
2. per ``(key, bucket)`` totals come from the same, already partitioned, rows;
3. a small window over the totals gives each bucket the value carried in from
   the buckets before it;
4. the carry is joined back on ``(key, bucket)`` and combined.

Only step 1 shuffles the input; the totals table has one row per
``(key, bucket)``. Frames that look a fixed number of rows (or milliseconds)
back or ahead use *halo* copies: a row is also sent to the neighbouring
block(s) that need it, computed there, and dropped from its copies.

Key columns must be non-null; callers filter null keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import col_of

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow

# Rows of one order bucket: arrival positions per bucket, and event-time span per bucket.
SEQ_BUCKET_WIDTH = 1 << 20
TIME_BUCKET_MS = 3_600_000
POSITION_BLOCK = 1 << 16

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, carry: Column, within: Column) -> Column:
    if op == "sum":
        return F.when(carry.isNull(), within).when(within.isNull(), carry).otherwise(carry + within)
    if op == "max":
        return F.greatest(carry, within)
    return F.least(carry, within)


def order_bucket(order_value: str | Column, width: int) -> Column:
    """A monotone bucket id of an integral order column."""
    return F.floor(col_of(order_value) / F.lit(width)).cast("long")


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    aggs: Sequence[tuple[str, str, Column]],
    frame: str = "inclusive",
) -> DataFrame:
    """Running aggregates per key along ``order``.

    ``aggs`` holds ``(output name, op, expression)`` with op ``sum``, ``max`` or
    ``min`` (``max``/``min`` of a struct give arg-max/arg-min rows). ``bucket``
    must not decrease along ``order``. ``frame`` is ``inclusive`` (the row and
    all before it), ``ties`` (also the rows that tie with it on ``order``),
    ``before`` (rows strictly before it in ``order``) or ``smaller`` (rows whose
    first order column is strictly smaller; that column must be integral).
    """
    keys = list(keys)
    part = [*keys, "_bkt"]
    if frame == "inclusive":
        w = Window.partitionBy(*part).orderBy(*order).rowsBetween(UNBOUNDED, CURRENT)
    elif frame == "ties":
        w = Window.partitionBy(*part).orderBy(*order).rangeBetween(UNBOUNDED, CURRENT)
    elif frame == "before":
        w = Window.partitionBy(*part).orderBy(*order).rowsBetween(UNBOUNDED, -1)
    elif frame == "smaller":
        w = Window.partitionBy(*part).orderBy(order[0]).rangeBetween(UNBOUNDED, -1)
    else:
        raise ValueError(f"unknown frame {frame!r}")

    staged = df.withColumn("_bkt", bucket)
    for name, _, expr in aggs:
        staged = staged.withColumn(f"_x_{name}", expr)
    within = staged.select(
        "*", *[_AGG[op](F.col(f"_x_{name}")).over(w).alias(f"_w_{name}") for name, op, _ in aggs]
    )
    totals = within.groupBy(*part).agg(
        *[_AGG[op](F.col(f"_x_{name}")).alias(f"_t_{name}") for name, op, _ in aggs]
    )
    wc = (Window.partitionBy(*keys) if keys else Window).orderBy("_bkt").rowsBetween(UNBOUNDED, -1)
    carry = totals.select(
        *part, *[_AGG[op](F.col(f"_t_{name}")).over(wc).alias(f"_c_{name}") for name, op, _ in aggs]
    )
    joined = within.join(carry, on=part, how="left")
    out = joined.select(
        *[c for c in df.columns],
        *[_combine(op, F.col(f"_c_{name}"), F.col(f"_w_{name}")).alias(name) for name, op, _ in aggs],
    )
    return out


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "pos",
) -> DataFrame:
    """Dense 1-based position of each row within its key along ``order``.

    Rows that tie on ``order`` (identical repeats) take consecutive positions.
    """
    return prefix_scan(df, keys, order, bucket, [(name, "sum", F.lit(1).cast("long"))])


def neighbour_frame(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    before: int = 0,
    after: int = 0,
    block: int = POSITION_BLOCK,
) -> tuple[DataFrame, Window]:
    """Rows with dense positions ``pos`` laid out for frames up to ``before`` rows back
    and ``after`` rows ahead.

    Returns the frame rows and the window to use (partitioned by key and block,
    ordered by ``pos``). Compute ``lag``/``lead``/``rowsBetween`` over it, then keep
    rows where ``_own`` is true.
    """
    if block <= max(before, after):
        raise ValueError("block must be larger than the frame")
    p = F.col(pos)
    lo = F.floor((F.greatest(p - after, F.lit(1)) - 1) / F.lit(block)).cast("long")
    hi = F.floor((p + before - 1) / F.lit(block)).cast("long")
    own_blk = F.floor((p - 1) / F.lit(block)).cast("long")
    laid = df.withColumn("_blk", F.explode(F.sequence(lo, hi))).withColumn("_own", F.col("_blk") == own_blk)
    return laid, Window.partitionBy(*keys, "_blk").orderBy(pos)


def range_frame(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    range_ms: int,
    bucket_ms: int = TIME_BUCKET_MS,
) -> tuple[DataFrame, Window]:
    """Rows laid out for a frame covering ``[ts - range_ms, ts]``: a row is also copied
    to the later time buckets whose rows can see it. Returns the rows and a window
    partitioned by key and bucket, ordered by ``ts``; keep rows where ``_own`` is true.
    """
    t = F.col(ts)
    own_blk = F.floor(t / F.lit(bucket_ms)).cast("long")
    last = F.floor((t + F.lit(range_ms)) / F.lit(bucket_ms)).cast("long")
    laid = df.withColumn("_blk", F.explode(F.sequence(own_blk, last))).withColumn("_own", F.col("_blk") == own_blk)
    return laid, Window.partitionBy(*keys, "_blk").orderBy(ts)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    is_member: Column,
    bucket_width: int = SEQ_BUCKET_WIDTH,
    name: str = "run_start",
) -> DataFrame:
    """Start position of the maximal run of consecutive member rows holding each row.

    ``run_start`` is the position after the last non-member row at or before the
    row (1 when there is none); it is meaningful on member rows, where
    ``pos - run_start + 1`` is the length of the run so far.
    """
    breaks = F.when(~F.coalesce(is_member, F.lit(False)), F.col(pos)).otherwise(F.lit(0)).cast("long")
    scanned = prefix_scan(df, keys, [pos], order_bucket(pos, bucket_width), [("_last_break", "max", breaks)])
    return scanned.withColumn(name, F.col("_last_break") + 1).drop("_last_break")
