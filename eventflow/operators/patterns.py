"""Event patterns over keyed sequences, as column expressions over positions.

A pattern step is a condition on a row; steps are matched over each key's rows
in ``(ts, arrival_seq)`` order (or arrival order). Strict contiguity is a look
ahead by position, "followed by" is a running minimum over later rows, and
negation compares the positions of the nearest rows of each kind. All use the
bucketed scans of ``eventflow.operators.sequence``, so a busy key is split
across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.sequence import (
    SEQ_BUCKET_WIDTH,
    TIME_BUCKET_MS,
    neighbour_frame,
    order_bucket,
    prefix_scan,
    runs,
    with_positions,
)


def event_order_positions(df: DataFrame, keys: Sequence[str], ts: str = "ts", seq: str = "arrival_seq") -> DataFrame:
    """``pos`` along each key's event-time order, ties by arrival."""
    return with_positions(df, keys, [ts, seq], order_bucket(ts, TIME_BUCKET_MS))


def strict_sequence(
    df: DataFrame, keys: Sequence[str], pos: str, steps: Sequence[Column], carry: Sequence[str]
) -> DataFrame:
    """Matches of ``len(steps)`` adjacent rows, the i-th satisfying ``steps[i]``.

    One row per match, at its first row, with ``<col>_<i>`` for each column of
    ``carry`` and step ``i`` (0-based). Matches may overlap.
    """
    n = len(steps)
    staged = df
    for i, cond in enumerate(steps):
        staged = staged.withColumn(f"_ok_{i}", F.coalesce(cond, F.lit(False)))
    laid, w = neighbour_frame(staged, keys, pos, after=n - 1)
    cols = [*keys, pos, "_own"]
    for i in range(n):
        cols.append((F.lead(f"_ok_{i}", i).over(w) if i else F.col(f"_ok_{i}")).alias(f"_m_{i}"))
        for c in carry:
            cols.append((F.lead(c, i).over(w) if i else F.col(c)).alias(f"{c}_{i}"))
    looked = laid.select(*cols)
    matched = F.col("_own")
    for i in range(n):
        matched = matched & F.coalesce(F.col(f"_m_{i}"), F.lit(False))
    return looked.where(matched).drop("_own", *[f"_m_{i}" for i in range(n)])


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], pos: str, is_member: Column, min_len: int
) -> DataFrame:
    """Maximal runs of adjacent member rows of length at least ``min_len`` (greedy
    repetition). Returns the member rows tagged with ``run_start``; group by it."""
    tagged = runs(df, keys, pos, is_member)
    return tagged.where(F.coalesce(is_member, F.lit(False)))


def first_following(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    is_target: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """For each row, ``value`` of the first later row (strictly after it in ``order``)
    that satisfies ``is_target``; null when there is none. ``value`` must be a struct
    whose first fields are the order columns."""
    desc = [F.col(c).desc() for c in order]
    return prefix_scan(
        df, keys, desc, -bucket, [(name, "min", F.when(is_target, value))], frame="before"
    )


@dataclass(frozen=True)
class Step:
    """A condition that ``at_least`` to ``at_most`` adjacent rows satisfy; with 0 the step is optional."""

    condition: Column
    at_least: int = 1
    at_most: int = 1


def _extended(lengths: Column, i: int, step: Step, related: Callable[[Column, Column], Column] | None) -> Column:
    """Lengths of the matches of steps up to the ``i``-th, from those of the steps before it."""
    def fitting(r: Column) -> Column:
        return r["_fits"][i] if related is None else r["_fits"][i] & F.coalesce(related(F.col("_row"), r["_row"]), F.lit(False))

    def longer(n: Column) -> Column:
        ends = F.sequence(n + step.at_least, n + step.at_most)
        return F.filter(ends, lambda m: (m <= F.size("_ahead")) & F.forall(F.slice("_ahead", n + 1, m - n), fitting))

    return F.array_distinct(F.flatten(F.transform(lengths, longer)))


def step_matches(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    steps: Sequence[Step],
    carry: Sequence[str],
    related: Callable[[Column, Column], Column] | None = None,
    stop: Column | None = None,
    skip: str = "past_last",
    block: int = 4096,
) -> DataFrame:
    """Matches of steps that repeat a number of times, over adjacent rows of each key.

    ``related(first, row)`` is a condition on a row and the first row of its match, as structs of the
    ``carry`` columns. No match holds a row that satisfies ``stop``. ``skip`` says which matches count:

    * ``none``: all, also several lengths from one row;
    * ``next``: the longest one from each row;
    * ``past_last``: the longest one from the first row that has any, then from the rows after its end.

    Returns the keys, ``start`` and ``end`` positions, and ``rows``, the matched rows' ``carry`` columns.
    ``pos`` must be dense and start at 1, and keys not null.
    """
    if skip not in ("none", "next", "past_last"):
        raise ValueError(f"unknown skip strategy {skip!r}")
    longest = sum(s.at_most for s in steps)
    going = F.lit(True) if stop is None else ~F.coalesce(stop, F.lit(False))
    fits = F.array(*[F.coalesce(s.condition, F.lit(False)) & going for s in steps])
    laid, w = neighbour_frame(df.select(*keys, pos, F.struct(*carry).alias("_row"), fits.alias("_fits")), keys, pos, after=longest - 1)
    ahead = laid.withColumn("_ahead", F.collect_list(F.struct("_row", "_fits")).over(w.rowsBetween(0, longest - 1))).where("_own")

    lengths = F.array(F.lit(0))
    for i, step in enumerate(steps):
        lengths = _extended(lengths, i, step, related)
    found = ahead.select(*keys, F.col(pos).alias("start"), "_ahead", lengths.alias("_lengths"))
    length = F.explode("_lengths") if skip == "none" else F.array_max("_lengths")
    found = found.withColumn("_n", length).where("_n > 0")
    matches = found.select(
        *keys, "start", (F.col("start") + F.col("_n") - 1).alias("end"), F.transform(F.slice("_ahead", 1, F.col("_n")), lambda r: r["_row"]).alias("rows")
    )
    return without_overlaps(matches, keys, longest, block) if skip == "past_last" else matches


def without_overlaps(matches: DataFrame, keys: Sequence[str], longest: int, block: int = 4096) -> DataFrame:
    """Of each key's matches, the first one, then the first that starts after its end, and so on.

    There is one match at most from each ``start``, of at most ``longest`` rows. Which matches are taken depends on
    all before them, so a busy key is split into blocks of positions: each block works out where it
    would leave off for every place at which it may be entered, and only these few numbers are followed
    from block to block.
    """
    if block < longest:
        raise ValueError("a match must not reach beyond the next block")
    keys = list(keys)
    rest = [c for c in matches.columns if c not in keys]
    blocks = (
        matches.withColumn("_blk", F.floor((F.col("start") - 1) / F.lit(block)).cast("long"))
        .groupBy(*keys, "_blk").agg(F.array_sort(F.collect_list(F.struct("start", *[c for c in rest if c != "start"]))).alias("_all"))
        .withColumn("_first", F.col("_blk") * block + 1)
    )

    def free_after(free: Column, m: Column) -> Column:
        return F.when(m["start"] >= free, m["end"] + 1).otherwise(free)

    left = F.transform(F.sequence(F.lit(0), F.lit(longest - 1)), lambda e: F.aggregate("_all", F.col("_first") + e, free_after))
    several = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    linked = blocks.select(*keys, "_blk", "_first", left.alias("_left")).withColumn("_several", several).where("_several").drop("_several")

    def follow(group: pd.DataFrame) -> pd.DataFrame:
        group, free, entered = group.sort_values("_blk"), 0, []
        for first, left in zip(group["_first"], group["_left"], strict=True):
            entered.append(max(free, first))
            free = left[entered[-1] - first]
        return group[[*keys, "_blk"]].assign(_entered=entered)

    schema = linked.select(*keys, "_blk", F.col("_first").alias("_entered")).schema
    entered = blocks.join(linked.groupBy(*keys).applyInPandas(follow, schema), [*keys, "_blk"], "left")
    start = F.struct(F.coalesce("_entered", "_first").alias("free"), F.filter("_all", lambda m: F.lit(False)).alias("taken"))

    def take(so_far: Column, m: Column) -> Column:
        taken = F.struct((m["end"] + 1).alias("free"), F.concat(so_far["taken"], F.array(m)).alias("taken"))
        return F.when(m["start"] >= so_far["free"], taken).otherwise(so_far)

    return entered.select(*keys, F.inline(F.aggregate("_all", start, take)["taken"])).select(*matches.columns)


__all__ = [
    "SEQ_BUCKET_WIDTH",
    "consecutive_runs",
    "event_order_positions",
    "first_following",
    "Step",
    "step_matches",
    "strict_sequence",
    "without_overlaps",
]
