"""Stream-style joins on DataFrames: window, cogroup, interval, as-of and rule joins.

Interval joins add a time bucket to the equality keys, so a key with many rows
is spread over many tasks and each task only compares rows that can match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import window_start


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
    how: str = "inner",
    bucket_ms: int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Column names of the two sides must be distinct. ``inner`` joins on
    ``(keys, time bucket)``: each left row is sent to the (at most two or three)
    buckets its range covers and each right row to its own bucket, so a pair is
    produced exactly once. ``left`` keeps unmatched left rows with nulls; it joins
    on the keys with the range as a join condition, which adaptive execution
    splits when a key is skewed.
    """
    in_range = (F.col(right_ts) >= F.col(left_ts) + lower_ms) & (F.col(right_ts) <= F.col(left_ts) + upper_ms)
    keys_equal = None
    for lk, rk in zip(left_keys, right_keys):
        cond = F.col(lk) == F.col(rk)
        keys_equal = cond if keys_equal is None else keys_equal & cond
    if how != "inner":
        return left.join(right, keys_equal & in_range, how)
    width = bucket_ms or max(1, upper_ms - lower_ms + 1)
    lo = F.floor((F.col(left_ts) + lower_ms) / F.lit(width)).cast("long")
    hi = F.floor((F.col(left_ts) + upper_ms) / F.lit(width)).cast("long")
    lb = left.withColumn("_lb", F.explode(F.sequence(lo, hi)))
    rb = right.withColumn("_rb", F.floor(F.col(right_ts) / F.lit(width)).cast("long"))
    return lb.join(rb, keys_equal & (F.col("_lb") == F.col("_rb")) & in_range, "inner").drop("_lb", "_rb")


def window_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ts: str, right_ts: str, size_ms: int
) -> DataFrame:
    """All pairs with equal keys in the same tumbling window; adds ``window_start``."""
    lw = left.withColumn("window_start", window_start(left_ts, size_ms))
    rw = right.withColumn("_rw", window_start(right_ts, size_ms))
    return lw.join(rw, (F.col(left_key) == F.col(right_key)) & (F.col("window_start") == F.col("_rw"))).drop("_rw")


def window_cogroup(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int,
    left_name: str, right_name: str,
) -> DataFrame:
    """Per key and tumbling window, the sorted lists of each side's times (either may be empty)."""
    tagged = left.select(F.col(key).alias("_k"), F.col(left_ts).alias("_t"), F.lit(True).alias("_left")).unionByName(
        right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_t"), F.lit(False).alias("_left"))
    )
    grouped = tagged.groupBy(F.col("_k").alias(key), window_start("_t", size_ms).alias("window_start")).agg(
        F.sort_array(F.collect_list(F.when(F.col("_left"), F.col("_t")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(~F.col("_left"), F.col("_t")))).alias(right_name),
    )
    return grouped
