"""Event-time arithmetic on epoch milliseconds.

Windows are computed with integer arithmetic on ``bigint`` milliseconds, so
they are aligned to the epoch and independent of the session time zone; the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """A ``timestamp`` column as epoch milliseconds."""
    return F.unix_millis(col_of(ts))


def window_start(ts_ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window ``[start, start + size)`` holding ``ts_ms``."""
    t = col_of(ts_ms)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def hop_starts(ts_ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window that holds ``ts_ms``.

    Windows start at multiples of ``slide_ms`` and hold ``start <= ts < start + size``;
    a row lies in ``ceil(size / slide)`` windows (fewer when ``size`` is not a multiple).
    """
    t = col_of(ts_ms)
    last = window_start(t, slide_ms)
    first = last - F.lit(((size_ms - 1) // slide_ms) * slide_ms)
    starts = F.sequence(first, last, F.lit(slide_ms).cast("long"))
    return F.filter(starts, lambda s: s + F.lit(size_ms) > t)


def truncate_to_second(ts: str | Column) -> Column:
    ms = epoch_ms(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(1000)))


def java_event_time_text(ts_ms: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, then ``.`` and the millisecond fraction
    with trailing zeros removed, keeping at least one digit (``.5``, ``.0``, ``.12``)."""
    t = col_of(ts_ms)
    base = F.date_format(F.timestamp_millis(t - F.pmod(t, F.lit(1000))), "yyyy-MM-dd HH:mm:ss")
    frac = F.lpad(F.pmod(t, F.lit(1000)).cast("string"), 3, "0")
    trimmed = F.regexp_replace(frac, "0+$", "")
    return F.concat(base, F.lit("."), F.when(trimmed == "", F.lit("0")).otherwise(trimmed))


def truncating_div(numerator_sql: str, denominator_sql: str) -> Column:
    """Integer quotient rounded toward zero, exact beyond ``bigint``; null when
    the denominator is 0 or null. Arguments are SQL expressions."""
    return F.expr(
        f"cast(cast(({numerator_sql}) as decimal(38,0)) div "
        f"nullif(cast(({denominator_sql}) as decimal(38,0)), 0) as bigint)"
    )
