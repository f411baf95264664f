"""Late data: the watermark each row meets on arrival, and windows with allowed lateness.

The watermark a row meets is the largest event time among rows that arrived
before it, minus the tolerated disorder. Over a whole stream that is a global
running maximum along arrival order, computed with the bucketed prefix scan so
no single task holds the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import window_start
from eventflow.operators.sequence import SEQ_BUCKET_WIDTH, order_bucket, prefix_scan
from eventflow.sources.tables import read_table


def max_earlier_event_time(rows: DataFrame, seq: str = "arrival_seq", ts: str = "ts", name: str = "_m") -> DataFrame:
    """Largest ``ts`` among rows with a smaller ``seq`` (null for the first)."""
    return prefix_scan(rows, [], [seq], order_bucket(seq, SEQ_BUCKET_WIDTH), [(name, "max", F.col(ts))], frame="smaller")


def lateness_audit(spark, base_dir: str, delay_ms: int = 300) -> DataFrame:
    clicks = read_table(spark, base_dir, "click_events").select("click_id", "arrival_seq", "ts")
    scanned = max_earlier_event_time(clicks)
    wm = F.col("_m") - delay_ms - 1
    return scanned.select(
        "click_id", "arrival_seq", "ts", wm.alias("watermark_ms"),
        F.coalesce(F.col("ts") <= wm, F.lit(False)).alias("is_late"),
    )


LATENESS_AUDIT_SQL = """
WITH m AS (SELECT arrival_seq, max(ts) AS mx FROM click_events GROUP BY 1),
r AS (SELECT arrival_seq, max(mx) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM m)
SELECT c.click_id, c.arrival_seq, c.ts, r.prev - 301 AS watermark_ms, coalesce(c.ts <= r.prev - 301, false) AS is_late
FROM click_events c JOIN r USING (arrival_seq)
"""


def classify_lateness(
    rows: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, ts: str = "ts", seq: str = "arrival_seq"
) -> DataFrame:
    """Adds ``window_start``, ``window_end``, ``watermark_ms`` and ``lateness``:
    ``on_time``, ``late`` (accepted within the allowed lateness) or ``too_late``."""
    scanned = max_earlier_event_time(rows, seq, ts)
    m = F.col("_m") - delay_ms
    start = window_start(ts, size_ms)
    end = start + size_ms
    cls = (
        F.when(m.isNull() | (m < end), F.lit("on_time"))
        .when(m < end + lateness_ms, F.lit("late"))
        .otherwise(F.lit("too_late"))
    )
    return scanned.select(
        *rows.columns, start.alias("window_start"), end.alias("window_end"), m.alias("watermark_ms"), cls.alias("lateness")
    )


def late_side_output(spark, base_dir: str) -> DataFrame:
    clicks = read_table(spark, base_dir, "click_events").select("click_id", "user", "url", "ts", "arrival_seq")
    classified = classify_lateness(clicks, 10_000, 2_000, 60_000)
    return classified.where(F.col("lateness") == "too_late").select(
        "click_id", "user", "url", "ts", "arrival_seq", "window_end", "watermark_ms"
    )


LATE_SIDE_OUTPUT_SQL = """
WITH m AS (SELECT arrival_seq, max(ts) AS mx FROM click_events GROUP BY 1),
r AS (SELECT arrival_seq, max(mx) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM m),
c AS (SELECT c.*, c.ts - c.ts % 10000 + 10000 AS window_end, r.wm AS watermark_ms FROM click_events c JOIN r USING (arrival_seq))
SELECT click_id, "user", url, ts, arrival_seq, window_end, watermark_ms FROM c WHERE watermark_ms >= window_end + 60000
"""


def late_window_uv(spark, base_dir: str) -> DataFrame:
    clicks = read_table(spark, base_dir, "click_events").select("user", "ts", "arrival_seq")
    classified = classify_lateness(clicks, 10_000, 2_000, 60_000).where(F.col("lateness") != "too_late")
    per_user = classified.groupBy("window_start", "user").agg(F.count_if(F.col("lateness") == "late").alias("_late"))
    return per_user.groupBy("window_start").agg(F.count("user").alias("uv"), F.sum("_late").alias("late_rows")).select(
        "window_start", (F.col("window_start") + 10_000).alias("window_end"), "uv", "late_rows"
    )


LATE_WINDOW_UV_SQL = """
WITH m AS (SELECT arrival_seq, max(ts) AS mx FROM click_events GROUP BY 1),
r AS (SELECT arrival_seq, max(mx) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM m),
c AS (SELECT c."user", c.ts - c.ts % 10000 AS window_start, c.ts - c.ts % 10000 + 10000 AS window_end, r.wm
      FROM click_events c JOIN r USING (arrival_seq)),
a AS (SELECT *, wm IS NOT NULL AND wm >= window_end AS is_late FROM c WHERE wm IS NULL OR wm < window_end + 60000)
SELECT window_start, window_end, count(DISTINCT "user") AS uv, count(*) FILTER (WHERE is_late) AS late_rows
FROM a GROUP BY 1, 2
"""
