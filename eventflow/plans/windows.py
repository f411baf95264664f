"""Windowed clickstream metrics: counts, distinct users and rankings per event-time window."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms, truncate_to_second, truncating_div
from eventflow.operators.windows import cumulate, distinct_per_group, hop, top_n, tumble
from eventflow.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def ten_second_counts(views: DataFrame, key: str) -> DataFrame:
    """Views per key and 10 s window sliding by 5 s; counted per 5 s before they are copied into windows."""
    steps = tumble(views, "ts", 5_000, "step").groupBy("step", key).agg(F.count(F.lit(1)).alias("_n"))
    return hop(steps, "step", 10_000, 5_000).groupBy("window_start", key).agg(F.sum("_n").alias("cnt"))


# Top 2 URLs per 10 s window sliding by 5 s (the flagship ranking).
def sliding_url_topn(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    views = _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("url", "ts")
    counts = ten_second_counts(views, "url")
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select(
        "window_start", (F.col("window_start") + 10_000).alias("window_end"), "url", "cnt", "rnk"
    )


SLIDING_URL_TOPN_SQL = """
WITH w AS (
  SELECT url, ts - ts % 5000 - 5000 * h.i AS window_start
  FROM click_events, (VALUES (0), (1)) h(i) WHERE url IS NOT NULL),
c AS (SELECT window_start, url, count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rnk FROM c)
SELECT window_start, window_start + 10000 AS window_end, url, cnt, CAST(rnk AS INTEGER) AS rnk
FROM r WHERE rnk <= 2
"""


def sliding_user_topn_list(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    views = _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts")
    counts = ten_second_counts(views, "user")
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("user").asc()], n)
    return ranked.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "user", "cnt"))).alias("top_users")
    ).select("window_start", (F.col("window_start") + 10_000).alias("window_end"), "top_users")


SLIDING_USER_TOPN_LIST_SQL = """
WITH w AS (
  SELECT "user", ts - ts % 5000 - 5000 * h.i AS window_start
  FROM click_events, (VALUES (0), (1)) h(i) WHERE "user" IS NOT NULL),
c AS (SELECT window_start, "user", count(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, "user") AS INTEGER) AS rnk FROM c)
SELECT window_start, window_start + 10000 AS window_end,
       list({'rnk': rnk, 'user': "user", 'cnt': cnt} ORDER BY rnk) AS top_users
FROM r WHERE rnk <= 2 GROUP BY window_start
"""


def user_tumble_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    views = _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts")
    return (
        tumble(views, "ts", 10_000).groupBy("user", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
        .select("user", "window_start", (F.col("window_start") + 10_000).alias("window_end"), "cnt")
    )


USER_TUMBLE_COUNTS_SQL = """
SELECT "user", ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS cnt
FROM click_events WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def url_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    views = _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("url", "ts")
    return (
        tumble(views, "ts", 10_000).groupBy("url", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
        .select("url", "window_start", (F.col("window_start") + 10_000).alias("window_end"), "cnt")
    )


URL_WINDOW_COUNTS_SQL = """
SELECT url, ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS cnt
FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2, 3
"""


def user_hop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per user and hour, every 5 minutes; counted per 5 minutes before they are copied into hours."""
    views = _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts")
    steps = tumble(views, "ts", 300_000, "step").groupBy("user", "step").agg(F.count(F.lit(1)).alias("_n"))
    return (
        hop(steps, "step", HOUR_MS, 300_000).groupBy("user", "window_start").agg(F.sum("_n").alias("cnt"))
        .select("user", "window_start", (F.col("window_start") + HOUR_MS).alias("window_end"), "cnt")
    )


USER_HOP_COUNTS_SQL = """
SELECT "user", ts - ts % 300000 - 300000 * h.i AS window_start,
       ts - ts % 300000 - 300000 * h.i + 3600000 AS window_end, count(*) AS cnt
FROM click_events, range(12) h(i) WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def tumble_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    views = tumble(_clicks(spark, base_dir).select("user", "ts"), "ts", 10_000)
    return distinct_per_group(views, ["window_start"], "user").select(
        "window_start", (F.col("window_start") + 10_000).alias("window_end"), "uv"
    )


TUMBLE_UV_SQL = """
SELECT ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(DISTINCT "user") AS uv
FROM click_events WHERE "user" IS NOT NULL GROUP BY 1, 2
"""


def window_avg_ts(spark: SparkSession, base_dir: str) -> DataFrame:
    views = tumble(_clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts"), "ts", 10_000)
    agg = views.groupBy("user", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("ts").cast("decimal(38,0)")).alias("_sum")
    )
    return agg.select(
        "user", "window_start", (F.col("window_start") + 10_000).alias("window_end"), "cnt",
        truncating_div("_sum", "cnt").alias("avg_ts"),
    )


WINDOW_AVG_TS_SQL = """
SELECT "user", ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS cnt,
       CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts
FROM click_events WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""


def window_pv_per_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    views = tumble(_clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts"), "ts", 10_000)
    per_user = views.groupBy("window_start", "user").agg(F.count(F.lit(1)).alias("n"))
    agg = per_user.groupBy("window_start").agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return agg.select(
        "window_start", (F.col("window_start") + 10_000).alias("window_end"), "pv", "uv",
        truncating_div("pv", "uv").cast("double").alias("pv_per_uv"),
    )


WINDOW_PV_PER_UV_SQL = """
SELECT ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS pv,
       count(DISTINCT "user") AS uv, CAST(count(*) // count(DISTINCT "user") AS DOUBLE) AS pv_per_uv
FROM click_events WHERE "user" IS NOT NULL GROUP BY 1, 2
"""


# Table aggregate: the two largest per-user counts of each window, as (cnt, rank).
def window_top2_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    views = tumble(_clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts"), "ts", 10_000)
    counts = views.groupBy("window_start", "user").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(counts, ["window_start"], [F.col("cnt").desc()], 2)
    return ranked.select((F.col("window_start") + 10_000).alias("window_end"), "cnt", "rnk")


WINDOW_TOP2_COUNTS_SQL = """
WITH c AS (SELECT ts - ts % 10000 + 10000 AS window_end, "user", count(*) AS cnt
           FROM click_events WHERE "user" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT window_end, cnt, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC) AS INTEGER) AS rnk FROM c)
SELECT * FROM r WHERE rnk <= 2
"""


def window_collect(spark: SparkSession, base_dir: str) -> DataFrame:
    views = tumble(_clicks(spark, base_dir).select("arrival_seq", "user", "url", "ts"), "ts", 10_000)
    agg = views.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct("arrival_seq", "user", "url", "ts"))).alias("views")
    )
    return agg.select(
        "window_start", (F.col("window_start") + 10_000).alias("window_end"),
        F.size("views").cast("long").alias("cnt"), "views",
    )


WINDOW_COLLECT_SQL = """
SELECT ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS cnt,
       list({'arrival_seq': arrival_seq, 'user': "user", 'url': url, 'ts': ts}
            ORDER BY arrival_seq, "user" NULLS FIRST, url NULLS FIRST, ts) AS views
FROM click_events GROUP BY 1, 2
"""


def arrival_second_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    views = _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("url", "ingest_time")
    return views.groupBy("url", truncate_to_second("ingest_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


ARRIVAL_SECOND_URL_COUNTS_SQL = """
SELECT url, make_timestamp(epoch_ms(ingest_time) // 1000 * 1000000) AS window_start, count(*) AS cnt
FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2
"""


def local_day_pv_uv(spark: SparkSession, base_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    views = _clicks(spark, base_dir).select(
        "user", F.to_date(F.from_utc_timestamp(F.timestamp_millis("ts"), zone)).alias("day")
    )
    per_user = views.groupBy("day", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day").agg(F.sum("n").alias("pv"), F.count("user").alias("uv"))


LOCAL_DAY_PV_UV_SQL = """
SELECT CAST(timezone('Asia/Shanghai', to_timestamp(ts / 1000.0)) AS DATE) AS day,
       count(*) AS pv, count(DISTINCT "user") AS uv
FROM click_events GROUP BY 1
"""


def early_fire_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    views = tumble(_clicks(spark, base_dir).select("user", "ts"), "ts", DAY_MS, "day_start")
    per_user = views.groupBy("day_start", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day_start").agg(F.sum("n").alias("pv"), F.count("user").alias("uv"))


EARLY_FIRE_DAY_TOTALS_SQL = """
SELECT ts - ts % 86400000 AS day_start, count(*) AS pv, count(DISTINCT "user") AS uv
FROM click_events GROUP BY 1
"""


def daily_cumulative_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    views = _clicks(spark, base_dir).select("user", "ts")
    return cumulate(views, "ts", MINUTE_MS, DAY_MS, distinct={"uv": F.col("user")}, count_name="pv").select(
        "window_start", "window_end", "pv", "uv"
    )


DAILY_CUMULATIVE_PV_UV_SQL = """
WITH r AS (SELECT ts - ts % 86400000 AS d, (ts % 86400000) // 60000 + 1 AS k, "user" FROM click_events),
days AS (SELECT d, min(k) AS k0 FROM r GROUP BY d),
steps AS (SELECT d, unnest(range(k0, 1441)) AS k FROM days),
pv AS (SELECT d, k, count(*) AS n FROM r GROUP BY 1, 2),
fu AS (SELECT d, min(k) AS k FROM r WHERE "user" IS NOT NULL GROUP BY d, "user"),
uv AS (SELECT d, k, count(*) AS n FROM fu GROUP BY 1, 2)
SELECT s.d AS window_start, s.d + s.k * 60000 AS window_end,
       CAST(sum(coalesce(pv.n, 0)) OVER w AS BIGINT) AS pv, CAST(sum(coalesce(uv.n, 0)) OVER w AS BIGINT) AS uv
FROM steps s LEFT JOIN pv USING (d, k) LEFT JOIN uv USING (d, k)
WINDOW w AS (PARTITION BY s.d ORDER BY s.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def dedup_hourly_url_pv_uv(spark: SparkSession, base_dir: str) -> DataFrame:
    from eventflow.plans.clicks import first_arrivals

    kept = first_arrivals(_clicks(spark, base_dir)).where(F.col("url").isNotNull())
    hourly = tumble(kept.select("url", "user", "ts"), "ts", HOUR_MS, "hour_start")
    per_user = hourly.groupBy("url", "hour_start", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("url", "hour_start").agg(F.sum("n").alias("pv"), F.count("user").alias("uv"))


DEDUP_HOURLY_URL_PV_UV_SQL = """
WITH kept AS (SELECT * FROM click_events QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY arrival_seq) = 1)
SELECT url, ts - ts % 3600000 AS hour_start, count(*) AS pv, count(DISTINCT "user") AS uv
FROM kept WHERE url IS NOT NULL GROUP BY 1, 2
"""


def checkpointed_hourly_url_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the streaming hourly URL count (see ``eventflow.streaming.jobs``)."""
    from eventflow.streaming.jobs import hourly_url_counts

    return hourly_url_counts(_clicks(spark, base_dir))


CHECKPOINTED_HOURLY_URL_COUNTS_SQL = """
SELECT url, ts - ts % 3600000 AS hour_start, count(*) AS cnt
FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2
"""


def user_session_counts(spark: SparkSession, base_dir: str, gap_ms: int = 1_000) -> DataFrame:
    from eventflow.operators.windows import sessions

    views = _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts")
    return sessions(views, ["user"], "ts", gap_ms)


USER_SESSION_COUNTS_SQL = """
WITH f AS (SELECT "user", ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) <= 1000 THEN 0 ELSE 1 END AS nw
           FROM click_events WHERE "user" IS NOT NULL),
s AS (SELECT "user", ts, sum(nw) OVER (PARTITION BY "user" ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT "user", min(ts) AS session_start, max(ts) + 1000 AS session_end, count(*) AS cnt FROM s GROUP BY "user", sid
"""


WINDOW_SUMMARY_SCHEMA = (
    "user string, window_start bigint, window_end bigint, n_views bigint, n_urls bigint, "
    "first_url string, last_url string, span_ms bigint"
)


def summarize_windows(rows: pa.Table) -> pa.Table:
    """Example window function: views, distinct URLs, first and last URL by arrival and
    the time span of each user's views in each window."""
    with_nulls = pc.ScalarAggregateOptions(skip_nulls=False)
    groups = rows.sort_by("arrival_seq").group_by(["user", "window_start", "window_end"], use_threads=False)
    found = groups.aggregate([
        ("ts", "count"), ("url", "count_distinct"), ("url", "first", with_nulls), ("url", "last", with_nulls),
        ("ts", "max"), ("ts", "min"),
    ])
    return pa.table({
        "user": found["user"], "window_start": found["window_start"], "window_end": found["window_end"],
        "n_views": found["ts_count"], "n_urls": found["url_count_distinct"],
        "first_url": found["url_first"], "last_url": found["url_last"],
        "span_ms": pc.subtract(found["ts_max"], found["ts_min"]),
    })


def window_apply(
    spark: SparkSession, base_dir: str, fn: Callable[[pa.Table], pa.Table] = summarize_windows, schema: str = WINDOW_SUMMARY_SCHEMA
) -> DataFrame:
    """A caller's function over each user's views in each 10 s window (default: a summary)."""
    from eventflow.operators.windows import window_apply as apply_per_window

    views = _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "url", "ts", "arrival_seq")
    return apply_per_window(views, ["user"], "ts", 10_000, fn, schema)


WINDOW_APPLY_SQL = """
SELECT "user", ts - ts % 10000 AS window_start, ts - ts % 10000 + 10000 AS window_end, count(*) AS n_views,
       count(DISTINCT url) AS n_urls, (list(url ORDER BY arrival_seq))[1] AS first_url,
       (list(url ORDER BY arrival_seq DESC))[1] AS last_url,
       max(ts) - min(ts) AS span_ms
FROM click_events WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""
