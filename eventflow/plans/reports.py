"""Reports that carry a state forward in time: last page before a payment, balances at the end of days, progress of merged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.sequence import SEQ_BUCKET_WIDTH, TIME_BUCKET_MS, order_bucket, prefix_scan
from eventflow.plans.cdc import decode_changes
from eventflow.sources.tables import read_table


def latest_before(events: DataFrame, states: DataFrame, key: str, ts: str, order: str, value: str, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """``events`` with ``value`` of the latest row of ``states`` up to each event's time, null if there is none.

    Both have ``key`` (never null) and ``ts``; among states of one time the largest ``order`` wins.
    Both sides go into one sequence for each key, along which the last state is carried. The
    sequence is cut by time, so a key with many rows is spread over tasks, and no range is joined.
    """
    marked = events.withColumn("_event", F.lit(True)).unionByName(
        states.select(key, ts, F.struct(ts, order, value).alias("_state"), F.lit(False).alias("_event")), allowMissingColumns=True
    )
    carried = prefix_scan(marked, [key], [ts, "_event"], order_bucket(ts, bucket_ms), [("_last", "max", F.col("_state"))])
    return carried.where("_event").select(*events.columns, F.col(f"_last.{value}").alias(value))


def payment_page_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and paying users by the page that each payer had viewed last."""
    actions = read_table(spark, base_dir, "user_actions").where("action = 'pay'").select(F.col("user_id").alias("user"), "ts").distinct()
    views = read_table(spark, base_dir, "click_events").where("user IS NOT NULL AND url IS NOT NULL")
    views = views.select("user", "ts", "arrival_seq", F.substring_index("url", "?", 1).alias("page"))
    credited = latest_before(actions, views, "user", "ts", "arrival_seq", "page")
    by_user = credited.groupBy("page", "user").agg(F.count(F.lit(1)).alias("payments"))
    return by_user.groupBy("page").agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers"))


PAYMENT_PAGE_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT user_id, ts FROM user_actions WHERE action = 'pay'),
v AS (SELECT "user", ts, arrival_seq, split_part(url, '?', 1) AS page FROM click_events WHERE "user" IS NOT NULL AND url IS NOT NULL),
c AS (SELECT p.user_id, p.ts, v.page FROM p LEFT JOIN v ON v."user" = p.user_id AND v.ts <= p.ts
      QUALIFY row_number() OVER (PARTITION BY p.user_id, p.ts ORDER BY v.ts DESC NULLS LAST, v.arrival_seq DESC) = 1)
SELECT page, count(*) AS payments, count(DISTINCT user_id) AS payers FROM c GROUP BY page
"""


def daily_balances(changes: DataFrame) -> DataFrame:
    """Open accounts and their total balance at the end of each day, from decoded account changes.

    Each version of an account adds its balance on the day it comes to hold, and takes it back on
    the day of the next one. Sums over the days then need no row for an account on days without changes.
    """
    day = F.to_date(F.timestamp_millis("ts_ms"))
    known = changes.where(F.col("account_id").isNotNull()).withColumn("day", day)
    last = known.groupBy("account_id", "day").agg(F.max(F.struct("pos", (F.col("op") != "d").cast("long").alias("open"), "total_balance")).alias("v"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    earlier = F.max("v.pos").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    versions = last.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (F.col("v.pos") > F.col("_earlier")))
    balance = lambda v: F.when(v["open"] == 1, F.coalesce(v["total_balance"], F.lit(0))).otherwise(0).cast("decimal(20,2)")
    before = F.lag("v").over(by_day)
    moved = versions.select("day", F.col("v").alias("_new"), before.alias("_old")).select(
        "day", (F.col("_new.open") - F.coalesce("_old.open", F.lit(0))).alias("accounts"),
        (balance(F.col("_new")) - F.when(F.col("_old").isNull(), 0).otherwise(balance(F.col("_old")))).alias("total_balance"),
    )
    daily = moved.groupBy("day").agg(F.sum("accounts").alias("accounts"), F.sum("total_balance").alias("total_balance"))
    days = known.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far)
    return days.join(daily, "day", "left").select("day", total("accounts").alias("accounts"), total("total_balance").cast("decimal(20,2)").alias("total_balance"))


def account_daily_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open accounts and their total balance at the end of every day."""
    return daily_balances(decode_changes(read_table(spark, base_dir, "account_changes")))


ACCOUNT_DAILY_BALANCES_SQL = """
WITH d AS (SELECT DISTINCT pos, op, ts_ms, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM account_changes),
e AS (SELECT pos, op, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, CAST(json_extract(img, '$.id') AS BIGINT) AS id,
             TRY_CAST(json_extract_string(img, '$.total_balance') AS DECIMAL(10,2)) AS balance FROM d),
k AS (SELECT * FROM e WHERE id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k),
s AS (SELECT days.day, k.op, k.balance FROM days JOIN k ON k.day <= days.day
      QUALIFY row_number() OVER (PARTITION BY days.day, k.id ORDER BY k.pos DESC) = 1)
SELECT day, count(*) FILTER (WHERE op <> 'd') AS accounts, CAST(coalesce(sum(balance) FILTER (WHERE op <> 'd'), 0) AS DECIMAL(20,2)) AS total_balance
FROM s GROUP BY day
"""

#: Disorder that each feed of the merged log may have, in milliseconds.
FEED_DELAYS = {"order": 2_000, "payment": 5_000}


def feed_lateness(log: DataFrame, delays: dict[str, int], source: str, order: str, ts: str = "ts", bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Rows of the feeds in ``delays`` with the watermark they meet, the feed that holds it back, and whether they are late.

    A feed has come as far as its latest earlier row less its delay and 1 ms; the watermark is the
    least of all feeds, and null until each has a row. Of equal feeds the first named holds it back.
    """
    own = lambda feed: F.when(F.col(source) == feed, F.col(ts))
    scans = [(f"_at_{k}", "max", own(feed)) for k, feed in enumerate(delays)]
    scanned = prefix_scan(log.where(F.col(source).isin(*delays)), [], [order], order_bucket(order, bucket_width), scans, frame="before")
    progress = F.array(*[F.struct((F.col(f"_at_{k}") - delay - 1).alias("at"), F.lit(k).alias("rank"), F.lit(feed).alias("feed"))
                         for k, (feed, delay) in enumerate(delays.items())])
    slowest = F.when(F.forall(progress, lambda p: p["at"].isNotNull()), F.array_min(progress))
    rows = scanned.withColumn("_slowest", slowest)
    late = F.coalesce(F.col(ts) <= F.col("_slowest.at"), F.lit(False))
    return rows.select(*log.columns, F.col("_slowest.at").alias("watermark_ms"), F.col("_slowest.feed").alias("held_by"), late.alias("is_late"))


def merged_feed_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far event time has come at each row of the order and payment log, and which rows are late."""
    return feed_lateness(read_table(spark, base_dir, "order_payment_log").select("log_pos", "side", "ts"), FEED_DELAYS, "side", "log_pos")


MERGED_FEED_LATENESS_SQL = """
WITH w AS (SELECT log_pos, side, ts, max(CASE WHEN side = 'order' THEN ts END) OVER b - 2001 AS o, max(CASE WHEN side = 'payment' THEN ts END) OVER b - 5001 AS p
           FROM order_payment_log WHERE side IN ('order', 'payment') WINDOW b AS (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT *, CASE WHEN o IS NOT NULL AND p IS NOT NULL THEN least(o, p) END AS watermark_ms FROM w)
SELECT log_pos, side, ts, watermark_ms, CASE WHEN watermark_ms IS NULL THEN NULL WHEN o <= p THEN 'order' ELSE 'payment' END AS held_by,
       coalesce(ts <= watermark_ms, false) AS is_late FROM m
"""
