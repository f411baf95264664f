"""Reports that follow visitors and orders through several steps or logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import DAY_MS, MINUTE_MS
from eventflow.operators.patterns import event_order_positions
from eventflow.operators.sequence import SEQ_BUCKET_WIDTH, TIME_BUCKET_MS, order_bucket, prefix_scan
from eventflow.plans.clicks import dedup_first
from eventflow.plans.reports import latest_before
from eventflow.sources.tables import read_table


def transitions(views: DataFrame, gap_ms: int, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """How often, and by how many users, one page was viewed next after another, at most ``gap_ms`` later.

    ``views`` has ``user``, ``page`` (both never null), ``ts`` and ``arrival_seq``. The previous view is carried
    along each user's sequence, which is cut by time, so a busy user is spread over tasks.
    """
    view = F.struct("ts", "arrival_seq", "page")
    seen = prefix_scan(views, ["user"], ["ts", "arrival_seq"], order_bucket("ts", bucket_ms), [("_before", "max", view)], frame="before")
    steps = seen.where(F.col("ts") - F.col("_before.ts") <= gap_ms)
    by_user = steps.groupBy(F.col("_before.page").alias("from_page"), F.col("page").alias("to_page"), "user").agg(F.count(F.lit(1)).alias("n"))
    return by_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps from page to page within a visit, that is with at most half an hour between them; redelivered views count once."""
    views = dedup_first(spark, base_dir).where("user IS NOT NULL AND url IS NOT NULL")
    return transitions(views.select("user", "ts", "arrival_seq", F.substring_index("url", "?", 1).alias("page")), 30 * MINUTE_MS)


PAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM click_events QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY click_id)),
n AS (SELECT "user", ts, split_part(url, '?', 1) AS from_page, lead(split_part(url, '?', 1)) OVER w AS to_page, lead(ts) OVER w AS next_ts
      FROM d WHERE "user" IS NOT NULL AND url IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY ts, arrival_seq))
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT "user") AS users FROM n WHERE next_ts - ts <= 1800000 GROUP BY 1, 2
"""


def order_settlement_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order of any of three logs: when it was created, paid, cancelled and confirmed, and whether it is settled.

    The logs go into one aggregation, which reduces them before the shuffle; nothing is joined.
    """
    events = read_table(spark, base_dir, "order_events").select("order_id", F.col("event_type").alias("what"), "ts")
    app = read_table(spark, base_dir, "app_payments").select("order_id", F.lit("app").alias("what"), "ts")
    provider = read_table(spark, base_dir, "provider_payments").where("status = 'success'").select("order_id", F.lit("provider").alias("what"), "ts")
    # The log is part of the kind, so that no event type is taken for a payment.
    logs = events.withColumn("what", F.concat(F.lit("order "), "what")).unionByName(app).unionByName(provider).where(F.col("order_id").isNotNull())
    kinds = {"created_ts": "order create", "paid_ts": "order pay", "cancelled_ts": "order cancel", "app_ts": "app", "provider_ts": "provider"}
    ledger = logs.groupBy("order_id").agg(*[F.min(F.when(F.col("what") == kind, F.col("ts"))).alias(name) for name, kind in kinds.items()])
    signs = [F.col(c).isNotNull().cast("int") for c in ("paid_ts", "app_ts", "provider_ts")]
    present = signs[0] + signs[1] + signs[2]
    return ledger.withColumn("state", F.when(present == 3, "settled").when(present == 0, "unpaid").otherwise("unconfirmed"))


ORDER_SETTLEMENT_LEDGER_SQL = """
WITH e AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS created_ts, min(ts) FILTER (WHERE event_type = 'pay') AS paid_ts,
                  min(ts) FILTER (WHERE event_type = 'cancel') AS cancelled_ts FROM order_events WHERE order_id IS NOT NULL GROUP BY 1),
a AS (SELECT order_id, min(ts) AS app_ts FROM app_payments WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, min(ts) AS provider_ts FROM provider_payments WHERE order_id IS NOT NULL AND status = 'success' GROUP BY 1)
SELECT order_id, created_ts, paid_ts, cancelled_ts, app_ts, provider_ts,
       CASE WHEN paid_ts IS NOT NULL AND app_ts IS NOT NULL AND provider_ts IS NOT NULL THEN 'settled'
            WHEN coalesce(paid_ts, app_ts, provider_ts) IS NULL THEN 'unpaid' ELSE 'unconfirmed' END AS state
FROM e FULL JOIN a USING (order_id) FULL JOIN p USING (order_id)
"""


def suspicious_logins(logins: DataFrame, min_fails: int = 3) -> DataFrame:
    """Logins that succeeded right after at least ``min_fails`` failures, with the number of failures (``fails``).

    Rows that differ in ``arrival_seq`` alone are one attempt.
    """
    same = [c for c in logins.columns if c != "arrival_seq"]
    attempts = logins.where(F.col("user_id").isNotNull()).groupBy(*same).agg(F.min("arrival_seq").alias("arrival_seq"))
    placed = event_order_positions(attempts, ["user_id"])
    other = F.when(~F.coalesce(F.col("event_type") == "fail", F.lit(False)), F.col("pos"))
    scanned = prefix_scan(placed, ["user_id"], ["pos"], order_bucket("pos", SEQ_BUCKET_WIDTH), [("_other", "max", other)], frame="before")
    fails = F.col("pos") - 1 - F.coalesce("_other", F.lit(0))
    return scanned.withColumn("fails", fails).where((F.col("event_type") == "success") & (F.col("fails") >= min_fails)).drop("pos", "_other")


def payments_after_attack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments made within a day after a login that succeeded only after three or more failures."""
    logins = suspicious_logins(read_table(spark, base_dir, "login_events"))
    login = F.struct(F.col("ts").alias("login_ts"), "ip", "fails").alias("login")
    paid = read_table(spark, base_dir, "user_actions").where("action = 'pay' AND user_id IS NOT NULL").select("user_id", "ts").distinct()
    found = latest_before(paid, logins.select("user_id", "ts", "arrival_seq", login), "user_id", "ts", "arrival_seq", "login")
    return found.where(F.col("ts") - F.col("login.login_ts") <= DAY_MS).select("user_id", F.col("ts").alias("pay_ts"), "login.*")


PAYMENTS_AFTER_ATTACK_SQL = """
WITH a AS (SELECT user_id, ip, event_type, ts, min(arrival_seq) AS s FROM login_events WHERE user_id IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, s) AS k FROM a),
b AS (SELECT *, k - 1 - coalesce(max(CASE WHEN event_type IS DISTINCT FROM 'fail' THEN k END)
        OVER (PARTITION BY user_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fails FROM o),
p AS (SELECT DISTINCT user_id, ts FROM user_actions WHERE action = 'pay')
SELECT p.user_id, p.ts AS pay_ts, b.ts AS login_ts, b.ip, b.fails FROM p JOIN b USING (user_id)
WHERE b.event_type = 'success' AND b.fails >= 3 AND p.ts BETWEEN b.ts AND b.ts + 86400000
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.ts ORDER BY b.ts DESC, b.s DESC) = 1
"""
