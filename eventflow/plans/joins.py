"""Joins between clicks, app actions, orders, payments and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import epoch_ms
from eventflow.operators.joins import interval_join, window_cogroup, window_join
from eventflow.sources.tables import read_table


def _clicks(spark, base_dir):
    return read_table(spark, base_dir, "click_events")


def _actions(spark, base_dir):
    return read_table(spark, base_dir, "user_actions")


def click_action_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = _clicks(spark, base_dir).select("user", F.col("arrival_seq").alias("click_seq"), F.col("ts").alias("click_ts"))
    actions = _actions(spark, base_dir).select("user_id", "action", F.col("ts").alias("action_ts"))
    pairs = window_join(clicks, actions, "user", "user_id", "click_ts", "action_ts", 5_000)
    return pairs.select("user", "window_start", "click_seq", "click_ts", "action", "action_ts")


CLICK_ACTION_WINDOW_JOIN_SQL = """
SELECT c."user", c.ts - c.ts % 5000 AS window_start, c.arrival_seq AS click_seq, c.ts AS click_ts, a.action, a.ts AS action_ts
FROM click_events c JOIN user_actions a ON c."user" = a.user_id AND c.ts - c.ts % 5000 = a.ts - a.ts % 5000
"""


def click_action_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts")
    actions = _actions(spark, base_dir).where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("user"), "ts")
    return window_cogroup(clicks, actions, "user", "ts", "ts", 5_000, "click_ts", "action_ts")


CLICK_ACTION_COGROUP_SQL = """
WITH t AS (SELECT "user" AS u, ts, true AS l FROM click_events WHERE "user" IS NOT NULL
           UNION ALL SELECT user_id, ts, false FROM user_actions WHERE user_id IS NOT NULL)
SELECT u AS "user", ts - ts % 5000 AS window_start,
       coalesce(list(ts ORDER BY ts) FILTER (WHERE l), []) AS click_ts,
       coalesce(list(ts ORDER BY ts) FILTER (WHERE NOT l), []) AS action_ts
FROM t GROUP BY 1, 2
"""


def click_action_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = _clicks(spark, base_dir).select("user", F.col("arrival_seq").alias("click_seq"), F.col("ts").alias("click_ts"))
    actions = _actions(spark, base_dir).select(
        "user_id", "action", F.col("ts").alias("action_ts"), F.col("arrival_seq").alias("action_seq")
    )
    pairs = interval_join(clicks, actions, ["user"], ["user_id"], "click_ts", "action_ts", -5_000, 10_000)
    return pairs.select("user", "click_seq", "click_ts", "action", "action_ts", "action_seq")


CLICK_ACTION_INTERVAL_JOIN_SQL = """
SELECT c."user", c.arrival_seq AS click_seq, c.ts AS click_ts, a.action, a.ts AS action_ts, a.arrival_seq AS action_seq
FROM click_events c JOIN user_actions a ON c."user" = a.user_id AND a.ts BETWEEN c.ts - 5000 AND c.ts + 10000
"""


def payment_interval_left_join(spark: SparkSession, base_dir: str, bound_ms: int = 600_000) -> DataFrame:
    app = read_table(spark, base_dir, "app_payments").select(F.col("order_id"), F.col("ts").alias("app_ts"))
    prov = read_table(spark, base_dir, "provider_payments").select(
        F.col("order_id").alias("p_order"), F.col("source").alias("provider_source"),
        F.col("status").alias("provider_status"), F.col("ts").alias("provider_ts"),
    )
    joined = interval_join(app, prov, ["order_id"], ["p_order"], "app_ts", "provider_ts", -bound_ms, bound_ms, how="left")
    return joined.select("order_id", "app_ts", "provider_source", "provider_status", "provider_ts")


PAYMENT_INTERVAL_LEFT_JOIN_SQL = """
SELECT a.order_id, a.ts AS app_ts, p.source AS provider_source, p.status AS provider_status, p.ts AS provider_ts
FROM app_payments a LEFT JOIN provider_payments p
  ON a.order_id = p.order_id AND p.ts - 600000 <= a.ts AND a.ts <= p.ts + 600000
"""


def order_payment_history_join(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = read_table(spark, base_dir, "order_events").select("order_id", "event_type", F.col("ts").alias("order_ts"))
    pays = read_table(spark, base_dir, "provider_payments").select(
        F.col("order_id").alias("p_order"), "source", "status", F.col("ts").alias("pay_ts")
    )
    joined = orders.join(pays, F.col("order_id") == F.col("p_order"))
    return joined.select("order_id", "event_type", "order_ts", "source", "status", "pay_ts")


ORDER_PAYMENT_HISTORY_JOIN_SQL = """
SELECT o.order_id, o.event_type, o.ts AS order_ts, p.source, p.status, p.ts AS pay_ts
FROM order_events o JOIN provider_payments p ON o.order_id = p.order_id
"""


def order_payment_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    creates = read_table(spark, base_dir, "order_events").where(F.col("event_type") == "create").select(
        F.col("order_id").alias("c_order"), F.col("ts").alias("create_ts"), "user_id"
    )
    pays = read_table(spark, base_dir, "provider_payments").select(
        F.col("order_id").alias("p_order"), F.col("ts").alias("pay_ts"), "status"
    )
    joined = creates.join(pays, F.col("c_order") == F.col("p_order"), "full")
    return joined.select(
        F.coalesce("c_order", "p_order").alias("order_id"), "create_ts", "user_id", "pay_ts", "status"
    )


ORDER_PAYMENT_FULL_JOIN_SQL = """
SELECT coalesce(c.order_id, p.order_id) AS order_id, c.ts AS create_ts, c.user_id, p.ts AS pay_ts, p.status
FROM (SELECT * FROM order_events WHERE event_type = 'create') c FULL JOIN provider_payments p ON c.order_id = p.order_id
"""


def account_versions(changes: DataFrame) -> DataFrame:
    """Account row versions with validity ``[valid_from, valid_to)`` from the change feed:
    an image (``after`` of r/c/u) is valid from its ``ts_ms`` until the account's next
    change in log order; a delete ends it. Repeated deliveries are counted once."""
    from eventflow.plans.cdc import decode_changes

    from pyspark.sql import Window

    decoded = decode_changes(changes)
    w = Window.partitionBy("account_id").orderBy("pos")
    ranged = decoded.withColumn("valid_to", F.lead("ts_ms").over(w))
    return ranged.where(F.col("op") != "d").select(
        "account_id", "name", "age", "total_balance", F.col("ts_ms").alias("valid_from"), "valid_to"
    )


def _click_accounts(spark: SparkSession, base_dir: str, at: F.Column) -> DataFrame:
    clicks = _clicks(spark, base_dir).select("click_id", "arrival_seq", "user", at.alias("_at"))
    versions = account_versions(read_table(spark, base_dir, "account_changes"))
    cond = (
        (F.col("user") == F.col("name")) & (F.col("valid_from") <= F.col("_at"))
        & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    )
    joined = clicks.join(versions, cond, "left")
    return joined.select("click_id", "arrival_seq", "user", "account_id", "age", "total_balance")


def click_account_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each view with the account rows current when it was processed (its arrival time)."""
    return _click_accounts(spark, base_dir, epoch_ms("ingest_time"))


def click_account_temporal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each view with the account versions valid at its event time (as-of join)."""
    return _click_accounts(spark, base_dir, F.col("ts"))


_VERSIONS_CTE = """
WITH d AS (SELECT DISTINCT pos, op, ts_ms, before, after FROM account_changes),
e AS (SELECT pos, op, ts_ms, CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT) AS account_id,
             json_extract_string(after, '$.name') AS name, CAST(json_extract(after, '$.age') AS INTEGER) AS age,
             TRY_CAST(json_extract_string(after, '$.total_balance') AS DECIMAL(10,2)) AS total_balance FROM d),
v AS (SELECT *, lead(ts_ms) OVER (PARTITION BY account_id ORDER BY pos) AS valid_to FROM e)
"""

CLICK_ACCOUNT_TEMPORAL_SQL = _VERSIONS_CTE + """
SELECT c.click_id, c.arrival_seq, c."user", v.account_id, v.age, v.total_balance
FROM click_events c LEFT JOIN (SELECT * FROM v WHERE op <> 'd') v
  ON c."user" = v.name AND v.ts_ms <= c.ts AND (v.valid_to IS NULL OR c.ts < v.valid_to)
"""

CLICK_ACCOUNT_LOOKUP_SQL = _VERSIONS_CTE + """
SELECT c.click_id, c.arrival_seq, c."user", v.account_id, v.age, v.total_balance
FROM click_events c LEFT JOIN (SELECT * FROM v WHERE op <> 'd') v
  ON c."user" = v.name AND v.ts_ms <= epoch_ms(c.ingest_time) AND (v.valid_to IS NULL OR epoch_ms(c.ingest_time) < v.valid_to)
"""


def payment_feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    app = read_table(spark, base_dir, "app_payments").select(
        "order_id", F.lit("app").alias("side"), "source", F.lit(None).cast("string").alias("status"), "ts"
    )
    prov = read_table(spark, base_dir, "provider_payments").select(
        "order_id", F.lit("provider").alias("side"), "source", "status", "ts"
    )
    return app.unionByName(prov)


PAYMENT_FEED_UNION_SQL = """
SELECT order_id, 'app' AS side, source, CAST(NULL AS VARCHAR) AS status, ts FROM app_payments
UNION ALL SELECT order_id, 'provider', source, status, ts FROM provider_payments
"""
