"""Login and order patterns: repeated failures, state machines, pay-after-create, timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import HOUR_MS, window_start
from eventflow.operators.patterns import (
    Step,
    consecutive_runs,
    event_order_positions,
    first_following,
    step_matches,
    strict_sequence,
)
from eventflow.operators.sequence import (
    SEQ_BUCKET_WIDTH,
    TIME_BUCKET_MS,
    neighbour_frame,
    order_bucket,
    prefix_scan,
    runs,
    with_positions,
)
from eventflow.sources.tables import read_table

PAY_TIMEOUT_MS = 900_000


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events")


def _is_fail() -> F.Column:
    return F.col("event_type") == "fail"


def login_fail_detect(spark: SparkSession, base_dir: str, times: int = 3) -> DataFrame:
    logins = event_order_positions(_logins(spark, base_dir).select("user_id", "event_type", "ts", "arrival_seq"), ["user_id"])
    fail = _is_fail()
    matches = strict_sequence(logins, ["user_id"], "pos", [fail] * times, ["ts", "arrival_seq"])
    return matches.select(
        "user_id", F.col("ts_0").alias("first_ts"), F.col("ts_1").alias("second_ts"), F.col("ts_2").alias("third_ts"),
        F.col("arrival_seq_0").alias("first_seq"),
    )


LOGIN_FAIL_DETECT_SQL = """
WITH o AS (SELECT user_id, ts, arrival_seq, coalesce(event_type = 'fail', false) AS f,
                  lead(coalesce(event_type = 'fail', false), 1) OVER w AS f1, lead(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
                  lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, arrival_seq))
SELECT user_id, ts AS first_ts, t1 AS second_ts, t2 AS third_ts, arrival_seq AS first_seq FROM o WHERE f AND f1 AND f2
"""


def login_fail_repeat(spark: SparkSession, base_dir: str, times: int = 3) -> DataFrame:
    logins = event_order_positions(_logins(spark, base_dir).select("user_id", "event_type", "ts", "arrival_seq"), ["user_id"])
    matches = strict_sequence(logins, ["user_id"], "pos", [_is_fail()] * times, ["ts"])
    return matches.select("user_id", F.array(*[F.col(f"ts_{i}") for i in range(times)]).alias("fail_ts"))


LOGIN_FAIL_REPEAT_SQL = """
WITH o AS (SELECT user_id, ts, coalesce(event_type = 'fail', false) AS f,
                  lead(coalesce(event_type = 'fail', false), 1) OVER w AS f1, lead(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
                  lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, arrival_seq))
SELECT user_id, [ts, t1, t2] AS fail_ts FROM o WHERE f AND f1 AND f2
"""


def login_fail_runs(spark: SparkSession, base_dir: str, min_len: int = 3) -> DataFrame:
    logins = event_order_positions(
        _logins(spark, base_dir).select("user_id", "ip", "event_type", "ts", "arrival_seq"), ["user_id"]
    )
    members = consecutive_runs(logins, ["user_id"], "pos", _is_fail(), min_len)
    per_run = members.groupBy("user_id", "run_start").agg(
        F.min(F.struct("pos", "ts")).alias("_first"), F.max(F.struct("pos", "ts")).alias("_last"),
        F.count(F.lit(1)).alias("run_len"), F.count_distinct("ip").alias("distinct_ips"),
    )
    return per_run.where(F.col("run_len") >= min_len).select(
        "user_id", F.col("_first.ts").alias("run_start_ts"), F.col("_last.ts").alias("run_end_ts"),
        "run_len", "distinct_ips",
    )


LOGIN_FAIL_RUNS_SQL = """
WITH o AS (SELECT user_id, ip, ts, coalesce(event_type = 'fail', false) AS f,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, arrival_seq) AS k FROM login_events),
g AS (SELECT *, max(CASE WHEN NOT f THEN k ELSE 0 END) OVER (PARTITION BY user_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM o)
SELECT user_id, arg_min(ts, k) AS run_start_ts, arg_max(ts, k) AS run_end_ts, count(*) AS run_len, count(DISTINCT ip) AS distinct_ips
FROM g WHERE f GROUP BY user_id, b HAVING count(*) >= 3
"""


def login_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """States Initial -> S1 -> S2 on ``fail``; a further ``fail`` in S2 alerts and stays;
    anything else resets. So a row alerts when it ends a run of three or more failures."""
    logins = _logins(spark, base_dir).select("user_id", "event_type", "ts", "arrival_seq")
    numbered = with_positions(logins, ["user_id"], ["arrival_seq"], order_bucket("arrival_seq", SEQ_BUCKET_WIDTH))
    laid, w = neighbour_frame(numbered.withColumn("_fail", F.coalesce(_is_fail(), F.lit(False))), ["user_id"], "pos", before=2)
    third = F.col("_fail") & F.lag("_fail", 1, False).over(w) & F.lag("_fail", 2, False).over(w)
    alerts = laid.withColumn("_alert", third).where("_own AND _alert")
    return alerts.select("user_id", "arrival_seq", "ts")


LOGIN_STATE_MACHINE_SQL = """
WITH o AS (SELECT user_id, ts, arrival_seq, coalesce(event_type = 'fail', false) AS f,
                  row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS k FROM login_events),
g AS (SELECT *, max(CASE WHEN NOT f THEN k ELSE 0 END) OVER (PARTITION BY user_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM o)
SELECT user_id, arrival_seq, ts FROM g WHERE f AND k - b >= 3
"""


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def create_outcomes(orders: DataFrame, timeout_ms: int = PAY_TIMEOUT_MS) -> DataFrame:
    """Each ``create`` row with its first later ``pay`` row (by ``(ts, arrival_seq)``) and
    ``paid_in_time``: that pay comes less than ``timeout_ms`` after the create."""
    scanned = first_following(
        orders, ["order_id"], ["ts", "arrival_seq"], order_bucket("ts", TIME_BUCKET_MS),
        F.col("event_type") == "pay", F.struct("ts", "arrival_seq"), "_next_pay",
    )
    creates = scanned.where(F.col("event_type") == "create")
    return creates.select(
        "order_id", "user_id", F.col("ts").alias("create_ts"), F.col("_next_pay.ts").alias("pay_ts"),
        F.coalesce(F.col("_next_pay.ts") - F.col("ts") < timeout_ms, F.lit(False)).alias("paid_in_time"),
    )


def order_pay_match(spark: SparkSession, base_dir: str) -> DataFrame:
    outcomes = create_outcomes(_orders(spark, base_dir).select("order_id", "user_id", "event_type", "ts", "arrival_seq"))
    return outcomes.where("paid_in_time").select("order_id", "user_id", "create_ts", "pay_ts")


_NEXT_PAY_CTE = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, arrival_seq) AS k FROM order_events),
c AS (SELECT c.order_id, c.user_id, c.ts AS create_ts, c.k,
             (SELECT p.ts FROM o p WHERE p.order_id = c.order_id AND p.k > c.k AND p.event_type = 'pay'
              ORDER BY p.k LIMIT 1) AS pay_ts
      FROM o c WHERE c.event_type = 'create')
"""

ORDER_PAY_MATCH_SQL = _NEXT_PAY_CTE + """
SELECT order_id, user_id, create_ts, pay_ts FROM c WHERE pay_ts - create_ts < 900000
"""


def order_timeout(spark: SparkSession, base_dir: str, timeout_ms: int = PAY_TIMEOUT_MS) -> DataFrame:
    outcomes = create_outcomes(_orders(spark, base_dir).select("order_id", "user_id", "event_type", "ts", "arrival_seq"))
    return outcomes.where(~F.col("paid_in_time")).select(
        "order_id", "user_id", "create_ts", (F.col("create_ts") + timeout_ms).alias("deadline")
    )


ORDER_TIMEOUT_SQL = _NEXT_PAY_CTE + """
SELECT order_id, user_id, create_ts, create_ts + 900000 AS deadline FROM c
WHERE pay_ts IS NULL OR pay_ts - create_ts >= 900000
"""


def order_funnel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    outcomes = create_outcomes(_orders(spark, base_dir).select("order_id", "user_id", "event_type", "ts", "arrival_seq"))
    return outcomes.groupBy(window_start("create_ts", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(F.col("paid_in_time"), F.lit(1))).alias("paid_in_time"),
        F.count(F.when(~F.col("paid_in_time"), F.lit(1))).alias("timed_out"),
    )


ORDER_FUNNEL_HOURLY_SQL = _NEXT_PAY_CTE + """
SELECT create_ts - create_ts % 3600000 AS hour_start, count(*) AS created,
       count(*) FILTER (WHERE pay_ts - create_ts < 900000) AS paid_in_time,
       count(*) FILTER (WHERE pay_ts IS NULL OR pay_ts - create_ts >= 900000) AS timed_out
FROM c GROUP BY 1
"""


def order_pay_any(spark: SparkSession, base_dir: str, timeout_ms: int = PAY_TIMEOUT_MS) -> DataFrame:
    """Every pay after a create of the same order within the timeout, as an interval self-join
    keyed by order and time bucket (a busy order is split by time)."""
    from eventflow.operators.joins import interval_join

    orders = _orders(spark, base_dir).select("order_id", "event_type", "ts", "arrival_seq")
    creates = orders.where(F.col("event_type") == "create").select(
        F.col("order_id").alias("c_order"), F.col("ts").alias("create_ts"), F.col("arrival_seq").alias("c_seq")
    )
    pays = orders.where(F.col("event_type") == "pay").select(
        F.col("order_id").alias("p_order"), F.col("ts").alias("pay_ts"), F.col("arrival_seq").alias("pay_seq")
    )
    pairs = interval_join(creates, pays, ["c_order"], ["p_order"], "create_ts", "pay_ts", 0, timeout_ms - 1)
    later = (F.col("pay_ts") > F.col("create_ts")) | (
        (F.col("pay_ts") == F.col("create_ts")) & (F.col("pay_seq") > F.col("c_seq"))
    )
    return pairs.where(later).select(F.col("c_order").alias("order_id"), "create_ts", "pay_ts", "pay_seq")


ORDER_PAY_ANY_SQL = """
SELECT c.order_id, c.ts AS create_ts, p.ts AS pay_ts, p.arrival_seq AS pay_seq
FROM order_events c JOIN order_events p ON c.order_id = p.order_id
WHERE c.event_type = 'create' AND p.event_type = 'pay' AND p.ts - c.ts < 900000
  AND (p.ts > c.ts OR (p.ts = c.ts AND p.arrival_seq > c.arrival_seq))
"""


def order_cancel_unpaid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ``cancel`` whose nearest earlier ``create`` is not followed by a ``pay`` before it."""
    orders = _orders(spark, base_dir).select("order_id", "event_type", "ts", "arrival_seq")
    place = F.struct("ts", "arrival_seq")
    scanned = prefix_scan(
        orders, ["order_id"], ["ts", "arrival_seq"], order_bucket("ts", TIME_BUCKET_MS),
        [(f"_{kind}", "max", F.when(F.col("event_type") == kind, place)) for kind in ("create", "pay")],
    )
    hits = scanned.where(
        (F.col("event_type") == "cancel") & F.col("_create").isNotNull()
        & (F.col("_pay").isNull() | (F.col("_pay") < F.col("_create")))
    )
    return hits.select("order_id", F.col("_create.ts").alias("create_ts"), F.col("ts").alias("cancel_ts"))


ORDER_CANCEL_UNPAID_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, arrival_seq) AS k FROM order_events),
x AS (SELECT order_id, ts, event_type,
             max(CASE WHEN event_type = 'create' THEN k END) OVER w AS ck,
             max(CASE WHEN event_type = 'pay' THEN k END) OVER w AS pk
      FROM o WINDOW w AS (PARTITION BY order_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT x.order_id, c.ts AS create_ts, x.ts AS cancel_ts
FROM x JOIN o c ON c.order_id = x.order_id AND c.k = x.ck
WHERE x.event_type = 'cancel' AND (x.pk IS NULL OR x.pk < x.ck)
"""


def sequence_options(spark: SparkSession, base_dir: str, min_len: int = 2) -> DataFrame:
    """Bursts of failed logins from one address, with the pattern options spelled out:

    * condition on earlier steps: every later failure comes from the first one's ``ip``;
    * stop condition: any row that is not exactly ``fail`` ends the match;
    * skip past the last event: matches are maximal and never overlap.

    Rows are taken per user in ``(ts, arrival_seq)`` order. One output row per match of
    at least ``min_len`` failures: ``user_id, ip, first_ts, last_ts, n_fails``.
    """
    from eventflow.operators.sequence import neighbour_frame

    logins = event_order_positions(
        _logins(spark, base_dir).select("user_id", "ip", "event_type", "ts", "arrival_seq"), ["user_id"]
    )
    laid, w = neighbour_frame(logins, ["user_id"], "pos", before=1)
    fail = F.coalesce(_is_fail(), F.lit(False))
    prev_fail = F.coalesce(F.lag(_is_fail()).over(w), F.lit(False))
    same_ip = F.lag("ip").over(w).eqNullSafe(F.col("ip"))
    flagged = laid.withColumn("_starts", fail & ~(prev_fail & same_ip)).withColumn("_fail", fail).where("_own")
    tagged = runs(flagged.drop("_own", "_blk"), ["user_id"], "pos", F.col("_fail") & ~F.col("_starts"))
    # A match starts at its first failure, so its id is the start row's position.
    members = tagged.where("_fail").withColumn("_match", F.when(F.col("_starts"), F.col("pos")).otherwise(F.col("run_start") - 1))
    per_match = members.groupBy("user_id", "_match").agg(
        F.min(F.struct("pos", "ts", "ip")).alias("_first"), F.max(F.struct("pos", "ts")).alias("_last"),
        F.count(F.lit(1)).alias("n_fails"),
    )
    return per_match.where(F.col("n_fails") >= min_len).select(
        "user_id", F.col("_first.ip").alias("ip"), F.col("_first.ts").alias("first_ts"),
        F.col("_last.ts").alias("last_ts"), "n_fails",
    )


SEQUENCE_OPTIONS_SQL = """
WITH o AS (SELECT user_id, ip, ts, coalesce(event_type = 'fail', false) AS f,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, arrival_seq) AS k FROM login_events),
s AS (SELECT *, f AND NOT (coalesce(lag(f) OVER w, false) AND lag(ip) OVER w IS NOT DISTINCT FROM ip) AS st
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY k)),
g AS (SELECT *, max(CASE WHEN st THEN k END) OVER (PARTITION BY user_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM s)
SELECT user_id, arg_min(ip, k) AS ip, min(ts) AS first_ts, arg_max(ts, k) AS last_ts, count(*) AS n_fails
FROM g WHERE f GROUP BY user_id, m HAVING count(*) >= 2
"""


def guessed_passwords(spark: SparkSession, base_dir: str, at_least: int = 2, at_most: int = 5) -> DataFrame:
    """Logins that succeed right after two to five failures from the same address, as a guessed password does.

    Rows are taken per user in ``(ts, arrival_seq)`` order; of more than five failures the last five count.
    """
    logins = _logins(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id", "ip", "event_type", "ts", "arrival_seq")
    found = step_matches(
        event_order_positions(logins, ["user_id"]), ["user_id"], "pos",
        [Step(_is_fail(), at_least, at_most), Step(F.col("event_type") == "success")], ["ip", "ts"],
        related=lambda first, row: first["ip"] == row["ip"],
    )
    rows = F.col("rows")
    return found.select(
        "user_id", rows[0]["ip"].alias("ip"), rows[0]["ts"].alias("first_fail_ts"), F.element_at(rows, -1)["ts"].alias("success_ts"),
        (F.size(rows) - 1).alias("n_fails"),
    )


GUESSED_PASSWORDS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, arrival_seq) AS k FROM login_events WHERE user_id IS NOT NULL),
b AS (SELECT s.user_id, s.ip, s.ts, s.k, coalesce((SELECT max(x.k) FROM o x WHERE x.user_id = s.user_id AND x.k < s.k
        AND (x.event_type IS DISTINCT FROM 'fail' OR x.ip IS DISTINCT FROM s.ip)), 0) AS broken
      FROM o s WHERE s.event_type = 'success' AND s.ip IS NOT NULL)
SELECT b.user_id, b.ip, f.ts AS first_fail_ts, b.ts AS success_ts, CAST(b.k - f.k AS INTEGER) AS n_fails
FROM b JOIN o f ON f.user_id = b.user_id AND f.k = greatest(b.broken + 1, b.k - 5) WHERE b.k - b.broken - 1 >= 2
"""
