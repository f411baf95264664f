"""Small hand-made inputs with known answers (clicks, logins, orders, payments, sensor JSON)."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.functions.strings import java_string_hash
from eventflow.plans import clicks, joins, lateness, patterns, payments, rules, sensors, windows


@pytest.fixture()
def tables(spark):
    folder = tempfile.mkdtemp(prefix="eventflow-fixture-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    yield write
    shutil.rmtree(folder, ignore_errors=True)


CLICK_SCHEMA = "click_id long, user string, url string, ts long, arrival_seq long, ingest_time timestamp"
LOGIN_SCHEMA = "user_id string, ip string, event_type string, ts long, arrival_seq long"
ORDER_SCHEMA = "user_id string, order_id string, event_type string, ts long, arrival_seq long"
ACTION_SCHEMA = "user_id string, action string, ts long, arrival_seq long"


def _clicks(rows):
    """Click rows from (user, url, ts), in order of arrival."""
    t0 = dt.datetime(2025, 6, 1)
    return [(i, u, url, ts, i, t0 + dt.timedelta(seconds=i)) for i, (u, url, ts) in enumerate(rows)]


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_late_rows_count_until_their_window_is_dropped(spark, tables):
    views = [("ann", "/", 5_000), ("bo", "/", 12_500), ("cy", "/", 9_000), ("dee", "/", 80_000), ("eve", "/", 3_000)]
    base = tables("click_events", _clicks(views), CLICK_SCHEMA)
    assert rows_of(lateness.late_window_uv(spark, base), "window_start", "uv", "late_rows") == [(0, 2, 1), (10_000, 1, 0), (80_000, 1, 0)]
    assert rows_of(lateness.late_side_output(spark, base), "user", "watermark_ms") == [("eve", 78_000)]


def test_string_hash_and_utf16(spark):
    df = spark.createDataFrame([("Ab",), ("polygenelubricants",), ("",), ("a😀é",)], "s string")
    got = dict(rows_of(df.select("s", java_string_hash("s").alias("h")), "s", "h"))
    assert got["Ab"] == 65 * 31 + 98 and got["polygenelubricants"] == -(1 << 31) and got[""] == 0
    expected = 0
    for unit in (97, 0xD83D, 0xDE00, 0xE9):
        expected = (expected * 31 + unit) % (1 << 32)
    expected = expected - (1 << 32) if expected >= (1 << 31) else expected
    assert got["a😀é"] == expected


def test_failures_in_a_row_by_event_time(spark, tables):
    kim = [("FAIL", 40), ("fail", 30), ("fail", 10), ("fail", 10), ("fail", 60), ("fail", 20), ("fail", 50)]
    base = tables("login_events", [("kim", "::1", e, ts, i) for i, (e, ts) in enumerate(kim)], LOGIN_SCHEMA)
    assert rows_of(patterns.login_fail_detect(spark, base), "first_ts", "second_ts", "third_ts") == [(10, 10, 20), (10, 20, 30)]
    assert rows_of(patterns.login_fail_repeat(spark, base), "user_id", "fail_ts") == [("kim", [10, 10, 20]), ("kim", [10, 20, 30])]


def test_failures_in_a_row_by_arrival(spark, tables):
    kinds = ["fail", "fail", None, "fail", "fail", "fail", "fail", "success", "fail"]
    rows = [(u, "::1", e, 100 - i, 2 * i + (u == "lu")) for u in ("kim", "lu") for i, e in enumerate(kinds)]
    base = tables("login_events", rows, LOGIN_SCHEMA)
    assert rows_of(patterns.login_state_machine(spark, base), "user_id", "arrival_seq", "ts") == [
        ("kim", 10, 95), ("kim", 12, 94), ("lu", 11, 95), ("lu", 13, 94)]


def test_payment_a_quarter_of_an_hour_later_is_too_late(spark, tables):
    events = [("exact", "create", 0), ("exact", "pay", 900_000), ("twice", "create", 0), ("twice", "create", 5),
              ("twice", "refund", 7), ("twice", "pay", 900_004), ("never", "create", 10)]
    base = tables("order_events", [("u", o, e, ts, i) for i, (o, e, ts) in enumerate(events)], ORDER_SCHEMA)
    assert rows_of(patterns.order_pay_match(spark, base), "order_id", "create_ts", "pay_ts") == [("twice", 5, 900_004)]
    assert rows_of(patterns.order_timeout(spark, base), "order_id", "deadline") == [("exact", 900_000), ("never", 900_010), ("twice", 900_000)]


def test_cancelled_without_payment(spark, tables):
    steps = {"plain": ["create", "cancel"], "paid": ["create", "pay", "cancel"], "unknown": ["pay", "cancel"],
             "again": ["create", "pay", "create", "cancel"], "both": ["create", "cancel", "cancel"]}
    events = [("u", o, e, ts, ts) for o, kinds in steps.items() for ts, e in enumerate(kinds)]
    base = tables("order_events", events, ORDER_SCHEMA)
    assert rows_of(patterns.order_cancel_unpaid(spark, base), "order_id", "create_ts", "cancel_ts") == [
        ("again", 2, 3), ("both", 0, 1), ("both", 0, 2), ("plain", 0, 1)]


def test_payments_match_within_five_seconds(spark, tables):
    tables("app_payments", [("A", "app", 0), ("B", "app", 0), ("C", "app", 9_000), ("C", "app", 100)], "order_id string, source string, ts long")
    base = tables("provider_payments", [("A", "bank", "refused", 5_000), ("B", "bank", "ok", 5_001), ("C", "bank", "ok", 5_200), ("D", "bank", "ok", 7)],
                  "order_id string, source string, status string, ts long")
    assert rows_of(payments.payment_reconcile(spark, base), "order_id", "status") == [
        ("A", "matched"), ("B", "missing_left"), ("B", "missing_right"), ("C", "missing_left"), ("C", "missing_right"), ("D", "missing_left")]


def test_actions_around_a_view(spark, tables):
    tables("click_events", _clicks([("ann", "/", 20_000), (None, "/", 20_000)]), CLICK_SCHEMA)
    actions = [("ann", 14_999), ("ann", 15_000), ("ann", 30_000), ("ann", 30_001), ("Ann", 20_000), (None, 20_000)]
    base = tables("user_actions", [(u, "buy", ts, i) for i, (u, ts) in enumerate(actions)], ACTION_SCHEMA)
    assert rows_of(joins.click_action_interval_join(spark, base), "user", "action_ts") == [("ann", 15_000), ("ann", 30_000)]


def test_newest_rule_replaces_older_ones(spark, tables):
    tables("action_rules", [(1, "login", "buy", 0), (2, "login", "leave", 20)], "rule_id long, action1 string, action2 string, valid_from long")
    actions = [("p", "login", 1), ("q", "login", 2), ("p", "buy", 19), ("q", "buy", 20), ("q", "login", 21), ("q", "leave", 22)]
    base = tables("user_actions", [(u, a, ts, i) for i, (u, a, ts) in enumerate(actions)], ACTION_SCHEMA)
    assert rows_of(rules.behavior_rule_match(spark, base), "user_id", "ts", "rule_id") == [("p", 19, 1), ("q", 22, 2)]


def test_sensor_points(spark, tables):
    # Made-up gateway message for the test.
    payload = ('[{"p":"p1","t":"2024-01-01 00:00:02.000","v":"-48.9","q":"1"},'
               '{"p":"p2","t":"2024-01-01 00:00:02.000","v":"true","q":"0"},'
               '{"p":"p3","t":"2024-01-01 00:00:01.000","v":"","q":"0"},'
               '{"p":"p4","t":"2024-01-01 00:00:01.000","v":" false ","q":"0"},'
               '{"p":"p5","t":"2024-01-01 00:00:01.000","v":"1"}]')
    base = tables("sensor_messages", [(1, payload, dt.datetime(2024, 1, 1)), (2, payload + payload, dt.datetime(2024, 1, 1))],
                  "msg_id long, payload string, received_at timestamp")
    assert rows_of(sensors.sensor_json_ingest(spark, base), "p") == [("p1",), ("p2",), ("p3",)]
    groups = rows_of(sensors.sensor_time_groups(spark, base).select("t_ms", F.transform("points", lambda x: x["p"]).alias("ps")), "t_ms", "ps")
    assert [g[1] for g in groups] == [["p3"], ["p1", "p2"]]
    assert len(rows_of(sensors.sensor_concat_ingest(spark, base), "msg_id")) == 3 + 6


def test_window_apply_gets_whole_groups(spark, tables):
    base = tables("click_events", _clicks([(u, f"/{k % 3}" if k else None, 10_000 * (k % 2) + k) for u in ("ann", "bo") for k in range(7)]), CLICK_SCHEMA)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for rows in ("1", "3", "10000"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            got = rows_of(windows.window_apply(spark, base), "user", "window_start", "n_views", "n_urls", "first_url", "last_url", "span_ms")
            assert sorted(got) == sorted(r for u in ("ann", "bo") for r in (
                (u, 0, 4, 3, None, "/0", 6), (u, 10_000, 3, 3, "/1", "/2", 4)))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
