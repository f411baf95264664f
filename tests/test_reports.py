"""Reports with known answers on small made-up tables, and with many small buckets."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from eventflow.plans.journeys import suspicious_logins, transitions
from eventflow.plans.reports import daily_balances, feed_lateness, latest_before
from eventflow.plans.sensors import hourly_series

DAY = 86_400_000


def test_latest_state_before_an_event_across_buckets(spark):
    rng = random.Random(8)
    states = [(rng.choice("ab"), rng.randrange(3000), k, f"v{k}") for k in range(300)]
    events = [(rng.choice("abc"), rng.randrange(-5, 3000)) for _ in range(300)]
    found = latest_before(
        spark.createDataFrame(events, "user string, ts long"), spark.createDataFrame(states, "user string, ts long, seq long, page string"),
        "user", "ts", "seq", "page", bucket_ms=7,
    )
    wanted = [(u, t, max(((s, k, v) for w, s, k, v in states if w == u and s <= t), default=(0, 0, None))[2]) for u, t in events]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_balances_at_the_end_of_each_day(spark):
    """Account 1 opens, changes twice on a day (out of order in the log) and closes; 2 has no balance at first."""
    rows = [
        (1, "c", 0, 1, "10.00"), (3, "u", DAY + 5, 1, "30.00"), (2, "u", DAY + 9, 1, "20.00"), (4, "c", DAY, 2, None),
        (6, "d", 4 * DAY, 1, "30.00"), (5, "u", 5 * DAY, 1, "99.00"), (7, "u", 5 * DAY, 2, "0.50"), (8, "u", 9 * DAY, None, "1.00"),
    ]
    changes = spark.createDataFrame([(p, o, t, a, Decimal(b) if b else None) for p, o, t, a, b in rows], "pos long, op string, ts_ms long, account_id long, total_balance decimal(10,2)")
    found = {(r.day - dt.date(1970, 1, 1)).days: (r.accounts, r.total_balance) for r in daily_balances(changes).collect()}
    assert found == {0: (1, 10), 1: (2, 30), 2: (2, 30), 3: (2, 30), 4: (1, 0), 5: (1, Decimal("0.50"))}
    assert daily_balances(changes.limit(0)).count() == 0


def test_the_slowest_of_three_feeds_holds_the_watermark_back(spark):
    """Made-up arrivals; feed c tolerates 10 ms of disorder."""
    rows = [(1, "a", 100), (2, "b", 50), (3, "c", 80), (4, "a", 60), (5, "b", 200), (6, "a", 40), (7, "c", 300), (8, "x", 999), (9, "c", 99)]
    for width in (1, 3, 1 << 20):
        found = feed_lateness(spark.createDataFrame(rows, "n long, feed string, ts long"), {"a": 0, "b": 0, "c": 10}, "feed", "n", bucket_width=width).orderBy("n")
        assert [tuple(r[3:]) for r in found.collect()] == [
            (None, None, False), (None, None, False), (None, None, False), (49, "b", False), (49, "b", False), (69, "c", True), (69, "c", False), (99, "a", True),
        ]


def test_steps_between_pages_across_buckets(spark):
    """Made-up views: u goes a, b, b and, after a pause, a; v goes a, b."""
    views = [("u", "a", 10, 1), ("u", "b", 15, 3), ("u", "b", 15, 4), ("u", "a", 40, 2), ("v", "b", 9, 6), ("v", "a", 8, 9)]
    table = spark.createDataFrame(views, "user string, page string, ts long, arrival_seq long")
    for width in (1, 1000):
        assert sorted(map(tuple, transitions(table, 5, bucket_ms=width).collect())) == [("a", "b", 2, 2), ("b", "b", 1, 1)]


def test_login_after_failures(spark):
    """Made-up attempts: a repeated delivery is no further failure, and other results end a run."""
    kinds = ["fail", "fail", "fail", "success", "fail", "fail", None, "fail", "success", "fail", "fail", "fail", "fail", "success"]
    rows = [("u", k, n, n) for n, k in enumerate(kinds)] + [("u", "fail", 5, 99), (None, "success", 1, 1)]
    found = suspicious_logins(spark.createDataFrame(rows, "user_id string, event_type string, ts long, arrival_seq long"))
    assert sorted((r.ts, r.fails) for r in found.collect()) == [(3, 3), (13, 4)]


def test_last_value_is_carried_through_silent_hours(spark):
    """Made-up points: the latest value wins whatever the order, and texts that are no plain number don't count."""
    hour = 3_600_000
    points = [(2, 0, "p", 5, " 2.5 "), (1, 1, "p", 5, "9"), (1, 0, "p", 1, "0.5"), (3, 0, "p", 3 * hour, "-1"), (4, 0, "p", hour, "1e3"), (5, 0, "q", 7, "1\n")]
    found = hourly_series(spark.createDataFrame(points, "msg_id long, pos int, p string, t_ms long, v string")).orderBy("hour_start")
    assert [tuple(r) for r in found.collect()] == [("p", 0, 3, 4.0, 2.5), ("p", hour, 0, None, 2.5), ("p", 2 * hour, 0, None, 2.5), ("p", 3 * hour, 1, -1.0, -1.0)]
