"""Streams with state for each key reach the batch result across batch splits and a restart."""

from __future__ import annotations

import glob
import os
import shutil
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventflow.plans import changes, payments, windows
from eventflow.sources.tables import read_table
from eventflow.streaming import keyed
from tests.compare import canon


BEGAN = time.time() - 100


def bag(df) -> Counter:
    return Counter(canon(r) for r in df.collect())


def in_two_runs(tables: dict, order: str, folder: str, run) -> None:
    """Deal each table out over four files by ``order``; the first two are there before the first run, the others before the second."""
    files = {}
    for name, df in tables.items():
        df.repartitionByRange(4, order).sortWithinPartitions(order).write.parquet(f"{folder}/all/{name}")
        os.makedirs(f"{folder}/{name}")
        files[name] = sorted(glob.glob(f"{folder}/all/{name}/*.parquet"))
    for part in (range(2), range(2, 4)):
        for name, paths in files.items():
            for k in part:
                shutil.copy(paths[k], f"{folder}/{name}/{k}.parquet")
                os.utime(f"{folder}/{name}/{k}.parquet", (BEGAN + k, BEGAN + k))  # a stream takes files by age
        run().awaitTermination()


def test_missing_side_is_reported_when_its_time_is_over(spark, tmp_path):
    """Made-up payments: a has both sides, b and c one each, d both too far apart; e first comes too late, then moves time on."""
    app = "order_id string, source string, ts long"
    provider = "order_id string, source string, status string, ts long"
    steps = [
        ([("a", "app", 1000), ("b", "app", 2000), ("d", "app", 3000), (None, "app", 1)], [("c", "card", None, 2500)]),
        ([], [("a", "wallet", "fail", 4000), ("d", "card", None, 9000)]),
        ([("e", "app", 8001)], []),
        ([("e", "app", 100_000)], []),
    ]
    seen = []
    for side in ("app", "provider"):
        os.makedirs(tmp_path / side)
    for k, rows in enumerate(steps):
        for side, kind, own in zip(("app", "provider"), (app, provider), rows, strict=True):
            if own:
                spark.createDataFrame(own, kind).coalesce(1).write.parquet(f"{tmp_path}/{k}-{side}")
                shutil.copy(glob.glob(f"{tmp_path}/{k}-{side}/*.parquet")[0], f"{tmp_path}/{side}/{k}.parquet")
        streams = (spark.readStream.schema(kind).parquet(f"{tmp_path}/{side}") for side, kind in (("app", app), ("provider", provider)))
        keyed.run_reconciliation(*streams, f"{tmp_path}/out", f"{tmp_path}/state", delay="0 seconds").awaitTermination()
        seen.append({(r.order_id, r.status) for r in keyed.read_reconciled(spark, f"{tmp_path}/out").collect()} if glob.glob(f"{tmp_path}/out/*/*.parquet") else set())
    assert seen[0] == set()
    both = {("a", "matched"), ("d", "missing_left"), ("d", "missing_right")}
    assert both <= seen[1] and seen[3] == both | {("b", "missing_right"), ("c", "missing_left")}


def test_reconciled_stream_equals_batch(spark, root, tmp_path):
    base = f"{root}/sf0.001"
    app, provider = read_table(spark, base, "app_payments"), read_table(spark, base, "provider_payments")
    far = 4_000_000_000_000  # a payment far ahead ends the wait of all others
    ahead = spark.createDataFrame([("far", "app", far)], "order_id string, source string, ts long")

    def run():
        streams = [spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{n}") for n, t in (("app", app), ("provider", provider))]
        return keyed.run_reconciliation(*streams, f"{tmp_path}/out", f"{tmp_path}/state", delay="30 days")

    in_two_runs({"app": app, "provider": provider}, "ts", str(tmp_path), run)
    ahead.select(*app.columns).coalesce(1).write.parquet(f"{tmp_path}/ahead")
    shutil.copy(glob.glob(f"{tmp_path}/ahead/*.parquet")[0], f"{tmp_path}/app")
    run().awaitTermination()
    found = keyed.read_reconciled(spark, f"{tmp_path}/out").where("order_id <> 'far'")
    assert bag(found) == bag(payments.payment_reconcile(spark, base))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_add_up_to_the_full_outer_join(spark, root, folder):
    log = read_table(spark, f"{root}/{folder}", "order_payment_log")
    kept = Counter()
    rows = changes.order_payment_changelog(spark, f"{root}/{folder}").orderBy("log_pos", "change_no").collect()
    for r in rows:
        kept[canon(r[3:])] += 1 if r.op == "+I" else -1
        assert kept[canon(r[3:])] >= 0
    assert any(r.op == "-D" for r in rows)
    orders, paid = log.where("side = 'order'"), log.where("side = 'payment'")
    whole = orders.select("order_id", F.col("ts").alias("create_ts"), "user_id").join(
        paid.select(F.col("order_id").alias("p"), F.col("ts").alias("pay_ts"), "status"), F.col("order_id") == F.col("p"), "full")
    assert +kept == bag(whole.select(F.coalesce("order_id", "p"), "create_ts", "user_id", "pay_ts", "status"))


def test_late_views_join_sessions(spark, root, tmp_path):
    clicks = read_table(spark, f"{root}/sf0.001", "click_events")
    bridge = [(1, "u", "/", 59_500, 1, None), (2, "u", "/", 61_500, 2, None), (3, "v", "/", 5, 3, None), (4, "u", "/", 60_500, 4, None)]  # made up: the last joins two
    few = spark.createDataFrame(bridge, clicks.schema)
    for name, table, wanted in (("few", few, None), ("all", clicks, windows.user_session_counts(spark, f"{root}/sf0.001"))):
        folder = tmp_path / name
        folder.mkdir()

        def start(table=table, folder=folder):
            stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/clicks")
            return keyed.run_sessions(stream, f"{folder}/out", f"{folder}/state")

        in_two_runs({"clicks": table}, "arrival_seq", str(folder), start)
        found = keyed.read_sessions(spark, f"{folder}/out")
        assert bag(found) == (bag(wanted) if wanted else Counter([("u", 59_500, 62_500, 3), ("v", 5, 1005, 1)]))
    assert keyed.read_sessions(spark, f"{tmp_path}/few/out", ended_by=2000).count() == 1


def test_sessions_of_later_batches_lie_within_earlier_ones(spark, tmp_path):
    """Made-up views: the second batch falls inside a session of the first and links its end to another; no state is kept by user."""
    for times in ([0, 900, 1_800, 3_700, 59_900], [500, 501, 2_750, 60_100]):
        views = spark.createDataFrame([("u", t) for t in times], "user string, ts long")
        views.coalesce(1).write.mode("append").parquet(f"{tmp_path}/clicks")
        stream = spark.readStream.schema(views.schema).parquet(f"{tmp_path}/clicks")
        keyed.run_sessions(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = keyed.read_sessions(spark, f"{tmp_path}/out")
    assert bag(found) == Counter([("u", 0, 4_700, 7), ("u", 59_900, 61_100, 2)])
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
