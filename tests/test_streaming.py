"""Streaming jobs reach the batch result, exactly once, across batch splits and a restart."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.plans import sensors, windows
from eventflow.sinks import upsert_log
from eventflow.sources.tables import read_table
from eventflow.streaming import jobs
from tests.compare import canon


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="eventflow-stream-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _split_into_files(df, order_col, folder, n=4):
    df.repartitionByRange(n, order_col).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "*.parquet")))


def _bag(df):
    from collections import Counter

    return Counter(canon(r) for r in df.collect())


def _replay_in_two_runs(files, source, run):
    os.makedirs(source)
    for f in files[:2]:
        shutil.copy(f, source)
    run().awaitTermination()
    for f in files[2:]:
        shutil.copy(f, source)
    run().awaitTermination()


def test_sensor_ingest_restart_exactly_once(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    files = _split_into_files(read_table(spark, base, "sensor_messages"), "received_at", f"{scratch}/all")
    points, quarantine, ckpt = f"{scratch}/points", f"{scratch}/quarantine", f"{scratch}/ckpt"
    _replay_in_two_runs(files, f"{scratch}/src", lambda: jobs.run_sensor_ingest(
        spark, f"{scratch}/src", points, quarantine, ckpt, files_per_trigger=1))
    assert _bag(jobs.read_points(spark, points)) == _bag(sensors.sensor_json_ingest(spark, base))
    bad = spark.read.parquet(quarantine)
    expected = set()
    for row in read_table(spark, base, "sensor_messages").collect():
        try:
            whole = isinstance(json.loads(row.payload or ""), list)
        except ValueError:
            whole = False
        if not whole:
            expected.add(row.msg_id)
    assert expected and {r.msg_id for r in bad.collect()} == expected


def test_hourly_counts_restart(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    files = _split_into_files(read_table(spark, base, "click_events"), "arrival_seq", f"{scratch}/all")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _replay_in_two_runs(files, f"{scratch}/src", lambda: jobs.run_hourly_url_counts(
        spark, f"{scratch}/src", out, ckpt, files_per_trigger=1))
    final = upsert_log.read_current(spark, out, ["url", "hour_start"])
    assert _bag(final.select("url", "hour_start", "cnt")) == _bag(windows.checkpointed_hourly_url_counts(spark, base))


def test_chunked_delivery_restart(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    files = _split_into_files(read_table(spark, base, "click_events"), "arrival_seq", f"{scratch}/all")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)

    class Receiver:  # records each delivered group in a file named by its tag
        def deliver(self, tag, rows):
            assert 0 < len(rows) <= 10
            with open(os.path.join(inbox, "-".join(map(str, tag)) + ".json"), "w") as fh:
                json.dump(rows, fh)

        def close(self):
            pass

    schema = read_table(spark, base, "click_events").schema
    _replay_in_two_runs(files, f"{scratch}/src", lambda: jobs.run_chunked_delivery(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src"),
        Receiver, f"{scratch}/ckpt"))
    delivered = [tuple(r.values()) for p in glob.glob(f"{inbox}/*.json") for r in json.load(open(p))]
    expected = [tuple(r) for r in read_table(spark, base, "click_events")
                .select("click_id", "user", "url", "ts", "arrival_seq").collect()]
    assert sorted(delivered, key=repr) == sorted(expected, key=repr)


def test_file_export_and_routes(spark, root, scratch):
    from eventflow.plans.delivery import click_file_export

    base = os.path.join(root, "sf0.001")
    clicks = read_table(spark, base, "click_events")
    files = _split_into_files(clicks, "arrival_seq", f"{scratch}/all")

    def stream(source):
        return spark.readStream.schema(clicks.schema).option("maxFilesPerTrigger", 1).parquet(source)

    _replay_in_two_runs(files, f"{scratch}/src1", lambda: jobs.run_event_file_export(
        stream(f"{scratch}/src1"), f"{scratch}/text", f"{scratch}/ckpt1", lines_per_file=1000))
    lines = spark.read.text(f"{scratch}/text")
    assert _bag(lines) == _bag(click_file_export(spark, base).select(F.col("line").alias("value")))
    assert all(sum(1 for _ in open(p, "rb")) <= 1000 for p in glob.glob(f"{scratch}/text/*.txt"))
    _replay_in_two_runs(files, f"{scratch}/src2", lambda: jobs.run_route_split(
        spark, stream(f"{scratch}/src2"), f"{scratch}/routes", f"{scratch}/ckpt2"))
    routed = spark.read.parquet(f"{scratch}/routes")
    assert routed.count() == clicks.count()
    assert routed.where("route = 'no_user'").count() == clicks.where("user IS NULL").count()


def test_url_ranking_restart_ranks_only_complete_windows(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    clicks = read_table(spark, base, "click_events")
    files = _split_into_files(clicks, "arrival_seq", f"{scratch}/all")
    far = clicks.limit(1).withColumn("ts", F.lit(4_000_000_000_000)).withColumn("url", F.lit("/far"))
    far.coalesce(1).write.parquet(f"{scratch}/far")  # closes all earlier windows
    out = f"{scratch}/out"

    def run():
        stream = spark.readStream.schema(clicks.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
        return jobs.run_url_ranking(stream, out, f"{scratch}/ckpt", "4 hours")

    _replay_in_two_runs(files, f"{scratch}/src", run)
    shutil.copy(glob.glob(f"{scratch}/far/*.parquet")[0], f"{scratch}/src")
    run().awaitTermination()
    ranked = spark.read.parquet(out).drop("batch_id")
    assert _bag(ranked) == _bag(windows.sliding_url_topn(spark, base))


def test_day_totals_count_users_exactly(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    clicks = read_table(spark, base, "click_events")
    files = _split_into_files(clicks, "arrival_seq", f"{scratch}/all")
    _replay_in_two_runs(files, f"{scratch}/src", lambda: jobs.run_day_totals(
        spark.readStream.schema(clicks.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src"),
        f"{scratch}/out", f"{scratch}/ckpt"))
    reports = spark.read.parquet(f"{scratch}/out/totals")
    assert reports.select("batch_id").distinct().count() == 4
    last = upsert_log.read_current(spark, f"{scratch}/out/totals", ["day_start"])
    assert _bag(last.select("day_start", "pv", "uv")) == _bag(windows.early_fire_day_totals(spark, base))
