"""Sinks delivered through caller-supplied clients, declared tables and the change feed stream."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest

from eventflow.plans import cdc, delivery, text
from eventflow.sinks import upsert_log
from eventflow.sinks.delivery import bulk_index, chunked_delivery, hash_set, upsert_statements
from eventflow.sources.tables import read_table
from eventflow.streaming import jobs
from tests.compare import canon


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="eventflow-sink-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_hash_and_index_clients(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    out = scratch

    class Client:  # records every call in a file of its own task
        def __init__(self):
            self.fh = open(os.path.join(out, f"{os.getpid()}-{id(self)}.jsonl"), "w")

        def hset(self, name, field, value):
            self.fh.write(json.dumps(["hset", name, field, value]) + "\n")

        def bulk(self, docs):
            for doc_id, doc in docs:
                self.fh.write(json.dumps(["doc", doc_id, doc]) + "\n")

        def close(self):
            self.fh.close()

    latest = delivery.last_url_hash(spark, base)
    hash_set(latest, "event_tmp", "field", "value", Client)
    docs = delivery.click_index_documents(spark, base)
    bulk_index(docs, "doc_id", Client)
    calls = [json.loads(line) for p in glob.glob(f"{out}/*.jsonl") for line in open(p)]
    hash_final = {c[2]: c[3] for c in calls if c[0] == "hset"}
    assert hash_final == {r["field"]: r["value"] for r in latest.collect()}
    index = {c[1]: c[2] for c in calls if c[0] == "doc"}
    assert len(index) == docs.count()


def test_insert_into_declared_table(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    lines = read_table(spark, base, "text_lines").where("kind = 'click_csv'").select("line_id", "line")
    text.insert_user_counts(spark, lines, "click_user_counts_test", location=f"{scratch}/table")
    got = sorted(canon(r) for r in spark.table("click_user_counts_test").collect())
    spark.sql("DROP TABLE click_user_counts_test")
    assert got == sorted(canon(r) for r in text.click_csv_user_counts(spark, base).collect())


def test_cdc_stream_current_state(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    changes = read_table(spark, base, "account_changes")
    changes.repartitionByRange(4, "pos").write.parquet(f"{scratch}/all")
    files = sorted(glob.glob(f"{scratch}/all/*.parquet"))
    os.makedirs(f"{scratch}/src")
    for f in files[:2]:  # the snapshot and early changes first, then a restart
        shutil.copy(f, f"{scratch}/src")
    jobs.run_cdc_current_state(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, f"{scratch}/src")
    jobs.run_cdc_current_state(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt", files_per_trigger=1).awaitTermination()
    final = upsert_log.read_current(spark, f"{scratch}/out", ["account_id"], deleted="deleted")
    assert sorted(canon(r) for r in final.collect()) == sorted(canon(r) for r in cdc.cdc_current_state(spark, base).collect())


def test_replayed_batch_has_the_same_groups(spark, scratch):
    rows = [(k % 70, None if k % 9 == 0 else f"u{k % 5}") for k in range(140)]  # every row twice or more
    batch = spark.createDataFrame(rows, "id long, user string")

    def groups(folder, tasks):
        os.makedirs(folder)

        class Receiver:  # keeps each group in a file named by its tag
            def deliver(self, tag, chunk):
                with open(os.path.join(folder, "-".join(map(str, tag))), "x") as fh:
                    json.dump(chunk, fh)

            def close(self):
                pass

        chunked_delivery(Receiver, 10, splits=3)(batch.repartition(tasks), 7)
        return {os.path.basename(p): json.load(open(p)) for p in glob.glob(f"{folder}/*")}

    first, again = groups(f"{scratch}/a", 1), groups(f"{scratch}/b", 5)
    assert first == again
    assert max(map(len, first.values())) == 10
    assert sorted((r["id"], str(r["user"])) for g in first.values() for r in g) == sorted((i, str(u)) for i, u in rows)


def test_upsert_statements_quote_columns():
    update, insert = upsert_statements("latest", "stage", ["user", "url"], ["user"], lambda c: f"`{c}`")
    assert update == ("UPDATE latest SET `url` = (SELECT s.`url` FROM stage s WHERE s.`user` = latest.`user`) "
                      "WHERE EXISTS (SELECT 1 FROM stage s WHERE s.`user` = latest.`user`)")
    assert insert == ("INSERT INTO latest (`user`, `url`) SELECT s.`user`, s.`url` FROM stage s "
                      "WHERE NOT EXISTS (SELECT 1 FROM latest WHERE s.`user` = latest.`user`)")
    assert len(upsert_statements("seen", "stage", ["user"], ["user"], str)) == 1
