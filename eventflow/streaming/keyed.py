"""Streaming jobs that keep state for each key: payments awaiting their other side, and change tables.

The state lies in the checkpoint (RocksDB), so a restart goes on where the last batch ended. Each
batch overwrites its own folder of the output, so a replay adds nothing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventflow.functions.time import DAY_MS
from eventflow.operators.windows import joined_sessions, merged_spans, session_spans
from eventflow.plans.changes import CHANGE_COLUMNS, unmatched_rows
from eventflow.plans.payments import verdicts
from eventflow.session import checkpoint_dir
from eventflow.sinks import upsert_log
from eventflow.sources.tables import read_table, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_keyed(result: DataFrame, output_dir: str, checkpoint: str, available_now: bool, write=None):
    """Start writing ``result`` by batch, with the state store that keyed state needs for this stream alone.

    ``write(batch, batch_id)`` takes the place of appending each batch to the log at ``output_dir``.
    """
    spark = result.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        writer = writer.foreachBatch(write or upsert_log.batch_writer(output_dir))
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for a stream's table and state, under the checkpoint folder that all executors share."""
    base = checkpoint_dir(spark) or checkpoint_dir(spark, fallback=tempfile.mkdtemp(prefix="eventflow-"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def table_stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """All rows of a table as a stream."""
    schema = read_table(spark, base_dir, table).schema
    # A stream takes a single file only by a pattern; a folder of files fits it too.
    return spark.readStream.schema(schema).parquet(table_path(base_dir, table) + "*")


class Reconciliation(StatefulProcessor):
    """Holds the first payment of either side of an order; reports both together, or one when its time is over."""

    def __init__(self, tolerance_ms: int, forget_after_ms: int):
        self.tolerance_ms, self.forget_after_ms = tolerance_ms, forget_after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState(
            "order", "a_ts long, p_ts long, p_source string, p_status string, changes long, reported boolean, last_ts long"
        )

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        a_ts, p_ts, p_source, p_status, changes, reported, last_ts = self.order.get() or (None, None, None, None, 0, False, 0)
        before = a_ts, p_ts, p_source, p_status
        rank = lambda ts, *texts: (ts, *((t is not None, t or "") for t in texts))  # nulls first
        for r in rows:
            if r.side == "app":
                a_ts = r.ts if a_ts is None else min(a_ts, r.ts)
            elif p_ts is None or rank(r.ts, r.source, r.status) < rank(p_ts, p_source, p_status):
                p_ts, p_source, p_status = r.ts, r.source, r.status
            last_ts = max(last_ts, r.ts)
        changed = before != (a_ts, p_ts, p_source, p_status)
        if changed and (reported or None not in (a_ts, p_ts)):
            changes, reported = changes + 1, True
            yield Row(order_id=key[0], changes=changes, a_ts=a_ts, p_ts=p_ts, p_source=p_source)
        elif not reported:
            self.handle.registerTimer((p_ts if a_ts is None else a_ts) + self.tolerance_ms)
        self.handle.registerTimer(last_ts + self.forget_after_ms)
        self.order.update((a_ts, p_ts, p_source, p_status, changes, reported, last_ts))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if not self.order.exists():
            return
        a_ts, p_ts, p_source, p_status, changes, reported, last_ts = self.order.get()
        if not reported:
            yield Row(order_id=key[0], changes=changes + 1, a_ts=a_ts, p_ts=p_ts, p_source=p_source)
            self.order.update((a_ts, p_ts, p_source, p_status, changes + 1, True, last_ts))
        if expiredTimerInfo.getExpiryTimeInMs() >= last_ts + self.forget_after_ms:
            self.order.clear()


def run_reconciliation(app: DataFrame, provider: DataFrame, output_dir: str, checkpoint: str, delay: str = "1 minute",
                       tolerance_ms: int = 5_000, forget_after_ms: int = 7 * DAY_MS, available_now: bool = True):
    """Reconcile two payment streams: an order is reported once both sides are there, or ``tolerance_ms`` after the first.

    Time is event time, ``delay`` behind the latest payment; payments that come later than that
    are left out. A payment that changes an earlier report replaces it. An order is forgotten
    ``forget_after_ms`` after its last payment. Read the table with :func:`read_reconciled`.
    """
    feeds = app.select("order_id", F.lit("app").alias("side"), "ts", "source", F.lit(None).cast("string").alias("status")).unionByName(
        provider.select("order_id", F.lit("provider").alias("side"), "ts", "source", "status")
    )
    timed = feeds.where(F.col("order_id").isNotNull()).withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
    result = timed.groupBy("order_id").transformWithState(
        Reconciliation(tolerance_ms, forget_after_ms), "order_id string, changes long, a_ts long, p_ts long, p_source string", "Update", "EventTime"
    )
    return start_keyed(result, output_dir, checkpoint, available_now)


def read_reconciled(spark: SparkSession, output_dir: str, tolerance_ms: int = 5_000) -> DataFrame:
    """The rows reported so far, as ``plans.payments.reconcile`` returns them."""
    return verdicts(upsert_log.read_current(spark, output_dir, ["order_id"]), tolerance_ms)


class JoinChanges(StatefulProcessor):
    """The changes that each row of either side makes to the full outer join of an order's rows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        kind = "log_pos long, ts long, detail string"
        self.seen = {side: handle.getListState(side, kind) for side in ("order", "payment")}

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen = {side: list(state.get()) for side, state in self.seen.items()}

        def change(r: Row, number: int, op: str, order: tuple | None, payment: tuple | None) -> Row:
            (_, create_ts, user), (_, pay_ts, status) = order or (None,) * 3, payment or (None,) * 3
            return Row(log_pos=r.log_pos, change_no=number, op=op, order_id=key[0], create_ts=create_ts, user_id=user, pay_ts=pay_ts, status=status)

        for r in sorted(rows, key=lambda r: r.log_pos):
            is_order = r.side == "order"
            own, others = (seen[s] for s in (("order", "payment") if is_order else ("payment", "order")))
            row, number = (r.log_pos, r.ts, r.user_id if is_order else r.status), 0
            for other in others if not own else ():
                number += 1
                yield change(r, number, "-D", *((None, other) if is_order else (other, None)))
            for other in others or (None,):
                number += 1
                yield change(r, number, "+I", *((row, other) if is_order else (other, row)))
            own.append(row)
            self.seen[r.side].appendValue(row)


class CountChanges(StatefulProcessor):
    """A key's running number of rows as changes: an insert, then a pair of withdrawal and update for each row."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        (n,) = self.count.get() or (0,)
        for _ in rows:
            n += 1
            if n > 1:
                yield Row(user=key[0], change_no=n, op="-U", cnt=n - 1)
            yield Row(user=key[0], change_no=n, op="+U" if n > 1 else "+I", cnt=n)
        self.count.update((n,))


def run_sessions(clicks: DataFrame, output_dir: str, checkpoint: str, gap_ms: int = 1_000, available_now: bool = True):
    """Sessions of each user, kept up to date by a stream; every view counts, however late it comes.

    Each batch adds the sessions of its own views to the table, by user and minute, so a busy user is
    spread over tasks. Sessions that views of different batches share are joined when the table is
    read, by :func:`read_sessions`, so none that a late view has joined to another stays.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(merged_spans(batch, ["user", "_bkt"], gap_ms).drop("_edge"), batch_id, output_dir)

    views = session_spans(clicks.where(F.col("user").isNotNull()), ["user"], "ts")
    return start_keyed(views, output_dir, checkpoint, available_now, write)


def read_sessions(spark: SparkSession, output_dir: str, gap_ms: int = 1_000, ended_by: int | None = None) -> DataFrame:
    """The current sessions as ``plans.windows.user_session_counts`` returns them; with ``ended_by``, those over at that time."""
    found = joined_sessions(spark.read.parquet(output_dir), ["user"], gap_ms)
    return found if ended_by is None else found.where(F.col("session_end") <= ended_by)


def session_window_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per user from a stream over the whole click log, in a new folder under the shared checkpoint folder."""
    folder = stream_folder(spark, "sessions")
    run_sessions(table_stream(spark, base_dir, "click_events"), f"{folder}/table", f"{folder}/state").awaitTermination()
    return read_sessions(spark, f"{folder}/table")


def run_join_changes(log: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """The change table of the full outer join of orders and payments, from their shared log in order.

    Rows without an order id match nothing, so they need no state. The table has the columns of
    ``plans.changes.order_payment_changelog`` and the batch that wrote each row.
    """
    log = log.where(F.col("side").isin("order", "payment"))
    kind = "log_pos long, change_no long, op string, order_id string, create_ts long, user_id string, pay_ts long, status string"
    changes = log.where(F.col("order_id").isNotNull()).groupBy("order_id").transformWithState(JoinChanges(), kind, "Update", "None")
    alone = unmatched_rows(log.where(F.col("order_id").isNull()))
    return start_keyed(changes.select(*CHANGE_COLUMNS).unionByName(alone), output_dir, checkpoint, available_now)


def run_count_changes(clicks: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """The change table of views per user, as ``plans.running.click_changelog`` returns it."""
    views = clicks.where(F.col("user").isNotNull()).select("user", "arrival_seq")
    changes = views.groupBy("user").transformWithState(CountChanges(), "user string, change_no long, op string, cnt long", "Update", "None")
    return start_keyed(changes, output_dir, checkpoint, available_now)


SESSION_WINDOW_STREAM_SQL = """
WITH s AS (SELECT "user", ts, CASE WHEN ts - lag(ts) OVER w <= 1000 THEN 0 ELSE 1 END AS new FROM click_events WHERE "user" IS NOT NULL WINDOW w AS (PARTITION BY "user" ORDER BY ts)),
n AS (SELECT "user", ts, sum(new) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT "user", min(ts) AS session_start, max(ts) + 1000 AS session_end, count(*) AS cnt FROM n GROUP BY "user", sid
"""
