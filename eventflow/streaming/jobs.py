"""Streaming jobs that read files or topics, keep state in the checkpoint, and restart safely.

Each transformation here accepts a batch or a streaming DataFrame. The ``run_*``
functions wire a stream to a sink with a checkpoint location; restarting with
the same checkpoint resumes from the last committed offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import HOUR_MS, window_start
from eventflow.sinks import upsert_log

CLICK_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
])


def hourly_url_counts(clicks: DataFrame) -> DataFrame:
    """Views per URL per UTC hour of event time; null URLs left out, every row counted."""
    views = clicks.where(F.col("url").isNotNull())
    return views.groupBy("url", window_start("ts", HOUR_MS).alias("hour_start")).agg(F.count(F.lit(1)).alias("cnt"))


def run_hourly_url_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Count views per URL and hour from a folder of click files into an upsert log.

    No watermark is set because every row counts however late it is; the
    counts live in the checkpointed state store and each micro-batch writes the
    keys it changed (update mode). Read the table with
    ``upsert_log.read_current(spark, output_dir, ["url", "hour_start"])``.
    """
    reader = spark.readStream.schema(CLICK_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (
        hourly_url_counts(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log.batch_writer(output_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


SENSOR_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_sensor_ingest(
    spark: SparkSession,
    source_dir: str,
    points_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Sensor messages to a point table, with unparseable messages quarantined.

    Each micro-batch writes its points and its quarantined messages into folders
    named by ``batch_id``; a batch replayed after a restart overwrites its own
    folders, so every point lands exactly once.
    """
    from eventflow.functions.json_points import explode_points, payload_elements

    reader = spark.readStream.schema(SENSOR_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)

    def _batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert_log.write_batch(explode_points(batch), batch_id, points_dir)
        bad = batch.where(payload_elements("payload").isNull()).select("msg_id", "payload")
        upsert_log.write_batch(bad, batch_id, quarantine_dir)
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(_batch), checkpoint, available_now)


def read_points(spark: SparkSession, points_dir: str) -> DataFrame:
    return spark.read.parquet(points_dir).drop("batch_id")


def run_route_split(spark: SparkSession, clicks: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Write each route of ``plans.clicks.route_views`` to its own output folder
    (``route=<name>``), once per micro-batch."""
    from eventflow.plans.clicks import route_views

    def _batch(batch: DataFrame, batch_id: int) -> None:
        routed = route_views(batch).persist()
        for route in ("no_user", "guest", "main"):
            part = routed.where(F.col("route") == route).drop("route")
            part.write.mode("overwrite").parquet(f"{output_dir}/route={route}/batch_id={batch_id}")
        routed.unpersist()

    return _start(clicks.writeStream.foreachBatch(_batch), checkpoint, available_now)


def run_event_file_export(clicks: DataFrame, output_dir: str, checkpoint: str, trigger_interval: str | None = None,
                          lines_per_file: int = 4_000_000):
    """Event lines as UTF-8 text part files; the file sink's commit log makes a restart
    neither lose nor repeat lines.

    Part files are closed at the end of every trigger, so ``trigger_interval`` (say ``5 minutes``)
    bounds their age and idle time, and after ``lines_per_file`` lines (1 GiB at 268 bytes a line).
    Without an interval the job stops when the input is read.
    """
    from eventflow.plans.delivery import event_lines

    lines = event_lines(clicks).select("line").writeStream.format("text").option("path", output_dir)
    writer = lines.option("maxRecordsPerFile", lines_per_file).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)).start()


def run_chunked_delivery(clicks: DataFrame, receiver_factory, checkpoint: str, chunk_size: int = 10,
                         available_now: bool = True):
    """Deliver views to a receiver in groups of at most ``chunk_size``."""
    from eventflow.sinks.delivery import chunked_delivery

    cols = clicks.select("click_id", "user", "url", "ts", "arrival_seq")
    return _start(cols.writeStream.foreachBatch(chunked_delivery(receiver_factory, chunk_size)), checkpoint, available_now)


def run_day_totals(clicks: DataFrame, output_dir: str, checkpoint: str, trigger_interval: str | None = None):
    """Day totals that are also reported while the day is open: ``(day_start, pv, uv)`` after every trigger.

    The stream counts views per day and user. Each batch stores the counts that changed, then
    sums the current ones, so users are counted exactly. Reports lie under ``totals`` by
    ``batch_id``; without ``trigger_interval`` the job stops when the input is read.
    """
    from eventflow.functions.time import DAY_MS

    counts = clicks.groupBy(window_start("ts", DAY_MS).alias("day_start"), "user").agg(F.count(F.lit(1)).alias("cnt"))

    def _batch(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_batch(batch, batch_id, f"{output_dir}/users")
        current = upsert_log.read_current(batch.sparkSession, f"{output_dir}/users", ["day_start", "user"])
        totals = current.groupBy("day_start").agg(F.sum("cnt").alias("pv"), F.count("user").alias("uv"))
        upsert_log.write_batch(totals, batch_id, f"{output_dir}/totals")

    writer = counts.writeStream.outputMode("update").foreachBatch(_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)).start()


def with_event_time(events: DataFrame, delay: str, ts: str = "ts") -> DataFrame:
    """Events with ``event_time`` from epoch milliseconds; the watermark stays ``delay`` behind the latest."""
    return events.withColumn("event_time", F.timestamp_millis(ts)).withWatermark("event_time", delay)


def run_url_ranking(clicks: DataFrame, output_dir: str, checkpoint: str, delay: str, n: int = 2, available_now: bool = True):
    """The ``n`` most viewed URLs of each 10-second window sliding by 5 seconds, once the window is complete.

    A window is counted and ranked when the watermark has passed its end; views that come later
    than ``delay`` are left out. Each batch overwrites its own folder, so a replay adds nothing.
    """
    from eventflow.operators.windows import top_n

    views = with_event_time(clicks.where(F.col("url").isNotNull()), delay)
    counts = views.groupBy(F.window("event_time", "10 seconds", "5 seconds").alias("w"), "url").agg(F.count(F.lit(1)).alias("cnt"))
    closed = counts.select(F.unix_millis("w.start").alias("window_start"), F.unix_millis("w.end").alias("window_end"), "url", "cnt")

    def _batch(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n)
        upsert_log.write_batch(ranked.select("window_start", "window_end", "url", "cnt", "rnk"), batch_id, output_dir)

    return _start(closed.writeStream.outputMode("append").foreachBatch(_batch), checkpoint, available_now)


CHANGE_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])


def latest_account_changes(changes: DataFrame) -> DataFrame:
    """Per account, its change with the largest log position (batch or stream). Repeated
    deliveries of a position are harmless: the maximum does not change."""
    from eventflow.plans.cdc import ACCOUNT_ROW_SCHEMA

    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    row = F.from_json(image, ACCOUNT_ROW_SCHEMA)
    staged = changes.select("pos", "op", "ts_ms", row.alias("_r")).where(F.col("_r.id").isNotNull())
    latest = staged.groupBy(F.col("_r.id").alias("account_id")).agg(
        F.max(F.struct("pos", "op", "ts_ms", F.col("_r.name").alias("name"), F.col("_r.age").alias("age"),
                       F.col("_r.total_balance").try_cast("decimal(10,2)").alias("total_balance"))).alias("_l")
    )
    return latest.select(
        "account_id", F.col("_l.name").alias("name"), F.col("_l.age").alias("age"),
        F.col("_l.total_balance").alias("total_balance"), F.col("_l.pos").alias("last_pos"),
        F.col("_l.ts_ms").alias("last_ts_ms"), (F.col("_l.op") == "d").alias("deleted"),
    )


def run_cdc_current_state(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                          files_per_trigger: int | None = None, available_now: bool = True):
    """Merge the change feed (snapshot files first, then changes) into a current-state
    table keyed by account id. Read it with
    ``upsert_log.read_current(spark, output_dir, ["account_id"], deleted="deleted")``."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = latest_account_changes(stream).writeStream.outputMode("update").foreachBatch(upsert_log.batch_writer(output_dir))
    return _start(writer, checkpoint, available_now)
