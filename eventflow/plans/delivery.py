"""Views delivered to files, topics, databases, a key-value hash and a search index.

Each query returns what the target holds after delivery; the matching sink
functions in ``eventflow.sinks`` write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import java_event_time_text
from eventflow.plans.prices import price_stats
from eventflow.sinks.delivery import latest_per_key, upsert_topic_records
from eventflow.sources.tables import read_table


def _clicks(spark, base_dir):
    return read_table(spark, base_dir, "click_events")


def event_lines(clicks: DataFrame) -> DataFrame:
    """Each view as ``Event{user='...', url='...', timestamp=...}`` (nulls as ``null``)."""
    line = F.concat(
        F.lit("Event{user='"), F.coalesce(F.col("user"), F.lit("null")), F.lit("', url='"),
        F.coalesce(F.col("url"), F.lit("null")), F.lit("', timestamp="), java_event_time_text("ts"), F.lit("}"),
    )
    return clicks.select("arrival_seq", line.alias("line"))


def click_file_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_lines(_clicks(spark, base_dir))


def write_event_files(clicks: DataFrame, output_dir: str, max_records_per_file: int = 1_000_000) -> None:
    """Write the event lines as UTF-8 text part files under ``output_dir``."""
    event_lines(clicks).select("line").write.option("maxRecordsPerFile", max_records_per_file).mode("append").text(output_dir)


CLICK_FILE_EXPORT_SQL = """
SELECT arrival_seq, 'Event{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
       || strftime(make_timestamp((ts - ts % 1000) * 1000), '%Y-%m-%d %H:%M:%S') || '.'
       || CASE WHEN ts % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST(ts % 1000 AS VARCHAR), 3, '0'), '0') END || '}' AS line
FROM click_events
"""


def click_jdbc_append(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clicks(spark, base_dir).select("user", "url")


CLICK_JDBC_APPEND_SQL = 'SELECT "user", url FROM click_events'


def last_url_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = _clicks(spark, base_dir).where(F.col("user").isNotNull())
    return latest_per_key(clicks, ["user"], "arrival_seq", ["url", "ts"])


LAST_URL_UPSERT_SQL = """
SELECT "user", url, ts FROM click_events WHERE "user" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY arrival_seq DESC) = 1
"""


def last_url_hash(spark: SparkSession, base_dir: str, hash_name: str = "event_tmp") -> DataFrame:
    clicks = _clicks(spark, base_dir).where(F.col("user").isNotNull() & F.col("url").isNotNull())
    latest = latest_per_key(clicks, ["user"], "arrival_seq", ["url"])
    return latest.select(F.lit(hash_name).alias("hash_name"), F.col("user").alias("field"), F.col("url").alias("value"))


LAST_URL_HASH_SQL = """
SELECT 'event_tmp' AS hash_name, "user" AS field, url AS value FROM click_events
WHERE "user" IS NOT NULL AND url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY arrival_seq DESC) = 1
"""


def click_index_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = latest_per_key(_clicks(spark, base_dir), ["arrival_seq"], "arrival_seq", ["user", "url"])
    return docs.select(F.col("arrival_seq").alias("doc_id"), "user", "url")


CLICK_INDEX_DOCUMENTS_SQL = 'SELECT DISTINCT arrival_seq AS doc_id, "user", url FROM click_events'


def buffered_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clicks(spark, base_dir).select("click_id", "user", "url", "ts", "arrival_seq")


BUFFERED_DELIVERY_SQL = 'SELECT click_id, "user", url, ts, arrival_seq FROM click_events'


def price_stats_upsert_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = price_stats(read_table(spark, base_dir, "price_events")).select(
        "user_id", "cnt", F.col("_sum").cast("long").alias("sum_price"), "min_price", "max_price"
    )
    return upsert_topic_records(stats, ["user_id"])


PRICE_STATS_UPSERT_TOPIC_SQL = """
SELECT '{"user_id":' || user_id || '}' AS key,
       '{"user_id":' || user_id || ',"cnt":' || count(price) || ',"sum_price":' || coalesce(CAST(sum(price) AS VARCHAR), 'null')
       || ',"min_price":' || coalesce(CAST(min(price) AS VARCHAR), 'null') || ',"max_price":' || coalesce(CAST(max(price) AS VARCHAR), 'null') || '}' AS value
FROM price_events GROUP BY user_id
"""
