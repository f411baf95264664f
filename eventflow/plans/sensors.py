"""Sensor gateway ingest: JSON arrays of points to rows, and points regrouped per timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.json_points import explode_points, merge_concatenated_arrays
from eventflow.functions.time import HOUR_MS, window_start
from eventflow.sources.tables import read_table


def sensor_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_points(read_table(spark, base_dir, "sensor_messages").select("msg_id", "payload"))


_POINTS_SQL = """
WITH m AS (SELECT msg_id, {payload} AS payload FROM sensor_messages),
v AS (SELECT msg_id, payload FROM m WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'),
e AS (SELECT msg_id, u.pos - 1 AS pos, u.elem FROM v,
      LATERAL (SELECT unnest(json_extract(payload, '$[*]')) AS elem, unnest(range(1, CAST(json_array_length(payload) AS BIGINT) + 1)) AS pos) u),
k AS (SELECT * FROM e WHERE json_type(elem) = 'OBJECT' AND list_sort(json_keys(elem)) = ['p', 'q', 't', 'v']
      AND json_type(elem, '$.p') = 'VARCHAR' AND json_type(elem, '$.q') = 'VARCHAR'
      AND json_type(elem, '$.t') = 'VARCHAR' AND json_type(elem, '$.v') = 'VARCHAR'),
s AS (SELECT msg_id, CAST(pos AS INTEGER) AS pos, elem ->> 'p' AS p, elem ->> 't' AS t, elem ->> 'v' AS v, elem ->> 'q' AS q FROM k)
SELECT msg_id, pos, p, epoch_ms(strptime(t, '%Y-%m-%d %H:%M:%S.%g')) AS t_ms, v, q FROM s
WHERE trim(v, ' ') <> 'false' AND regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}')
  AND try_strptime(t, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
"""

SENSOR_JSON_INGEST_SQL = _POINTS_SQL.format(payload="payload")


def sensor_concat_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = read_table(spark, base_dir, "sensor_messages").select(
        "msg_id", merge_concatenated_arrays("payload").alias("payload")
    )
    return explode_points(messages)


SENSOR_CONCAT_INGEST_SQL = _POINTS_SQL.format(payload="replace(payload, '][', ',')")


def points_by_time(points: DataFrame) -> DataFrame:
    """One row per point time: the points ``(p, v, q)`` ordered by message, then position."""
    grouped = points.groupBy("t_ms").agg(F.sort_array(F.collect_list(F.struct("msg_id", "pos", "p", "v", "q"))).alias("_pts"))
    return grouped.select("t_ms", F.transform("_pts", lambda x: F.struct(x["p"].alias("p"), x["v"].alias("v"), x["q"].alias("q"))).alias("points"))


def sensor_time_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return points_by_time(sensor_json_ingest(spark, base_dir))


SENSOR_TIME_GROUPS_SQL = "WITH pts AS (" + SENSOR_JSON_INGEST_SQL + """)
SELECT t_ms, list({'p': p, 'v': v, 'q': q} ORDER BY msg_id, pos) AS points FROM pts GROUP BY t_ms
"""


def sensor_p1_groups(spark: SparkSession, base_dir: str, sensor: str = "p1") -> DataFrame:
    groups = sensor_time_groups(spark, base_dir)
    kept = groups.where(F.exists("points", lambda x: x["p"] == sensor))
    return kept.select("t_ms", "points", F.size("points").alias("n_points"))


SENSOR_P1_GROUPS_SQL = "WITH g AS (" + SENSOR_TIME_GROUPS_SQL + """)
SELECT t_ms, points, CAST(len(points) AS INTEGER) AS n_points FROM g WHERE list_contains(list_transform(points, lambda x: x.p), 'p1')
"""


def sensor_stream_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the streaming ingest in ``eventflow.streaming.jobs``."""
    return sensor_json_ingest(spark, base_dir)


SENSOR_STREAM_TO_TABLE_SQL = SENSOR_JSON_INGEST_SQL


def hourly_series(points: DataFrame) -> DataFrame:
    """Readings and their mean for each sensor and hour, with the last value carried through silent hours.

    A reading is a point whose value is a plain decimal number. Sums are exact for values of up to 18 digits
    before the point and 10 after it.
    """
    number = F.trim("v")
    readings = points.where(number.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")).withColumn("v", number)
    latest = F.max(F.struct("t_ms", "msg_id", "pos", F.col("v").cast("double").alias("value")))
    hours = readings.groupBy("p", window_start("t_ms", HOUR_MS).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("v").try_cast("decimal(28,10)")).cast("double").alias("total"), latest["value"].alias("last_value")
    )
    following = F.lead("hour").over(Window.partitionBy("p").orderBy("hour"))
    until = F.coalesce(following - HOUR_MS, F.col("hour"))
    filled = hours.withColumn("until", until).withColumn("hour_start", F.explode(F.sequence("hour", "until", F.lit(HOUR_MS).cast("long"))))
    heard = F.col("hour_start") == F.col("hour")
    return filled.select(
        "p", "hour_start", F.when(heard, F.col("n")).otherwise(0).alias("readings"),
        F.when(heard, F.col("total") / F.col("n")).alias("avg_value"), "last_value",
    )


def sensor_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """A regular series per sensor for charts, from the points of all messages."""
    return hourly_series(sensor_json_ingest(spark, base_dir))


SENSOR_HOURLY_SERIES_SQL = "WITH pts AS (" + SENSOR_JSON_INGEST_SQL + r"""),
r AS (SELECT p, t_ms, msg_id, pos, t_ms - t_ms % 3600000 AS h, trim(v, ' ') AS v FROM pts WHERE regexp_full_match(trim(v, ' '), '-?[0-9]+(\.[0-9]+)?')),
s AS (SELECT p, unnest(range(min(h), max(h) + 1, 3600000)) AS h FROM r GROUP BY p),
a AS (SELECT p, h, count(*) AS n, CAST(sum(CAST(v AS DECIMAL(28, 10))) AS DOUBLE) / count(*) AS mean FROM r GROUP BY p, h)
SELECT s.p, s.h AS hour_start, coalesce(a.n, 0) AS readings, a.mean AS avg_value,
       (SELECT CAST(arg_max(r.v, (r.t_ms, r.msg_id, r.pos)) AS DOUBLE) FROM r WHERE r.p = s.p AND r.t_ms < s.h + 3600000) AS last_value
FROM s LEFT JOIN a ON a.p = s.p AND a.h = s.h
"""
