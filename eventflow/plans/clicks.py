"""Per-view clickstream jobs: routing, projections, deduplication, URL functions and registered SQL functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.strings import java_split, register_string_hash, utf16_length
from eventflow.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def first_arrivals(clicks: DataFrame) -> DataFrame:
    """The earliest-arriving copy of each ``click_id`` (smallest ``arrival_seq``).

    A grouped ``min`` over ``struct(arrival_seq, ...)`` is a mergeable aggregate:
    redelivered copies collapse map-side, and no id's copies need to meet in one
    sorted window partition.
    """
    cols = [c for c in clicks.columns if c not in ("click_id", "arrival_seq")]
    best = clicks.groupBy("click_id").agg(F.min(F.struct("arrival_seq", *cols)).alias("_r"))
    return best.select("click_id", *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.arrival_seq").alias("arrival_seq"))


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_arrivals(_clicks(spark, base_dir)).select(
        "click_id", "user", "url", "ts", "arrival_seq", "ingest_time"
    )


DEDUP_FIRST_SQL = """
SELECT click_id, "user", url, ts, arrival_seq, ingest_time FROM click_events
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY arrival_seq) = 1
"""


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clicks(spark, base_dir).where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("cnt")
    )


GROUP_COUNT_SQL = """
SELECT "user", count(*) AS cnt FROM click_events WHERE "user" IS NOT NULL GROUP BY 1
"""


def route_views(clicks: DataFrame, guest: str = "guest") -> DataFrame:
    """Tag each view with the first matching route: ``no_user``, ``guest`` or ``main``."""
    return clicks.withColumn(
        "route",
        F.when(F.col("user").isNull(), F.lit("no_user"))
        .when(F.col("user") == guest, F.lit("guest"))
        .otherwise(F.lit("main")),
    )


def split_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_views(_clicks(spark, base_dir).select("arrival_seq", "user", "url", "ts"))


SPLIT_STREAM_SQL = """
SELECT arrival_seq, "user", url, ts,
       CASE WHEN "user" IS NULL THEN 'no_user' WHEN "user" = 'guest' THEN 'guest' ELSE 'main' END AS route
FROM click_events
"""


def conditional_emit(spark: SparkSession, base_dir: str, target: str = "guest") -> DataFrame:
    clicks = _clicks(spark, base_dir).where(F.col("user") == target)
    return clicks.select(
        "arrival_seq", F.concat(F.col("user"), F.lit(" clicks "), F.coalesce(F.col("url"), F.lit("null"))).alias("line")
    )


CONDITIONAL_EMIT_SQL = """
SELECT arrival_seq, "user" || ' clicks ' || coalesce(url, 'null') AS line FROM click_events WHERE "user" = 'guest'
"""


def url_query_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = _clicks(spark, base_dir).where(F.instr(F.col("url"), "?") > 0)
    query = F.expr("substr(url, instr(url, '?') + 1)")
    return clicks.select(
        "click_id", "arrival_seq", F.posexplode(F.split(query, "&", -1)).alias("pos", "param")
    ).withColumn("pos", F.col("pos").cast("int"))


URL_QUERY_UNNEST_SQL = """
SELECT click_id, arrival_seq, CAST(u.pos - 1 AS INTEGER) AS pos, u.param
FROM click_events,
     LATERAL (SELECT unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS param,
                     unnest(range(1, len(string_split(substr(url, strpos(url, '?') + 1), '&')) + 1)) AS pos) u
WHERE strpos(url, '?') > 0
"""


# SQL table function: a URL split on '?' into (word, word_len) rows, word_len in
# UTF-16 code units. Registered as a SQL function, so it runs in the JVM.
URL_SPLIT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(u STRING)
RETURNS TABLE (word STRING, word_len INT)
RETURN SELECT w, CAST(length(w) + length(regexp_replace(w, '[^\\\\x{{10000}}-\\\\x{{10FFFF}}]', '')) AS INT)
FROM (SELECT explode(
  CASE WHEN u LIKE '%?%' AND regexp_replace(u, '[?]+\\\\z', '') = '' THEN array()
       ELSE split(regexp_replace(u, '[?]+\\\\z', ''), '[?]', -1) END) AS w)
"""


def register_url_split(spark: SparkSession, name: str = "split_url") -> str:
    spark.sql(URL_SPLIT_FUNCTION_SQL.format(name=name))
    return name


def url_split_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    fn = register_url_split(spark)
    _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("arrival_seq", "user", "url") \
        .createOrReplaceTempView("_views_for_split")
    return spark.sql(f"SELECT v.arrival_seq, v.user, s.word, s.word_len FROM _views_for_split v, LATERAL {fn}(v.url) s")


def url_split_columns(clicks: DataFrame) -> DataFrame:
    """The same split as native columns (no registration needed)."""
    pieces = clicks.where(F.col("url").isNotNull()).select(
        "arrival_seq", "user", F.explode(java_split("url", "[?]")).alias("word")
    )
    return pieces.withColumn("word_len", utf16_length("word"))


URL_SPLIT_UDTF_SQL = r"""
WITH p AS (SELECT arrival_seq, "user",
                  CASE WHEN url LIKE '%?%' AND regexp_replace(url, '[?]+\\\\z', '') = '' THEN []
                       ELSE string_split(regexp_replace(url, '[?]+\\\\z', ''), '?') END AS pieces
           FROM click_events WHERE url IS NOT NULL)
SELECT arrival_seq, "user", w AS word,
       CAST(length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS word_len
FROM p, unnest(pieces) AS t(w)
"""


URL_STRING_HASH_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM click_events WHERE url IS NOT NULL),
units AS (SELECT url, flatten(list_transform(range(1, length(url) + 1), lambda i:
            CASE WHEN unicode(substr(url, i, 1)) < 65536 THEN [CAST(unicode(substr(url, i, 1)) AS BIGINT)]
                 ELSE [CAST(55296 + ((unicode(substr(url, i, 1)) - 65536) >> 10) AS BIGINT),
                       CAST(56320 + ((unicode(substr(url, i, 1)) - 65536) & 1023) AS BIGINT)] END)) AS cu FROM u),
h AS (SELECT url, list_reduce(list_prepend(CAST(0 AS BIGINT), cu), lambda acc, x: (acc * 31 + x) % 4294967296) AS h FROM units)
SELECT url, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS url_hash FROM h
"""


def url_string_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    fn = register_string_hash(spark)
    _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("url").distinct() \
        .createOrReplaceTempView("_urls_for_hash")
    return spark.sql(f"SELECT url, {fn}(url) AS url_hash FROM _urls_for_hash")


# SQL aggregate split into mergeable parts: accumulate with sum(), finish with a
# registered function. The partial sums merge map-side, so no user's rows are
# gathered in one place.
WEIGHTED_AVG_FINISH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(weighted_sum DECIMAL(38,0), weight_sum DECIMAL(38,0))
RETURNS BIGINT
RETURN CAST(weighted_sum DIV nullif(weight_sum, 0) AS BIGINT)
"""


def register_weighted_avg(spark: SparkSession, name: str = "weighted_avg_finish") -> str:
    spark.sql(WEIGHTED_AVG_FINISH_SQL.format(name=name))
    return name


def weighted_avg_ts(spark: SparkSession, base_dir: str, weight: int = 1) -> DataFrame:
    fn = register_weighted_avg(spark)
    _clicks(spark, base_dir).where(F.col("user").isNotNull()).select("user", "ts") \
        .createOrReplaceTempView("_views_for_wavg")
    return spark.sql(
        f"""SELECT user, {fn}(sum(CAST(ts AS DECIMAL(38,0)) * {weight}), sum(CAST({weight} AS DECIMAL(38,0)))) AS w_avg_ts
            FROM _views_for_wavg GROUP BY user"""
    )


def register_weighted_aggregate(spark: SparkSession, name: str = "weighted_avg") -> str:
    """Register the aggregate ``weighted_avg(value BIGINT, weight BIGINT)`` for SQL.

    It is exact, rounds toward zero, skips rows with a null and gives null when the weights sum to
    zero. All rows of a group go through one task: for very large groups, count equal values first
    and pass the counts as weights, or use :func:`weighted_avg_ts`, whose sums merge.
    """
    @F.arrow_udf("long")
    def weighted_avg(value: pa.Array, weight: pa.Array) -> int:
        pairs = [(v, w) for v, w in zip(value.to_pylist(), weight.to_pylist(), strict=True) if None not in (v, w)]
        total, weights = sum(v * w for v, w in pairs), sum(w for _, w in pairs)
        if not weights:
            return None
        size = abs(total) // abs(weights)
        return size if (total < 0) == (weights < 0) else -size

    spark.udf.register(name, weighted_avg)
    return name


WEIGHTED_AVG_TS_SQL = """
SELECT "user", CAST(sum(CAST(ts AS HUGEINT)) // count(*) AS BIGINT) AS w_avg_ts
FROM click_events WHERE "user" IS NOT NULL GROUP BY 1
"""


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day.

    Views become one row per user and day before users are compared, so a busy user is a few rows.
    """
    day = F.to_date(F.timestamp_millis("ts"))
    days = _clicks(spark, base_dir).where(F.col("user").isNotNull()).groupBy("user", day.alias("day")).agg(F.count(F.lit(1)).alias("views"))
    seen = days.groupBy("user").agg(F.min("day").alias("cohort_day"), F.collect_list("day").alias("days"))
    back = seen.select("cohort_day", F.explode("days").alias("day"))
    return back.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count(F.lit(1)).alias("users"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT "user", CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM click_events WHERE "user" IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY "user") AS cohort_day FROM d)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_no, count(*) AS users FROM f GROUP BY 1, 2
"""
