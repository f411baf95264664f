"""Raw text lines: word counts, delimited click lines and field reformatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.strings import is_long_text, java_split
from eventflow.operators.sequence import prefix_scan, order_bucket
from eventflow.sources.tables import read_table

CLICK_LINE_SCHEMA = "user STRING, url STRING, ts BIGINT"


def _lines(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines").where(F.col("kind") == kind).select("line_id", "line")


def word_counts(lines: DataFrame, separator_class: str = "[ ]") -> DataFrame:
    words = lines.where(F.col("line").isNotNull()).select(F.explode(java_split("line", separator_class)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def text_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts(_lines(spark, base_dir, "words"))


_JAVA_SPLIT = """CASE WHEN regexp_matches(line, '{sep}') AND regexp_replace(line, '{sep}+$', '') = '' THEN []
     ELSE regexp_split_to_array(regexp_replace(line, '{sep}+$', ''), '{sep}') END"""

TEXT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest({_JAVA_SPLIT.format(sep='[ ]')}) AS word FROM text_lines WHERE kind = 'words' AND line IS NOT NULL)
GROUP BY word
"""


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k-th occurrence of each word, in line order then position: ``word, cnt = k, line_id``.

    A per-word running count; frequent words are split by line ranges so no one
    task holds every occurrence of a common word.
    """
    lines = _lines(spark, base_dir, "words").where(F.col("line").isNotNull())
    tokens = lines.select("line_id", F.posexplode(java_split("line", "[ ,]")).alias("tpos", "word"))
    counted = prefix_scan(
        tokens, ["word"], ["line_id", "tpos"], order_bucket("line_id", 1 << 16), [("cnt", "sum", F.lit(1).cast("long"))]
    )
    return counted.select("word", "cnt", "line_id")


RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, unnest({_JAVA_SPLIT.format(sep='[ ,]')}) AS word,
                  unnest(range(len({_JAVA_SPLIT.format(sep='[ ,]')}))) AS tpos
           FROM text_lines WHERE kind = 'words' AND line IS NOT NULL)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY line_id, tpos) AS cnt, line_id FROM t
"""


def parse_delimited(lines: DataFrame, separator: str) -> DataFrame:
    """``user, url, ts`` from lines of exactly three fields; adds ``valid``. Fields are
    not trimmed; ``ts`` must be a decimal integer that fits in ``bigint``."""
    parts = F.split(F.col("line"), "[" + separator + "]", -1)
    ok = F.col("line").isNotNull() & (F.size(parts) == 3) & is_long_text(F.get(parts, 2))
    return lines.select(
        "*", F.get(parts, 0).alias("user"), F.get(parts, 1).alias("url"),
        F.when(ok, F.get(parts, 2).try_cast("long")).alias("ts"), F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All click lines, comma- and space-separated, parsed and flagged ``valid``."""
    lines = read_table(spark, base_dir, "text_lines").where(F.col("kind").isin("click_csv", "click_ssv"))
    csv = parse_delimited(lines.where(F.col("kind") == "click_csv").select("line_id", "line"), ",")
    ssv = parse_delimited(lines.where(F.col("kind") == "click_ssv").select("line_id", "line"), " ")
    return csv.unionByName(ssv)


def parse_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_lines(spark, base_dir).where("valid").select("line_id", "user", "url", "ts")


def quarantined_click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines ``parse_click_lines`` routes out, with their id and raw text."""
    return click_lines(spark, base_dir).where(~F.col("valid")).select("line_id", "line")


_PARSE = """
SELECT line_id, string_split(line, '{sep}') AS f FROM text_lines WHERE kind = '{kind}' AND line IS NOT NULL
"""

PARSE_CLICK_LINES_SQL = f"""
WITH p AS ({_PARSE.format(sep=',', kind='click_csv')} UNION ALL {_PARSE.format(sep=' ', kind='click_ssv')})
SELECT line_id, f[1] AS "user", f[2] AS url, CAST(f[3] AS BIGINT) AS ts FROM p
WHERE len(f) = 3 AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""


def click_csv_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = parse_delimited(_lines(spark, base_dir, "click_csv"), ",").where("valid")
    return valid.groupBy("user").agg(F.count(F.lit(1)).alias("cnt"))


CLICK_CSV_USER_COUNTS_SQL = f"""
WITH p AS ({_PARSE.format(sep=',', kind='click_csv')})
SELECT f[1] AS "user", count(*) AS cnt FROM p
WHERE len(f) = 3 AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL GROUP BY 1
"""


def insert_user_counts(spark: SparkSession, lines: DataFrame, table: str, location: str | None = None) -> None:
    """Declare a typed click table over headerless CSV lines, count views per user and
    ``INSERT INTO`` a declared output table."""
    valid = parse_delimited(lines, ",").where("valid").select("user", "url", "ts")
    valid.createOrReplaceTempView("_click_csv_table")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (user STRING, cnt BIGINT) USING parquet{where}")
    spark.sql(f"INSERT INTO {table} SELECT user, count(1) AS cnt FROM _click_csv_table GROUP BY user")


def union_click_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "click_events").select("user", "url", "ts", F.lit("log").alias("source"))
    lines = parse_click_lines(spark, base_dir).select("user", "url", "ts", F.lit("lines").alias("source"))
    return log.unionByName(lines)


UNION_CLICK_SOURCES_SQL = f"""
SELECT "user", url, ts, 'log' AS source FROM click_events
UNION ALL SELECT "user", url, ts, 'lines' FROM ({PARSE_CLICK_LINES_SQL})
"""


def reformat_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "etl").where(F.col("line").isNotNull())
    fields = java_split("line", "[,]")
    return lines.where(F.size(fields) >= 6).select(
        "line_id", F.concat(F.get(fields, 2), F.lit("****"), F.get(fields, 5)).alias("value")
    )


REFORMAT_FIELDS_SQL = f"""
WITH f AS (SELECT line_id, {_JAVA_SPLIT.format(sep='[,]')} AS f FROM text_lines WHERE kind = 'etl' AND line IS NOT NULL)
SELECT line_id, f[3] || '****' || f[6] AS value FROM f WHERE len(f) >= 6
"""
