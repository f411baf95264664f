"""Account change feed (snapshot reads, then creates, updates and deletes) as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table

ACCOUNT_ROW_SCHEMA = "id BIGINT, name STRING, age INT, total_balance STRING"


def decode_changes(changes: DataFrame) -> DataFrame:
    """One typed row per distinct change event (repeated deliveries share ``pos``).

    The row image is ``after`` for r, c, u and ``before`` for d; the balance text
    becomes ``decimal(10,2)``. Repeated deliveries are identical, so ``distinct`` removes them
    with a hash aggregate.
    """
    once = changes.select("pos", "op", "ts_ms", "before", "after").distinct()
    row = F.from_json(F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")), ACCOUNT_ROW_SCHEMA)
    return once.select("pos", "op", "ts_ms", row.alias("_r")).select(
        "pos", "op", "ts_ms", F.col("_r.id").alias("account_id"), F.col("_r.name").alias("name"),
        F.col("_r.age").alias("age"), F.col("_r.total_balance").try_cast("decimal(10,2)").alias("total_balance"),
    )


def cdc_change_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_changes(read_table(spark, base_dir, "account_changes"))


CDC_CHANGE_TABLE_SQL = """
WITH d AS (SELECT DISTINCT pos, op, ts_ms, before, after FROM account_changes),
i AS (SELECT pos, op, ts_ms, CASE WHEN op = 'd' THEN before ELSE after END AS img FROM d)
SELECT pos, op, ts_ms, CAST(json_extract(img, '$.id') AS BIGINT) AS account_id, json_extract_string(img, '$.name') AS name,
       CAST(json_extract(img, '$.age') AS INTEGER) AS age, TRY_CAST(json_extract_string(img, '$.total_balance') AS DECIMAL(10,2)) AS total_balance
FROM i
"""


def current_state(decoded: DataFrame) -> DataFrame:
    """The latest event per account (largest ``pos``), deletes removed; events without an account id are left out."""
    latest = decoded.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max(F.struct("pos", "op", "ts_ms", "name", "age", "total_balance")).alias("_l")
    )
    return latest.where(F.col("_l.op") != "d").select(
        "account_id", F.col("_l.name").alias("name"), F.col("_l.age").alias("age"),
        F.col("_l.total_balance").alias("total_balance"), F.col("_l.pos").alias("last_pos"),
        F.col("_l.ts_ms").alias("last_ts_ms"),
    )


def cdc_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_state(decode_changes(read_table(spark, base_dir, "account_changes")))


CDC_CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT pos, op, ts_ms, before, after FROM account_changes),
e AS (SELECT pos, op, ts_ms, CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT) AS account_id,
             after FROM d),
l AS (SELECT * FROM e WHERE account_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY pos DESC) = 1)
SELECT account_id, json_extract_string(after, '$.name') AS name, CAST(json_extract(after, '$.age') AS INTEGER) AS age,
       TRY_CAST(json_extract_string(after, '$.total_balance') AS DECIMAL(10,2)) AS total_balance, pos AS last_pos, ts_ms AS last_ts_ms
FROM l WHERE op <> 'd'
"""
