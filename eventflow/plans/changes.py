"""Join results as change tables: each arriving row with the rows it adds to, and withdraws from, the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.sequence import SEQ_BUCKET_WIDTH, order_bucket, prefix_scan
from eventflow.sources.tables import read_table

CHANGE_COLUMNS = ["log_pos", "change_no", "op", "order_id", "create_ts", "user_id", "pay_ts", "status"]


def side_columns(row: str, is_order: Column, shown: Column) -> list[Column]:
    """The order's or the payment's columns of ``row``, where ``shown``; null for the other side."""
    part = lambda name, on, alias: F.when(shown & on, F.col(f"{row}{name}")).alias(alias)
    return [part("ts", is_order, "create_ts"), part("user_id", is_order, "user_id"), part("ts", ~is_order, "pay_ts"), part("status", ~is_order, "status")]


def unmatched_rows(log: DataFrame) -> DataFrame:
    """Rows of the log that match nothing when they arrive, as one insert each."""
    return log.select(
        "log_pos", F.lit(1).cast("long").alias("change_no"), F.lit("+I").alias("op"), "order_id", *side_columns("", F.col("side") == "order", F.lit(True))
    )


def join_changes(log: DataFrame) -> DataFrame:
    """Changes to the full outer join of orders and payments with each row of their shared log.

    A row first withdraws the null-padded rows of the other side that it matches, which are there
    only if no row of its own side came before it. It then adds a row for each match, or itself
    null-padded. Positions within an order are counted before rows are joined, so the join's
    output needs no further order.
    """
    log = log.where(F.col("side").isin("order", "payment"))
    one = lambda side: F.when(F.col("side") == side, 1).otherwise(0).cast("long")
    known = log.where(F.col("order_id").isNotNull())
    counts = [("_orders", "sum", one("order")), ("_payments", "sum", one("payment"))]
    placed = prefix_scan(known, ["order_id"], ["log_pos"], order_bucket("log_pos", SEQ_BUCKET_WIDTH), counts)
    is_order = F.col("side") == "order"
    placed = placed.select(
        "log_pos", "side", "order_id", "user_id", "status", "ts",
        F.when(is_order, F.col("_orders")).otherwise(F.col("_payments")).alias("own"),
        F.when(is_order, F.col("_payments")).otherwise(F.col("_orders")).alias("others"),
    )
    alone = unmatched_rows(placed.where("others = 0").unionByName(log.where(F.col("order_id").isNull()), allowMissingColumns=True))
    earlier = placed.select("order_id", *[F.col(c).alias(f"o_{c}") for c in ("log_pos", "side", "user_id", "status", "ts", "own")])
    pairs = placed.where("others > 0").join(earlier, "order_id").where((F.col("side") != F.col("o_side")) & (F.col("o_log_pos") < F.col("log_pos")))
    first = F.col("own") == 1
    added = F.struct(F.lit("+I").alias("op"), (F.col("o_own") + F.when(first, F.col("others")).otherwise(0)).alias("change_no"))
    withdrawn = F.struct(F.lit("-D").alias("op"), F.col("o_own").alias("change_no"))
    changes = pairs.withColumn("change", F.explode(F.when(first, F.array(withdrawn, added)).otherwise(F.array(added))))
    own = side_columns("", is_order, F.col("change.op") == "+I")
    other = side_columns("o_", ~is_order, F.lit(True))
    both = [F.coalesce(a, b).alias(name) for a, b, name in zip(own, other, CHANGE_COLUMNS[4:], strict=True)]
    return changes.select("log_pos", "change.change_no", "change.op", "order_id", *both).unionByName(alone)


def order_payment_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined table of orders and payments as it changes with every row of their log."""
    return join_changes(read_table(spark, base_dir, "order_payment_log"))


ORDER_PAYMENT_CHANGELOG_SQL = """
WITH l AS (SELECT *, CASE WHEN side = 'order' THEN 'payment' ELSE 'order' END AS other FROM order_payment_log),
m AS (SELECT a.*, b.log_pos AS b_pos, b.ts AS b_ts, b.user_id AS b_user, b.status AS b_status,
             NOT EXISTS (SELECT 1 FROM l c WHERE c.order_id = a.order_id AND c.side = a.side AND c.log_pos < a.log_pos) AS is_first
      FROM l a LEFT JOIN l b ON b.order_id = a.order_id AND b.side = a.other AND b.log_pos < a.log_pos),
c AS (SELECT log_pos, '+I' AS op, b_pos, order_id, CASE WHEN side = 'order' THEN ts ELSE b_ts END AS create_ts,
             CASE WHEN side = 'order' THEN user_id ELSE b_user END AS user_id, CASE WHEN side = 'order' THEN b_ts ELSE ts END AS pay_ts,
             CASE WHEN side = 'order' THEN b_status ELSE status END AS status FROM m
      UNION ALL
      SELECT log_pos, '-D', b_pos, order_id, CASE WHEN side = 'order' THEN NULL ELSE b_ts END, CASE WHEN side = 'order' THEN NULL ELSE b_user END,
             CASE WHEN side = 'order' THEN b_ts END, CASE WHEN side = 'order' THEN b_status END FROM m WHERE is_first AND b_pos IS NOT NULL)
SELECT log_pos, row_number() OVER (PARTITION BY log_pos ORDER BY op DESC, b_pos) AS change_no, op, order_id, create_ts, user_id, pay_ts, status FROM c
"""
