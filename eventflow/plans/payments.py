"""Payment reconciliation between the shop app and the payment provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table


def first_per_order(payments: DataFrame, cols: list[str]) -> DataFrame:
    """One row per order id: smallest ``ts``, then ``cols`` ascending, nulls first."""
    best = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct("ts", *cols)).alias("_b")
    )
    return best.select("order_id", F.col("_b.ts").alias("ts"), *[F.col(f"_b.{c}").alias(c) for c in cols])


def reconcile(app: DataFrame, provider: DataFrame, tolerance_ms: int = 5_000) -> DataFrame:
    """``matched`` when both sides exist at most ``tolerance_ms`` apart; otherwise
    ``missing_right`` for the app row and ``missing_left`` for the provider row."""
    a = first_per_order(app, ["source"]).select(F.col("order_id").alias("a_order"), F.col("ts").alias("a_ts"))
    p = first_per_order(provider, ["source", "status"]).select(
        F.col("order_id").alias("p_order"), F.col("ts").alias("p_ts"), F.col("source").alias("p_source")
    )
    both = a.join(p, F.col("a_order") == F.col("p_order"), "full")
    return verdicts(both.withColumn("order_id", F.coalesce("a_order", "p_order")), tolerance_ms)


def verdicts(both: DataFrame, tolerance_ms: int) -> DataFrame:
    """The rows of the reconciliation from one row per order: ``order_id, a_ts, p_ts, p_source``."""
    matched = F.coalesce(F.abs(F.col("a_ts") - F.col("p_ts")) <= tolerance_ms, F.lit(False))
    out = F.when(
        matched,
        F.array(F.struct(F.lit("matched").alias("status"), F.col("a_ts").alias("app_ts"), F.col("p_ts").alias("provider_ts"),
                         F.col("p_source").alias("provider_source"))),
    ).otherwise(
        F.filter(
            F.array(
                F.struct(F.lit("missing_right").alias("status"), F.col("a_ts").alias("app_ts"),
                         F.lit(None).cast("long").alias("provider_ts"), F.lit(None).cast("string").alias("provider_source")),
                F.struct(F.lit("missing_left").alias("status"), F.lit(None).cast("long").alias("app_ts"),
                         F.col("p_ts").alias("provider_ts"), F.col("p_source").alias("provider_source")),
            ),
            lambda r: F.coalesce(r["app_ts"], r["provider_ts"]).isNotNull(),
        )
    )
    return both.select("order_id", F.explode(out).alias("r")).select(
        "order_id", "r.status", "r.app_ts", "r.provider_ts", "r.provider_source"
    )


def payment_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile(read_table(spark, base_dir, "app_payments"), read_table(spark, base_dir, "provider_payments"))


_RECONCILE_CTE = """
WITH a AS (SELECT order_id, min(ts) AS ts FROM app_payments WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, ts, source FROM provider_payments WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, source NULLS FIRST, status NULLS FIRST) = 1),
j AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, a.ts AS a_ts, p.ts AS p_ts, p.source AS p_source,
             coalesce(abs(a.ts - p.ts) <= 5000, false) AS m FROM a FULL JOIN p ON a.order_id = p.order_id),
r AS (SELECT order_id, 'matched' AS status, a_ts AS app_ts, p_ts AS provider_ts, p_source AS provider_source FROM j WHERE m
      UNION ALL SELECT order_id, 'missing_right', a_ts, NULL, NULL FROM j WHERE NOT m AND a_ts IS NOT NULL
      UNION ALL SELECT order_id, 'missing_left', NULL, p_ts, p_source FROM j WHERE NOT m AND p_ts IS NOT NULL)
"""

PAYMENT_RECONCILE_SQL = _RECONCILE_CTE + "SELECT * FROM r"


def reconcile_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = payment_reconcile(spark, base_dir)
    day = F.to_date(F.timestamp_millis(F.coalesce("app_ts", "provider_ts")))
    return rows.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("n_orders"))


RECONCILE_DAILY_SUMMARY_SQL = _RECONCILE_CTE + """
SELECT CAST(make_timestamp(coalesce(app_ts, provider_ts) * 1000) AS DATE) AS day, status, count(*) AS n_orders FROM r GROUP BY 1, 2
"""
