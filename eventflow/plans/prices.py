"""Priced actions per channel and buyer, and coupon budgets over the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import DAY_MS, MINUTE_MS, epoch_ms, truncating_div, window_start
from eventflow.operators.windows import cumulate
from eventflow.sources.tables import read_table


def price_stats(prices: DataFrame) -> DataFrame:
    """Count, exact sum, minimum and maximum of non-null prices per buyer."""
    return prices.groupBy("user_id").agg(
        F.count("price").alias("cnt"), F.sum(F.col("price").cast("decimal(38,0)")).alias("_sum"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    )


def group_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = price_stats(read_table(spark, base_dir, "price_events"))
    return stats.select(
        "user_id", "cnt", F.col("_sum").cast("long").alias("sum_price"), truncating_div("_sum", "cnt").alias("avg_price"),
        "min_price", "max_price",
    )


GROUP_PRICE_STATS_SQL = """
SELECT user_id, count(price) AS cnt, CAST(sum(price) AS BIGINT) AS sum_price,
       CAST(sum(CAST(price AS HUGEINT)) // nullif(count(price), 0) AS BIGINT) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM price_events GROUP BY 1
"""


def dim_minute_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and minute: views, distinct buyers and price sum/max/min.

    Two phases: first per ``(dim, minute, buyer)``, which collapses a heavy buyer
    map-side, then per ``(dim, minute)``. The distinct count is exact because each
    buyer lands in exactly one first-phase group.
    """
    prices = read_table(spark, base_dir, "price_events").where(F.col("dim").isNotNull())
    staged = prices.select("dim", "user_id", "price", window_start(epoch_ms("row_time"), MINUTE_MS).alias("window_start"))
    per_buyer = staged.groupBy("dim", "window_start", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"), F.max("price").alias("mx"), F.min("price").alias("mn")
    )
    return per_buyer.groupBy("dim", "window_start").agg(
        F.sum("n").alias("pv"), F.count("user_id").alias("uv"), F.sum("s").alias("sum_price"),
        F.max("mx").alias("max_price"), F.min("mn").alias("min_price"),
    )


DIM_MINUTE_STATS_SQL = """
SELECT dim, epoch_ms(row_time) - epoch_ms(row_time) % 60000 AS window_start, count(*) AS pv, count(DISTINCT user_id) AS uv,
       CAST(sum(price) AS BIGINT) AS sum_price, max(price) AS max_price, min(price) AS min_price
FROM price_events WHERE dim IS NOT NULL GROUP BY 1, 2
"""


def coupon_cumulate(spark: SparkSession, base_dir: str) -> DataFrame:
    coupons = read_table(spark, base_dir, "coupon_grants").select("id", "money", epoch_ms("row_time").alias("t"))
    out = cumulate(coupons, "t", 5_000, DAY_MS, sums={"sum_money": F.col("money")}, distinct={"count_distinct_id": F.col("id")})
    return out.select("window_start", "window_end", F.col("sum_money").cast("long").alias("sum_money"), "count_distinct_id")


COUPON_CUMULATE_SQL = """
WITH r AS (SELECT epoch_ms(row_time) - epoch_ms(row_time) % 86400000 AS d, (epoch_ms(row_time) % 86400000) // 5000 + 1 AS k, id, money
           FROM coupon_grants),
days AS (SELECT d, min(k) AS k0 FROM r GROUP BY d),
steps AS (SELECT d, unnest(range(k0, 17281)) AS k FROM days),
st AS (SELECT d, k, sum(money) AS s, count(money) AS n FROM r GROUP BY 1, 2),
fi AS (SELECT d, min(k) AS k FROM r GROUP BY d, id),
ui AS (SELECT d, k, count(*) AS u FROM fi GROUP BY 1, 2)
SELECT s.d AS window_start, s.d + s.k * 5000 AS window_end,
       CASE WHEN sum(coalesce(st.n, 0)) OVER w > 0 THEN CAST(sum(coalesce(st.s, 0)) OVER w AS BIGINT) END AS sum_money,
       CAST(sum(coalesce(ui.u, 0)) OVER w AS BIGINT) AS count_distinct_id
FROM steps s LEFT JOIN st USING (d, k) LEFT JOIN ui USING (d, k)
WINDOW w AS (PARTITION BY s.d ORDER BY s.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def coupon_budget_alert(spark: SparkSession, base_dir: str, limit: int = 1_000) -> DataFrame:
    return coupon_cumulate(spark, base_dir).where(F.col("sum_money") > limit)


COUPON_BUDGET_ALERT_SQL = "SELECT * FROM (" + COUPON_CUMULATE_SQL + ") WHERE sum_money > 1000"
