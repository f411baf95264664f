"""Day-to-date coupon totals that a stream keeps up to date, with corrections for late grants.

A grant changes every total of its day that ends after it. The stream therefore stores what each batch
adds at each 5-second step, and reports totals only at steps where something was granted, from the
first changed one on; the steps between have the same totals and are filled in when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import DAY_MS, epoch_ms, window_start
from eventflow.operators.sequence import CURRENT, UNBOUNDED
from eventflow.sinks import upsert_log
from eventflow.streaming.keyed import start_keyed, stream_folder, table_stream

STEP_MS = 5_000
STEP_SCHEMA = "step long, money long, with_money long, batch_id long, day long"
FIRST_SCHEMA = "id long, step long, batch_id long, day long"


def run_coupon_totals(coupons: DataFrame, output_dir: str, checkpoint: str, available_now: bool = True):
    """Keep money granted and distinct ids of each UTC day up to every 5-second step, from a stream of grants.

    Grants may come in any order and however late. After each batch the changed totals of all its days are
    written, also of days that aren't over; :func:`read_coupon_totals` gives the current table. Each batch
    stores its first step of every day and coupon id; an id counts at the earliest one of all batches.
    Grants without a time are left out.
    """
    t = epoch_ms("row_time")
    day = window_start(t, DAY_MS)
    grants = coupons.where(F.col("row_time").isNotNull()).select(
        day.alias("day"), F.floor((t - day) / STEP_MS + 1).cast("long").alias("step"), "id", F.col("money").cast("long").alias("money")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("day", "step").agg(F.sum("money").alias("money"), F.count("money").alias("with_money"))
        firsts = batch.where(F.col("id").isNotNull()).groupBy("day", "id").agg(F.min("step").alias("step"))
        stored = []
        for rows, name, schema in ((sums, "steps", STEP_SCHEMA), (firsts, "firsts", FIRST_SCHEMA)):
            rows.write.mode("overwrite").partitionBy("day").parquet(f"{output_dir}/{name}/batch_id={batch_id}")
            stored.append(batch.sparkSession.read.schema(schema).parquet(f"{output_dir}/{name}").where(F.col("batch_id") <= batch_id))
        changed = stored[0].where(F.col("batch_id") == batch_id).groupBy("day").agg(F.min("step").alias("from_step"))
        # One row for each day of the batch, so it is small; it also limits the folders to read.
        totals = running_totals(*(rows.join(F.broadcast(changed), "day") for rows in stored))
        upsert_log.write_batch(totals.where("step >= from_step").drop("from_step"), batch_id, f"{output_dir}/totals")

    return start_keyed(grants, output_dir, checkpoint, available_now, write)


def running_totals(sums: DataFrame, firsts: DataFrame) -> DataFrame:
    """Totals at each step that something was added to; a day has at most 17,280 of them."""
    ids = firsts.groupBy("day", "from_step", "id").agg(F.min("step").alias("step")).groupBy("day", "from_step", "step").agg(F.count("id").alias("ids"))
    added = sums.select("day", "from_step", "step", "money", "with_money", F.lit(0).cast("long").alias("ids")).unionByName(ids, allowMissingColumns=True)
    steps = added.groupBy("day", "from_step", "step").agg(*[F.sum(c).alias(c) for c in ("money", "with_money", "ids")])
    so_far = Window.partitionBy("day").orderBy("step").rowsBetween(UNBOUNDED, CURRENT)
    money = F.when(F.sum("with_money").over(so_far) > 0, F.sum("money").over(so_far))
    return steps.select("day", "from_step", "step", money.alias("sum_money"), F.sum("ids").over(so_far).alias("count_distinct_id"))


def read_coupon_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current totals at every step from a day's first grant to its end, as ``plans.prices.coupon_cumulate`` returns them."""
    reported = upsert_log.read_current(spark, f"{output_dir}/totals", ["day", "step"])
    following = F.lead("step", 1, DAY_MS // STEP_MS + 1).over(Window.partitionBy("day").orderBy("step"))
    filled = reported.withColumn("until", following - 1).withColumn("step", F.explode(F.sequence("step", "until")))
    return filled.select(F.col("day").alias("window_start"), (F.col("day") + F.col("step") * STEP_MS).alias("window_end"), "sum_money", "count_distinct_id")


def coupon_cumulate_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coupon totals from a stream over all grants, in a new folder under the shared checkpoint folder."""
    folder = stream_folder(spark, "coupons")
    run_coupon_totals(table_stream(spark, base_dir, "coupon_grants"), f"{folder}/table", f"{folder}/state").awaitTermination()
    return read_coupon_totals(spark, f"{folder}/table")
