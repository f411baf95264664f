"""Coupon totals of a stream equal the batch totals for any order of arrival, and late grants correct them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import prices
from eventflow.sources.tables import read_table
from eventflow.streaming import coupons
from tests.test_keyed_streams import bag, in_two_runs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_do_not_depend_on_arrival(spark, root, tmp_path, folder):
    grants = read_table(spark, f"{root}/{folder}", "coupon_grants")

    def start():
        stream = spark.readStream.schema(grants.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/grants")
        return coupons.run_coupon_totals(stream, f"{tmp_path}/out", f"{tmp_path}/state")

    in_two_runs({"grants": grants}, F.xxhash64("row_time", "id"), str(tmp_path), start)
    assert bag(coupons.read_coupon_totals(spark, f"{tmp_path}/out")) == bag(prices.coupon_cumulate(spark, f"{root}/{folder}"))


def test_a_late_grant_corrects_reported_totals(spark, tmp_path):
    """Made-up grants of one day: the late ones come before all others, one with an id that is known already."""
    at = lambda second: dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=dt.UTC)
    batches = [[(1, 10, at(12)), (2, None, at(22))], [(1, 5, at(6)), (3, None, at(1)), (4, 9, None), (None, 1, at(22))]]
    reported = []
    for rows in batches:
        table = spark.createDataFrame(rows, "id long, money long, row_time timestamp")
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/grants")
        stream = spark.readStream.schema(table.schema).parquet(f"{tmp_path}/grants")
        coupons.run_coupon_totals(stream, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        found = coupons.read_coupon_totals(spark, f"{tmp_path}/out").orderBy("window_end").collect()
        day = found[0].window_start
        reported.append({(r.window_end - day) // 5000: (r.sum_money, r.count_distinct_id) for r in found})
    first, second = reported
    assert [first.get(k) for k in (1, 2, 3, 4, 5, 17_280)] == [None, None, (10, 1), (10, 1), (10, 2), (10, 2)]
    assert [second.get(k) for k in (1, 2, 3, 4, 5, 17_280)] == [(None, 1), (5, 2), (15, 2), (15, 2), (16, 3), (16, 3)]


def test_an_id_counts_from_its_earliest_step(spark, tmp_path):
    """Made-up grants: an id counts from its earliest step of all batches, without state kept for each id."""
    at = lambda second: dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=dt.UTC)
    for second in (12, 1, 22):
        grants = spark.createDataFrame([(7, 1, at(second))], "id long, money long, row_time timestamp")
        grants.coalesce(1).write.mode("append").parquet(f"{tmp_path}/grants")
        stream = spark.readStream.schema(grants.schema).parquet(f"{tmp_path}/grants")
        coupons.run_coupon_totals(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = coupons.read_coupon_totals(spark, f"{tmp_path}/out").orderBy("window_end").limit(5).collect()
    assert [(r.sum_money, r.count_distinct_id) for r in found] == [(1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
