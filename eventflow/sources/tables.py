"""Reading the event tables.

Tables are parquet files named ``<name>.parquet`` inside one folder. Only the
columns a query selects are read (Catalyst prunes the scan), and filters on
them are pushed into the parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import use_utc

TABLES = (
    "click_events", "text_lines", "login_events", "order_events", "app_payments",
    "provider_payments", "sensor_messages", "price_events", "coupon_grants",
    "user_actions", "action_rules", "account_changes", "order_payment_log",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the folder ``base_dir``; the session is switched to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))
