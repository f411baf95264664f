"""A keyed table kept as an append-only log of micro-batch updates.

Each micro-batch writes the rows it changed into its own folder
``batch_id=<n>``, overwriting that folder. A replayed batch (after a failure
or restart) rewrites the same folder, so delivery is exactly once without a
transactional table format. The current table is the latest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def batch_writer(path: str):
    """A ``foreachBatch`` function that appends each batch to the log at ``path``."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)

    return _write


def read_current(spark: SparkSession, path: str, keys: list[str], deleted: str | None = None) -> DataFrame:
    """The latest row per key across all batches; rows flagged by ``deleted`` are dropped."""
    log = spark.read.parquet(path)
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("_r"))
    out = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
    if deleted:
        out = out.where(~F.col(deleted)).drop(deleted)
    return out
