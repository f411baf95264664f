"""Delivery to external systems from distributed tasks.

Clients are created inside each task from a caller-supplied factory (a
picklable callable), used for a whole partition, and closed at its end. Every
sink is idempotent on replay: records carry stable ids, or a micro-batch is
delivered under its ``batch_id`` so a receiver can drop a repeated batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import partial
from itertools import count, groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _rows(it: Iterable) -> Iterable[dict]:
    for row in it:
        yield row.asDict()


def hash_set(df: DataFrame, hash_name: str, field: str, value: str, client_factory: Callable) -> None:
    """``HSET hash_name field value`` for every row, one client per task."""

    def _send(it):
        client = client_factory()
        try:
            for r in _rows(it):
                client.hset(hash_name, r[field], r[value])
        finally:
            client.close()

    df.select(field, value).foreachPartition(_send)


def bulk_index(df: DataFrame, id_col: str, client_factory: Callable, batch_size: int = 500) -> None:
    """Index documents in bulk requests; the document id makes retries overwrite."""

    def _send(it):
        client = client_factory()
        try:
            batch = []
            for r in _rows(it):
                batch.append((r[id_col], {k: v for k, v in r.items() if k != id_col}))
                if len(batch) >= batch_size:
                    client.bulk(batch)
                    batch = []
            if batch:
                client.bulk(batch)
        finally:
            client.close()

    df.foreachPartition(_send)


def chunked_delivery(receiver_factory: Callable, chunk_size: int = 10, splits: int = 64):
    """A ``foreachBatch`` function that hands rows to a receiver in groups of at most ``chunk_size``;
    smaller last groups are delivered too.

    Rows are dealt to ``splits`` parts and ordered by their content, never by how Spark cut the
    batch into tasks. A batch that is replayed after a restart, on any number of cores, thus gives
    the same groups under the same tags ``(batch_id, part, group number)``, and a receiver can
    ignore those it already has. Keep both numbers as they are while a checkpoint is in use.
    """

    def _send(batch_id: int, rows: Iterable) -> None:
        receiver = receiver_factory()
        try:
            for part, own in groupby(_rows(rows), key=lambda r: r["_part"]):
                records = ({k: v for k, v in r.items() if k != "_part"} for r in own)
                for number in count():
                    if not (chunk := list(islice(records, chunk_size))):
                        break
                    receiver.deliver((batch_id, part, number), chunk)
        finally:
            receiver.close()

    def _deliver(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.withColumn("_part", F.pmod(F.xxhash64(*batch.columns), F.lit(splits)).cast("int"))
        ordered = dealt.repartition("_part").sortWithinPartitions("_part", *batch.columns)
        ordered.foreachPartition(partial(_send, batch_id))

    return _deliver


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a database table (parallel inserts, one connection per task)."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run the statements in one transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        for statement in statements:
            conn.createStatement().executeUpdate(statement)
        conn.commit()
    finally:
        conn.close()


def jdbc_batch_append(url: str, table: str, properties: dict[str, str]):
    """``foreachBatch`` form: rows carry their ``batch_id``, and rows that an earlier attempt at the
    same batch left behind are deleted first. The table must exist and have that column."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        _execute(batch.sparkSession, url, properties, [f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}"])
        jdbc_append(batch.withColumn("batch_id", F.lit(batch_id)), url, table, properties)

    return _write


def upsert_topic_records(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Records for an upsert (compacted) topic: JSON key of the primary key columns and
    a JSON value of all columns, nulls written as JSON null."""
    opts = {"ignoreNullFields": "false"}
    return df.select(
        F.to_json(F.struct(*key_cols), opts).alias("key"), F.to_json(F.struct(*df.columns), opts).alias("value")
    )


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key (a mergeable aggregate, map-side combined)."""
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *cols)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def upsert_statements(table: str, staging: str, columns: list[str], keys: list[str], quote: Callable[[str], str]) -> list[str]:
    """SQL that updates the rows of ``table`` whose keys are in ``staging`` and inserts the others.

    Plain ``UPDATE`` and ``INSERT``, as not every database has ``MERGE``; ``quote`` quotes a column name.
    """
    same = " AND ".join(f"s.{quote(k)} = {table}.{quote(k)}" for k in keys)
    sets = ", ".join(f"{quote(c)} = (SELECT s.{quote(c)} FROM {staging} s WHERE {same})" for c in columns if c not in keys)
    update = f"UPDATE {table} SET {sets} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same})"
    names, values = ", ".join(map(quote, columns)), ", ".join(f"s.{quote(c)}" for c in columns)
    insert = f"INSERT INTO {table} ({names}) SELECT {values} FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {same})"
    return [update, insert] if sets else [insert]


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: list[str], properties: dict[str, str]) -> None:
    """Update rows by key and insert the rest. ``df`` has one row per key.

    The rows go to a new staging table in parallel, are applied inside the database in one
    transaction, and the staging table is dropped.
    """
    spark = df.sparkSession
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    df.write.jdbc(url, staging, mode="error", properties=properties)
    try:
        _execute(spark, url, properties, upsert_statements(table, staging, df.columns, keys, dialect.quoteIdentifier))
    finally:
        _execute(spark, url, properties, [f"DROP TABLE {staging}"])
