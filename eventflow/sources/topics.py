"""Topics: string records read from and published to a Kafka-compatible broker.

The broker transport needs the Spark Kafka connector on the classpath. Records
are shaped as the connector expects (``key``/``value`` strings), so the same
DataFrames can be written to files where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A stream of a topic's records as ``key, value`` strings plus the record timestamp."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "timestamp")


def as_records(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Project a DataFrame to topic records."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish records; streams need a checkpoint location."""
    if records.isStreaming:
        return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def write_records_to_files(records: DataFrame, path: str) -> None:
    """Where no broker exists: records as JSON lines, one folder per topic."""
    records.write.mode("append").json(path)
