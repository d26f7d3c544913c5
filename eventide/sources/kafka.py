"""Message tables from a Kafka topic.

The jobs read message tables shaped ``(msg_offset, arrival_ts, value)``.  A
Kafka stream (``spark.readStream.format("kafka")``) carries the same
information as ``offset``, ``timestamp`` and a binary ``value``; :func:`messages`
maps one onto the other, so every continuous job can run on a topic.  The
Kafka connector must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id_prefix: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A stream of the topic's records; the query's checkpoint, not a consumer group, tracks progress."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def messages(records: DataFrame) -> DataFrame:
    """Kafka records as a message table: (msg_offset, arrival_ts, value as UTF-8 text)."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
