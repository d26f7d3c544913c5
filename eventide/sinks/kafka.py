"""Publishing rows as keyless UTF-8 JSON messages to a Kafka topic (or a stand-in folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def json_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(key NULL, value = UTF-8 JSON object of ``columns``), the shape Kafka's writer expects."""
    body = F.to_json(F.struct(*[F.col(c) for c in (columns or df.columns)]))
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a batch of (key, value) messages to ``topic``."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Continuously write (key, value) messages to ``topic``; at-least-once, like Kafka's sink."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Stand-in for a topic: the same (key, value) messages as Parquet files."""
    messages.write.mode("overwrite").parquet(folder)
