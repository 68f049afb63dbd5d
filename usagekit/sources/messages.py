"""Topic messages: JSON payloads with keys, and the topic reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_messages(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, value) messages: value is a JSON object of the named fields."""
    return df.select(F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*fields)).alias("value"))


def write_messages(messages: DataFrame, servers: str | None, topic: str | None, folder: str | None = None) -> None:
    """Send messages to a Kafka topic, or write them as JSON lines to a folder."""
    if servers and topic:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    elif folder:
        messages.write.mode("append").json(folder)
    else:
        raise ValueError("give Kafka servers and a topic, or a folder")


def read_topic(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest",
               max_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic as (topic_partition, msg_offset, arrival_ts, msg_key, value) strings.

    Needs the Kafka connector on the classpath. The columns match the landed
    topic tables, so every batch job also runs on the live stream.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    raw = reader.load()
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
