"""Message topics: the broker client, and its offline stand-in of topic files.

Offline, a topic is a folder of Parquet files holding the broker source's
columns (key, value, topic, partition, offset, timestamp, timestampType,
headers), so the same stream code reads either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schemas import MESSAGE

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
TOPIC_FILE = T.StructType(list(MESSAGE.fields) + [T.StructField("headers", HEADERS)])


def publish(messages: DataFrame, topic: str, folder: str, servers: str | None = None) -> None:
    """Send ``messages`` (key, value, optional headers) to ``topic``.

    With ``servers`` this is the broker sink, which flushes its producers
    before each task ends.  Otherwise the messages are appended to the topic's
    files; the task's partition and a per-task increasing id stand in for the
    broker's partition and offset.
    """
    if servers:
        (
            messages.withColumn("topic", F.lit(topic))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("includeHeaders", "true")
            .save()
        )
        return
    cols = messages.columns
    out = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        (F.col("headers") if "headers" in cols else F.lit(None).cast(HEADERS)).alias("headers"),
    )
    out.write.mode("append").parquet(f"{folder}/topic={topic}")


def read_topic_files(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read one offline topic as a batch."""
    return spark.read.schema(TOPIC_FILE).parquet(f"{folder}/topic={topic}")


def read_broker_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` on the broker (needs the broker connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
