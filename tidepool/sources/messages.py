"""The click topic as batch and streaming DataFrames.

Every reader returns the same columns: msg_offset, msg_partition, topic,
key, value, msg_ts. Offline the topic is a folder (or single file) of
Parquet dumps; online it is a Kafka topic read from the earliest offset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.schemas import MESSAGE_SCHEMA

# What a cluster of a few dozen cores takes in within seconds; raise both with its size.
BATCH_BYTES = 1 << 30
BATCH_OFFSETS = 10_000_000
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic dump."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def _stream_path(path: str) -> str:
    # A file stream takes a folder or a glob; a single file becomes a glob
    # that matches only itself.
    head, tail = os.path.split(path.rstrip("/"))
    if tail.endswith(".parquet") and not any(ch in tail for ch in "*?[{"):
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream a topic dump from its earliest file, oldest files first.

    A backlog arrives in batches of about ``max_bytes_per_trigger``, or of so
    many files if their number is given. A batch holds one file at least.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(_stream_path(path))


def kafka_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int = BATCH_OFFSETS) -> dict[str, str]:
    """Options of a Kafka source that reads ``topic`` from its start."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def stream_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                          group_id: str | None = None) -> DataFrame:
    """Stream a Kafka topic; needs the spark-sql-kafka package on the classpath."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, group_id)).load()
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Map Kafka source columns onto the topic dump's columns."""
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic"),
        F.col("key"),
        F.col("value"),
        F.col("timestamp").alias("msg_ts"),
    )
