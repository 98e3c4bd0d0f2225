"""Streaming ingest: restarts neither lose nor repeat clicks; counts survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tidepool.functions.clicks import decode_clicks
from tidepool.sources.messages import kafka_options, read_messages

ONCE = {"availableNow": True}


def split_topic(spark, data_dir, out, parts=3):
    msgs = read_messages(spark, os.path.join(data_dir, "sf0.001", "click_messages.parquet"))
    bounds = msgs.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    dirs = []
    for i in range(parts):
        d = f"{out}/part{i}"
        msgs.where((F.col("msg_offset") >= lo + i * step) & (F.col("msg_offset") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(d)
        dirs.append(d)
    return msgs, dirs


def copy_into(spark, src, topic_dir, name):
    spark.read.parquet(src).coalesce(1).write.parquet(f"{topic_dir}/{name}")


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_kafka_source_reads_from_the_start():
    options = kafka_options("broker:9092", "clickstream", group_id="ingest")
    assert options["subscribe"] == "clickstream"
    assert options["startingOffsets"] == "earliest"
    assert options["kafka.bootstrap.servers"] == "broker:9092"


def test_kafka_columns_map_onto_the_topic_columns(spark):
    from tidepool.schemas import MESSAGE_SCHEMA
    from tidepool.sources.messages import from_kafka_columns
    # A made-up frame shaped like the Kafka source's rows.
    raw = spark.createDataFrame(
        [(b"user_1", b'{"event": "view_item"}', "clickstream", 3, 42, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    mapped = from_kafka_columns(raw)
    assert [(f.name, f.dataType) for f in mapped.schema.fields] == [(f.name, f.dataType) for f in MESSAGE_SCHEMA.fields]
    row = decode_clicks(mapped).first()
    assert (row.msg_offset, row.event) == (42, "view_item")


def _topic_of_files(spark, path, groups):
    # Made-up clicks for the test, one file for each group of (offset, user, broker time).
    for i, group in enumerate(groups):
        rows = spark.createDataFrame([(o, 0, "site-clicks", b"k", f'{{"user_id": "{u}", "event": "view_item"}}'.encode(), t) for o, u, t in group],
                                     "msg_offset long, msg_partition int, topic string, key binary, value binary, t string")
        rows.withColumn("msg_ts", F.to_timestamp("t")).drop("t").coalesce(1).write.mode("append").parquet(path)
