"""Tables of the latest state of each key, kept up to date while the click topic streams in.

A key's row is replaced only by a later click, whatever the order in which
clicks arrive, so batch cuts, restarts and late or repeated messages do not
change the result. Each batch is one commit that carries its batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.functions.clicks import click_time, decode_clicks
from tidepool.lake.table import LakeTable

LAST_CLICK_SCHEMA = "user_id string, msg_offset long, timestamp string, event string, site_id string, url string"
# Items taken out of a cart stay as rows, so that an older click cannot put them back.
CART_SCHEMA = "site_id string, user_id string, url string, changed_at timestamp, in_cart boolean"
CART_EVENTS = ["add_to_cart", "remove_from_cart", "purchase"]


def state_table(spark: SparkSession, root: str, schema: str) -> LakeTable:
    return LakeTable.create(spark, root, StructType.fromDDL(schema))


def start_upsert(messages: DataFrame, table: LakeTable, checkpoint: str, prepare: Callable[[DataFrame], DataFrame],
                 keys: list[str], order: list[Column], trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of ``messages``, turned into table rows by ``prepare``, into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge_latest(prepare(batch), keys, order, batch_key=f"{checkpoint}#{batch_id}")

    return (messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def start_last_clicks(messages: DataFrame, table: LakeTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each user's latest click; of clicks in the same second, the first message."""

    def rows(batch: DataFrame) -> DataFrame:
        clicks = decode_clicks(batch).where(F.col("user_id").isNotNull() & click_time(F.col("timestamp")).isNotNull())
        return clicks.select("user_id", "msg_offset", "timestamp", "event", "site_id", "url")

    # Click times are text of one fixed shape, so their order is that of the times.
    return start_upsert(messages, table, checkpoint, rows, ["user_id"], [F.col("timestamp"), -F.col("msg_offset")], trigger)


def start_carts(messages: DataFrame, table: LakeTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Whether each item lies in a user's cart; a removal or purchase wins over an addition in the same second."""

    def rows(batch: DataFrame) -> DataFrame:
        at = click_time(F.col("timestamp"))
        clicks = decode_clicks(batch).where(F.col("event").isin(CART_EVENTS) & F.col("user_id").isNotNull() & F.col("url").isNotNull() & at.isNotNull())
        return clicks.select("site_id", "user_id", "url", at.alias("changed_at"), (F.col("event") == "add_to_cart").alias("in_cart"))

    return start_upsert(messages, table, checkpoint, rows, ["site_id", "user_id", "url"], [F.col("changed_at"), ~F.col("in_cart")], trigger)
