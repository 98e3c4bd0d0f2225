"""Batch jobs over the click topic: decode, quarantine, counts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.clicks import click_time, decode_clicks, encode_clicks, rejected_messages
from tidepool.operators.dedupe import first_per_key
from tidepool.operators.parallel import spread
from tidepool.operators.stats import column_profile
from tidepool.plans.reference_sql import decoded_clicks_sql
from tidepool.schemas import CLICK_FIELDS, CLICK_IDENTITY
from tidepool.session import new_work_dir
from tidepool.sources.messages import read_messages
from tidepool.sources.tables import table_path


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_messages(spark, table_path(base_dir, "click_messages")))


def accepted_clicks(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Clicks accepted by the strict click schema, with the message columns in ``keep``."""
    return decode_clicks(messages(spark, base_dir), keep)


def decode_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed click rows, one per accepted message, keyed by msg_offset."""
    return accepted_clicks(spark, base_dir)


def click_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the messages that break the click schema to a quarantine table and read it back."""
    out = new_work_dir(spark, "click-quarantine")
    rejected_messages(messages(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def clicks_per_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per exact event text, NULL its own group."""
    return accepted_clicks(spark, base_dir, ()).groupBy("event").agg(F.count("*").alias("clicks"))


def clicks_hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per UTC hour of click time and event."""
    clicks = accepted_clicks(spark, base_dir, ())
    hour = F.date_trunc("hour", click_time(F.col("timestamp"))).alias("click_hour")
    return clicks.groupBy(hour, "event").agg(F.count("*").alias("clicks"))


def site_url_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item views per (site, url) with the mean viewed percent."""
    views = accepted_clicks(spark, base_dir, ()).where(F.col("event") == "view_item")
    return views.groupBy("site_id", "url").agg(
        F.count("*").alias("views"),
        F.avg("viewed_percent").cast("double").alias("avg_viewed_percent"),
    )


def user_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: clicks, purchases and first/last click time text."""
    clicks = accepted_clicks(spark, base_dir, ())
    return clicks.groupBy("user_id").agg(
        F.count("*").alias("clicks"),
        F.count_if(F.col("event") == "purchase").alias("purchases"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def distinct_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct event values, NULL included."""
    return accepted_clicks(spark, base_dir, ()).select("event").distinct()


def click_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-NULL count of each click column."""
    return column_profile(accepted_clicks(spark, base_dir, ()), list(CLICK_FIELDS))


def dedupe_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per click identity (event, user_id, timestamp): the earliest message."""
    clicks = accepted_clicks(spark, base_dir)
    return first_per_key(clicks, list(CLICK_IDENTITY), "msg_offset")


def late_clicks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click day: clicks, clicks delivered over an hour late, and the largest delay."""
    clicks = accepted_clicks(spark, base_dir, ("msg_ts",))
    t = click_time(F.col("timestamp"))
    delay_us = F.unix_micros(F.col("msg_ts")) - F.unix_micros(t)
    return (
        clicks.select(F.to_date(t).alias("click_day"), delay_us.alias("delay_us"))
        .groupBy("click_day")
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.col("delay_us") > 3600 * 1_000_000).alias("late_clicks"),
            F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def clicks_per_site_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily clicks, views, purchases and distinct users per site."""
    clicks = accepted_clicks(spark, base_dir, ())
    day = F.to_date(click_time(F.col("timestamp"))).alias("click_day")
    return clicks.groupBy("site_id", day).agg(
        F.count("*").alias("clicks"),
        F.count_if(F.col("event") == "view_item").alias("views"),
        F.count_if(F.col("event") == "purchase").alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    )


def encode_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-encode accepted clicks as keyed JSON messages into a message folder."""
    out = new_work_dir(spark, "click-replay")
    encode_clicks(accepted_clicks(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)
CLICKS_SQL = f"WITH clicks AS ({decoded_clicks_sql()})"
CLICK_TIME_SQL = ("CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
               "THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END")
_FIELDS = ", ".join(f'"{c}"' for c in CLICK_FIELDS)

DECODE_CLICK_MESSAGES_SQL = f"{CLICKS_SQL} SELECT msg_offset, {_FIELDS} FROM clicks"
CLICK_ROWS_SQL = f"{CLICKS_SQL} SELECT {_FIELDS} FROM clicks"
CLICKS_PER_EVENT_SQL = f"{CLICKS_SQL} SELECT event, count(*) AS clicks FROM clicks GROUP BY event"
DISTINCT_CLICK_EVENTS_SQL = f"{CLICKS_SQL} SELECT DISTINCT event FROM clicks"
CLICKS_HOURLY_EVENT_COUNTS_SQL = f"""{CLICKS_SQL}
    SELECT date_trunc('hour', {CLICK_TIME_SQL}) AS click_hour, event, count(*) AS clicks FROM clicks GROUP BY 1, 2"""
SITE_URL_VIEWS_SQL = f"""{CLICKS_SQL}
    SELECT site_id, url, count(*) AS views, avg(viewed_percent) AS avg_viewed_percent
    FROM clicks WHERE event = 'view_item' GROUP BY 1, 2"""
USER_CLICK_COUNTS_SQL = f"""{CLICKS_SQL}
    SELECT user_id, count(*) AS clicks, count(*) FILTER (WHERE event = 'purchase') AS purchases,
           min(timestamp) AS first_ts, max(timestamp) AS last_ts
    FROM clicks GROUP BY user_id"""
CLICK_COLUMN_PROFILE_SQL = f"{CLICKS_SQL} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{'int' if c in ('on_site_seconds', 'viewed_percent') else 'string'}'"
    f" AS data_type, count(\"{c}\") AS non_null_count, count(*) AS row_count FROM clicks"
    for i, c in enumerate(CLICK_FIELDS))
DEDUPE_CLICKS_SQL = f"""{CLICKS_SQL}
    SELECT msg_offset, {_FIELDS} FROM (
        SELECT *, row_number() OVER (PARTITION BY event, user_id, timestamp ORDER BY msg_offset) AS rn FROM clicks)
    WHERE rn = 1"""
LATE_CLICKS_REPORT_SQL = f"""{CLICKS_SQL}
    SELECT CAST(t AS DATE) AS click_day, count(*) AS clicks,
           count(*) FILTER (WHERE delay_us > 3600000000) AS late_clicks,
           CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
    FROM (SELECT {CLICK_TIME_SQL} AS t, epoch_us(msg_ts) - epoch_us({CLICK_TIME_SQL}) AS delay_us FROM clicks)
    GROUP BY 1"""
CLICKS_PER_SITE_DAY_SQL = f"""{CLICKS_SQL}
    SELECT site_id, CAST({CLICK_TIME_SQL} AS DATE) AS click_day, count(*) AS clicks,
           count(*) FILTER (WHERE event = 'view_item') AS views,
           count(*) FILTER (WHERE event = 'purchase') AS purchases, count(DISTINCT user_id) AS users
    FROM clicks GROUP BY 1, 2"""
