"""Application log jobs: a table with required fields laid out by hour and level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.lake.table import LakeTable, PartitionField
from tidepool.lake.upkeep import remove_orphan_files
from tidepool.schemas import LOG_SCHEMA
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

LOG_LAYOUT = [PartitionField("event_time", "hour"), PartitionField("level", "identity")]
FIRST_RECORDS = [("info", "Just letting you know!"), ("warning", "You probably should not do this!"), ("error", "This was a fatal application error!")]


def app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_logs").select("level", "event_time", "message", "call_stack")


def violation(df_cols=("level", "event_time", "message")) -> Column:
    """The first broken requirement of a log row, in column order, or NULL."""
    reason = F.when(F.exists("call_stack", lambda x: x.isNull()), F.lit("call_stack holds a NULL element"))
    for c in reversed(df_cols):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is required")).otherwise(reason)
    return reason


def required_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows a table with required fields must refuse, with the reason (the opt-in quarantine)."""
    df = app_logs(spark, base_dir)
    return df.select("*", violation().alias("reason")).where(F.col("reason").isNotNull())


def log_table(spark: SparkSession, base_dir: str) -> LakeTable:
    """Create the log table (required fields, hour-then-level layout) and append the valid rows.

    Rows breaking a requirement go to the quarantine output instead; a
    write of such a row straight into the table fails the job.
    """
    table = LakeTable.create(spark, f"{new_work_dir(spark, 'logs')}/logs", LOG_SCHEMA, LOG_LAYOUT)
    df = app_logs(spark, base_dir)
    table.append(df.where(violation().isNull()))
    return table


def remove_orphan_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the log records a second time without committing them, as a job that died would, and clean up after it."""
    table = log_table(spark, base_dir)
    table.write_files(app_logs(spark, base_dir).where(violation().isNull()))
    return remove_orphan_files(table)


def logs_table_rebuild(spark: SparkSession, base_dir: str, today: dt.datetime = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Drop the log table, create it anew and load three literal rows and the accepted records."""
    old = log_table(spark, base_dir)
    old.drop()
    table = LakeTable.create(spark, old.root, LOG_SCHEMA, LOG_LAYOUT)
    stack = ["stack trace line 1", "stack trace line 2", "stack trace line 3"]
    table.append(spark.createDataFrame([(level, today, message, stack) for level, message in FIRST_RECORDS], LOG_SCHEMA))
    table.append(app_logs(spark, base_dir).where(violation().isNull()))
    return table.read()


def logs_hourly_level_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accepted log rows read back from the hour-and-level table."""
    return log_table(spark, base_dir).read()


def logs_error_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error records of the log table, opening only the 'error' level partitions."""
    table = log_table(spark, base_dir)
    return table.scan([("level", "=", "error")], columns=["event_time", "message"])


def logs_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows per UTC hour and level, with how many carry a stack."""
    df = app_logs(spark, base_dir)
    return df.groupBy(F.date_trunc("hour", "event_time").alias("log_hour"), "level").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("call_stack").alias("with_stack"),
    )


def recurring_log_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error records per message pattern and place in the code: how many, on how many days, and since when.

    A pattern is the message with each number replaced by #; a place is the
    first stack frame without its line number.
    """
    errors = app_logs(spark, base_dir).where(F.col("level") == "error")
    return errors.groupBy(
        F.regexp_replace("message", "[0-9]+", "#").alias("pattern"),
        F.regexp_replace(F.get("call_stack", F.lit(0)), r":[0-9]+\z", "").alias("location"),
    ).agg(F.count("*").alias("records"), F.count_distinct(F.to_date("event_time")).alias("days"),
          F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
_NULL_FRAME = "len(list_filter(call_stack, lambda x: x IS NULL)) > 0"
_REASON = f"""CASE WHEN level IS NULL THEN 'level is required'
                   WHEN event_time IS NULL THEN 'event_time is required'
                   WHEN message IS NULL THEN 'message is required'
                   WHEN {_NULL_FRAME} THEN 'call_stack holds a NULL element' END"""
REQUIRED_LOG_FIELDS_SQL = f"""
    SELECT level, event_time, message, call_stack, {_REASON} AS reason FROM app_logs WHERE {_REASON} IS NOT NULL"""
LOGS_HOURLY_LEVEL_TABLE_SQL = f"SELECT level, event_time, message, call_stack FROM app_logs WHERE {_REASON} IS NULL"
LOGS_ERROR_SCAN_SQL = f"SELECT event_time, message FROM app_logs WHERE {_REASON} IS NULL AND level = 'error'"
LOGS_LEVEL_COUNTS_SQL = """
    SELECT date_trunc('hour', event_time) AS log_hour, level, count(*) AS records, count(call_stack) AS with_stack
    FROM app_logs GROUP BY 1, 2"""
RECURRING_LOG_ERRORS_SQL = """
    SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, regexp_replace(call_stack[1], ':[0-9]+\\z', '') AS location, count(*) AS records,
           count(DISTINCT CAST(event_time AS DATE)) AS days, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM app_logs WHERE level = 'error' GROUP BY 1, 2"""
LOGS_TABLE_REBUILD_SQL = LOGS_HOURLY_LEVEL_TABLE_SQL + "".join(
    f" UNION ALL SELECT '{level}', TIMESTAMPTZ '2024-03-31 00:00:00+00', '{message}', ['stack trace line 1', 'stack trace line 2', 'stack trace line 3']"
    for level, message in FIRST_RECORDS)
