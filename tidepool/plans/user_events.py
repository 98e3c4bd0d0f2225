"""API user event jobs: scans, counts, id assignment and file appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.lake.files import append_files, write_data_files
from tidepool.lake.table import LakeTable
from tidepool.schemas import USER_EVENT_SCHEMA
from tidepool.session import new_work_dir
from tidepool.sources.tables import read_table

COLUMNS = [f.name for f in USER_EVENT_SCHEMA.fields]


def user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_events").select(*COLUMNS)


def user_events_user_scan(spark: SparkSession, base_dir: str, userid: int = 1) -> DataFrame:
    """Events of one user id with a column list; the filter reaches the Parquet scan."""
    return user_events(spark, base_dir).where(F.col("userid") == userid).select("event_id", "command")


def user_events_command_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls and distinct users per (command, API version)."""
    return user_events(spark, base_dir).groupBy("command", "api_version").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("userid").alias("users"),
    )


def assign_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row plus a fresh random version-4 UUID, generated on the executors."""
    return user_events(spark, base_dir).withColumn("new_id", F.expr("uuid()"))


def user_events_file_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write records as data files outside the table, check them, and add them in one commit."""
    work = new_work_dir(spark, "user-events")
    table = LakeTable.create(spark, f"{work}/user_events", USER_EVENT_SCHEMA)
    df = user_events(spark, base_dir)
    files = write_data_files(df, f"{work}/staging")
    append_files(table, files, USER_EVENT_SCHEMA)
    return table.read()


# ---------------------------------------------------------------- reference SQL (DuckDB)
USER_EVENTS_USER_SCAN_SQL = "SELECT event_id, command FROM user_events WHERE userid = 1"
USER_EVENTS_COMMAND_COUNTS_SQL = """
    SELECT command, api_version, count(*) AS calls, count(DISTINCT userid) AS users
    FROM user_events GROUP BY 1, 2"""
USER_EVENTS_SQL = "SELECT event_id, username, userid, api_version, command FROM user_events"
