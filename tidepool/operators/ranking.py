"""Orderings within groups that never gather a group: gap-based sessions, top rows and exact quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def with_sessions(rows: DataFrame, key: str, seconds: str, gap: int, out: str) -> DataFrame:
    """Add the first second of each row's session: a longest run of a key's rows with no silence over ``gap`` seconds.

    Runs are found within each hour of a key first, so a busy key is sorted by
    many tasks. Only the runs' ends, a few an hour, are then read in order to
    join runs across hours. ``rows`` is used twice; pass a stored table if it
    is costly. Rows need a key and a time.
    """
    hour = F.floor(F.col(seconds) / HOUR)
    own = Window.partitionBy(key, "_hour").orderBy(seconds)
    opens = F.coalesce(F.col(seconds) - F.lag(seconds).over(own) > gap, F.lit(True)).cast("int")
    placed = rows.withColumn("_hour", hour).withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(own)).drop("_opens")
    ends = placed.groupBy(key, "_hour", "_run").agg(F.min(seconds).alias("_first"), F.max(seconds).alias("_last"))
    line = Window.partitionBy(key).orderBy("_first")
    starts = ends.withColumn("_begins", F.coalesce(F.col("_first") - F.lag("_last").over(line) > gap, F.lit(True)))
    sessions = starts.select(key, "_hour", "_run", F.last(F.when(F.col("_begins"), F.col("_first")), ignorenulls=True).over(line).alias(out))
    return placed.join(sessions, [key, "_hour", "_run"]).drop("_hour", "_run")


def top_per_group(rows: DataFrame, group: list[str], order: list[Column], count: int, out: str) -> DataFrame:
    """The first ``count`` rows of each group with their rank from 1.

    Spark keeps each task's own first rows before the shuffle, so a large group
    sends ``count`` rows a task. ``order`` must leave no ties.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(out, rank).where(F.col(out) <= count)


def value_quantiles(rows: DataFrame, group: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact quantiles of each group: the least value that at least so many percent of the group's values do not exceed.

    Values are counted first and then summed in order, so a busy group costs a
    row for each distinct value. NULL and NaN are ignored; groups without
    other values are missing.
    """
    counts = rows.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))).groupBy(*group, value).agg(F.count("*").alias("_n"))
    own = Window.partitionBy(*group)
    summed = counts.withColumn("_upto", F.sum("_n").over(own.orderBy(value))).withColumn("_all", F.sum("_n").over(own))
    return summed.groupBy(*group).agg(*(
        F.min(F.when(100 * F.col("_upto") >= percent * F.col("_all"), F.col(value))).alias(name) for name, percent in percents.items()))
