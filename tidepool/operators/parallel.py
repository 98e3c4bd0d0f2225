"""Parallelism guard for CPU-heavy steps over small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame whose scan yields fewer partitions than cores.

    Large inputs already arrive as many splits and pass through untouched,
    so no shuffle is added at scale; a topic dump stored as one row group
    would otherwise parse on a single core.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
