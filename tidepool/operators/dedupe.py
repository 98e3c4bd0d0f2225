"""Keep one row per identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """One row per key (NULL equals NULL): the row with the smallest ``order_by``.

    An aggregate of ``min(struct(order_by, ...))`` rather than a window:
    it combines map-side, so a hot key costs one partial row per task
    instead of a sort of all its rows in one task.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    best = F.min(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(f"_best.{c}") if c not in keys else F.col(c) for c in df.columns])
