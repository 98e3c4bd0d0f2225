"""Arithmetic that never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_MAX = 3.4028234663852886e38


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; NULL for a zero or NULL operand, never an error.

    Plain ``/`` raises on a zero divisor under ANSI mode; ``try_divide``
    returns NULL instead.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """``safe_ratio`` stored as FLOAT; a ratio beyond the FLOAT range gives NULL, never infinity."""
    ratio = safe_ratio(numerator, denominator)
    return F.when(F.isnan(ratio) | (F.abs(ratio) <= F.lit(FLOAT_MAX)), ratio).cast("float")
