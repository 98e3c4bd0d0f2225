"""Audits that compare a table's values with expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_set_audit(df: DataFrame, column: str, expected: list[str | None]) -> DataFrame:
    """Label each value of the union of present and expected values.

    ``ok`` when present and expected, ``missing`` when expected but absent,
    ``unexpected`` when present but not expected. NULL is a value; case and
    white space matter. The distinct values are found with a distributed
    aggregate; only the expected set (small by construction) is broadcast.
    """
    spark = df.sparkSession
    dtype = df.schema[column].dataType
    present = df.select(F.col(column).alias("value")).distinct().withColumn("_present", F.lit(True))
    wanted = spark.createDataFrame(
        [(v,) for v in dict.fromkeys(expected)],
        T.StructType([T.StructField("value", dtype)]),
    ).withColumn("_expected", F.lit(True))
    joined = present.join(F.broadcast(wanted), present["value"].eqNullSafe(wanted["value"]), "full_outer")
    value = F.coalesce(present["value"], wanted["value"])
    status = (
        F.when(F.col("_present") & F.col("_expected"), "ok")
        .when(F.col("_expected"), "missing")
        .otherwise("unexpected")
    )
    return joined.select(value.alias(column), status.alias("status"))


def audit_passes(report: DataFrame) -> tuple[bool, list]:
    """True when every row is ``ok``; otherwise every other row, one for each differing value."""
    bad = report.where(F.col("status") != "ok").collect()
    return (not bad), bad
